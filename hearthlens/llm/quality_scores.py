"""Score the quality of documents by attention over their passages (see ``attention_model``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm import words
from hearthlens.llm.attention_model import AttentionModel
from hearthlens.llm.passages import N_FEATURES, encode_passages
from hearthlens.llm.staging import staged

# The model learns from at most this many labelled documents, of at most so many bytes each.
TRAINING_ROWS = 6000
TRAINING_BYTES = 200_000

GOOD = 0.7


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in words.text_slices(batch.column("text")):
            row, features = encode_passages(part)
            ends = np.searchsorted(row, np.arange(len(part) + 1))
            held = [features[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(part)), pa.array(held, pa.binary())], ["label", "passages"])


def train_quality_model(spark: SparkSession, documents: DataFrame, labels: DataFrame, seed: int = 0) -> AttentionModel:
    """A model of ``labels`` (id, label 0 or 1), learned from the texts of ``documents`` (id, text).

    The sample are the labelled ids with the smallest seeded hashes.  Null ids
    and labels, and ids with both labels, are left out.  Without any labelled
    document the model gives every text the same score.
    """
    agreed = labels.filter("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    sample = agreed.filter("label = other").orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(TRAINING_ROWS).select("id", "label")
    chosen = documents.select("id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES).join(staged(spark, sample, "sample"), "id")
    rows = chosen.select(F.col("label").cast("long").alias("label"), "text").mapInArrow(_encoded, "label long, passages binary")
    # The order of rows must not depend on which task ended first.
    rows = sorted((r.label, bytes(r.passages)) for r in rows.collect())
    model = AttentionModel(N_FEATURES, seed)
    if not rows:
        return model
    passages = [np.frombuffer(p, np.float32).reshape(-1, N_FEATURES) for _, p in rows]
    starts = np.cumsum([0, *[len(p) for p in passages[:-1]]])
    return model.fit(np.concatenate(passages).astype(np.float64), starts, np.array([label for label, _ in rows], float), seed=seed)


def score_texts(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """(id, score) of every row of ``documents`` (id long, text); null and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in words.text_slices(batch.column("text")):
                row, features = encode_passages(part)
                scores = model.score(features, np.searchsorted(row, np.arange(len(part))))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(part)), pa.array(scores)], ["id", "score"])

    return documents.select("id", "text").mapInArrow(score, "id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether the id belongs to the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train_quality_model(spark, documents, labels.filter(~held_out(F.col("id"))))
    scored = score_texts(documents, model)
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
