"""Draw the documents that look most like a target set of texts.

Words are counted in hashed buckets, in the corpus and in the target texts.  A
bucket's gain is the logarithm of how much more often the target uses it, and a
document's weight is the mean gain of its words.  A random term (Gumbel noise
from the document's id) is added, so that the highest scores are a sample
without replacement in proportion to the weights, not only the closest
documents (S. M. Xie and others, Data Selection for Language Models via
Importance Resampling, 2023).

Which documents have the highest scores is found without sorting the corpus:
the lowest drawn score is narrowed down by counting, and only the drawn
documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged
from hearthlens.llm.text_parts import text_parts
from hearthlens.llm.words import NON_ALPHANUMERIC, word_spans

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

# Each counting job tries so many thresholds, which divides the range by one more.
THRESHOLDS_A_JOB = 15

_SMALLEST_ID = -(2**63)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of each word of a text column, in parts of bounded size.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case; a word's bucket is the crc32 of its UTF-8 bytes modulo ``buckets``.
    """
    for row, part, own in text_parts(texts, NON_ALPHANUMERIC):
        data, rows, first, end = word_spans(part, NON_ALPHANUMERIC)
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(end - first)]).astype(np.int64))
        letters = pa.py_buffer(_LOWER[data[~NON_ALPHANUMERIC[data]]])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, offsets, letters]).dictionary_encode()
        crcs = np.array([zlib.crc32(word) for word in words.dictionary.to_pylist()], np.int64)
        yield row + rows, crcs[words.indices.to_numpy()] % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of the one column of ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in word_buckets(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[row.bucket] = row.n
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its share of the corpus, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(spark: SparkSession, documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_features, weight) of each row of ``documents`` (id, text): its words and their mean gain, rounded down."""
    held = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = np.zeros((2, batch.num_rows), np.int64)
            for rows, found in word_buckets(batch.column(1), len(held.value)):
                np.add.at(counts, rows, 1)
                np.add.at(sums, rows, held.value[found])
            weights = sums // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(weights)], ["id", "n_features", "weight"])

    return documents.mapInArrow(weigh, "id long, n_features long, weight long")


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """1000 times a Gumbel draw that the seed and the id decide, rounded down."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(seed), id_column), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def nth_smallest(frame: DataFrame, column: str, n: int) -> int:
    """The ``n``-th smallest value of an integer column without nulls, from 1 on, by repeated exact counts."""
    low, high = frame.agg(F.min(column), F.max(column)).first()
    while low < high:
        tried = sorted({low + (high - low) * k // (THRESHOLDS_A_JOB + 1) for k in range(1, THRESHOLDS_A_JOB + 1)})
        counts = frame.agg(*[F.count_if(F.col(column) <= F.lit(value)) for value in tried]).first()
        high = min((value for value, count in zip(tried, counts, strict=True) if count >= n), default=high)
        low = max((value + 1 for value, count in zip(tried, counts, strict=True) if count < n), default=low)
    return low


def importance_ranks(
    spark: SparkSession,
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score all ``documents`` against the texts of ``target`` and rank the drawn ones.

    (id_column, n_features, weight, score, rank), one row for each document.
    ``percent`` of the documents with at least ``least_words`` words are drawn,
    by the highest scores, ties by the smallest id; ``rank`` counts them from 1
    and is null for the others.

    Null and empty texts have no words and weight 0.  Without target texts all
    words still have gains, by how rare they are.  Null ids come before all
    others in a tie.  Repeated rows all stay; if the last place falls on
    several equal rows, one of them has it.  No documents give no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    corpus = bucket_counts(texts.select("text"), buckets)
    gains = bucket_gains(corpus, bucket_counts(target.select(text_column), buckets))
    scores = weighted(spark, texts, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    scores = staged(spark, scores, "importance-scores").withColumns(
        {"down": -F.col("score"), "tie": F.coalesce("id", F.lit(_SMALLEST_ID))}
    )
    eligible = scores.where(F.col("n_features") >= least_words)
    wanted = eligible.count() * percent // 100
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scores.select(*columns, no_rank)

    last_score = nth_smallest(eligible, "down", wanted)
    before = eligible.where(F.col("down") < last_score).count()
    last_id = nth_smallest(eligible.where(F.col("down") == last_score), "tie", wanted - before)
    drawn = (F.col("n_features") >= least_words) & (
        (F.col("down") < last_score) | ((F.col("down") == last_score) & (F.col("tie") <= last_id))
    )
    # Ids of rows grow with the range partitions and within them: the high bits are the partition.
    ordered = scores.where(drawn).repartitionByRange("down", "tie").sortWithinPartitions("down", "tie")
    ordered = staged(spark, ordered.withColumn("place", F.monotonically_increasing_id()), "importance-drawn")
    part = F.shiftright("place", 33)
    firsts, total = {}, 0
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        firsts[row.part], total = total, total + row["count"]
    first = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in firsts.items() for x in pair]), part)
    rank = first + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = ordered.select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scores.where(~drawn).select(*columns, no_rank))


def sampled_documents(spark: SparkSession, documents: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``documents`` with all their columns; rows of one id come or go together."""
    ranks = importance_ranks(spark, documents, target, id_column=id_column, **options)
    return documents.join(ranks.where(F.col("rank").isNotNull()), id_column, "left_semi")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark's texts; a tenth of them is drawn and ranked."""
    return importance_ranks(
        spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
