"""Encode documents and store their token ids in seekable files (see ``token_frames``)."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged
from hearthlens.llm.token_frames import TokenFile, TokenFileWriter
from hearthlens.llm.word_cache import CachedEncoder
from hearthlens.session import new_run_folder

END_ID = 2
BATCH_BYTES = 8 << 20

# One encoder a worker process: its cache serves all tasks that the worker runs.
_encoders: dict[int, CachedEncoder] = {}


def _encoder(definition: str) -> CachedEncoder:
    if (key := hash(definition)) not in _encoders:
        _encoders.clear()
        _encoders[key] = CachedEncoder(definition)
    return _encoders[key]


def write_token_files(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write every document's ids below ``folder``, in ascending id order; return the files' list.

    The list (part, file, n_documents, n_tokens, start) is the commit: a file
    that a lost or repeated task left behind is not in it.  ``start`` counts
    the ids in all files before.  Every document ends with ``end_id``, so a
    null or empty text has that one id.  Null ids come first; repeated ids
    are ordered by text and all kept.  An empty table gives an empty list.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(definition.value), TaskContext.get()
        files, root = FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens.zst"
        n_documents = n_tokens = 0
        out = writer = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                if writer is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(out)
                ids = encoder.encode(text.as_py() or "") + end
                writer.add(doc_id.as_py(), ids)
                n_documents, n_tokens = n_documents + 1, n_tokens + len(ids) // 4
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [task.partitionId()], "file": [f"{folder}/{name}"], "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )

    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    written = staged(
        spark, ordered.mapInArrow(write, "part long, file string, n_documents long, n_tokens long"), "token-files"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """(id, file, start, n_tokens, ids) of every document in the listed files.

    ``ids`` are the token ids as little-endian unsigned 32-bit integers; every
    frame's checksum is verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as stream:
                    source, start, held, size = TokenFile(stream, stream.size()), row["start"], [], 0
                    for doc_id, ids in source:
                        held.append((doc_id, row["file"], start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > BATCH_BYTES:
                            yield _batch(held)
                            held, size = [], 0
                    yield _batch(held)

    return files.select("file", "start").mapInArrow(read, "id long, file string, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "file": pa.string(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def tokenized_index(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode ``documents`` into token files; return what a reader finds in them.

    (doc_id, start, n_tokens, ids_crc32, file): ``start`` is the number of ids
    of all documents before, ``ids_crc32`` the checksum of the document's ids.
    The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = staged(spark, write_token_files(spark, documents, tokenizer_file, new_run_folder(spark, "tokens")), "token-files")
    spread = files.repartition(max(1, files.count()), "file")
    return read_token_files(spread).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each document lies and what it holds."""
    return tokenized_index(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
