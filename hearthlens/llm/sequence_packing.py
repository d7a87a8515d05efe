"""Pack documents' tokens into training sequences of one length with little padding.

Every document is encoded and closed with an end token.  Longer ones than a
sequence are cut into full sequences and a shorter first piece.  All shorter
pieces are packed by the sum-of-squares rule: with N(g) open sequences that
have room for g more tokens, a piece goes where the sum of all N(g)^2 becomes
smallest (J. Csirik and others, On the Sum-of-Squares Algorithm for Bin
Packing, 2006).  This keeps a mix of gaps open, so that later pieces find one
that they fill exactly.

Pieces are dealt by hashes to groups of a fixed expected size, one task each;
a group leaves a few sequences unfilled, whatever the corpus.  Within a group
long pieces come first, by length, and the short ones follow in random order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.batch_encoder import BatchEncoder

SEQUENCE_TOKENS = 2048
END_ID = 0

# Documents whose short pieces are packed together.
GROUP_DOCUMENTS = 16_384

# Pieces from this part of a sequence on are placed by length, shorter ones in random order.
ORDERED_SHARE = 1 / 8

BATCH_BYTES = 8 << 20

_PIECE = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), _PIECE.types, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], schema=_PIECE)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BatchEncoder:
    """One encoder a worker process: its cache serves all tasks that the worker runs."""
    return BatchEncoder(definition)


class OpenSequences:
    """Places pieces one by one by the sum-of-squares rule."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open = np.zeros(capacity + 1, np.int64)
        self._by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of the next piece of ``length`` tokens."""
        left = self._capacity - length
        if left == 0:
            return self._new(), 0
        # By how much half the sum of squares grows, for each gap that the piece may leave behind.
        before, after = self._open[length:], self._open[: left + 1]
        growth = after - before + 1.0
        growth[0] = 0.5 - before[0]
        growth[before == 0] = np.inf
        rest = int(growth.argmin())
        if growth[rest] <= self._open[left] + 0.5:
            gap = rest + length
            sequence = self._by_gap[gap].pop()
            self._open[gap] -= 1
        else:
            gap, rest, sequence = self._capacity, left, self._new()
        if rest:
            self._by_gap[rest].append(sequence)
            self._open[rest] += 1
        return sequence, self._capacity - gap

    def _new(self) -> int:
        self.n_sequences += 1
        return self.n_sequences - 1


def token_pieces(
    spark: SparkSession, documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """(id, piece, start, length, ids) of the encoded rows of ``documents`` (id, text).

    ``ids`` are little-endian unsigned 32-bit integers.  Only the first piece
    of a document may be shorter than ``capacity``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = _encoder(definition.value), [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids += end
                cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    held.append((doc_id, piece, a // 4, (b - a) // 4, ids[a:b]))
                    size += b - a
                    if size > BATCH_BYTES:
                        yield _batch(held)
                        held, size = [], 0
        if held:
            yield _batch(held)

    return documents.mapInArrow(encode, "id long, piece int, start long, length long, ids binary")


def packed_pieces(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_documents: int = GROUP_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode ``documents`` and give every piece its place in a sequence of at most ``capacity`` tokens.

    (id_column, piece, start, length, ids, sequence_id, offset): ``start``
    counts the document's tokens before the piece, ``offset`` those before it
    in the sequence.  Null and empty texts have the end token alone.  Null
    ids and repeated rows are packed like all others.  No documents give no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    groups = max(1, -(-documents.count() // group_documents))
    # Full pieces need no partner, so they may go to more tasks than there are groups.
    tasks = max(groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = F.xxhash64("id", "piece", F.crc32("ids"))
    ordered_from = int(capacity * ORDERED_SHARE)
    pieces = token_pieces(spark, texts, tokenizer_file, capacity, end_id).withColumns(
        {
            "group": F.pmod(dealt, F.when(F.col("length") < capacity, groups).otherwise(tasks)).cast("int"),
            "turn": F.when(F.col("length") >= ordered_from, -F.col("length")).otherwise(F.abs(F.xxhash64(F.lit(1), dealt) / 2)),
        }
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [sequences.place(length) for length in batch.column("length").to_pylist()]
            found = np.array(places, np.int64).reshape(-1, 2)
            columns = [*batch.columns[:5], pa.array(found[:, 0] + first), pa.array(found[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [*_PIECE.names, "sequence_id", "offset"])

    in_order = pieces.repartitionById(tasks, "group").sortWithinPartitions("turn", "id", "piece").drop("group", "turn")
    placed = in_order.mapInArrow(place, "id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the sequences that the output of ``packed_pieces`` makes up."""
    held = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("held")
    )
    joined = F.aggregate("held", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return held.select("sequence_id", "n_tokens", joined.alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of all documents lies in sequences of 2,048 tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed_pieces(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
