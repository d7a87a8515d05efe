"""Find documents that contain benchmark items, whole or in moved pieces.

Benchmark items and documents meet on shared runs of ``SEED_WORDS`` words.
Where they do, greedy string tiling (see ``string_tiling``) covers the item
with the longest runs that the document shares; a document leaks an item if
the tiles cover at least ``COVERAGE`` of its words.  Letter case, punctuation
and spacing don't matter.

The benchmark goes to the documents, not the other way round: it is cut into
blocks of at most ``BLOCK_BYTES``, and each block is sent to all tasks, which
scan the documents where they lie.  No document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm import words
from hearthlens.llm.string_tiling import tiles

SEED_WORDS = 5
COVERAGE = 0.6
BLOCK_BYTES = 8 << 20


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each word, word hashes) by slices, regardless of case and punctuation."""
    for first, part in words.text_slices(pc.utf8_lower(texts)):
        yield first, len(part), *words.word_hashes(part, words.NON_ALPHANUMERIC)


class _Items:
    """A block of benchmark items, indexed by the hashes of their seeds."""

    def __init__(self, texts: list[str]):
        self.words, seeds, owners = [], [], []
        for _, n, row, hashes in _words(pa.array(texts, pa.large_string())):
            ends = np.searchsorted(row, np.arange(n + 1))
            self.words += [hashes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for k, item in enumerate(self.words):
            own = np.unique(words.window_hashes(item, min(SEED_WORDS, max(1, len(item)))))
            seeds.append(own)
            owners.append(np.full(len(own), k))
        self.lengths = sorted({min(SEED_WORDS, len(item)) for item in self.words if len(item)})
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.owners = np.concatenate(seeds)[order], np.concatenate(owners)[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.seeds >> np.uint64(44)] = True

    def met(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(start, items) of the seeds among the windows of ``hashes``."""
        for length in self.lengths:
            windows = words.window_hashes(hashes, length)
            at = np.flatnonzero(self.filter[windows >> np.uint64(44)])
            low, high = (np.searchsorted(self.seeds, windows[at], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                yield int(at[k]), self.owners[low[k] : high[k]]


def _leaks(items: _Items, row: np.ndarray, hashes: np.ndarray, coverage: float, in_passing: bool) -> Iterator[tuple[int, int, float, int]]:
    """(row, item, covered share, tiles) of the items that texts of one slice leak."""
    places: dict[tuple[int, int], list[int]] = {}
    for start, owners in items.met(hashes):
        for item in owners.tolist():
            places.setdefault((int(row[start]), item), []).append(start)
    for (text, item), starts in places.items():
        own = items.words[item]
        if not in_passing and len(own) < SEED_WORDS:
            n_words = np.searchsorted(row, text + 1) - np.searchsorted(row, text)
            if len(own) < coverage * n_words:
                continue
        least = min(SEED_WORDS, len(own))
        # Only words near a seed can be in a tile; a gap keeps runs from joining.
        near = np.unique(np.add.outer(np.array(starts), np.arange(least)))
        near = near[near < len(row)]
        near = near[row[near] == text]
        pieces = np.split(hashes[near], np.flatnonzero(np.diff(near) > 1) + 1)
        gap = np.zeros(1, np.uint64)
        joined = np.concatenate([x for piece in pieces for x in (piece, gap)])
        found = tiles(own, joined, least)
        covered = sum(length for *_, length in found) / len(own)
        if covered >= coverage:
            yield text, item, covered, len(found)


def benchmark_leaks(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    in_passing: bool = True,
) -> DataFrame:
    """(id, item_id, coverage, tiles): the benchmark items that each document leaks.

    ``benchmark`` has item_id and text.  Items of fewer than five words are
    found as a whole; without ``in_passing``, only in documents that hold little
    else, as any text may say "Paris" or "yes".  Null, empty and wordless texts leak nothing and are never
    leaked.  Repeated documents repeat their rows, repeated items count once.  If
    either table is empty, so is the result.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    own = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = f"{id_column} long, item_id long, coverage double, tiles int"

    def against(block: list[tuple[int, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Items([text for _, text in sent.value])
            for batch in batches:
                ids, found = batch.column("id"), []
                for first, _, row, hashes in _words(batch.column("text")):
                    found += [
                        (ids[first + r].as_py(), sent.value[k][0], share, n) for r, k, share, n in _leaks(index, row, hashes, coverage, in_passing)
                    ]
                if found:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
                    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, [id_column, "item_id", "coverage", "tiles"])

        return own.mapInArrow(scan, schema)

    of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    results = []
    for k in range(blocks):
        if block := [tuple(r) for r in items.filter(of_block == k).collect()]:
            results.append(against(block))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], schema)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that is covered."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return benchmark_leaks(spark, documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def clean_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that leak a benchmark item; the benchmark's rows may repeat.

    A document that mentions an item of fewer than five words in passing stays.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    leaks = benchmark_leaks(spark, documents.select(key, "text"), benchmark, id_column="row_key", in_passing=False)
    # Whole rows travel as one column, whatever the names of theirs.
    keyed = documents.select(F.struct(*documents.columns).alias("row"), key)
    return keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select("row.*")
