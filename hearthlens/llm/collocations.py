"""Phrases whose words stand together more often than their parts suggest.

Counting every phrase of one to five words apart would write each word five
times.  Here each word writes one row: the window of five words that begins
with it, padded where its piece of text ends.  The shorter phrases are the
windows' beginnings, so a ROLLUP over the window's columns sums their counts.

Most windows of a corpus are rare.  A phrase can only be frequent if all words,
pairs and triples of neighbours in it are, so windows end where a rare one
begins.  Two passes before count hashes of words and pairs, then of the triples
of frequent pairs.  What is frequent is held as a bitmap of fixed size: runs of
words that share a bit make some windows longer than needed, never shorter, and
no count depends on it.

Every task passes on a sum for nearly every frequent window, so a few long tasks
pass on far fewer sums than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged
from hearthlens.llm.text_parts import text_parts
from hearthlens.llm.words import mix, span_hashes, word_spans

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000

# A phrase goes if a longer one with this percentage of its occurrences contains it.
INSIDE_PERCENT = 100

# Words, pairs and triples are first counted by hashes of so many bits.
HASH_BITS = 40

# Bits in the map of what is frequent: 8 MB, whatever the corpus.
MAP_BITS = 26

# A task passes its sums of windows on when it holds so many, of 32 bytes each.
HELD_SUMS = 500_000

# It adds new windows to its sums when it has about so many.
NEW_WINDOWS = 250_000

# Tasks that sum windows, for each core.
TASKS_A_CORE = 1

# Phrases do not run across these marks and line ends; blanks and tabs separate words.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class _Words:
    """The words of one part of a text column: spelling, language and whether the next word follows in the piece."""

    def __init__(self, langs: pa.Array, row: int, part: pa.Array, own: int):
        data, rows, first, end = word_spans(part, _SEPARATORS)
        data = _LOWER[data]
        offsets = np.concatenate([[0], np.cumsum(end - first)])
        letters = pa.py_buffer(data[~_SEPARATORS[data]])
        spelled = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), letters)
        coded = spelled.dictionary_encode()
        self.spellings, self.codes = coded.dictionary, coded.indices.to_numpy()
        lang = langs.slice(row, len(part)).dictionary_encode()
        self.langs, self.lang_codes = lang.dictionary, lang.indices.to_numpy()[rows]
        # Words before ``n_own`` begin in this part, the others belong to the next.
        self.n_own = int(np.searchsorted(first, own))
        pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[first] if len(first) else first
        self.linked = (rows[1:] == rows[:-1]) & (pieces[1:] == pieces[:-1])
        seeds = np.array([xxhash.xxh64_intdigest(name.as_py()) for name in self.langs], np.uint64)
        self._hashes = mix(span_hashes(data, first, end) + seeds[self.lang_codes])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, whether ``size`` words of its piece begin with it, and the hash of these."""
        hashes, whole = self._hashes.copy(), np.ones(len(self._hashes), bool)
        for k in range(1, size):
            hashes[:-k] = mix(hashes[:-k]) + self._hashes[k:]
            whole[-k:] = False
            whole[:-k] &= self.linked[k - 1 :]
        return whole, (mix(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def frequent_runs(self, size: int, held: np.ndarray) -> np.ndarray:
        """Which words begin a run of ``size`` words that ``held``, the bitmap of frequent ones, has."""
        whole, hashes = self.runs(size)
        bit = hashes >> (HASH_BITS - MAP_BITS)
        return whole & (held[bit >> 3] >> (bit & 7) & 1).astype(bool)


class _Numbers:
    """Numbers for the different texts that a task holds, so that it can sum rows of numbers."""

    def __init__(self):
        self._known = pa.array([], pa.large_string())

    def of(self, dictionary: pa.Array, codes: pa.ChunkedArray) -> np.ndarray:
        """The numbers of the texts that ``codes`` have in ``dictionary``; -1 stays."""
        codes = codes.to_numpy()
        used = np.flatnonzero(np.bincount(codes + 1, minlength=len(dictionary) + 1)[1:])
        texts = dictionary.take(pa.array(used)).cast(pa.large_string())
        numbers = pc.fill_null(pc.index_in(texts, self._known), -1).to_numpy(zero_copy_only=False).copy()
        new = numbers < 0
        numbers[new] = len(self._known) + np.arange(new.sum())
        self._known = pa.concat_arrays([self._known, texts.filter(pa.array(new))])
        found = np.full(len(dictionary) + 1, -1, np.int32)
        found[used] = numbers
        return found[codes]

    def texts(self, numbers: pa.Array) -> pa.Array:
        numbers = numbers.to_numpy()
        return self._known.take(pa.array(numbers, mask=numbers < 0)).cast(pa.string())


def _each_part(batches: Iterator[pa.RecordBatch], ahead: int) -> Iterator[_Words]:
    for batch in batches:
        for row, part, own in text_parts(batch.column(1), _SEPARATORS, ahead):
            found = _Words(batch.column(0), row, part, own)
            if found.n_own:
                yield found


def _frequent_hashes(texts: DataFrame, find: Callable[[_Words], list[np.ndarray]], ahead: int, least_count: int) -> np.ndarray:
    """Bitmap of the hashes that ``find`` returns ``least_count`` times and more in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _each_part(batches, ahead):
            found, counts = np.unique(np.concatenate(find(words)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], ["hash", "n"])

    counted = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bit = F.shiftright("hash", HASH_BITS - MAP_BITS) + 1
    maps = (
        counted.where(F.col("n") >= least_count)
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    held = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        held[(row.bucket - 1) * len(bits) :][: len(bits)] = bits
    return held


def frequent_runs(spark: SparkSession, texts: DataFrame, least_count: int) -> np.ndarray:
    """Bitmap of the words, pairs and triples of neighbours that may be frequent."""

    def words_and_pairs(words: _Words) -> list[np.ndarray]:
        return [hashes[: words.n_own][whole[: words.n_own]] for whole, hashes in map(words.runs, (1, 2))]

    first = _frequent_hashes(texts, words_and_pairs, 1, least_count)
    held = spark.sparkContext.broadcast(first)

    def triples(words: _Words) -> list[np.ndarray]:
        whole, hashes = words.runs(3)
        pairs = words.frequent_runs(2, held.value)
        whole[:-1] &= pairs[:-1] & pairs[1:]
        return [hashes[: words.n_own][whole[: words.n_own]]]

    return first | _frequent_hashes(texts, triples, 2, least_count)


def lead_windows(spark: SparkSession, texts: DataFrame, longest: int, least_count: int) -> DataFrame:
    """(lang, w1 .. w``longest``, n): windows that begin with each word of ``texts`` (lang, text), with counts.

    A window ends with its piece of text or before a rare run of words; its other columns are null.
    """
    held = spark.sparkContext.broadcast(frequent_runs(spark, texts, least_count))
    names = [f"w{k + 1}" for k in range(longest)]

    def numbered_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Table]]:
        for words in _each_part(batches, longest - 1):
            goes_on = [words.frequent_runs(size, held.value) for size in (1, 2, 3)]
            inside, columns = np.ones(words.n_own, bool), []
            for k in range(longest):
                # The word k places on belongs to the window if it ends a frequent run of up to three words.
                size = min(k + 1, 3)
                ends = goes_on[size - 1][k + 1 - size :][: words.n_own]
                inside[len(ends) :] = False
                inside[: len(ends)] &= ends
                column = np.full(words.n_own, -1, np.int32)
                column[inside] = words.codes[np.flatnonzero(inside) + k]
                columns.append(column)
            yield words, pa.table([words.lang_codes[: words.n_own], *columns, np.ones(words.n_own, np.int64)], ["lang", *names, "n"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, spellings, sums, new = _Numbers(), _Numbers(), [], []
        for words, found in numbered_windows(batches):
            found = summed([found])
            columns = [langs.of(words.langs, found["lang"])] + [spellings.of(words.spellings, found[name]) for name in names]
            new.append(pa.table([*columns, found["n"]], found.column_names))
            if sum(map(len, new)) > NEW_WINDOWS:
                sums, new = [summed(sums + new)], []
                # Arrow keeps what it freed, which would add up over long tasks.
                pa.default_memory_pool().release_unused()
                if len(sums[0]) > HELD_SUMS:
                    yield from spelled(sums[0], langs, spellings)
                    langs, spellings, sums = _Numbers(), _Numbers(), []
        if sums or new:
            yield from spelled(summed(sums + new), langs, spellings)
        del langs, spellings, sums, new
        pa.default_memory_pool().release_unused()

    def summed(held: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(held).group_by(["lang", *names], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns(["lang", *names, "n"])

    def spelled(table: pa.Table, langs: _Numbers, spellings: _Numbers) -> Iterator[pa.RecordBatch]:
        for batch in table.combine_chunks().to_batches(max_chunksize=100_000):
            columns = [langs.texts(batch["lang"]), *[spellings.texts(batch[name]) for name in names]]
            yield pa.RecordBatch.from_arrays([*columns, batch["n"]], batch.schema.names)

    tasks = TASKS_A_CORE * spark.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInArrow(windows, ", ".join(f"{name} string" for name in ["lang", *names]) + ", n long")


def phrase_counts(spark: SparkSession, texts: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n) of each frequent phrase; the row without words has the language's number of words."""
    windows = lead_windows(spark, texts, longest, least_count)
    names = [f"w{k + 1}" for k in range(longest)]
    summed = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.bit_count(F.grouping_id()).alias("left_out"))
    size = longest - F.col("left_out")
    words = F.array_compact(F.array(*names))
    return (
        summed.where((size == 0) | ((size > 0) & (F.col("n") >= least_count)))
        .withColumn("words", words)
        .where(F.size("words") == size)
        .select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")
    )


def collocations(
    spark: SparkSession,
    documents: DataFrame,
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    top: int = TOP,
    inside_percent: int = INSIDE_PERCENT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    (lang, rank, phrase, a, l, r, n, score): of ``n`` words, ``a`` begin the
    phrase, ``l`` its first part and ``r`` the rest; ``score`` is 1000 * a * n
    / (l * r), rounded down, at the cut where it is lowest.  A phrase goes if
    a longer frequent one contains it and has ``inside_percent`` of its
    occurrences.  Equal scores are ordered by ``a``, then by phrase.

    Null texts are empty, a null language is ``und``.  Repeated rows count as
    often as they occur.  No documents give no phrases.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = staged(spark, phrase_counts(spark, texts, longest, least_count), "phrase-counts")
    size = F.size("words")
    phrases = counts.where(size > 1)
    # The longer phrases that matter have one word more: whatever holds a phrase also holds one of these.
    parts = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    outer = (
        counts.where(size > 2)
        .select("lang", F.explode(parts).alias("part"), "n")
        .groupBy("lang", F.array_join("part", " ").alias("phrase"))
        .agg(F.max("n").alias("outer"))
    )
    held = F.coalesce(F.lit(100) * F.col("outer") >= F.lit(inside_percent) * F.col("n"), F.lit(False))
    kept = phrases.join(outer, ["lang", "phrase"], "left").where(~held)

    cut = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    totals = counts.where(size == 0).select("lang", "n")
    scored = cut.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    a, l, r, n = (F.col(name).cast("decimal(18,0)") for name in ("a", "l", "r", "n"))
    scored = scored.withColumn("above", 1000 * a * n).withColumn("below", l * r)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
