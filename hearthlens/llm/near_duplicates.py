"""Near-duplicate classes of texts by BagMinHash signatures and exact multiset overlap.

1. Texts with the same multiset of word shingles become one *content*.
2. Each content gets a BagMinHash signature (see ``bag_minhash``), cut into
   bands; contents that agree in a whole band meet in a bucket.
3. In each bucket one content is the hub.  Every other content of the bucket
   is compared with the hub only, so a bucket of any size costs its own length.
4. Similar contents are joined to classes.  Buckets that still hold several
   classes are then compared in full, in blocks of rows inside tasks that
   return one link for two classes: no link between classes is lost, and no
   group is ever expanded to a table of pairs.

All comparisons are exact: the weighted Jaccard similarity, sum(min)/sum(max),
of the shingle counts of both whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm import bag_minhash, words
from hearthlens.llm.components import component_labels
from hearthlens.llm.staging import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMPONENTS, BANDS, BAND_ROWS = 128, 25, 5

# Bits in which the 128-bit sketches of two contents may differ.  Contents of
# similarity 0.8 differ in 12.8 +- 3.4 bits, so this bound is five standard
# deviations away; it only spares comparisons.
SKETCH_BITS = 30

# A bucket is compared in blocks of about so many rows, fewer if their texts are long.
BLOCK_ROWS, BLOCK_BYTES = 500, 16 << 20

_SIGNED = "row_key long, content long, size long, s1 long, s2 long, bands array<long>"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in words.text_slices(batch.column("text")):
            owner, found = words.shingles(part, SHINGLE_WORDS)
            rows, begin = np.unique(owner, return_index=True)
            if not len(rows):
                continue
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(found))])
            content = words.mix(np.diff(sums[np.append(begin, len(found))]))
            signature = bag_minhash.signatures(*words.counted(owner, found), len(part), COMPONENTS)[rows]
            sketch = bag_minhash.bit_sketch(signature).view(np.int64)
            bands = bag_minhash.band_keys(signature, BANDS, BAND_ROWS).view(np.int64)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_key").take(pa.array(rows + first)),
                    pa.array(content.view(np.int64)),
                    pc.binary_length(part).take(pa.array(rows)).cast(pa.int64()),
                    pa.array(sketch[:, 0]),
                    pa.array(sketch[:, 1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                ],
                ["row_key", "content", "size", "s1", "s2", "bands"],
            )


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links whose two whole texts reach the similarity."""
    for batch in batches:
        kept = []
        for first, left in words.text_slices(batch.column("text_a")):
            right = batch.column("text_b").slice(first, len(left))
            ka, ca = words.counted(*words.shingles(left, SHINGLE_WORDS))
            kb, cb = np.empty(0, np.uint64), np.empty(0, np.int64)
            for start, part in words.text_slices(right):
                owner, found = words.shingles(part, SHINGLE_WORDS)
                k, c = words.counted(owner + start, found)
                kb, cb = np.concatenate([kb, k]), np.concatenate([cb, c])
            at = np.minimum(np.searchsorted(kb, ka), max(0, len(kb) - 1))
            both = np.where(kb[at] == ka, np.minimum(cb[at], ca), 0) if len(kb) else np.zeros(len(ka))
            shared, a, b = (
                np.bincount((k >> np.uint64(40)).astype(np.int64), weights=c, minlength=len(left))
                for k, c in ((ka, both), (ka, ca), (kb, cb))
            )
            kept.append(first + np.flatnonzero(shared >= SIMILARITY * (a + b - shared) - 1e-9))
        rows = pa.array(np.concatenate(kept) if kept else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(c).take(rows) for c in ("a", "b")], ["a", "b"])


def _links_between_classes(rows: pa.Table) -> pa.Table:
    """One link for every two classes of which two texts in the block are similar."""
    rows = rows.combine_chunks()
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for first, part in words.text_slices(rows.column("text")):
        owner, found = words.shingles(part, SHINGLE_WORDS)
        k, c = words.counted(owner + first, found)
        keys, counts = np.concatenate([keys, k]), np.concatenate([counts, c])
    row, shingle = (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1)
    total = np.bincount(row, weights=counts, minlength=len(rows))
    # A shingle that occurs c times counts as c elements: its first, second, ... occurrence.
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row, element = np.repeat(row, counts), words.mix(np.repeat(shingle, counts) + (nth.astype(np.uint64) << np.uint64(40)))
    _, element, met = np.unique(element, return_inverse=True, return_counts=True)
    row, element = row[met[element] > 1], np.unique(element[met[element] > 1], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, [low, low + 4096])
        has = np.zeros((len(rows), 4096), np.float32)
        has[row[a:b], element[a:b] - low] = 1
        shared += has @ has.T
    label, content = (np.asarray(rows.column(c)) for c in ("label", "content"))
    similar = shared >= SIMILARITY * (total[:, None] + total[None, :] - shared) - 1e-3
    x, y = np.nonzero(np.triu(similar & (label[:, None] != label[None, :])))
    pairs = np.stack([np.minimum(label[x], label[y]), np.maximum(label[x], label[y])], axis=1)
    one = np.unique(pairs, axis=0, return_index=True)[1]
    return pa.table({"a": content[x[one]], "b": content[y[one]]})


def _close(x: str, y: str) -> Column:
    """Whether the sketches leave a similarity of 0.8 possible."""
    differ = F.bit_count(F.col(f"{x}.s1").bitwiseXOR(F.col(f"{y}.s1"))) + F.bit_count(
        F.col(f"{x}.s2").bitwiseXOR(F.col(f"{y}.s2"))
    )
    return differ <= SKETCH_BITS


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of contents whose texts, looked up in ``texts``, are similar."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    with_b = pairs.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_overlaps, "a long, b long")


def near_duplicate_classes(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(row_key, class_key) for every row of ``texts`` that has a word.

    ``texts`` has the columns ``row_key`` (long, equal for repeated rows only)
    and ``text``.  ``class_key`` is equal for texts linked by a chain of
    similarities of at least 0.8.  Null, empty and blank texts have no shingles
    and no row here.
    """
    signed = staged(spark, texts.mapInArrow(_signed, _SIGNED), "signatures")
    contents = signed.groupBy("content").agg(
        F.min("row_key").alias("row_key"), *(F.first(c).alias(c) for c in ("size", "s1", "s2", "bands"))
    )
    buckets = contents.select(F.explode("bands").alias("bucket"), F.struct("content", "size", "s1", "s2", "row_key").alias("own"))
    hubs = buckets.groupBy("bucket").agg(
        F.min_by("own", F.xxhash64("own.content", "bucket")).alias("hub"), F.count("*").alias("n")
    )
    shared = staged(spark, buckets.join(hubs.filter("n > 1").drop("n"), "bucket"), "buckets")
    met = shared.select("own.content", "own.row_key").distinct()
    wanted = staged(spark, texts.join(met, "row_key").select("content", "text").dropDuplicates(["content"]), "texts")

    with_hub = shared.filter((F.col("own.content") != F.col("hub.content")) & _close("own", "hub"))
    links = staged(spark, _similar(with_hub.select(F.col("own.content").alias("a"), F.col("hub.content").alias("b")), wanted), "links")
    labels = component_labels(spark, links)

    members = (
        shared.select("bucket", "own.content", "own.size")
        .join(labels.withColumnRenamed("node", "content"), "content", "left")
        .withColumn("label", F.coalesce("label", "content"))
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_BYTES)).alias("blocks")
    mixed = members.groupBy("bucket").agg(blocks, F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = mixed.filter("low != high").select("bucket", "blocks")
    own, other = F.pmod(F.xxhash64("content"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(mixed, "bucket")
        .select("bucket", "content", "label", own.alias("own"), other.alias("other"))
        .select("bucket", "content", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(wanted, "content")
    )
    more = staged(
        spark, dealt.groupBy("bucket", "i", "j").applyInArrow(_links_between_classes, "a long, b long"), "links"
    )
    if not more.isEmpty():
        labels = component_labels(spark, labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more))
    return (
        signed.select("row_key", "content")
        .join(labels, F.col("content") == F.col("node"), "left")
        .select("row_key", F.coalesce("label", "content").alias("class_key"))
        .distinct()
    )


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    keyed = documents.withColumn("row_key", F.xxhash64(id_column, text_column))
    return keyed, keyed.select("row_key", F.col(text_column).alias("text"))


def near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with ``class_id`` and ``class_size``: the near-duplicate class of each row.

    ``class_id`` is the smallest id of the class (null if it has none).  Rows
    with a null, empty or blank text resemble nothing: each is a class of its
    own.  Repeated rows all stay, in one class.  Input columns named
    ``row_key``, ``class_id`` or ``class_size`` are replaced.
    """
    keyed, texts = _keyed(documents.drop("class_id", "class_size"), id_column, text_column)
    classes = staged(spark, near_duplicate_classes(spark, texts), "classes")
    members = keyed.select("row_key", F.col(id_column).alias("id")).join(classes, "row_key")
    summary = members.groupBy("class_key").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return (
        keyed.join(classes.join(summary, "class_key").drop("class_key"), "row_key", "left")
        .withColumn("class_id", F.when(F.col("class_size").isNull(), F.col(id_column)).otherwise(F.col("class_id")))
        .withColumn("class_size", F.coalesce("class_size", F.lit(1).cast("long")))
        .drop("row_key")
    )


def one_of_each_class(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without near copies: the row with the smallest id of each class stays.

    A null id counts as the smallest.  Rows without a word all stay; of exactly
    repeated rows one stays.
    """
    # Whole rows travel as one column, whatever the names of theirs.
    key = F.xxhash64(id_column, text_column).alias("row_key")
    keyed, texts = documents.select(key, F.struct(*documents.columns).alias("row")), documents.select(key, F.col(text_column).alias("text"))
    classes = staged(spark, near_duplicate_classes(spark, texts), "classes")
    members = documents.select(key, F.col(id_column).alias("id")).join(classes, "row_key")
    first = members.groupBy("class_key").agg(F.min(F.struct("id", "row_key")).alias("first"))
    dropped = classes.join(first, "class_key").filter("row_key != first.row_key").select("row_key")
    kept = keyed.join(dropped, "row_key", "left_anti")
    repeated = members.groupBy("row_key").agg(F.count("*").alias("n")).filter("n > 1")
    if not repeated.isEmpty():
        again = kept.join(repeated.select("row_key"), "row_key").dropDuplicates(["row_key"]).select(*kept.columns)
        kept = kept.join(repeated, "row_key", "left_anti").select(*again.columns).union(again)
    return kept.select("row.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, class_id, class_size) of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(spark, documents).select("doc_id", "class_id", "class_size")
