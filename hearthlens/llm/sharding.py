"""Shard records in random order by a two-pass external shuffle.

First pass: seeded hashes scatter the records over shards and, within a shard,
over buckets that fit in memory.  Second pass: each bucket is put into random
order by a Fisher-Yates shuffle (Spark's ``shuffle``) and written.  Both passes
together give every order of a shard the same chance, and no task ever holds
more than its buckets.

A record's shard is the one whose hash with the record's id is the largest, so
one more shard only takes records into itself and moves none between others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.session import new_run_folder

SHARDS = 24
BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to ``shards`` - 1 with the largest seeded hash of ``key``."""
    draws = F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(k), key).alias("draw"), F.lit(k).alias("shard")) for k in range(shards)])
    return F.array_max(draws)["shard"] if shards > 1 else F.lit(0)


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shuffled_shards(
    records: DataFrame,
    shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, their place in the shard, without gaps from 0.

    Null ids share a shard but not a bucket.  Repeated rows all stay.  An
    empty table gives an empty one.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(record_bytes(F.col(text_column)))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), id_column, text_column), F.lit(per_shard))
    scattered = records.select(
        shard_of(F.col(id_column), shards, seed).alias("shard"), bucket.alias("bucket"), F.struct(*records.columns).alias("record")
    )
    counts = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # Sorted buckets and records make the seeded shuffle give the same order in every run.
    held = scattered.repartition(shards * per_shard, "shard", "bucket").groupBy("shard", "bucket")
    held = held.agg(F.array_sort(F.collect_list("record")).alias("records")).sortWithinPartitions("shard", "bucket")
    dealt = held.select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    return dealt.join(F.broadcast(counts) if shards * per_shard <= 10_000 else counts, ["shard", "bucket"]).select(
        "record.*", "shard", (F.col("first") + F.col("at")).alias("slot")
    )


def write_shards(shuffled: DataFrame, folder: str) -> None:
    """Write the output of ``shuffled_shards`` as one folder a shard, each file in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 24 shuffled shards; return where each lies, as read back from the files."""
    folder = new_run_folder(spark, "shards")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_shards(shuffled_shards(documents.select("doc_id", "text")), folder)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder).select(
        "doc_id",
        record_bytes(F.col("text")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
