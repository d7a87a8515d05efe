"""Mix sources to target weights by capped water-filling.

Every source should give its weight's share of the mix, but none more than
``max_epochs`` times its own size.  Sources above that cap are clamped to it
and the remaining size is shared among the others in proportion to their
weights, again and again until no source is above its cap.

A source that gives e.g. 2.3 times its size repeats every document twice and
0.3 of its size, in whole documents, a third time.  Documents are taken in the
order of a seeded hash, so a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged
from hearthlens.llm.text_statistics import word_count

# Documents that are ordered one by one where a source's fraction ends.
BUCKET_ROWS = 10_000


def source_targets(spark: SparkSession, sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (source, weight, size) with ``target``: the size each gives to a mix of all sizes.

    Null and negative weights count as 0.  If no uncapped source has a weight
    left, the mix stays smaller than the total.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    filled = staged(spark, sources.withColumn("weight", weight), "sources")
    total = filled.agg(F.sum("size")).first()[0] or 0
    cap, level = max_epochs * F.col("size"), 0.0
    while True:
        # ``level`` is the size that a weight of 1 gets; it only rises.
        above = F.col("weight") * level > cap
        clamped, open_weight = filled.agg(
            F.sum(F.when(above, cap).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        risen = (total - clamped) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return filled.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_repeats(
    spark: SparkSession,
    documents: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """(id, source, size, source_size, target, repeats) of every document: how often the mix takes it.

    ``documents`` has ``source``, ``size`` and the id column; ``weights`` has
    one (source, weight) row a source.  A null source is a source of its own; one
    without a weight gives nothing.  Null sizes count as 0; documents of size
    0 are taken as often as their source's other documents.  Equal ids share
    their place in the order, so such rows are taken together.
    """
    light = staged(
        spark,
        documents.select(
            F.col(id_column).alias("id"),
            "source",
            F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1).alias("place"),
        ),
        "sizes",
    )
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    known = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left")
    targets = source_targets(spark, known.select("source", "weight", F.col("source_size").alias("size"), "n"), max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    targets = targets.select(
        F.struct("source").alias("key"),
        F.col("size").alias("source_size"),
        "target",
        F.floor(epochs).alias("whole"),
        ((epochs - F.floor(epochs)) * F.col("size")).alias("part"),
        F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets"),
    )
    targets = staged(spark, targets, "targets")
    placed = light.join(targets, F.struct("source") == F.col("key")).withColumn(
        "bucket", F.floor(F.col("place") / F.lit(2.0**63) * F.col("buckets"))
    )
    # The bucket in which a source's fraction ends; only its documents are ordered.
    upto = Window.partitionBy("key").orderBy("bucket")
    buckets = placed.groupBy("key", "bucket", "part").agg(F.sum("size").alias("held"))
    buckets = buckets.withColumn("before", F.sum("held").over(upto) - F.col("held"))
    ends = buckets.filter("before < part").groupBy("key").agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("end"))
    ends = staged(spark, ends.select(F.col("key").alias("end_key"), "end"), "targets")
    placed = placed.join(ends, F.col("key") == F.col("end_key"), "left")
    place = Window.partitionBy("key").orderBy("place")
    last = placed.filter(F.col("bucket") == F.col("end.bucket")).withColumn(
        "more", (F.col("end.before") + F.sum("size").over(place) - F.col("size") / 2 <= F.col("part")).cast("int")
    )
    others = placed.filter(F.col("end").isNull() | (F.col("bucket") != F.col("end.bucket"))).withColumn(
        "more", F.coalesce(F.col("bucket") < F.col("end.bucket"), F.lit(False)).cast("int")
    )
    return last.unionByName(others).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("repeats")
    )


def cycling_weights(documents: DataFrame) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ..."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return documents.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, in words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_repeats(spark, sized, cycling_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with every row as often as the mix takes it."""
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_repeats(spark, sized, cycling_weights(documents)).filter("repeats > 0")
    repeats = mixed.groupBy(F.struct("doc_id", "source").alias("key")).agg(F.max("repeats").alias("repeats"))
    # Whole rows travel as one column, whatever the names of theirs.
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    taken = rows.join(repeats, F.struct("row.doc_id", "row.source") == F.col("key"))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select("row.*")
