"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node around it.

    The large star moves the neighbours above a node, the small star those
    below it and the node itself; both keep what is connected connected.
    """
    if large:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = around.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("node"))
    if large:
        moved = moved.filter(F.col("a") > F.col("node")).select("a", "b")
    else:
        moved = moved.select("a", "b").union(low.select("a", F.col("low").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def component_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns ``a`` and ``b``, same type).

    The label is the smallest node of the component.  Alternating stars end
    after a few passes, as every pass shortens all paths at once; each pass is
    written to the shared folder, so none is computed twice.  Self-links and
    repeated links change nothing, and no links give no rows.
    """
    now = staged(spark, edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        now = staged(spark, _star(_star(now, large=True), large=False), "links")
        found = tuple(now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("a", "b"))).first())
        if found == state:
            break
        state = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
