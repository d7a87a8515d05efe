"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlens.session import new_run_folder


def staged(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below ``spark.checkpoint.dir`` and return it read back.

    The result has no lineage: a lost executor costs a reread, never the work
    behind the table.
    """
    path = new_run_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
