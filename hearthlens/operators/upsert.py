"""Keyed upsert: update matching keys, insert the rest, never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.operators.versioned import VersionedTable


def merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all of ``batch``.

    Matching is plain equality, so a NULL key never matches and such target
    rows stay while such batch rows are inserted.  Every non-key column of a
    matched row takes the batch value, NULL included.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), on=list(keys), how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def merge_counts(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], merged: DataFrame) -> DataFrame:
    """One-row DataFrame with batch size, inserts, updates and the merged size.

    The three counts come from one aggregate over a tagged union, so the
    batch, the matched keys and the merged table are each scanned once.
    """
    tags = [batch.select(F.lit(0).alias("_tag")), merged.select(F.lit(2).alias("_tag"))]
    if target is not None:
        matched = batch.select(*keys).join(target.select(*keys), on=list(keys), how="left_semi")
        tags.append(matched.select(F.lit(1).alias("_tag")))
    tagged = tags[0]
    for extra in tags[1:]:
        tagged = tagged.unionByName(extra)
    counts = tagged.agg(
        F.count_if(F.col("_tag") == 0).alias("batch_rows"),
        F.count_if(F.col("_tag") == 1).alias("updated"),
        F.count_if(F.col("_tag") == 2).alias("target_rows_after"),
    )
    return counts.select(
        "batch_rows",
        (F.col("batch_rows") - F.col("updated")).alias("inserted"),
        "updated",
        "target_rows_after",
    )


def upsert_into(table: VersionedTable, batch: DataFrame, keys: Sequence[str], tag: str | None = None) -> DataFrame:
    """Merge ``batch`` into the newest version of ``table``, creating it when missing."""
    merged = merge(table.read(), batch, keys)
    return table.write(merged, tag=tag)
