"""Pivot long metrics to columns, and melt wide columns to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    outputs: Sequence[tuple[str, str]],
) -> DataFrame:
    """One row per key; each output column is the max value of one metric name.

    ``outputs`` pairs an output column with the metric name it collects.  The
    conditional ``max`` aggregates are partial aggregates, so a key whose rows
    come from many regions is reduced map-side before the shuffle.  A key
    whose rows all carry other names still yields a row of NULLs.
    """
    aggs = [
        F.max(F.when(F.col(name_col) == F.lit(metric), F.col(value_col))).alias(out)
        for out, metric in outputs
    ]
    return df.groupBy(*keys).agg(*aggs)


def melt(df: DataFrame, ids: Sequence[str], cells: Sequence[tuple[Column, Column]], names: tuple[str, str]) -> DataFrame:
    """Rows of ``ids`` plus one (label, value) pair per cell, NULL values kept.

    ``cells`` pairs a label expression with a value expression; ``inline``
    over an array of structs generates the rows inside the scan's task.
    """
    label, value = names
    structs = [F.struct(lab.alias(label), val.alias(value)) for lab, val in cells]
    return df.select(*[F.col(c) for c in ids], F.inline(F.array(*structs)))


def melt_constant_labels(
    df: DataFrame, ids: Sequence[str], labels: Sequence[object], values: Sequence[Column], names: tuple[str, str]
) -> DataFrame:
    """Like ``melt`` for labels that are constants: one literal array of labels
    zipped with one array of values, which keeps the plan small when there
    are hundreds of cells per row."""
    label, value = names
    zipped = F.arrays_zip(F.lit(list(labels)).alias(label), F.array(*values).alias(value))
    return df.select(*[F.col(c) for c in ids], F.inline(zipped))
