"""Keep the last row per key, in an explicit landing order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    ``max_by`` is an ordinary aggregate, so each map task keeps only its own
    winner per key before the shuffle; a key that repeats across many
    landings costs one row per task, not one row per landing.  Rows that tie
    on ``order`` must be identical (exact repeats), otherwise the pick is
    arbitrary.  NULL keys form their own group, as in a GROUP BY.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_winner")).select(*keys, "_winner.*")
