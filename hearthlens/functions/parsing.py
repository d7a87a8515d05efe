"""Turning provider text into typed values.

Providers mark missing values with their own tokens.  Some feeds are lenient
(any unreadable text becomes NULL); others are strict, where an unexpected
token must stop the job, which Spark's ANSI cast does by raising.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, because NaN sorts above every number in ``max``."""
    return F.when(~F.isnan(col), col)


# Plain decimal notation.  Casts alone also read "1d", "NaN" and "Infinity".
NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def strict_double(text: Column, missing: Iterable[str] = ()) -> Column:
    """Text to double; listed tokens give NULL, any other non-number fails the job.

    The failure is an explicit ``raise_error`` rather than relying on the
    session's ANSI setting.
    """
    tokens = list(missing)
    parsed = _number(text)
    checked = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a number: "), text)),
    ).otherwise(parsed)
    if tokens:
        checked = F.when(~text.isin(tokens), checked)
    return checked


def lenient_double(text: Column, missing: Iterable[str] = ()) -> Column:
    """Text to double; listed tokens and unreadable text give NULL."""
    tokens = list(missing)
    parsed = _number(text)
    if tokens:
        parsed = F.when(~text.isin(tokens), parsed)
    return parsed


def decode(key: Column, mapping: Mapping[str, str], default: Column | str | None) -> Column:
    """Look ``key`` up in a constant mapping, falling back to ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    looked_up = F.try_element_at(F.create_map(*pairs), key)
    if default is None:
        return looked_up
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(looked_up, fallback)
