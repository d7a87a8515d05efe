"""Column expressions shared by the staging models, marts and reports."""

from hearthlens.functions.numeric import (
    growth_pct,
    ratio,
    round_half_even,
    round_half_up,
)
from hearthlens.functions.parsing import (
    decode,
    lenient_double,
    nan_to_null,
    strict_double,
)

__all__ = [
    "decode",
    "growth_pct",
    "lenient_double",
    "nan_to_null",
    "ratio",
    "round_half_even",
    "round_half_up",
    "strict_double",
]
