"""The landed tables, read from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing tables and the column that says when each row landed.
LANDING_TIME = {
    "fred_payloads": "fetched_at",
    "bls_responses": "fetched_at",
    "acs_responses": "fetched_at",
    "zori_wide": "landed_at",
    "redfin_market_tracker": "landed_at",
}
# Reference tables that describe markets rather than land from a provider.
CROSSWALKS = ("markets", "tracked_zips")


@dataclass
class Landing:
    """Lazy access to the landed tables under ``folder``.

    ``window`` optionally restricts every landing table to rows landed before
    (or at and after) a cutoff; the crosswalk tables are never restricted.
    """

    spark: SparkSession
    folder: str
    window: tuple[str, dt.datetime] | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _plans: dict[object, object] = field(default_factory=dict, repr=False)

    def memo(self, key: object, build):
        """Build a derived plan once per landing (plans are lazy, so this only saves analysis)."""
        if key not in self._plans:
            self._plans[key] = build()
        return self._plans[key]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
            if self.window is not None and name in LANDING_TIME:
                side, cutoff = self.window
                ts = F.col(LANDING_TIME[name])
                bound = F.lit(cutoff).cast("timestamp")
                df = df.filter(ts < bound if side == "before" else ts >= bound)
            self._cache[name] = df
        return self._cache[name]

    def with_table(self, name: str, rows: DataFrame) -> Landing:
        """The same landing with ``rows`` in place of one of its tables."""
        return Landing(self.spark, self.folder, self.window, {**self._cache, name: rows})

    def before(self, cutoff: dt.datetime) -> Landing:
        return Landing(self.spark, self.folder, ("before", cutoff))

    def since(self, cutoff: dt.datetime) -> Landing:
        return Landing(self.spark, self.folder, ("since", cutoff))

    @property
    def markets(self) -> DataFrame:
        return self.table("markets")

    @property
    def tracked_zips(self) -> DataFrame:
        return self.table("tracked_zips")
