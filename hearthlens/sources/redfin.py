"""Market-tracker files: one row per region, property type and month, metrics as text.

Column names arrive in upper case and are folded to lower case once, on read.
Metric text NULL, '', 'NA' and 'NaN' is a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.parsing import lenient_double
from hearthlens.operators.reshape import melt

ALL_RESIDENTIAL = "All Residential"
MISSING_TOKENS = ("", "NA", "NaN")
# The six ingested metrics: metric name, source column, unit.
METRICS = (
    ("median_sale_price", "median_sale_price", "USD"),
    ("median_list_price", "median_list_price", "USD"),
    ("homes_sold", "homes_sold", "count"),
    ("inventory", "inventory", "count"),
    ("median_dom", "median_dom", "days"),
    ("avg_sale_to_list", "avg_sale_to_list", "ratio"),
)
# Every metric column of the file, in file order.
ALL_METRICS = (
    "median_sale_price",
    "median_sale_price_mom",
    "median_sale_price_yoy",
    "median_list_price",
    "median_ppsf",
    "homes_sold",
    "pending_sales",
    "new_listings",
    "inventory",
    "months_of_supply",
    "median_dom",
    "avg_sale_to_list",
    "sold_above_list",
    "price_drops",
    "off_market_in_two_weeks",
)


def fold_case(df: DataFrame) -> DataFrame:
    """Lower-case every column name (a projection; pruning still reaches the scan)."""
    return df.toDF(*[c.lower() for c in df.columns])


def metric_value(text_col: str):
    return lenient_double(F.col(text_col), MISSING_TOKENS)


def melt_metrics(rows: DataFrame, ids: list[str], metrics=METRICS, with_unit: bool = True) -> DataFrame:
    """One row per input row and metric, NULL values kept."""
    cells = [(F.lit(name), metric_value(column)) for name, column, _ in metrics]
    long = melt(rows, ids, cells, ("metric_name", "value"))
    if with_unit:
        units = {name: unit for name, _, unit in metrics}
        unit = F.coalesce(
            F.try_element_at(
                F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(v))]),
                F.col("metric_name"),
            ),
            F.lit("count"),
        )
        long = long.withColumn("unit", unit)
    return long
