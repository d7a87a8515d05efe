"""Labour-statistics responses: unemployment rate, unemployed persons, labour force.

One response holds many series, each with its monthly data newest first.  A
response whose status is not REQUEST_SUCCEEDED gives no rows.  Annual
averages (period M13) are dropped; "-" and "" are missing values and keep
their row; any other non-number stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlens.functions.parsing import decode, strict_double

SUCCEEDED = "REQUEST_SUCCEEDED"
MISSING_TOKENS = ("-", "")
# Measure code (last two characters of a series id) to metric name.
MEASURES = {"03": "unemployment_rate", "04": "unemployment_count", "06": "labor_force"}
UNKNOWN_MEASURE = "unknown"
FIRST_YEAR = 2015

_DATUM = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.ArrayType(T.StringType())),
        T.StructField(
            "Results",
            T.StructType(
                [
                    T.StructField(
                        "series",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("seriesID", T.StringType()),
                                    T.StructField("data", T.ArrayType(_DATUM)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


def parse_responses(responses: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    return responses.select("response_id", "fetched_at", doc.alias("doc")).withColumn(
        "succeeded", F.coalesce(F.col("doc.status") == F.lit(SUCCEEDED), F.lit(False))
    )


def data_items(responses: DataFrame) -> DataFrame:
    """Every data item of every successful response, with its position."""
    parsed = parse_responses(responses).filter("succeeded")
    series = parsed.select(
        "response_id",
        "fetched_at",
        F.posexplode("doc.Results.series").alias("series_pos", "series"),
    )
    return series.select(
        "response_id",
        "fetched_at",
        "series_pos",
        F.col("series.seriesID").alias("series_id"),
        F.posexplode("series.data").alias("data_pos", "datum"),
    ).select(
        "response_id",
        "fetched_at",
        "series_pos",
        "data_pos",
        "series_id",
        F.col("datum.year").alias("year"),
        F.col("datum.period").alias("period"),
        F.col("datum.value").alias("value_text"),
    )


def observations(responses: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Monthly observations from ``first_year`` on, with landing order columns.

    Landing order is (fetched_at, response_id, series position, data position).
    """
    items = data_items(responses)
    period = F.col("period")
    monthly = items.filter(period.startswith("M") & (period != F.lit("M13")))
    year = F.col("year").cast("int")
    monthly = monthly.filter(year >= first_year)
    month = F.substring(period, 2, 2).cast("int")
    return monthly.select(
        "series_id",
        F.make_date(year, month, F.lit(1)).alias("observation_date"),
        strict_double(F.col("value_text"), MISSING_TOKENS).alias("value"),
        decode(F.substring(F.col("series_id"), -2, 2), MEASURES, UNKNOWN_MEASURE).alias("unit"),
        "fetched_at",
        "response_id",
        "series_pos",
        "data_pos",
    )
