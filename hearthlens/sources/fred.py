"""Monthly-series observation payloads: national rent CPI and building permits.

A payload is one response with the series' full history.  Observations whose
value is "." are withdrawn or not yet published and are dropped; any other
non-number, a JSON null included, stops the job.  Cut-off (invalid) payloads give no rows and are
reported separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlens.functions.parsing import strict_double

CPI_SERIES = "CPIRNT00SA"
MISSING_TOKEN = "."
CORRUPT = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType(
                    [T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed JSON in ``doc`` and ``is_valid``."""
    doc = F.from_json(F.col("payload"), PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT})
    return payloads.select("payload_id", "series_id", "fetched_at", doc.alias("doc")).withColumn(
        "is_valid", F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull()
    )


def raw_observations(payloads: DataFrame) -> DataFrame:
    """Every observation of every valid payload, with its position, tokens kept."""
    parsed = parse_payloads(payloads).filter("is_valid")
    return parsed.select(
        "payload_id",
        "series_id",
        "fetched_at",
        F.posexplode("doc.observations").alias("position", "obs"),
    ).select(
        "payload_id",
        "series_id",
        "fetched_at",
        "position",
        F.col("obs.date").alias("date_text"),
        F.col("obs.value").alias("value_text"),
    )


def observations(payloads: DataFrame, start: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Dated numeric observations from ``start`` on, in landing order columns.

    Landing order is (fetched_at, payload_id, position in the payload).
    """
    obs = raw_observations(payloads)
    obs = obs.filter(~F.col("value_text").eqNullSafe(F.lit(MISSING_TOKEN))).withColumn(
        "observation_date", F.to_date("date_text")
    )
    obs = obs.filter(F.col("observation_date") >= F.lit(start))
    return obs.select(
        "series_id",
        "observation_date",
        strict_double(F.coalesce("value_text", F.lit("null"))).alias("value"),
        "fetched_at",
        "payload_id",
        "position",
    )


def feed_of(series_id):
    return F.when(series_id == F.lit(CPI_SERIES), F.lit("fred_cpi")).otherwise(F.lit("fred_permits"))
