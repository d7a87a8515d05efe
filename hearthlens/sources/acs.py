"""Annual survey responses: an array of string arrays whose first row is the header.

The header names the variables in any order; every later row is one area.
Failed requests (non-200 status or no payload) and header-only payloads give
nothing.  Sentinel values, JSON null and non-numeric text become NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlens.functions.parsing import lenient_double

# Requested variables: survey code and the metric name it carries.
VARIABLES = {
    "B19013_001E": "median_household_income",
    "B25064_001E": "median_gross_rent",
    "B25070_001E": "gross_rent_pct_of_income",
}
HOUSEHOLDS = {"B11001_001E": "households"}
SENTINELS = ("-1", "-666666666")
FIRST_YEAR = 2015
LAST_PUBLISHED_YEAR = 2023

PAYLOAD_SCHEMA = T.ArrayType(T.ArrayType(T.StringType()))


def last_survey_year(as_of: dt.date | dt.datetime) -> int:
    """Newest survey year to read: two years back from ``as_of``, capped at 2023."""
    return min(as_of.year - 2, LAST_PUBLISHED_YEAR)


def parse_responses(responses: DataFrame) -> DataFrame:
    doc = F.when(
        (F.col("http_status") == 200) & F.col("payload").isNotNull(),
        F.from_json(F.col("payload"), PAYLOAD_SCHEMA),
    )
    return responses.select(
        "response_id", "survey_year", "fetched_at", "http_status", "payload", doc.alias("rows")
    ).withColumn("has_rows", F.coalesce(F.size("rows") >= 2, F.lit(False)))


def _cell(row: Column, header: Column, name: str) -> Column:
    position = F.array_position(header, F.lit(name))
    return F.when(position > 0, F.get(row, (position - 1).cast("int")))


def data_cells(responses: DataFrame, variables: Mapping[str, str] = VARIABLES) -> DataFrame:
    """One row per data row and requested variable present in the header."""
    parsed = parse_responses(responses).filter("has_rows")
    rows = parsed.select(
        "response_id",
        "survey_year",
        "fetched_at",
        F.col("rows")[0].alias("header"),
        F.posexplode(F.slice("rows", 2, F.size("rows") - 1)).alias("row_pos", "row"),
    )
    header, row = F.col("header"), F.col("row")
    cells = [
        F.struct(
            F.lit(code).alias("variable_code"),
            F.lit(name).alias("variable_name"),
            _cell(row, header, code).alias("value_text"),
        )
        for code, name in variables.items()
    ]
    present = F.filter(F.array(*cells), lambda c: F.array_contains(header, c["variable_code"]))
    return rows.select(
        "response_id",
        "survey_year",
        "fetched_at",
        "row_pos",
        _cell(row, header, "NAME").alias("geography"),
        _cell(row, header, "state").alias("state_fips"),
        _cell(row, header, "county").alias("county_fips"),
        F.inline(present),
    )


def observations(
    responses: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_PUBLISHED_YEAR,
    variables: Mapping[str, str] = VARIABLES,
) -> DataFrame:
    """Survey estimates per area, variable and year, with landing order columns.

    Landing order is (fetched_at, response_id, row position).
    """
    years = responses.filter(F.col("survey_year").between(first_year, last_year))
    cells = data_cells(years, variables)
    value = F.when(~F.col("value_text").isin(list(SENTINELS)), lenient_double(F.col("value_text")))
    return cells.select(
        "survey_year",
        "geography",
        "variable_code",
        "variable_name",
        value.alias("value"),
        F.make_date(F.col("survey_year"), F.lit(1), F.lit(1)).alias("observation_date"),
        "state_fips",
        "county_fips",
        "fetched_at",
        "response_id",
        "row_pos",
    )
