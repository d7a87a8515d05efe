"""DuckDB SQL stating what queries return, written independently of the Spark jobs.

Each statement reads the landed tables registered as views under their own
names.  Shared steps are common-table-expression fragments; every statement
below is a complete query.  Tests compare these results with the jobs'.
"""

from __future__ import annotations

FRED_CTE = """
fred_parsed AS (
    SELECT payload_id, series_id, fetched_at,
           from_json(payload, '{"observations":[{"date":"VARCHAR","value":"VARCHAR"}]}') AS j
    FROM fred_payloads WHERE json_valid(payload)
),
fred_obs AS (
    SELECT payload_id, series_id, fetched_at,
           unnest(j.observations) AS o, generate_subscripts(j.observations, 1) AS pos
    FROM fred_parsed
),
fred_kept AS (
    SELECT payload_id, series_id, fetched_at, pos,
           CAST(o.date AS DATE) AS observation_date, CAST(o.value AS DOUBLE) AS value
    FROM fred_obs
    WHERE o.value <> '.' AND CAST(o.date AS DATE) >= DATE '2015-01-01'
),
fred_raw AS (
    SELECT CASE WHEN series_id = 'CPIRNT00SA' THEN 'fred_cpi' ELSE 'fred_permits' END AS feed,
           series_id, observation_date, value, 'FRED' AS source,
           CASE WHEN series_id = 'CPIRNT00SA' THEN 'United States' ELSE 'Metro area' END AS geography,
           'index' AS unit, TRUE AS is_seasonally_adjusted, fetched_at AS loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, observation_date ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
        FROM fred_kept
    ) WHERE rn = 1
)"""

BLS_CTE = """
bls_parsed AS (
    SELECT response_id, fetched_at,
           from_json(payload, '{"status":"VARCHAR","Results":{"series":[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]}]}}') AS j
    FROM bls_responses WHERE json_valid(payload)
),
bls_series AS (
    SELECT response_id, fetched_at, unnest(j.Results.series) AS s, generate_subscripts(j.Results.series, 1) AS s_pos
    FROM bls_parsed WHERE j.status = 'REQUEST_SUCCEEDED'
),
bls_items AS (
    SELECT response_id, fetched_at, s_pos, s.seriesID AS series_id,
           unnest(s.data) AS d, generate_subscripts(s.data, 1) AS d_pos
    FROM bls_series
),
bls_kept AS (
    SELECT response_id, fetched_at, s_pos, d_pos, series_id,
           make_date(CAST(d.year AS INTEGER), CAST(substr(d.period, 2, 2) AS INTEGER), 1) AS observation_date,
           CASE WHEN d.value IN ('-', '') THEN NULL ELSE TRY_CAST(d.value AS DOUBLE) END AS value,
           CASE right(series_id, 2) WHEN '03' THEN 'unemployment_rate' WHEN '04' THEN 'unemployment_count'
                WHEN '06' THEN 'labor_force' ELSE 'unknown' END AS unit
    FROM bls_items
    WHERE d.period LIKE 'M%' AND d.period <> 'M13' AND CAST(d.year AS INTEGER) >= 2015
),
bls_raw AS (
    SELECT series_id, observation_date, value, 'BLS' AS source, 'County' AS geography, unit,
           FALSE AS is_seasonally_adjusted, fetched_at AS loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, observation_date
            ORDER BY fetched_at DESC, response_id DESC, s_pos DESC, d_pos DESC) AS rn
        FROM bls_kept
    ) WHERE rn = 1
)"""

ACS_CTE = """
acs_parsed AS (
    SELECT response_id, survey_year, fetched_at, from_json(payload, '[["VARCHAR"]]') AS j
    FROM acs_responses
    WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
      AND survey_year BETWEEN 2015 AND 2023
),
acs_rows AS (
    SELECT response_id, survey_year, fetched_at, j[1] AS header,
           unnest(j[2:]) AS r, generate_subscripts(j[2:], 1) AS row_pos
    FROM acs_parsed WHERE len(j) >= 2
),
acs_cells AS (
    SELECT a.response_id, a.survey_year, a.fetched_at, a.row_pos, v.code AS variable_code, v.name AS variable_name,
           r[list_position(header, v.code)] AS value_text,
           CASE WHEN list_contains(header, 'NAME') THEN r[list_position(header, 'NAME')] END AS geography,
           CASE WHEN list_contains(header, 'state') THEN r[list_position(header, 'state')] END AS state_fips,
           CASE WHEN list_contains(header, 'county') THEN r[list_position(header, 'county')] END AS county_fips
    FROM acs_rows a
    CROSS JOIN (VALUES ('B19013_001E', 'median_household_income'), ('B25064_001E', 'median_gross_rent'),
                       ('B25070_001E', 'gross_rent_pct_of_income')) v(code, name)
    WHERE list_contains(header, v.code)
),
acs_raw AS (
    SELECT survey_year, geography, variable_code, variable_name,
           CASE WHEN value_text IN ('-1', '-666666666') THEN NULL ELSE TRY_CAST(value_text AS DOUBLE) END AS value,
           make_date(survey_year, 1, 1) AS observation_date, state_fips, county_fips,
           'ACS 5-Year' AS source, 'USD' AS unit, FALSE AS is_seasonally_adjusted, fetched_at AS loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY survey_year, geography, variable_code
            ORDER BY fetched_at DESC, response_id DESC, row_pos DESC) AS rn
        FROM acs_cells
    ) WHERE rn = 1
)"""

ZILLOW_CTE = """
zillow_lines AS (
    SELECT z.*, t.market_id FROM zori_wide z JOIN tracked_zips t ON z.region_name = t.zip_code
),
zillow_long AS (
    UNPIVOT (SELECT source_file, landed_at, region_id, region_name, market_id,
                    coalesce(metro, city || ', ' || state) AS geography,
                    COLUMNS('^rent_20(1[5-9]|[2-9][0-9])_') FROM zillow_lines)
    ON COLUMNS('^rent_') INTO NAME month_column VALUE value
),
zillow_raw AS (
    SELECT CAST(region_id AS VARCHAR) AS region_id, region_name, market_id, observation_date, value,
           'Zillow' AS source, geography, 'USD' AS unit, TRUE AS is_seasonally_adjusted, landed_at AS loaded_at
    FROM (
        SELECT *, CAST(strptime(substr(month_column, 6), '%Y_%m_%d') AS DATE) AS observation_date,
               row_number() OVER (
                   PARTITION BY region_id, CAST(strptime(substr(month_column, 6), '%Y_%m_%d') AS DATE)
                   ORDER BY landed_at DESC, source_file DESC) AS rn
        FROM zillow_long WHERE NOT isnan(value)
    ) WHERE rn = 1
)"""

REDFIN_CTE = """
rf_rows AS (
    SELECT r.*, m.market_id
    FROM redfin_market_tracker r
    JOIN markets m ON length(m.redfin_region_filter) > 0 AND contains(r.REGION, m.redfin_region_filter)
    WHERE r.PROPERTY_TYPE = 'All Residential' AND r.PERIOD_BEGIN >= '2015-01-01'
),
rf_last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY market_id, TABLE_ID, PERIOD_BEGIN ORDER BY landed_at DESC, source_file DESC) AS rn
        FROM rf_rows
    ) WHERE rn = 1
),
rf_cells AS (
    SELECT market_id, TABLE_ID, PERIOD_BEGIN, REGION, landed_at,
           unnest([
               {'m': 'median_sale_price', 't': MEDIAN_SALE_PRICE, 'u': 'USD'},
               {'m': 'median_list_price', 't': MEDIAN_LIST_PRICE, 'u': 'USD'},
               {'m': 'homes_sold', 't': HOMES_SOLD, 'u': 'count'},
               {'m': 'inventory', 't': INVENTORY, 'u': 'count'},
               {'m': 'median_dom', 't': MEDIAN_DOM, 'u': 'days'},
               {'m': 'avg_sale_to_list', 't': AVG_SALE_TO_LIST, 'u': 'ratio'}
           ]) AS c
    FROM rf_last
),
redfin_raw AS (
    SELECT market_id, CAST(TABLE_ID AS VARCHAR) AS region_id, CAST(PERIOD_BEGIN AS DATE) AS observation_date,
           c.m AS metric_name,
           CASE WHEN c.t IS NULL OR c.t IN ('', 'NA', 'NaN') THEN NULL ELSE TRY_CAST(c.t AS DOUBLE) END AS value,
           'Redfin' AS source, REGION AS geography, c.u AS unit, FALSE AS is_seasonally_adjusted, landed_at AS loaded_at
    FROM rf_cells
)"""

STAGING_CTE = """
stg_fred_cpi AS (
    SELECT observation_date, series_id, value AS cpi_index, geography, unit, is_seasonally_adjusted, loaded_at
    FROM fred_raw WHERE feed = 'fred_cpi'
),
stg_fred_permits AS (
    SELECT f.observation_date, m.market_id, f.series_id, f.value AS permit_count, f.geography, f.unit,
           f.is_seasonally_adjusted, f.loaded_at
    FROM fred_raw f LEFT JOIN markets m ON m.permits_series_id = f.series_id
    WHERE f.feed = 'fred_permits'
),
stg_bls_laus AS (
    SELECT b.observation_date, m.market_id, b.series_id, b.unit AS metric_name, b.value AS metric_value,
           b.geography, b.is_seasonally_adjusted, b.loaded_at
    FROM bls_raw b LEFT JOIN markets m ON m.laus_series_prefix = substr(b.series_id, 1, 18)
),
stg_zillow_zori AS (
    SELECT observation_date, market_id, region_id, region_name AS zip_code, value AS asking_rent_usd,
           geography, unit, is_seasonally_adjusted, loaded_at
    FROM zillow_raw
),
stg_redfin AS (
    SELECT observation_date, market_id, region_id, metric_name, value AS metric_value, unit, geography,
           is_seasonally_adjusted, loaded_at
    FROM redfin_raw
),
stg_acs_estimates AS (
    SELECT CAST(date_trunc('year', a.observation_date) + to_months(k) AS DATE) AS observation_date,
           m.market_id, a.survey_year, a.geography, a.variable_code, a.variable_name AS metric_name,
           a.value AS metric_value, a.unit, a.is_seasonally_adjusted, k > 0 AS is_forward_filled, a.loaded_at
    FROM acs_raw a
    LEFT JOIN markets m ON m.county_fips = a.state_fips || a.county_fips
    CROSS JOIN range(12) t(k)
)"""

PIVOT_CTE = """
month_spine AS (
    SELECT m.market_id, CAST(d AS DATE) AS observation_date
    FROM markets m CROSS JOIN generate_series(DATE '2015-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)
),
zip_median_rent AS (
    SELECT market_id, CAST(date_trunc('month', observation_date) AS DATE) AS observation_date,
           median(asking_rent_usd) AS median_asking_rent_usd, count(DISTINCT zip_code) AS zip_count
    FROM stg_zillow_zori WHERE market_id IS NOT NULL GROUP BY ALL
),
bls_metric_pivot AS (
    SELECT market_id, observation_date,
           max(CASE WHEN metric_name = 'unemployment_rate' THEN metric_value END) AS unemployment_rate,
           max(CASE WHEN metric_name = 'unemployment_count' THEN metric_value END) AS unemployment_count,
           max(CASE WHEN metric_name = 'labor_force' THEN metric_value END) AS labor_force_count
    FROM stg_bls_laus WHERE market_id IS NOT NULL GROUP BY ALL
),
acs_metric_pivot AS (
    SELECT market_id, observation_date,
           max(CASE WHEN metric_name = 'median_household_income' THEN metric_value END) AS median_household_income,
           max(CASE WHEN metric_name = 'median_gross_rent' THEN metric_value END) AS median_gross_rent,
           max(CASE WHEN metric_name = 'gross_rent_pct_of_income' THEN metric_value END) AS gross_rent_pct_of_income,
           bool_or(is_forward_filled) AS acs_is_forward_filled
    FROM stg_acs_estimates WHERE market_id IS NOT NULL GROUP BY ALL
),
redfin_metric_pivot AS (
    SELECT market_id, observation_date,
           max(CASE WHEN metric_name = 'median_sale_price' THEN metric_value END) AS median_sale_price,
           max(CASE WHEN metric_name = 'median_list_price' THEN metric_value END) AS median_list_price,
           max(CASE WHEN metric_name = 'homes_sold' THEN metric_value END) AS homes_sold,
           max(CASE WHEN metric_name = 'inventory' THEN metric_value END) AS inventory,
           max(CASE WHEN metric_name = 'median_dom' THEN metric_value END) AS median_days_on_market,
           max(CASE WHEN metric_name = 'avg_sale_to_list' THEN metric_value END) AS avg_sale_to_list_ratio
    FROM stg_redfin WHERE market_id IS NOT NULL GROUP BY ALL
)"""

MARTS_CTE = """
mart_monthly_housing_metrics AS (
    SELECT s.market_id, s.observation_date,
           c.cpi_index AS national_cpi_index, p.permit_count AS metro_permit_count,
           r.median_sale_price AS metro_median_sale_price, r.median_list_price AS metro_median_list_price,
           r.homes_sold AS metro_homes_sold, r.inventory AS metro_inventory,
           r.median_days_on_market AS metro_median_days_on_market,
           r.avg_sale_to_list_ratio AS metro_avg_sale_to_list_ratio,
           b.unemployment_rate AS county_unemployment_rate, b.unemployment_count AS county_unemployment_count,
           b.labor_force_count AS county_labor_force_count,
           a.median_household_income AS county_median_household_income,
           a.median_gross_rent AS county_median_gross_rent,
           a.gross_rent_pct_of_income AS county_gross_rent_pct_of_income,
           a.acs_is_forward_filled AS county_acs_is_forward_filled,
           z.median_asking_rent_usd AS zip_median_asking_rent_usd, z.zip_count
    FROM month_spine s
    LEFT JOIN stg_fred_cpi c ON c.observation_date = s.observation_date
    LEFT JOIN (SELECT market_id, observation_date, max(permit_count) AS permit_count
               FROM stg_fred_permits WHERE market_id IS NOT NULL GROUP BY ALL) p
           ON p.market_id = s.market_id AND p.observation_date = s.observation_date
    LEFT JOIN redfin_metric_pivot r ON r.market_id = s.market_id AND r.observation_date = s.observation_date
    LEFT JOIN bls_metric_pivot b ON b.market_id = s.market_id AND b.observation_date = s.observation_date
    LEFT JOIN acs_metric_pivot a ON a.market_id = s.market_id AND a.observation_date = s.observation_date
    LEFT JOIN zip_median_rent z ON z.market_id = s.market_id AND z.observation_date = s.observation_date
),
mart_rent_burden AS (
    SELECT market_id, observation_date, zip_median_asking_rent_usd, county_median_household_income,
           county_acs_is_forward_filled AS income_is_forward_filled,
           round(CASE WHEN county_median_household_income <> 0
                      THEN zip_median_asking_rent_usd * 12.0 / county_median_household_income END
                 * 100.0 * 100.0) / 100.0 AS rent_burden_pct,
           CASE WHEN county_median_household_income <> 0
                THEN zip_median_asking_rent_usd * 12.0 / county_median_household_income END > 0.30
               AS is_above_30_pct_threshold
    FROM mart_monthly_housing_metrics
    WHERE zip_median_asking_rent_usd IS NOT NULL AND county_median_household_income IS NOT NULL
),
sd_kept AS (
    SELECT market_id, observation_date, metro_permit_count, county_unemployment_rate, county_labor_force_count,
           zip_median_asking_rent_usd
    FROM mart_monthly_housing_metrics
    WHERE metro_permit_count IS NOT NULL OR county_labor_force_count IS NOT NULL
       OR zip_median_asking_rent_usd IS NOT NULL
),
sd_growth AS (
    SELECT *,
        round(CASE WHEN lag(zip_median_asking_rent_usd, 3) OVER w <> 0 THEN
              (zip_median_asking_rent_usd - lag(zip_median_asking_rent_usd, 3) OVER w)
              / lag(zip_median_asking_rent_usd, 3) OVER w * 100.0 END * 100.0) / 100.0 AS rent_growth_3m_pct,
        round(CASE WHEN lag(county_labor_force_count, 3) OVER w <> 0 THEN
              (county_labor_force_count - lag(county_labor_force_count, 3) OVER w)
              / lag(county_labor_force_count, 3) OVER w * 100.0 END * 100.0) / 100.0 AS labor_force_growth_3m_pct,
        round(CASE WHEN lag(metro_permit_count, 3) OVER w <> 0 THEN
              (metro_permit_count - lag(metro_permit_count, 3) OVER w)
              / lag(metro_permit_count, 3) OVER w * 100.0 END * 100.0) / 100.0 AS permit_growth_3m_pct
    FROM sd_kept WINDOW w AS (PARTITION BY market_id ORDER BY observation_date)
),
mart_supply_demand AS (
    SELECT *,
        lag(rent_growth_3m_pct, 3) OVER w AS rent_growth_lag_3m,
        lag(labor_force_growth_3m_pct, 3) OVER w AS employment_growth_lag_3m,
        lag(permit_growth_3m_pct, 3) OVER w AS permit_growth_lag_3m
    FROM sd_growth WINDOW w AS (PARTITION BY market_id ORDER BY observation_date)
),
ai_kept AS (
    SELECT m.market_id, m.observation_date, m.national_cpi_index, m.county_median_household_income,
           m.metro_permit_count, m.county_labor_force_count, b.rent_burden_pct, b.income_is_forward_filled
    FROM mart_monthly_housing_metrics m
    JOIN mart_rent_burden b ON b.market_id = m.market_id AND b.observation_date = m.observation_date
    WHERE b.rent_burden_pct IS NOT NULL
),
ai_components AS (
    SELECT market_id, observation_date, rent_burden_pct,
        round(CASE WHEN lag(national_cpi_index, 12) OVER w <> 0 THEN
              (national_cpi_index - lag(national_cpi_index, 12) OVER w)
              / lag(national_cpi_index, 12) OVER w * 100.0 END * 100.0) / 100.0 AS cpi_yoy_growth_pct,
        round(CASE WHEN lag(county_median_household_income, 12) OVER w <> 0 THEN
              (county_median_household_income - lag(county_median_household_income, 12) OVER w)
              / lag(county_median_household_income, 12) OVER w * 100.0 END * 100.0) / 100.0 AS income_growth_yoy_pct,
        round(CASE WHEN county_labor_force_count <> 0 THEN metro_permit_count / county_labor_force_count END
              * 1000.0 * 10000.0) / 10000.0 AS supply_response_rate,
        income_is_forward_filled
    FROM ai_kept WINDOW w AS (PARTITION BY market_id ORDER BY observation_date)
),
ai_values AS (
    SELECT *, rent_burden_pct AS v_b, coalesce(cpi_yoy_growth_pct, 0.0) AS v_c,
           coalesce(income_growth_yoy_pct, 0.0) AS v_i, coalesce(supply_response_rate, 0.0) AS v_s
    FROM ai_components
),
ai_scores AS (
    SELECT *,
        CASE WHEN max(v_b) OVER g <> min(v_b) OVER g THEN (v_b - min(v_b) OVER g) / (max(v_b) OVER g - min(v_b) OVER g) * 100.0 END AS s_b,
        CASE WHEN max(v_c) OVER g <> min(v_c) OVER g THEN (v_c - min(v_c) OVER g) / (max(v_c) OVER g - min(v_c) OVER g) * 100.0 END AS s_c,
        CASE WHEN max(v_i) OVER g <> min(v_i) OVER g THEN (v_i - min(v_i) OVER g) / (max(v_i) OVER g - min(v_i) OVER g) * 100.0 END AS s_i,
        CASE WHEN max(v_s) OVER g <> min(v_s) OVER g THEN (v_s - min(v_s) OVER g) / (max(v_s) OVER g - min(v_s) OVER g) * 100.0 END AS s_s
    FROM ai_values WINDOW g AS (PARTITION BY market_id)
),
mart_affordability_index AS (
    SELECT market_id, observation_date, rent_burden_pct, cpi_yoy_growth_pct, income_growth_yoy_pct,
           supply_response_rate, income_is_forward_filled,
           round((0.5 * s_b + 0.25 * s_c + 0.15 * (100.0 - s_i) + 0.1 * (100.0 - s_s)) * 10.0) / 10.0
               AS affordability_index,
           round((0.4 * s_b + 0.2 * s_c + 0.2 * (100.0 - s_i) + 0.2 * (100.0 - s_s)) * 10.0) / 10.0
               AS check_weights_index
    FROM ai_scores
)"""

ALL_CTES = ",".join([FRED_CTE, BLS_CTE, ACS_CTE, ZILLOW_CTE, REDFIN_CTE, STAGING_CTE, PIVOT_CTE, MARTS_CTE])


def _with(body: str) -> str:
    return f"WITH {ALL_CTES}\n{body}"


INGEST_FRED_OBSERVATIONS = _with("SELECT * FROM fred_raw")
INGEST_BLS_LAUS = _with("SELECT * FROM bls_raw")
INGEST_ACS_ESTIMATES = _with("SELECT * FROM acs_raw")
INGEST_ZILLOW_ZORI = _with("SELECT * FROM zillow_raw")
INGEST_REDFIN_TRACKER = _with("SELECT * FROM redfin_raw")
STG_FRED_CPI = _with("SELECT * FROM stg_fred_cpi")
STG_FRED_PERMITS = _with("SELECT * FROM stg_fred_permits")
STG_BLS_LAUS = _with("SELECT * FROM stg_bls_laus")
STG_ZILLOW_ZORI = _with("SELECT * FROM stg_zillow_zori")
STG_REDFIN = _with("SELECT * FROM stg_redfin")
STG_ACS_ESTIMATES = _with("SELECT * FROM stg_acs_estimates")
MONTH_SPINE = _with("SELECT * FROM month_spine")
ZIP_MEDIAN_RENT = _with("SELECT * FROM zip_median_rent")
BLS_METRIC_PIVOT = _with("SELECT * FROM bls_metric_pivot")
ACS_METRIC_PIVOT = _with("SELECT * FROM acs_metric_pivot")
REDFIN_METRIC_PIVOT = _with("SELECT * FROM redfin_metric_pivot")
MART_MONTHLY_HOUSING_METRICS = _with("SELECT * FROM mart_monthly_housing_metrics")
MART_RENT_BURDEN = _with("SELECT * FROM mart_rent_burden")
MART_SUPPLY_DEMAND = _with("SELECT * FROM mart_supply_demand")
MART_AFFORDABILITY_INDEX = _with("SELECT * EXCLUDE (check_weights_index) FROM mart_affordability_index")
AFFORDABILITY_CUSTOM_WEIGHTS = _with(
    "SELECT market_id, observation_date, check_weights_index AS affordability_index FROM mart_affordability_index"
)

BURDENED_MONTHS = _with(
    "SELECT market_id, observation_date, rent_burden_pct FROM mart_rent_burden WHERE is_above_30_pct_threshold"
)
BURDEN_SHARE_BY_MARKET = _with("""
SELECT market_id, count(*) AS burden_months, count(*) FILTER (WHERE is_above_30_pct_threshold) AS months_above,
       CAST(count(*) FILTER (WHERE is_above_30_pct_threshold) AS DOUBLE) / count(*) AS share_above,
       min(observation_date) AS first_month, max(observation_date) AS last_month
FROM mart_rent_burden GROUP BY market_id""")
MARKET_COVERAGE_REPORT = _with("""
SELECT market_id, count(*) AS spine_months, count(zip_median_asking_rent_usd) AS rent_months,
       count(county_median_household_income) AS income_months, count(metro_permit_count) AS permit_months,
       count(county_labor_force_count) AS labor_force_months, count(metro_median_sale_price) AS sale_price_months,
       count(national_cpi_index) AS cpi_months,
       min(observation_date) FILTER (WHERE zip_median_asking_rent_usd IS NOT NULL) AS first_rent_month,
       max(observation_date) FILTER (WHERE zip_median_asking_rent_usd IS NOT NULL) AS last_rent_month
FROM mart_monthly_housing_metrics GROUP BY market_id""")
FORWARD_FILL_METRICS = _with("""
SELECT market_id, observation_date,
       last_value(zip_median_asking_rent_usd IGNORE NULLS) OVER w AS zip_median_asking_rent_usd_filled,
       last_value(county_median_household_income IGNORE NULLS) OVER w AS county_median_household_income_filled,
       last_value(metro_permit_count IGNORE NULLS) OVER w AS metro_permit_count_filled,
       last_value(county_labor_force_count IGNORE NULLS) OVER w AS county_labor_force_count_filled,
       last_value(national_cpi_index IGNORE NULLS) OVER w AS national_cpi_index_filled,
       last_value(metro_median_sale_price IGNORE NULLS) OVER w AS metro_median_sale_price_filled
FROM mart_monthly_housing_metrics
WINDOW w AS (PARTITION BY market_id ORDER BY observation_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")
SAME_MONTH_LAST_YEAR_RENT = _with("""
SELECT m.market_id, m.observation_date, m.zip_median_asking_rent_usd AS rent,
       p.zip_median_asking_rent_usd AS prior_year_rent,
       CASE WHEN p.zip_median_asking_rent_usd <> 0 THEN
           (m.zip_median_asking_rent_usd - p.zip_median_asking_rent_usd) / p.zip_median_asking_rent_usd * 100.0 END
           AS yoy_pct
FROM mart_monthly_housing_metrics m
LEFT JOIN mart_monthly_housing_metrics p
       ON p.market_id = m.market_id AND p.observation_date = CAST(m.observation_date - INTERVAL 12 MONTH AS DATE)
WHERE m.zip_median_asking_rent_usd IS NOT NULL""")
TRAILING_12M_PERMITS = _with("""
SELECT market_id, observation_date, sum(metro_permit_count) OVER w AS permits_trailing_12,
       CAST(count(*) OVER w AS INTEGER) AS values_used
FROM mart_monthly_housing_metrics WHERE metro_permit_count IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY observation_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)""")
LATEST_NONNULL_METRICS = _with("""
SELECT market_id, metric, max(observation_date) AS observation_date, arg_max(value, observation_date) AS value
FROM (UNPIVOT (SELECT market_id, observation_date, national_cpi_index, metro_permit_count, metro_median_sale_price,
                      metro_median_list_price, metro_homes_sold, metro_inventory, metro_median_days_on_market,
                      metro_avg_sale_to_list_ratio, county_unemployment_rate, county_unemployment_count,
                      county_labor_force_count, county_median_household_income, county_median_gross_rent,
                      county_gross_rent_pct_of_income, zip_median_asking_rent_usd
               FROM mart_monthly_housing_metrics)
      ON COLUMNS(* EXCLUDE (market_id, observation_date)) INTO NAME metric VALUE value)
GROUP BY market_id, metric""")
MARKET_AFFORDABILITY_RANKING = _with("""
SELECT l.market_id, mk.market_name, l.as_of_month, l.affordability_index, l.rent_burden_pct,
       CAST(rank() OVER (ORDER BY l.affordability_index DESC) AS INTEGER) AS affordability_rank
FROM (SELECT market_id, max(observation_date) AS as_of_month,
             arg_max(affordability_index, observation_date) AS affordability_index,
             arg_max(rent_burden_pct, observation_date) AS rent_burden_pct
      FROM mart_affordability_index WHERE affordability_index IS NOT NULL GROUP BY market_id) l
LEFT JOIN markets mk ON mk.market_id = l.market_id""")
API_SUMMARY = _with("""
SELECT mk.market_id,
       m.observation_date AS metrics_as_of, m.national_cpi_index, m.zip_median_asking_rent_usd,
       m.county_unemployment_rate, m.county_median_household_income,
       b.observation_date AS rent_burden_as_of, b.rent_burden_pct, b.is_above_30_pct_threshold,
       s.observation_date AS supply_demand_as_of, s.rent_growth_3m_pct, s.labor_force_growth_3m_pct,
       s.permit_growth_3m_pct,
       a.observation_date AS affordability_as_of, a.affordability_index
FROM markets mk
LEFT JOIN (SELECT * FROM mart_monthly_housing_metrics
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) m
       ON m.market_id = mk.market_id
LEFT JOIN (SELECT * FROM mart_rent_burden
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) b
       ON b.market_id = mk.market_id
LEFT JOIN (SELECT * FROM mart_supply_demand
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) s
       ON s.market_id = mk.market_id
LEFT JOIN (SELECT * FROM mart_affordability_index
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) a
       ON a.market_id = mk.market_id""")
OVERVIEW_KPIS = _with("""
SELECT r.market_id, r.rent_month, r.median_asking_rent_usd,
       CASE WHEN p.zip_median_asking_rent_usd <> 0 THEN
           (r.median_asking_rent_usd - p.zip_median_asking_rent_usd) / p.zip_median_asking_rent_usd * 100.0 END
           AS rent_yoy_pct,
       b.rent_burden_pct, b.is_above_30_pct_threshold, a.affordability_index, t.permits_trailing_12m
FROM (SELECT market_id, max(observation_date) AS rent_month,
             arg_max(zip_median_asking_rent_usd, observation_date) AS median_asking_rent_usd
      FROM mart_monthly_housing_metrics WHERE zip_median_asking_rent_usd IS NOT NULL GROUP BY market_id) r
LEFT JOIN mart_monthly_housing_metrics p
       ON p.market_id = r.market_id AND p.observation_date = CAST(r.rent_month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN (SELECT * FROM mart_rent_burden WHERE rent_burden_pct IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) b
       ON b.market_id = r.market_id
LEFT JOIN (SELECT * FROM mart_affordability_index WHERE affordability_index IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) = 1) a
       ON a.market_id = r.market_id
LEFT JOIN (SELECT market_id, sum(metro_permit_count) AS permits_trailing_12m
           FROM (SELECT * FROM mart_monthly_housing_metrics WHERE metro_permit_count IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY observation_date DESC) <= 12)
           GROUP BY market_id) t
       ON t.market_id = r.market_id""")
RANGE_CTE = """,
in_range AS (
    SELECT * FROM mart_monthly_housing_metrics
    WHERE observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
),
series_long AS (
    SELECT market_id, 'rent' AS series, observation_date, zip_median_asking_rent_usd AS value
    FROM in_range WHERE zip_median_asking_rent_usd IS NOT NULL
    UNION ALL
    SELECT market_id, 'cpi' AS series, observation_date, national_cpi_index AS value
    FROM in_range WHERE national_cpi_index IS NOT NULL
)"""


def _with_range(body: str) -> str:
    return f"WITH {ALL_CTES}{RANGE_CTE}\n{body}"


RENT_VS_CPI_REBASED = _with_range("""
SELECT market_id, series, observation_date,
       round_even(value / base * 100.0 * 10.0, 0) / 10.0 AS indexed_value
FROM (SELECT *, first_value(value) OVER (PARTITION BY market_id, series ORDER BY observation_date) AS base
      FROM series_long)
WHERE base <> 0""")
RENT_TRENDS_YOY = _with_range("""
SELECT market_id, series, observation_date, value FROM series_long WHERE series = 'rent'
UNION ALL
SELECT market_id, series || '_yoy' AS series, observation_date, yoy AS value
FROM (SELECT *, round_even(CASE WHEN lag(value, 12) OVER w <> 0 THEN
                   (value - lag(value, 12) OVER w) / lag(value, 12) OVER w * 100.0 END * 100.0, 0) / 100.0 AS yoy
      FROM series_long WINDOW w AS (PARTITION BY market_id, series ORDER BY observation_date))
WHERE yoy IS NOT NULL""")
LABOR_VS_RENT_YOY = _with_range("""
, padded AS (
    SELECT market_id, observation_date, county_unemployment_rate, county_labor_force_count,
           last_value(county_labor_force_count IGNORE NULLS) OVER f AS lf,
           last_value(zip_median_asking_rent_usd IGNORE NULLS) OVER f AS rent
    FROM in_range
    WINDOW f AS (PARTITION BY market_id ORDER BY observation_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), grown AS (
    SELECT *,
        round_even(CASE WHEN lag(lf, 12) OVER w <> 0 THEN (lf - lag(lf, 12) OVER w) / lag(lf, 12) OVER w * 100.0 END
                   * 100.0, 0) / 100.0 AS lf_yoy,
        round_even(CASE WHEN lag(rent, 12) OVER w <> 0 THEN (rent - lag(rent, 12) OVER w) / lag(rent, 12) OVER w * 100.0 END
                   * 100.0, 0) / 100.0 AS rent_yoy
    FROM padded WINDOW w AS (PARTITION BY market_id ORDER BY observation_date)
)
SELECT market_id, 'unemployment_rate' AS series, observation_date, county_unemployment_rate AS value
FROM grown WHERE county_unemployment_rate IS NOT NULL
UNION ALL SELECT market_id, 'labor_force', observation_date, county_labor_force_count FROM grown
WHERE county_labor_force_count IS NOT NULL
UNION ALL SELECT market_id, 'labor_force_yoy', observation_date, lf_yoy FROM grown WHERE lf_yoy IS NOT NULL
UNION ALL SELECT market_id, 'rent_yoy', observation_date, rent_yoy FROM grown WHERE rent_yoy IS NOT NULL""".lstrip("\n"))
CHART_SERIES = _with("""
SELECT market_id, series, observation_date, value FROM (
    UNPIVOT (SELECT market_id, observation_date, metro_permit_count, county_labor_force_count, rent_growth_3m_pct,
                    labor_force_growth_3m_pct, permit_growth_3m_pct FROM mart_supply_demand
             WHERE observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31')
    ON COLUMNS(* EXCLUDE (market_id, observation_date)) INTO NAME series VALUE value)
UNION ALL
SELECT market_id, 'rent_burden_pct', observation_date, rent_burden_pct FROM mart_rent_burden
WHERE rent_burden_pct IS NOT NULL AND observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT market_id, 'affordability_index', observation_date, affordability_index FROM mart_affordability_index
WHERE affordability_index IS NOT NULL AND observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT market_id, 'income_growth_yoy_pct', observation_date, income_growth_yoy_pct FROM mart_affordability_index
WHERE income_growth_yoy_pct IS NOT NULL AND cpi_yoy_growth_pct IS NOT NULL
  AND observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT market_id, 'cpi_yoy_growth_pct', observation_date, cpi_yoy_growth_pct FROM mart_affordability_index
WHERE income_growth_yoy_pct IS NOT NULL AND cpi_yoy_growth_pct IS NOT NULL
  AND observation_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'""")
REJECTED_LANDINGS = """
SELECT 'fred_payloads' AS source_table, payload_id AS landing_id, fetched_at, 'invalid_json' AS reason
FROM fred_payloads WHERE NOT json_valid(payload)
UNION ALL
SELECT 'bls_responses', response_id, fetched_at, 'request_failed'
FROM bls_responses
WHERE NOT json_valid(payload) OR coalesce(json_extract_string(payload, '$.status'), '') <> 'REQUEST_SUCCEEDED'
UNION ALL
SELECT 'acs_responses', response_id, fetched_at,
       CASE WHEN http_status <> 200 OR payload IS NULL THEN 'http_error' ELSE 'no_data_rows' END
FROM acs_responses
WHERE http_status <> 200 OR payload IS NULL OR NOT json_valid(payload)
   OR json_array_length(CAST(payload AS JSON)) < 2"""
ZORI_LONG_ALL_ZIPS = """
SELECT source_file, region_id, zip_code, metro,
       CAST(strptime(substr(month_column, 6), '%Y_%m_%d') AS DATE) AS observation_date, value
FROM (UNPIVOT (SELECT source_file, region_id, region_name AS zip_code, metro, COLUMNS('^rent_')
               FROM (SELECT DISTINCT ON (source_file, region_id) * FROM zori_wide))
      ON COLUMNS('^rent_') INTO NAME month_column VALUE value)
WHERE NOT isnan(value)"""
REDFIN_LONG_ALL_REGIONS = """
SELECT source_file, TABLE_ID AS table_id, PROPERTY_TYPE AS property_type, CAST(PERIOD_BEGIN AS DATE) AS observation_date,
       lower(c.m) AS metric, REGION_TYPE AS region_type, REGION AS region,
       CASE WHEN c.t IS NULL OR c.t IN ('', 'NA', 'NaN') THEN NULL ELSE TRY_CAST(c.t AS DOUBLE) END AS value
FROM (SELECT *, unnest([
        {'m': 'MEDIAN_SALE_PRICE', 't': MEDIAN_SALE_PRICE}, {'m': 'MEDIAN_SALE_PRICE_MOM', 't': MEDIAN_SALE_PRICE_MOM},
        {'m': 'MEDIAN_SALE_PRICE_YOY', 't': MEDIAN_SALE_PRICE_YOY}, {'m': 'MEDIAN_LIST_PRICE', 't': MEDIAN_LIST_PRICE},
        {'m': 'MEDIAN_PPSF', 't': MEDIAN_PPSF}, {'m': 'HOMES_SOLD', 't': HOMES_SOLD},
        {'m': 'PENDING_SALES', 't': PENDING_SALES}, {'m': 'NEW_LISTINGS', 't': NEW_LISTINGS},
        {'m': 'INVENTORY', 't': INVENTORY}, {'m': 'MONTHS_OF_SUPPLY', 't': MONTHS_OF_SUPPLY},
        {'m': 'MEDIAN_DOM', 't': MEDIAN_DOM}, {'m': 'AVG_SALE_TO_LIST', 't': AVG_SALE_TO_LIST},
        {'m': 'SOLD_ABOVE_LIST', 't': SOLD_ABOVE_LIST}, {'m': 'PRICE_DROPS', 't': PRICE_DROPS},
        {'m': 'OFF_MARKET_IN_TWO_WEEKS', 't': OFF_MARKET_IN_TWO_WEEKS}]) AS c
      FROM (SELECT DISTINCT ON (source_file, TABLE_ID, PROPERTY_TYPE, PERIOD_BEGIN) * FROM redfin_market_tracker))"""
ALLOW_LIST_COVERAGE = """
WITH newest AS (SELECT arg_max(source_file, landed_at) AS source_file FROM zori_wide),
delivering AS (
    SELECT DISTINCT region_name AS zip_code
    FROM (UNPIVOT (SELECT z.region_name, COLUMNS('^rent_20(1[5-9]|[2-9][0-9])_')
                   FROM zori_wide z JOIN newest n ON z.source_file = n.source_file)
          ON COLUMNS('^rent_') INTO NAME month_column VALUE value)
    WHERE NOT isnan(value)
)
SELECT t.market_id, count(*) AS tracked, count(d.zip_code) AS delivering, count(*) - count(d.zip_code) AS missing
FROM tracked_zips t LEFT JOIN delivering d ON d.zip_code = t.zip_code GROUP BY t.market_id"""
FRED_REVISION_HISTORY = f"WITH {FRED_CTE}" + """
SELECT series_id, observation_date, CAST(count(*) FILTER (WHERE changed) AS INTEGER) AS revisions,
       arg_min(value, ord) AS first_value, arg_min(fetched_at, ord) AS first_fetched_at,
       arg_max(value, ord) AS final_value, arg_max(fetched_at, ord) AS final_fetched_at
FROM (SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at, payload_id, pos) <> value
                AS changed,
             row_number() OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at, payload_id, pos) AS ord
      FROM fred_kept)
GROUP BY series_id, observation_date HAVING count(*) FILTER (WHERE changed) >= 1"""
NONEMPTY_FEED_GUARD = """
SELECT 'zillow_zori' AS feed, count(*) AS rows_after_filter, count(*) > 0 AS passed
FROM zori_wide z JOIN tracked_zips t ON z.region_name = t.zip_code
UNION ALL
SELECT 'redfin', count(*), count(*) > 0
FROM redfin_market_tracker r
WHERE r.PROPERTY_TYPE = 'All Residential'
  AND EXISTS (SELECT 1 FROM markets m WHERE length(m.redfin_region_filter) > 0
                                         AND contains(r.REGION, m.redfin_region_filter))"""


def _check_union(kind: str | None, checks: list[tuple[str, str]]) -> str:
    parts = []
    for model, column in checks:
        label = f", '{kind}' AS kind" if kind else ""
        parts.append(
            f"SELECT '{model}' AS model, '{column}' AS column_name{label}, count(*) FILTER (WHERE {column} IS NULL) AS failures "
            f"FROM {model}"
        )
    return "\nUNION ALL\n".join(parts)


STAGING_NOT_NULL_LIST = [
    ("stg_fred_cpi", "observation_date"), ("stg_fred_cpi", "series_id"), ("stg_fred_cpi", "cpi_index"),
    ("stg_fred_cpi", "geography"),
    ("stg_fred_permits", "observation_date"), ("stg_fred_permits", "series_id"), ("stg_fred_permits", "permit_count"),
    ("stg_fred_permits", "geography"),
    ("stg_zillow_zori", "observation_date"), ("stg_zillow_zori", "region_id"), ("stg_zillow_zori", "zip_code"),
    ("stg_zillow_zori", "asking_rent_usd"),
    ("stg_bls_laus", "observation_date"), ("stg_bls_laus", "series_id"), ("stg_bls_laus", "metric_name"),
    ("stg_acs_estimates", "observation_date"), ("stg_acs_estimates", "survey_year"), ("stg_acs_estimates", "geography"),
    ("stg_acs_estimates", "variable_code"), ("stg_acs_estimates", "metric_name"), ("stg_acs_estimates", "metric_value"),
    ("stg_redfin", "observation_date"), ("stg_redfin", "region_id"), ("stg_redfin", "metric_name"),
    ("stg_redfin", "metric_value"),
]
MART_NOT_NULL_LIST = [
    ("mart_monthly_housing_metrics", "observation_date"),
    ("mart_rent_burden", "observation_date"), ("mart_rent_burden", "zip_median_asking_rent_usd"),
    ("mart_rent_burden", "county_median_household_income"), ("mart_rent_burden", "income_is_forward_filled"),
    ("mart_rent_burden", "rent_burden_pct"), ("mart_rent_burden", "is_above_30_pct_threshold"),
    ("mart_supply_demand", "observation_date"),
    ("mart_affordability_index", "observation_date"), ("mart_affordability_index", "rent_burden_pct"),
    ("mart_affordability_index", "income_is_forward_filled"), ("mart_affordability_index", "affordability_index"),
]
ACCEPTED_VALUES_SQL = """
SELECT 'stg_bls_laus' AS model, 'metric_name' AS column_name, {kind}
       count(*) FILTER (WHERE metric_name NOT IN ('unemployment_rate', 'unemployment_count', 'labor_force')) AS failures
FROM stg_bls_laus
UNION ALL
SELECT 'stg_acs_estimates', 'variable_code', {kind}
       count(*) FILTER (WHERE variable_code NOT IN ('B19013_001E', 'B25064_001E', 'B25070_001E')) FROM stg_acs_estimates
UNION ALL
SELECT 'stg_acs_estimates', 'metric_name', {kind}
       count(*) FILTER (WHERE metric_name NOT IN ('median_household_income', 'median_gross_rent',
                                                   'gross_rent_pct_of_income')) FROM stg_acs_estimates
UNION ALL
SELECT 'stg_redfin', 'metric_name', {kind}
       count(*) FILTER (WHERE metric_name NOT IN ('median_sale_price', 'median_list_price', 'homes_sold', 'inventory',
                                                   'median_dom', 'avg_sale_to_list')) FROM stg_redfin"""
UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, {{column}} count(*) FILTER (WHERE n > 1) AS failures FROM "
    f"(SELECT market_id, observation_date, count(*) AS n FROM {m} GROUP BY ALL)"
    for m in ("mart_monthly_housing_metrics", "mart_rent_burden", "mart_supply_demand", "mart_affordability_index")
)
STATUS = "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status"
STAGING_NOT_NULL_CHECKS = _with(f"SELECT *, {STATUS} FROM ({_check_union(None, STAGING_NOT_NULL_LIST)})")
MART_NOT_NULL_CHECKS = _with(f"SELECT *, {STATUS} FROM ({_check_union(None, MART_NOT_NULL_LIST)})")
ACCEPTED_VALUES_CHECKS = _with(f"SELECT *, {STATUS} FROM ({ACCEPTED_VALUES_SQL.format(kind='')})")
MART_UNIQUE_DATES = _with(f"SELECT *, {STATUS} FROM ({UNIQUE_SQL.format(column='')})")
DECLARED_CHECKS_REPORT = _with(
    f"SELECT *, {STATUS} FROM ({_check_union('not_null', STAGING_NOT_NULL_LIST)}\nUNION ALL\n"
    f"{ACCEPTED_VALUES_SQL.format(kind=chr(39) + 'accepted_values' + chr(39) + ' AS kind,')}\nUNION ALL\n"
    f"{_check_union('not_null', MART_NOT_NULL_LIST)}\nUNION ALL\n"
    f"SELECT model, 'observation_date' AS column_name, 'unique' AS kind, failures FROM ({UNIQUE_SQL.format(column='')}))"
)
SOURCE_FRESHNESS = _with("""
SELECT table_name, max_loaded_at, age_days,
       CASE WHEN age_days IS NULL THEN 'error' WHEN age_days > error_days THEN 'error'
            WHEN age_days > warn_days THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT table_name, max_loaded_at, warn_days, error_days,
           (epoch_us(TIMESTAMPTZ '2027-01-05 00:00:00+00') - epoch_us(max_loaded_at)) / 86400000000.0 AS age_days
    FROM (
        SELECT 'FRED_CPI_RAW' AS table_name, max(loaded_at) AS max_loaded_at, 35.0 AS warn_days, 60.0 AS error_days
        FROM fred_raw WHERE feed = 'fred_cpi'
        UNION ALL SELECT 'FRED_PERMITS_RAW', max(loaded_at), 35.0, 60.0 FROM fred_raw WHERE feed = 'fred_permits'
        UNION ALL SELECT 'ZILLOW_ZORI_RAW', max(loaded_at), 35.0, 60.0 FROM zillow_raw
        UNION ALL SELECT 'BLS_LAUS_RAW', max(loaded_at), 35.0, 60.0 FROM bls_raw
        UNION ALL SELECT 'ACS_ESTIMATES_RAW', max(loaded_at), 400.0, 550.0 FROM acs_raw
        UNION ALL SELECT 'REDFIN_RAW', max(loaded_at), 35.0, 60.0 FROM redfin_raw
    )
)""")
INGEST_STATISTICS = _with("""
SELECT 'fred_cpi' AS feed, count(*) AS rows, count(DISTINCT series_id) AS distinct_ids, 0 AS markets
FROM fred_raw WHERE feed = 'fred_cpi'
UNION ALL SELECT 'fred_permits', (SELECT count(*) FROM fred_raw WHERE feed = 'fred_permits'),
       (SELECT count(DISTINCT series_id) FROM fred_raw WHERE feed = 'fred_permits'),
       (SELECT count(DISTINCT market_id) FROM stg_fred_permits)
UNION ALL SELECT 'zillow_zori', (SELECT count(*) FROM zillow_raw), (SELECT count(DISTINCT region_id) FROM zillow_raw),
       (SELECT count(DISTINCT market_id) FROM stg_zillow_zori)
UNION ALL SELECT 'bls_laus', (SELECT count(*) FROM bls_raw), (SELECT count(DISTINCT series_id) FROM bls_raw),
       (SELECT count(DISTINCT market_id) FROM stg_bls_laus)
UNION ALL SELECT 'acs_estimates', (SELECT count(*) FROM acs_raw), (SELECT count(DISTINCT geography) FROM acs_raw),
       (SELECT count(DISTINCT market_id) FROM stg_acs_estimates)
UNION ALL SELECT 'redfin', (SELECT count(*) FROM redfin_raw), (SELECT count(DISTINCT region_id) FROM redfin_raw),
       (SELECT count(DISTINCT market_id) FROM stg_redfin)""")

_REQUIRED = {
    "fred_cpi": ("fred_raw WHERE feed = 'fred_cpi'", ("source", "observation_date", "geography", "unit", "loaded_at", "series_id")),
    "fred_permits": ("fred_raw WHERE feed = 'fred_permits'", ("source", "observation_date", "geography", "unit", "loaded_at", "series_id")),
    "zillow_zori": ("zillow_raw", ("source", "observation_date", "geography", "unit", "loaded_at", "region_id")),
    "bls_laus": ("bls_raw", ("source", "observation_date", "geography", "unit", "loaded_at", "series_id")),
    "acs_estimates": ("acs_raw", ("source", "observation_date", "geography", "unit", "loaded_at", "survey_year")),
    "redfin": ("redfin_raw", ("source", "observation_date", "geography", "unit", "loaded_at", "region_id")),
}
_VALIDATION_BODY = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {source}"
    for feed, (source, cols) in _REQUIRED.items()
    for col in cols
)
VALIDATE_RAW_OBSERVATIONS = _with(f"SELECT *, null_count = 0 AS passed FROM ({_VALIDATION_BODY})")
INGEST_ALL_FEEDS = _with(f"""
SELECT v.feed, t.target_table,
       CASE WHEN bool_and(v.null_count = 0) THEN 'succeeded' ELSE 'failed' END AS status,
       CASE WHEN bool_and(v.null_count = 0) THEN max(r.n) END AS rows_upserted
FROM ({_VALIDATION_BODY}) v
JOIN (VALUES ('fred_cpi', 'FRED_CPI_RAW'), ('fred_permits', 'FRED_PERMITS_RAW'), ('zillow_zori', 'ZILLOW_ZORI_RAW'),
             ('bls_laus', 'BLS_LAUS_RAW'), ('acs_estimates', 'ACS_ESTIMATES_RAW'), ('redfin', 'REDFIN_RAW')) t(feed, target_table)
  ON t.feed = v.feed
JOIN (SELECT feed, count(*) AS n FROM fred_raw GROUP BY feed
      UNION ALL SELECT 'zillow_zori', count(*) FROM zillow_raw
      UNION ALL SELECT 'bls_laus', count(*) FROM bls_raw
      UNION ALL SELECT 'acs_estimates', count(*) FROM acs_raw
      UNION ALL SELECT 'redfin', count(*) FROM redfin_raw) r ON r.feed = v.feed
GROUP BY v.feed, t.target_table""")
MISSING_VALUE_TOKENS = f"WITH {FRED_CTE},{BLS_CTE}" + """,
acs_all_rows AS (
    SELECT j[1] AS header, unnest(j[2:]) AS r
    FROM (SELECT from_json(payload, '[["VARCHAR"]]') AS j FROM acs_responses
          WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload))
    WHERE len(j) >= 2
),
acs_all_cells AS (
    SELECT r[list_position(header, code)] AS t
    FROM acs_all_rows CROSS JOIN (VALUES ('B19013_001E'), ('B25064_001E'), ('B25070_001E')) v(code)
    WHERE list_contains(header, code)
),
zillow_cells AS (
    SELECT unnest([*COLUMNS('^rent_20(1[5-9]|[2-9][0-9])_')]) AS value FROM zori_wide
),
redfin_cells AS (
    SELECT unnest([MEDIAN_SALE_PRICE, MEDIAN_LIST_PRICE, HOMES_SOLD, INVENTORY, MEDIAN_DOM, AVG_SALE_TO_LIST]) AS t
    FROM redfin_market_tracker
),
tokens AS (
    SELECT 'fred' AS feed, '.' AS token, count(*) FILTER (WHERE o.value = '.') AS occurrences FROM fred_obs
    UNION ALL SELECT 'bls', '-', count(*) FILTER (WHERE d.value = '-') FROM bls_items
    UNION ALL SELECT 'bls', 'empty', count(*) FILTER (WHERE d.value = '') FROM bls_items
    UNION ALL SELECT 'acs', '-666666666', count(*) FILTER (WHERE t = '-666666666') FROM acs_all_cells
    UNION ALL SELECT 'acs', '-1', count(*) FILTER (WHERE t = '-1') FROM acs_all_cells
    UNION ALL SELECT 'acs', 'null', count(*) FILTER (WHERE t IS NULL) FROM acs_all_cells
    UNION ALL SELECT 'acs', 'non_numeric', count(*) FILTER (
        WHERE t IS NOT NULL AND t NOT IN ('-666666666', '-1') AND TRY_CAST(t AS DOUBLE) IS NULL) FROM acs_all_cells
    UNION ALL SELECT 'zillow', 'null', count(*) FILTER (WHERE value IS NULL) FROM zillow_cells
    UNION ALL SELECT 'redfin', 'null', count(*) FILTER (WHERE t IS NULL) FROM redfin_cells
    UNION ALL SELECT 'redfin', 'empty', count(*) FILTER (WHERE t = '') FROM redfin_cells
    UNION ALL SELECT 'redfin', 'NA', count(*) FILTER (WHERE t = 'NA') FROM redfin_cells
)
SELECT feed, token, occurrences FROM tokens WHERE occurrences > 0"""

_CUTOFF = "TIMESTAMPTZ '2026-11-18 00:00:00+00'"
_BEFORE_CUTOFF = {
    "FROM fred_payloads WHERE json_valid(payload)":
        f"FROM (SELECT * FROM fred_payloads WHERE fetched_at < {_CUTOFF}) WHERE json_valid(payload)",
    "FROM bls_responses WHERE json_valid(payload)":
        f"FROM (SELECT * FROM bls_responses WHERE fetched_at < {_CUTOFF}) WHERE json_valid(payload)",
    "FROM acs_responses\n    WHERE http_status = 200":
        f"FROM (SELECT * FROM acs_responses WHERE fetched_at < {_CUTOFF})\n    WHERE http_status = 200",
    "FROM zori_wide z JOIN tracked_zips t":
        f"FROM (SELECT * FROM zori_wide WHERE landed_at < {_CUTOFF}) z JOIN tracked_zips t",
    "FROM redfin_market_tracker r":
        f"FROM (SELECT * FROM redfin_market_tracker WHERE landed_at < {_CUTOFF}) r",
    "DATE '2027-01-01', INTERVAL 1 MONTH": "DATE '2026-11-01', INTERVAL 1 MONTH",
}


def _before_cutoff(ctes: str) -> str:
    for old, new in _BEFORE_CUTOFF.items():
        assert old in ctes, old
        ctes = ctes.replace(old, new)
    return ctes


AFFORDABILITY_RESTATEMENTS = f"""
SELECT coalesce(o.market_id, n.market_id) AS market_id, coalesce(o.observation_date, n.observation_date) AS observation_date,
       o.affordability_index AS old_index, n.affordability_index AS new_index,
       o.affordability_index IS DISTINCT FROM n.affordability_index AS changed
FROM (WITH {_before_cutoff(ALL_CTES)} SELECT market_id, observation_date, affordability_index FROM mart_affordability_index) o
FULL OUTER JOIN (WITH {ALL_CTES} SELECT market_id, observation_date, affordability_index FROM mart_affordability_index) n
  ON o.market_id = n.market_id AND o.observation_date = n.observation_date"""

HOME_PRICE_TO_INCOME = f"""
WITH {ALL_CTES},
priced AS (
    SELECT r.*, m.market_id
    FROM redfin_market_tracker r
    JOIN markets m ON CASE WHEN r.REGION_TYPE = 'metro'
                           THEN length(m.redfin_region_filter) > 0 AND contains(r.REGION, m.redfin_region_filter)
                           ELSE r.PARENT_METRO_REGION = m.market_name END
    WHERE r.PROPERTY_TYPE = 'All Residential' AND r.PERIOD_BEGIN >= '2015-01-01'
),
latest AS (
    SELECT *, TRY_CAST(nullif(MEDIAN_SALE_PRICE, 'NaN') AS DOUBLE) AS price FROM priced
    QUALIFY row_number() OVER (
        PARTITION BY market_id, TABLE_ID, PERIOD_BEGIN ORDER BY landed_at DESC, source_file DESC) = 1
)
SELECT l.market_id, l.TABLE_ID AS table_id, a.observation_date, l.REGION_TYPE AS region_type, l.REGION AS region,
       l.price AS median_sale_price, a.median_household_income, l.price / a.median_household_income AS price_to_income
FROM latest l
JOIN acs_metric_pivot a ON a.market_id = l.market_id AND a.observation_date = CAST(l.PERIOD_BEGIN AS DATE)
WHERE l.price IS NOT NULL AND a.median_household_income <> 0"""

ZIP_RENT_VS_BUY = f"""
WITH {ZILLOW_CTE.replace("zori_wide z JOIN", "zori_wide z LEFT JOIN")},
prices AS (
    SELECT TABLE_ID AS table_id, CAST(PERIOD_BEGIN AS DATE) AS observation_date,
           substr(REGION, strpos(REGION, 'Zip Code: ') + 10) AS zip_code,
           TRY_CAST(nullif(MEDIAN_SALE_PRICE, 'NaN') AS DOUBLE) AS median_sale_price
    FROM redfin_market_tracker
    WHERE REGION_TYPE = 'zip' AND PROPERTY_TYPE = 'All Residential' AND PERIOD_BEGIN >= '2015-01-01' AND REGION IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TABLE_ID, PERIOD_BEGIN ORDER BY landed_at DESC, source_file DESC) = 1
)
SELECT z.region_id, p.table_id, p.observation_date, p.zip_code, z.market_id, z.value AS asking_rent_usd,
       p.median_sale_price, p.median_sale_price / nullif(z.value * 12, 0) AS price_to_rent
FROM zillow_raw z
JOIN prices p ON p.zip_code = z.region_name AND p.observation_date = date_trunc('month', z.observation_date)
WHERE p.median_sale_price IS NOT NULL"""

REFERENCE_SQL = {
    "ingest_fred_observations": INGEST_FRED_OBSERVATIONS,
    "ingest_bls_laus": INGEST_BLS_LAUS,
    "ingest_acs_estimates": INGEST_ACS_ESTIMATES,
    "ingest_zillow_zori": INGEST_ZILLOW_ZORI,
    "ingest_redfin_tracker": INGEST_REDFIN_TRACKER,
    "stg_fred_cpi": STG_FRED_CPI,
    "stg_fred_permits": STG_FRED_PERMITS,
    "stg_bls_laus": STG_BLS_LAUS,
    "stg_zillow_zori": STG_ZILLOW_ZORI,
    "stg_redfin": STG_REDFIN,
    "stg_acs_estimates": STG_ACS_ESTIMATES,
    "month_spine": MONTH_SPINE,
    "zip_median_rent": ZIP_MEDIAN_RENT,
    "bls_metric_pivot": BLS_METRIC_PIVOT,
    "acs_metric_pivot": ACS_METRIC_PIVOT,
    "redfin_metric_pivot": REDFIN_METRIC_PIVOT,
    "mart_monthly_housing_metrics": MART_MONTHLY_HOUSING_METRICS,
    "mart_rent_burden": MART_RENT_BURDEN,
    "mart_supply_demand": MART_SUPPLY_DEMAND,
    "mart_affordability_index": MART_AFFORDABILITY_INDEX,
    "affordability_custom_weights": AFFORDABILITY_CUSTOM_WEIGHTS,
    "monthly_refresh": MART_AFFORDABILITY_INDEX,
    "stream_fred_upserts": INGEST_FRED_OBSERVATIONS,
    "stream_tracker_upserts": INGEST_REDFIN_TRACKER,
    "api_monthly_metrics": MART_MONTHLY_HOUSING_METRICS,
    "api_rent_burden": MART_RENT_BURDEN,
    "api_supply_demand": MART_SUPPLY_DEMAND,
    "api_affordability": MART_AFFORDABILITY_INDEX,
    "api_summary": API_SUMMARY,
    "overview_kpis": OVERVIEW_KPIS,
    "rent_vs_cpi_rebased": RENT_VS_CPI_REBASED,
    "rent_trends_yoy": RENT_TRENDS_YOY,
    "labor_vs_rent_yoy": LABOR_VS_RENT_YOY,
    "chart_series": CHART_SERIES,
    "burdened_months": BURDENED_MONTHS,
    "burden_share_by_market": BURDEN_SHARE_BY_MARKET,
    "market_coverage_report": MARKET_COVERAGE_REPORT,
    "market_affordability_ranking": MARKET_AFFORDABILITY_RANKING,
    "forward_fill_metrics": FORWARD_FILL_METRICS,
    "same_month_last_year_rent": SAME_MONTH_LAST_YEAR_RENT,
    "trailing_12m_permits": TRAILING_12M_PERMITS,
    "latest_nonnull_metrics": LATEST_NONNULL_METRICS,
    "rejected_landings": REJECTED_LANDINGS,
    "zori_long_all_zips": ZORI_LONG_ALL_ZIPS,
    "redfin_long_all_regions": REDFIN_LONG_ALL_REGIONS,
    "allow_list_coverage": ALLOW_LIST_COVERAGE,
    "fred_revision_history": FRED_REVISION_HISTORY,
    "nonempty_feed_guard": NONEMPTY_FEED_GUARD,
    "staging_not_null_checks": STAGING_NOT_NULL_CHECKS,
    "mart_not_null_checks": MART_NOT_NULL_CHECKS,
    "accepted_values_checks": ACCEPTED_VALUES_CHECKS,
    "mart_unique_dates": MART_UNIQUE_DATES,
    "declared_checks_report": DECLARED_CHECKS_REPORT,
    "source_freshness": SOURCE_FRESHNESS,
    "ingest_statistics": INGEST_STATISTICS,
    "validate_raw_observations": VALIDATE_RAW_OBSERVATIONS,
    "ingest_all_feeds": INGEST_ALL_FEEDS,
    "missing_value_tokens": MISSING_VALUE_TOKENS,
    "affordability_restatements": AFFORDABILITY_RESTATEMENTS,
    "home_price_to_income": HOME_PRICE_TO_INCOME,
    "zip_rent_vs_buy": ZIP_RENT_VS_BUY,
}


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return dict(REFERENCE_SQL)
