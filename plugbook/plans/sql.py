"""Reference queries for the batch jobs' output, in DuckDB SQL. The tests compare each job with its query."""

from __future__ import annotations

from plugbook.reports.sql import (
    CARS_BY_MODEL_YEAR,
    CARS_PER_CITY,
    LOCATED_VEHICLES,
    TOP_3_VEHICLES,
    TOP_VEHICLE_BY_POSTAL_CODE,
)
from plugbook.schema import COLUMNS, INTEGER_COLUMNS
from plugbook.sources.sql import (
    ANY_OVERFLOW,
    LATEST_CHANGES_CTE,
    WHITESPACE_PATTERN,
    UPLOADED_FILES_CTE,
    VEHICLE_COLUMNS,
    is_invalid_integer,
    comma_join,
    null_safe_equals,
    typed_columns,
)

STORED_VEHICLES = f"SELECT {VEHICLE_COLUMNS} FROM electric_vehicles"

CONVERTED_RECORDS = f"SELECT record_id, {typed_columns()}, {ANY_OVERFLOW} AS overflow FROM raw_registrations"

RAW_RECORDS_WITH_NULLS = f"""
SELECT record_id, {comma_join(f"nullif({name}, '') AS {name}" for name in COLUMNS)} FROM raw_registrations
"""

UPLOAD_OUTCOMES = f"""
WITH {UPLOADED_FILES_CTE}
SELECT file_id AS upload_id, num_lines - 1 AS csv_rows,
    CASE WHEN failed THEN 0 ELSE coalesce(data_records, 0) END AS table_rows,
    CASE WHEN text IS NULL THEN 'bad_encoding' WHEN failed THEN 'failed' WHEN csv_rows <> table_rows THEN 'mismatch'
        ELSE 'ok' END AS status
FROM texts LEFT JOIN tallies USING (file_id)
"""

RECONCILED_UPLOADS = f"""
SELECT upload_id::VARCHAR AS file_id, csv_rows, table_rows, csv_rows IS NOT DISTINCT FROM table_rows AS matches
FROM ({UPLOAD_OUTCOMES})
"""

_BAD_COLUMNS = comma_join(
    f"CASE WHEN {is_invalid_integer(name)} THEN '{name}' END"
    for name in INTEGER_COLUMNS
)

RECORD_DESTINATIONS = f"""
SELECT record_id, CASE WHEN len(bad_columns) = 0 THEN 'table' ELSE 'quarantine' END AS destination, bad_columns
FROM (SELECT *, list_filter([{_BAD_COLUMNS}], lambda name: name IS NOT NULL) AS bad_columns FROM raw_registrations)
"""

MERGED_VEHICLES = f"""
WITH {LATEST_CHANGES_CTE}
SELECT {VEHICLE_COLUMNS} FROM electric_vehicles ANTI JOIN latest USING (dol_vehicle_id)
UNION ALL SELECT {VEHICLE_COLUMNS} FROM registered
"""

CITY_COUNTS_BY_STAGE = f"""
WITH {LATEST_CHANGES_CTE},
appended AS (
    {STORED_VEHICLES}
    UNION ALL SELECT {VEHICLE_COLUMNS} FROM ({CONVERTED_RECORDS}) QUALIFY NOT bool_or(overflow) OVER ()),
merged AS (SELECT city FROM appended ANTI JOIN latest USING (dol_vehicle_id) UNION ALL SELECT city FROM registered)
SELECT stage, city, count(*) AS num_electric_cars
FROM (
    SELECT 'loaded' AS stage, city FROM electric_vehicles UNION ALL SELECT 'appended', city FROM appended
    UNION ALL SELECT 'merged', city FROM merged UNION ALL SELECT 'reopened', city FROM merged)
GROUP BY ALL
"""

# Surrogate key values are unspecified, so they are omitted.
FACTS_WITHOUT_KEYS = f"""
SELECT extract_date, {VEHICLE_COLUMNS},
    min(extract_date) OVER (PARTITION BY vin, model_year, make, model, electric_vehicle_type, cafv_eligibility,
        electric_range, base_msrp) AS vehicle_since,
    min(extract_date) OVER (PARTITION BY state, county, city, postal_code, legislative_district, vehicle_location,
        electric_utility, census_tract) AS place_since,
    count(*) AS num_rows
FROM vehicle_extracts GROUP BY extract_date, {VEHICLE_COLUMNS}
"""

RELOADED_VEHICLES = f"""
SELECT {VEHICLE_COLUMNS} FROM vehicle_extracts WHERE extract_date = (SELECT max(extract_date) FROM vehicle_extracts)
UNION ALL {STORED_VEHICLES} WHERE NOT EXISTS (SELECT 1 FROM vehicle_extracts)
"""

DISTINCT_VEHICLES = (
    f"SELECT {VEHICLE_COLUMNS}, count(*) AS copies FROM electric_vehicles GROUP BY ALL"
)

UPDATED_POSTAL_COUNTS = """
SELECT postal_code, make, model, count(*) FILTER (stored) AS previous_cars, count(*) FILTER (NOT stored) AS added_cars,
    count(*) AS popularity
FROM (
    SELECT postal_code, make, model, true AS stored FROM electric_vehicles
    UNION ALL SELECT nullif(postal_code, ''), nullif(make, ''), nullif(model, ''), false FROM raw_registrations)
GROUP BY ALL
"""

WRITTEN_YEARS = f"SELECT * FROM ({CARS_BY_MODEL_YEAR}) WHERE model_year IS NOT NULL"

STACKED_REPORTS = f"""
SELECT report, city, postal_code, model_year, place, make, model,
    coalesce(num_electric_cars, popularity, num_cars) AS cars
FROM (
    SELECT 'city' AS report, * FROM ({CARS_PER_CITY})
    UNION ALL BY NAME SELECT 'top3' AS report, * FROM ({TOP_3_VEHICLES})
    UNION ALL BY NAME SELECT 'postal' AS report, * FROM ({TOP_VEHICLE_BY_POSTAL_CODE})
    UNION ALL BY NAME SELECT 'year' AS report, * FROM ({WRITTEN_YEARS}))
"""

REPORT_SHAPES = f"""
SELECT 'city' AS report, count(*) AS num_rows, 2 AS num_columns FROM ({CARS_PER_CITY})
UNION ALL SELECT 'top3', count(*), 3 FROM ({TOP_3_VEHICLES})
UNION ALL SELECT 'postal', count(*), 4 FROM ({TOP_VEHICLE_BY_POSTAL_CODE})
UNION ALL SELECT 'year', count(*), 2 FROM ({CARS_BY_MODEL_YEAR})
"""

LATEST_COUNT_PER_YEAR = """
SELECT model_year, count(*) AS num_cars, extract_date FROM vehicle_extracts WHERE model_year IS NOT NULL
GROUP BY model_year, extract_date QUALIFY extract_date = max(extract_date) OVER (PARTITION BY model_year)
"""

_USUAL_NAMES = comma_join(
    f"(SELECT usual FROM spellings WHERE column_name = '{name}' AND spelling = stored.{name}) AS {name}"
    for name in ("city", "make", "model")
)
_CHANGED_COLUMNS = comma_join(
    f"CASE WHEN {name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in COLUMNS
)

CURATED_VEHICLES = f"""
WITH {LOCATED_VEHICLES},
merged AS (SELECT {VEHICLE_COLUMNS}, is_valid, count(*) AS copies FROM located GROUP BY ALL),
forms AS (
    SELECT column_name, spelling, count(*) AS num_rows,
        trim(regexp_replace(lower(nfc_normalize(spelling)), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS form
    FROM merged UNPIVOT (spelling FOR column_name IN (city, make, model)) GROUP BY ALL),
spellings AS (
    SELECT *, CASE WHEN form <> '' THEN first(spelling) OVER variants END AS usual FROM forms
    WINDOW variants AS (PARTITION BY column_name, form ORDER BY num_rows DESC, spelling)),
unified AS (
    SELECT stored, * REPLACE (
        CASE WHEN regexp_full_match(vin, '[A-Z0-9]{{10}}') THEN vin END AS vin,
        CASE WHEN regexp_full_match(postal_code, '[0-9]{{5}}') THEN postal_code END AS postal_code,
        CASE WHEN is_valid THEN vehicle_location END AS vehicle_location,
        CASE WHEN electric_range >= 0 THEN electric_range END AS electric_range,
        CASE WHEN base_msrp >= 0 THEN base_msrp END AS base_msrp,
        {_USUAL_NAMES})
    FROM merged stored),
majorities AS (
    SELECT vin, model AS filled_model FROM unified WHERE model IS NOT NULL GROUP BY vin, model
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY vin)),
filled AS (SELECT * REPLACE (coalesce(model, filled_model) AS model) FROM unified LEFT JOIN majorities USING (vin))
SELECT {VEHICLE_COLUMNS}, copies, list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS repaired_columns
FROM filled
"""

RECONCILED_EXTRACTS = f"""
WITH cut_offs AS (
    SELECT DISTINCT extract_date, epoch_us(extract_date + INTERVAL 1 DAY) AS cut_off FROM vehicle_extracts),
deciding AS (
    SELECT * FROM cut_offs JOIN registration_feed ON epoch_us(changed_at) < cut_off
    WHERE dol_vehicle_id IN (SELECT dol_vehicle_id FROM vehicle_extracts)
    QUALIFY row_number() OVER (PARTITION BY extract_date, dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1),
listed AS (
    SELECT DISTINCT extract_date, dol_vehicle_id, true AS is_listed
    FROM vehicle_extracts WHERE dol_vehicle_id IS NOT NULL),
agreeing AS (
    SELECT DISTINCT d.extract_date, d.change_id, true AS is_equal
    FROM deciding d JOIN vehicle_extracts e ON {null_safe_equals("d", "e", ["extract_date", *COLUMNS])})
SELECT extract_date, dol_vehicle_id, change_id, epoch_us(published_at) >= cut_off AS published_late, CASE
    WHEN change_id IS NULL THEN 'no_change'
    WHEN change_type = 'remove' THEN CASE WHEN is_listed THEN 'not_removed' ELSE 'agrees' END
    WHEN is_listed IS NULL THEN 'missing'
    WHEN is_equal THEN 'agrees'
    ELSE 'differs' END AS outcome
FROM listed FULL JOIN deciding USING (extract_date, dol_vehicle_id) LEFT JOIN agreeing USING (extract_date, change_id)
"""
