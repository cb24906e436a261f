"""The exact history reports as plain SQL, in DuckDB's dialect. The tests compare each query with its statement."""

from __future__ import annotations

from plugbook.schema import ATTRIBUTE_COLUMNS, COLUMNS
from plugbook.sources.sql import VEHICLE_COLUMNS, comma_join, utc_date

_CHANGES_CTE = """
changes AS (
    SELECT DISTINCT *, change_type IS NOT DISTINCT FROM 'remove' AS removed FROM registration_feed
    WHERE dol_vehicle_id IS NOT NULL AND changed_at IS NOT NULL)
"""

_EXTRACT_DATES_CTE = """
dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT extract_date FROM vehicle_extracts))
"""

_UNCHANGED_PREDICATE = " AND ".join(
    f"{name} IS NOT DISTINCT FROM lag({name}) OVER vehicle"
    for name in ATTRIBUTE_COLUMNS
)

REGISTRATION_HISTORY = f"""
WITH {_CHANGES_CTE},
counted AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id, changed_at ORDER BY change_id DESC) = 1),
turning_points AS (
    SELECT * FROM counted WINDOW vehicle AS (PARTITION BY dol_vehicle_id ORDER BY changed_at)
    QUALIFY removed OR lag(removed, 1, true) OVER vehicle OR NOT ({_UNCHANGED_PREDICATE}))
SELECT dol_vehicle_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at) AS valid_to, {comma_join(ATTRIBUTE_COLUMNS)}
FROM turning_points QUALIFY NOT removed
"""

COUNTY_MOVE_FLOWS = f"""
WITH {_CHANGES_CTE},
steps AS (
    SELECT dol_vehicle_id, lag(state) OVER vehicle AS from_state, lag(county) OVER vehicle AS from_county,
        state AS to_state, county AS to_county, removed OR lag(removed) OVER vehicle AS interrupted
    FROM changes WINDOW vehicle AS (PARTITION BY dol_vehicle_id ORDER BY changed_at, change_id))
SELECT from_state, from_county, to_state, to_county, count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles
FROM steps
WHERE NOT interrupted AND from_state || from_county || to_state || to_county IS NOT NULL
    AND (from_state <> to_state OR from_county <> to_county)
GROUP BY ALL
"""

MONTHLY_FLEET_SIZE = f"""
WITH {_CHANGES_CTE},
dated AS (SELECT *, date_trunc('month', {utc_date("changed_at")})::DATE AS month FROM changes),
month_ends AS (
    SELECT month_start, state, removed
    FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT month_start, state, count(*) AS num_cars FROM month_ends WHERE NOT removed GROUP BY ALL
"""

EXTRACT_DIFF = f"""
WITH {_EXTRACT_DATES_CTE},
contents AS (
    SELECT extract_date, dol_vehicle_id, list_sort(list(DISTINCT struct_pack({VEHICLE_COLUMNS}))) AS content
    FROM vehicle_extracts WHERE dol_vehicle_id IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT d.extract_date, dol_vehicle_id, content AS previous_content
    FROM contents c JOIN dates d ON d.previous_date = c.extract_date)
SELECT extract_date, dol_vehicle_id, previous_date,
    CASE WHEN previous_content IS NULL THEN 'added' WHEN content IS NULL THEN 'removed' ELSE 'changed' END AS difference
FROM contents FULL JOIN earlier USING (extract_date, dol_vehicle_id) JOIN dates USING (extract_date)
WHERE previous_date IS NOT NULL AND content IS DISTINCT FROM previous_content
"""

_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT extract_date, '{name}' AS column_name, count(*) AS num_rows, count(*) - count({name}) AS null_values
    FROM vehicle_extracts GROUP BY extract_date""" for name in COLUMNS)

EXTRACT_NULL_DRIFT = f"""
WITH {_EXTRACT_DATES_CTE}, counts AS ({_NULL_COUNTS})
SELECT c.*, c.null_values / c.num_rows AS null_share, p.null_values / p.num_rows AS previous_share,
    coalesce(20 * (c.null_values * p.num_rows - p.null_values * c.num_rows) > c.num_rows * p.num_rows, false) AS alert
FROM counts c JOIN dates d ON d.extract_date = c.extract_date
LEFT JOIN counts p ON p.extract_date = d.previous_date AND p.column_name = c.column_name
"""

POSTAL_LEADER_CHANGES = f"""
WITH {_EXTRACT_DATES_CTE},
counts AS (SELECT extract_date, postal_code, make, model, count(*) AS popularity FROM vehicle_extracts GROUP BY ALL),
leaders AS (
    SELECT * FROM counts QUALIFY count(*) OVER (PARTITION BY extract_date, postal_code ORDER BY popularity DESC) = 1)
SELECT c.*, p.make AS previous_make, p.model AS previous_model, p.popularity AS previous_popularity
FROM leaders c JOIN dates d ON d.extract_date = c.extract_date
JOIN leaders p ON p.extract_date = d.previous_date AND p.postal_code IS NOT DISTINCT FROM c.postal_code
WHERE c.make IS DISTINCT FROM p.make OR c.model IS DISTINCT FROM p.model
"""

FLEET_RETENTION = """
WITH firsts AS (SELECT dol_vehicle_id, min(extract_date) AS first_listed FROM vehicle_extracts GROUP BY ALL),
cohorts AS (SELECT first_listed, count(dol_vehicle_id) AS cohort_size FROM firsts GROUP BY ALL)
SELECT first_listed, extract_date, count(DISTINCT dol_vehicle_id) AS vehicles, vehicles / cohort_size AS share
FROM vehicle_extracts JOIN firsts USING (dol_vehicle_id) JOIN cohorts USING (first_listed)
GROUP BY first_listed, extract_date, cohort_size
"""
