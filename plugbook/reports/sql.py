"""The exact reports as plain SQL, in DuckDB's dialect. The tests compare each query with its statement."""

from __future__ import annotations

from plugbook.sources.sql import WHITESPACE_PATTERN

_POPULARITY_ORDER = "popularity DESC, make NULLS LAST, model NULLS LAST"
_NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"

CARS_PER_CITY = (
    "SELECT city, count(*) AS num_electric_cars FROM electric_vehicles GROUP BY city"
)

CARS_BY_MODEL_YEAR = (
    "SELECT model_year, count(*) AS num_cars FROM electric_vehicles GROUP BY model_year"
)

VEHICLE_POPULARITY = (
    "SELECT make, model, count(*) AS popularity FROM electric_vehicles GROUP BY ALL"
)

POSTAL_VEHICLE_POPULARITY = """
SELECT postal_code, make, model, count(*) AS popularity FROM electric_vehicles GROUP BY ALL
"""

TABLE_ROW_COUNT = "SELECT count(*) AS table_rows FROM electric_vehicles"

TOP_3_VEHICLES = f"""
SELECT * FROM (SELECT (row_number() OVER (ORDER BY {_POPULARITY_ORDER}))::INTEGER AS place, * FROM ({VEHICLE_POPULARITY}))
WHERE place <= 3
"""

TOP_VEHICLE_BY_POSTAL_CODE = f"""
SELECT DISTINCT ON (postal_code) * FROM ({POSTAL_VEHICLE_POPULARITY}) ORDER BY postal_code, {_POPULARITY_ORDER}
"""

CARS_BY_REGION_ROLLUP = """
SELECT CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END
    AS level, state, county, city, count(*) AS num_electric_cars
FROM electric_vehicles GROUP BY ROLLUP (state, county, city)
"""

TOP_VEHICLES_PER_CITY = """
SELECT *, (rank() OVER (PARTITION BY state, city ORDER BY popularity DESC))::INTEGER AS place,
    popularity / sum(popularity) OVER (PARTITION BY state, city) AS share
FROM (SELECT state, city, make, model, count(*) AS popularity FROM electric_vehicles GROUP BY ALL)
QUALIFY place <= 3
"""

COUNTY_MODEL_YEAR_GROWTH = """
WITH counts AS (
    SELECT state, county, model_year, count(*) AS num_cars FROM electric_vehicles
    WHERE model_year IS NOT NULL GROUP BY ALL)
SELECT c.*, sum(e.num_cars)::BIGINT AS cumulative_cars,
    c.num_cars / sum(e.num_cars) FILTER (e.model_year = c.model_year::BIGINT - 1) AS growth_factor
FROM counts c JOIN counts e
    ON c.state IS NOT DISTINCT FROM e.state AND c.county IS NOT DISTINCT FROM e.county AND e.model_year <= c.model_year
GROUP BY c.state, c.county, c.model_year, c.num_cars
"""

DISTRICT_ELIGIBILITY_MIX = """
SELECT *, qualifying_cars / nullif(qualifying_cars + short_range_cars, 0) AS qualifying_share FROM (
    SELECT state, legislative_district, count(*) AS num_cars,
        count(*) FILTER (electric_vehicle_type = 'Battery only') AS battery_cars,
        count(*) FILTER (electric_vehicle_type = 'Plug-in hybrid') AS hybrid_cars,
        count(*) FILTER (cafv_eligibility = 'Qualifies') AS qualifying_cars,
        count(*) FILTER (cafv_eligibility = 'Range too short') AS short_range_cars,
        count(*) FILTER (cafv_eligibility = 'Not assessed') AS unassessed_cars
    FROM electric_vehicles GROUP BY ALL)
"""

CARS_PER_UTILITY = f"""
WITH lists AS (
    SELECT list_distinct(list_transform(string_split(electric_utility, '|'),
        lambda piece: nullif(regexp_replace(piece, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), ''))) AS utilities
    FROM electric_vehicles)
SELECT utility, count(*) AS num_cars, count(*) FILTER (sharers = 1) AS sole_cars, fsum(1 / sharers) AS apportioned_cars
FROM (SELECT unnest(utilities) AS utility, len(utilities) AS sharers FROM lists) GROUP BY utility
"""

LINKED_PLACE_GROUPS = """
WITH RECURSIVE counts AS (
    SELECT postal_code, state, city, count(*) AS cars FROM electric_vehicles
    WHERE postal_code IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
codes AS (SELECT postal_code, sum(cars) AS code_cars FROM counts GROUP BY postal_code),
links AS (SELECT * FROM counts JOIN codes USING (postal_code) WHERE cars * 20 >= code_cars),
reached(postal_code, other) AS (
    SELECT postal_code, postal_code FROM codes
    UNION
    SELECT r.postal_code, b.postal_code FROM reached r
    JOIN links a ON a.postal_code = r.other JOIN links b ON a.state = b.state AND a.city = b.city)
SELECT r.postal_code, min(other) AS group_id, count(*) AS group_codes, sum(code_cars)::BIGINT AS group_cars
FROM reached r JOIN codes c ON c.postal_code = r.other GROUP BY r.postal_code
"""

MAKE_SHARE_BY_MODEL_YEAR = """
WITH shares AS (
    SELECT *, num_cars / sum(num_cars) OVER (PARTITION BY model_year) AS share FROM (
        SELECT model_year, make, count(*) AS num_cars FROM electric_vehicles WHERE model_year IS NOT NULL GROUP BY ALL))
SELECT s.*, CASE WHEN s.model_year::BIGINT - 1 IN (SELECT model_year FROM shares) THEN coalesce(p.share, 0) END
    AS previous_share
FROM shares s LEFT JOIN shares p ON p.model_year = s.model_year::BIGINT - 1 AND p.make IS NOT DISTINCT FROM s.make
"""

RANGE_BY_VEHICLE = """
SELECT make, model, model_year, count(*) AS num_cars, count(miles) AS assessed_cars, min(miles) AS min_range,
    median(miles::DOUBLE) AS median_range, max(miles) AS max_range, avg(base_msrp) FILTER (base_msrp > 0) AS mean_msrp
FROM (SELECT *, CASE WHEN electric_range > 0 THEN electric_range END AS miles FROM electric_vehicles) GROUP BY ALL
"""

# Every registration, with `longitude` and `latitude` if its location is a valid point.
LOCATED_VEHICLES = rf"""
written AS (
    SELECT *,
        try_cast(regexp_extract(vehicle_location, '^POINT \({_NUMBER_PATTERN} {_NUMBER_PATTERN}\)$', 1) AS DECIMAL(38, 30)) AS lon,
        try_cast(regexp_extract(vehicle_location, '^POINT \({_NUMBER_PATTERN} {_NUMBER_PATTERN}\)$', 2) AS DECIMAL(38, 30)) AS lat,
        coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS is_valid
    FROM electric_vehicles),
located AS (
    SELECT *, CASE WHEN is_valid THEN lon END AS longitude, CASE WHEN is_valid THEN lat END AS latitude FROM written)
"""

LOCATION_GRID_DENSITY = f"""
WITH {LOCATED_VEHICLES}
SELECT floor(longitude * 10)::INTEGER AS cell_x, floor(latitude * 10)::INTEGER AS cell_y, count(*) AS num_cars
FROM located GROUP BY ALL
"""

CARS_WITHIN_RADIUS = f"""
WITH {LOCATED_VEHICLES},
points AS (
    SELECT vehicle_location, radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat, count(*) AS num_cars
    FROM located WHERE is_valid GROUP BY ALL)
SELECT a.vehicle_location, a.num_cars, sum(b.num_cars)::BIGINT AS nearby_cars
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE 2 * 6371 * asin(least(1, sqrt(
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 5
GROUP BY ALL
"""

POPULAR_VEHICLE_YEARS = """
SELECT make, model, model_year, count(*) AS popularity FROM electric_vehicles
GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM electric_vehicles)
"""
