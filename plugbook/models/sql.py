"""The one model with a closed form, as plain SQL in DuckDB's dialect. The tests compare the two."""

COUNTY_FLEET_FORECAST = """
WITH dates AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS t, count(*) OVER () AS latest
    FROM (SELECT DISTINCT extract_date FROM vehicle_extracts)),
series AS (
    SELECT state, county, t, latest, count(*) FILTER (e.extract_date = d.extract_date) AS cars
    FROM vehicle_extracts e, dates d WHERE latest >= 3 GROUP BY ALL)
SELECT state, county, max(cars) FILTER (t = latest) AS latest_cars,
    greatest(0, regr_intercept(cars, t) FILTER (t < latest) + regr_slope(cars, t) FILTER (t < latest) * latest)
        AS backtest_cars,
    greatest(0, regr_intercept(cars, t) + regr_slope(cars, t) * (latest + 1)) AS forecast_cars
FROM series GROUP BY state, county, latest
"""
