"""The exact checks as plain SQL, in DuckDB's dialect. The tests compare each query with its statement."""

from __future__ import annotations

from plugbook.reports.sql import LOCATED_VEHICLES
from plugbook.schema import ATTRIBUTE_COLUMNS, COLUMNS, HEADERS, INTEGER_COLUMNS
from plugbook.sources.sql import (
    ANY_OVERFLOW,
    ARCHIVED_FILES_CTE,
    WHITESPACE_PATTERN,
    UPLOADED_FILES_CTE,
    parse_integer,
    is_integer_text,
    comma_join,
    overflows,
    null_safe_equals,
    typed_columns,
)

HEADER_DRIFT_AUDIT = f"""
WITH {ARCHIVED_FILES_CTE},
compared AS (
    SELECT *, [{comma_join(f"'{header}'" for header in HEADERS)}] AS expected,
        list_filter(header, lambda name, i: list_position(header, name) = i) AS names
    FROM headers)
SELECT file_id,
    list_filter(expected, lambda name: NOT list_contains(header, name)) AS missing,
    list_filter(names, lambda name: NOT list_contains(expected, name)) AS unknown,
    list_filter(names, lambda name: len(list_filter(header, lambda other: other = name)) > 1) AS repeated,
    list_filter(names, lambda name: list_contains(expected, name))
        <> list_filter(expected, lambda name: list_contains(header, name)) AS reordered,
    header = expected AS as_expected
FROM compared
"""

LINE_RECORD_RECONCILIATION = f"""
WITH {ARCHIVED_FILES_CTE},
marked AS (
    SELECT file_id, line, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS continues
    FROM csv_lines),
counted AS (
    SELECT file_id, count(*) - 1 AS csv_rows,
        greatest(count(*) FILTER (NOT continues AND line <> '') - 1, 0) AS data_records,
        count(*) FILTER (NOT continues AND line = '') AS empty_lines, count(*) FILTER (continues) AS continuation_lines
    FROM marked GROUP BY file_id)
SELECT c.*, count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records, csv_rows = data_records AS matches
FROM counted c LEFT JOIN records USING (file_id) GROUP BY ALL
"""

LOADER_PARITY_CHECK = f"""
WITH {ARCHIVED_FILES_CTE}
SELECT t.file_id, count(*) FILTER (l.fault) = 0 AS lenient_ok, count(*) FILTER (s.fault) = 0 AS strict_ok,
    CASE WHEN lenient_ok AND strict_ok THEN count(*) FILTER (NOT ({null_safe_equals("l", "s", COLUMNS)})) END AS differing_records
FROM texts t LEFT JOIN lenient_rows l ON l.file_id = t.file_id
LEFT JOIN strict_rows s ON s.file_id = l.file_id AND s.record_no = l.record_no
GROUP BY t.file_id
"""

RESENT_FILE_DETECTION = """
WITH contents AS (SELECT file_id, list(line ORDER BY line_no) AS lines FROM csv_lines GROUP BY file_id)
SELECT file_id, first_value(file_id) OVER copies AS original_file_id,
    file_name = first_value(file_name) OVER copies AS same_name, len(lines) AS num_lines
FROM contents JOIN csv_files USING (file_id)
WINDOW copies AS (PARTITION BY lines ORDER BY received_at, file_id)
QUALIFY file_id <> original_file_id
"""

SENDER_SCORECARD = f"""
SELECT sender, count(*) AS files, sum(coalesce(data_records, 0))::BIGINT AS data_records,
    count(*) FILTER (NOT as_expected) AS odd_header_files, count(*) FILTER (matches IS NOT TRUE) AS mismatched_files,
    count(*) FILTER (NOT lenient_ok) AS overflowing_files, count(original_file_id) AS resent_files
FROM csv_files
LEFT JOIN ({HEADER_DRIFT_AUDIT}) USING (file_id) LEFT JOIN ({LINE_RECORD_RECONCILIATION}) USING (file_id)
LEFT JOIN ({LOADER_PARITY_CHECK}) USING (file_id) LEFT JOIN ({RESENT_FILE_DETECTION}) USING (file_id)
GROUP BY sender
"""

SOURCE_LINE_COUNT = f"WITH {UPLOADED_FILES_CTE} SELECT file_id AS upload_id, num_lines - 1 AS csv_rows FROM texts"

# The bytes are spelt as hex pairs, with CRLF as the single token NL.
UPLOAD_PREFLIGHT = r"""
WITH spelt AS (
    SELECT *, replace(regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0D 0A ', 'NL ') AS bytes FROM csv_uploads)
SELECT upload_id, octet_length(content) AS size_bytes, try(decode(content)) IS NOT NULL AS valid_utf8,
    starts_with(bytes, 'EF BB BF') AS has_bom,
    CASE contains(bytes, 'NL')::INTEGER * 4 + contains(bytes, '0A')::INTEGER * 2 + contains(bytes, '0D')::INTEGER
        WHEN 0 THEN 'none' WHEN 1 THEN 'cr' WHEN 2 THEN 'lf' WHEN 4 THEN 'crlf' ELSE 'mixed' END AS line_ending,
    regexp_matches(bytes, '(NL|0A|0D) $') AS ends_with_break,
    len(list_filter(regexp_split_to_array(bytes, 'NL|0A|0D'),
        lambda line: len(regexp_extract_all(line, '22')) % 2 = 1)) AS odd_quote_lines
FROM spelt
"""

CONVERSION_LOSS_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (coalesce({name}, '') = '') AS empty_values,
        count({parse_integer(name)}) AS converted_values, count(*) FILTER ({overflows(name)}) AS overflow_values,
        count(*) FILTER ({name} <> '' AND NOT {is_integer_text(name)}) AS unparsable_values
    FROM raw_registrations""" for name in INTEGER_COLUMNS)

_TYPE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} <> '') AS filled_values,
        count(*) FILTER (try_cast({name} AS INTEGER)::VARCHAR = {name}) AS int_values,
        count(*) FILTER (try_cast({name} AS BIGINT)::VARCHAR = {name}) AS bigint_values,
        count(*) FILTER (regexp_full_match({name}, '0[0-9]+')) AS leading_zero_values
    FROM raw_registrations""" for name in COLUMNS)

COLUMN_TYPE_INFERENCE = f"""
SELECT *, CASE WHEN filled_values = 0 THEN 'string' WHEN int_values * 20 >= filled_values * 19 THEN 'int'
    WHEN bigint_values * 20 >= filled_values * 19 THEN 'bigint' ELSE 'string' END AS suggested_type
FROM ({_TYPE_COUNTS})
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS num_rows, count(*) - count({name}) AS null_values,
        count(DISTINCT {name}) AS distinct_values, min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
        max(length({name}::VARCHAR))::INTEGER AS max_length
    FROM electric_vehicles""" for name in COLUMNS)

_BAD_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS bad_value FROM located WHERE {name} IS NOT NULL AND {is_bad}"
    for name, is_bad in {
        "vin": "NOT regexp_full_match(vin, '[A-Z0-9]{10}')",
        "postal_code": "NOT regexp_full_match(postal_code, '[0-9]{5}')",
        "census_tract": "NOT regexp_full_match(census_tract, '[0-9]{11}')",
        "vehicle_location": "NOT is_valid",
        "electric_range": "electric_range < 0",
        "base_msrp": "base_msrp < 0",
    }.items()
)

VALUE_FORMAT_CHECK = f"WITH {LOCATED_VEHICLES} SELECT *, count(*) AS num_rows FROM ({_BAD_VALUES}) GROUP BY ALL"

_DIFFERING_COLUMNS = comma_join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ATTRIBUTE_COLUMNS
)

REPEATED_VEHICLE_IDS = f"""
SELECT dol_vehicle_id, count(*) AS num_rows, count(DISTINCT ({comma_join(ATTRIBUTE_COLUMNS)})) AS num_versions,
    list_filter([{_DIFFERING_COLUMNS}], lambda name: name IS NOT NULL) AS differing_columns
FROM electric_vehicles WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id HAVING count(*) > 1
"""

STAGED_VS_STORED_CHECK = f"""
WITH staged AS (SELECT record_id, {typed_columns()}, {ANY_OVERFLOW} AS overflow FROM raw_registrations)
SELECT record_id, dol_vehicle_id, CASE
    WHEN overflow THEN 'overflow'
    WHEN dol_vehicle_id IS NULL THEN 'no_id'
    WHEN NOT EXISTS (SELECT 1 FROM electric_vehicles v WHERE v.dol_vehicle_id = s.dol_vehicle_id) THEN 'new'
    WHEN EXISTS (SELECT 1 FROM electric_vehicles v WHERE {null_safe_equals("v", "s", COLUMNS)}) THEN 'stored'
    ELSE 'changed' END AS outcome
FROM staged s
"""

NAME_VARIANT_GROUPS = f"""
WITH spellings AS (
    SELECT column_name, spelling,
        trim(regexp_replace(lower(nfc_normalize(spelling)), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS normal_form,
        count(*) AS num_rows
    FROM electric_vehicles UNPIVOT (spelling FOR column_name IN (city, make, model)) GROUP BY ALL)
SELECT *, (sum(num_rows) OVER variants)::BIGINT AS group_rows FROM spellings
WINDOW variants AS (PARTITION BY column_name, normal_form) QUALIFY count(*) OVER variants > 1
"""

VIN_MODEL_BACKFILL = """
WITH votes AS (
    SELECT vin, model, count(*) AS votes, sum(count(*)) OVER (PARTITION BY vin) AS witnesses
    FROM electric_vehicles WHERE model IS NOT NULL GROUP BY vin, model),
verdicts AS (
    SELECT vin, max(witnesses) AS witnesses, max(model) FILTER (votes * 2 > witnesses) AS filled_model
    FROM votes GROUP BY vin)
SELECT dol_vehicle_id, v.vin, make, coalesce(witnesses, 0)::BIGINT AS witnesses, filled_model
FROM electric_vehicles v LEFT JOIN verdicts ON verdicts.vin = v.vin WHERE model IS NULL
"""
