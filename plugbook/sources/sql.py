"""Building blocks for the reference SQL that defines each query's expected result.

The SQL uses the DuckDB dialect and refers to each dataset by name. It favours obvious correctness
over scalability: for example, each CSV file is handled as a single string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import LongType

from plugbook.schema import COLUMNS, FIELDS, INTEGER_COLUMNS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
VEHICLE_COLUMNS = ", ".join(COLUMNS)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def null_safe_equals(left: str, right: str, columns: Iterable[str]) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def is_integer_text(text_expr: str, strict: bool = False) -> str:
    pattern = (
        "[+-]?[0-9]+"
        if strict
        else f"{WHITESPACE_PATTERN}*[+-]?[0-9]+(_[0-9]+)*{WHITESPACE_PATTERN}*"
    )
    return f"coalesce(regexp_full_match({text_expr}, '{pattern}'), false)"


def parse_integer(name: str, strict: bool = False) -> str:
    sql_type = "BIGINT" if INTEGER_COLUMNS[name] == LongType() else "INTEGER"
    digits = f"regexp_replace({name}, '[^0-9-]', '', 'g')"
    return f"CASE WHEN {is_integer_text(name, strict)} THEN try_cast({digits} AS {sql_type}) END"


def overflows(name: str) -> str:
    return f"({is_integer_text(name)} AND {parse_integer(name)} IS NULL)"


def is_invalid_integer(name: str, strict: bool = False) -> str:
    return f"(coalesce({name}, '') <> '' AND {parse_integer(name, strict)} IS NULL)"


def typed_columns(strict: bool = False) -> str:
    integer_exprs = {name: parse_integer(name, strict) for name in INTEGER_COLUMNS}
    return comma_join(
        integer_exprs.get(name, f"nullif({name}, '')") + f" AS {name}"
        for name in COLUMNS
    )


def utc_date(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


ANY_OVERFLOW = " OR ".join(map(overflows, INTEGER_COLUMNS))
_ANY_STRICT_PARSE_ERROR = " OR ".join(
    is_invalid_integer(name, strict=True) for name in INTEGER_COLUMNS
)
_FIELDS_BY_NAME = comma_join(
    f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), '{field.header}')], '') AS {field.name}"
    for field in FIELDS
)
_FIELDS_BY_POSITION = comma_join(
    f"fields[{position}] AS {name}" for position, name in enumerate(COLUMNS, start=1)
)

# Requires a preceding `texts` CTE (file_id, text). Parses the data records in both lenient and strict mode.
_CSV_RECORDS_CTE = rf"""
split AS (SELECT file_id, regexp_extract_all(text, '(?:[^"\r\n]|"[^"]*")+') AS records FROM texts),
numbered AS (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM split),
parsed AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM numbered),
headers AS (SELECT file_id, fields AS header FROM parsed WHERE record_no = 1),
records AS (SELECT * FROM parsed JOIN headers USING (file_id) WHERE record_no > 1),
by_name AS (SELECT file_id, record_no, {_FIELDS_BY_NAME} FROM records),
by_position AS (SELECT file_id, record_no, len(fields) AS width, {_FIELDS_BY_POSITION} FROM records),
lenient_rows AS (SELECT file_id, record_no, {typed_columns()}, {ANY_OVERFLOW} AS fault FROM by_name),
strict_rows AS (
    SELECT file_id, record_no, {typed_columns(strict=True)}, width <> {len(COLUMNS)} OR {_ANY_STRICT_PARSE_ERROR} AS fault
    FROM by_position),
tallies AS (SELECT file_id, count(*) AS data_records, bool_or(fault) AS failed FROM lenient_rows GROUP BY file_id)
"""

ARCHIVED_FILES_CTE = f"""
texts AS (
    SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_no) AS text, count(*) AS num_lines
    FROM csv_lines GROUP BY file_id),
{_CSV_RECORDS_CTE}"""

UPLOADED_FILES_CTE = rf"""
decoded AS (SELECT upload_id AS file_id, try(decode(content)) AS whole FROM csv_uploads),
texts AS (
    SELECT file_id, regexp_replace(whole, '^\x{{FEFF}}', '') AS text,
        len(regexp_extract_all(whole, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS num_lines
    FROM decoded),
{_CSV_RECORDS_CTE}"""

LATEST_CHANGES_CTE = """
latest AS (
    SELECT * FROM registration_feed WHERE dol_vehicle_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1),
registered AS (SELECT * FROM latest WHERE change_type IS DISTINCT FROM 'remove')
"""
