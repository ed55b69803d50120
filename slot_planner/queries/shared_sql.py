"""Shared expressions and CTEs for the queries' reference SQL."""

from slot_planner.sources.tables import ROSTER_COLUMNS

ROSTER_COLUMNS_SQL = ", ".join(ROSTER_COLUMNS)
ROSTER_ORDER_SQL = ", ".join(f"{name} NULLS FIRST" for name in ROSTER_COLUMNS)
START_DATE_EXPR = "DATE '2021-08-25'"
PERSON_KEY_EXPR = "nullif(lower(trim(email, ' ')), '')"
TIME_TAKEN_EXPR = "if(first_day = last_day, '0 seconds', ((last_day - first_day) * 24) || ' hours') AS time_taken"

# Parse raw CSV lines into roster records.
_CSV_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(ROSTER_COLUMNS, 1)
)
CSV_RECORDS_CTE = f"""
csv_fields AS (
    SELECT file_name, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
    ) AS fields
    FROM roster_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''),
csv_records AS (SELECT file_name, {_CSV_FIELDS} FROM csv_fields)"""

# Select each person's latest valid change and apply it to the roster.
UPDATED_ROSTER_CTE = f"""
winners AS (
    SELECT *, {PERSON_KEY_EXPR} AS person FROM roster_changes
    WHERE change_type IN ('hire', 'update', 'leave') AND {PERSON_KEY_EXPR} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {PERSON_KEY_EXPR} ORDER BY changed_at DESC, change_id DESC) = 1),
changed_roster AS (
    SELECT {ROSTER_COLUMNS_SQL}, NULL::BIGINT AS change_id FROM employees
    WHERE {PERSON_KEY_EXPR} IS NULL OR {PERSON_KEY_EXPR} NOT IN (SELECT person FROM winners)
    UNION ALL
    SELECT {ROSTER_COLUMNS_SQL}, change_id FROM winners WHERE change_type <> 'leave')"""


def build_queue_cte(roster_table: str) -> str:
    """Build the ``density`` and ``queue`` CTEs, giving roster rows a position and date in both schedules."""
    return f"""
density AS (
    SELECT city AS city_name, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
    FROM {roster_table} GROUP BY city),
numbered AS (
    SELECT *,
           row_number() OVER (ORDER BY sequence, city, {ROSTER_ORDER_SQL}) AS row_idx,
           row_number() OVER (PARTITION BY city ORDER BY {ROSTER_ORDER_SQL}) AS row_num
    FROM {roster_table} JOIN density ON city = city_name),
queue AS (
    SELECT *,
           {START_DATE_EXPR} + ((row_idx - 1) // 100)::INT AS serial_day,
           {START_DATE_EXPR} + ((row_num - 1) // 100)::INT AS parallel_day
    FROM numbered)"""


def parse_date_sql(column: str) -> str:
    """Build a SQL expression that parses a day/month/year string column to a date, or null if invalid."""
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}"
    return f"if(regexp_full_match({column}, '{pattern}'), try_strptime({column}, '%d/%m/%Y')::DATE, NULL)"


def seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


QUEUE_CTE = build_queue_cte("employees")
