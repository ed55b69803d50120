"""Roster queries: validation, profiling, personnel change upserts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.plans import replanning, schedules
from slot_planner.queries.shared_sql import (
    UPDATED_ROSTER_CTE,
    PERSON_KEY_EXPR,
    ROSTER_COLUMNS_SQL,
    ROSTER_ORDER_SQL,
    build_queue_cte,
)
from slot_planner.roster import changes, duplicates, matching, profiling, validation
from slot_planner.scratch import new_scratch_path
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import ROSTER_COLUMNS, read_table

ROSTER_CSV_VALIDATION_SQL = f"""
WITH split AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS well_formed,
           list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda field: if(field[1] = '"', field[2:-2], field)) AS fields
    FROM roster_lines)
SELECT file_name, line_no,
       CASE WHEN blank THEN 'blank'
            WHEN NOT well_formed THEN 'bad_quotes'
            WHEN fields = {list(ROSTER_COLUMNS)} THEN 'header'
            WHEN line_no = 1 THEN 'bad_header'
            WHEN len(fields) < 12 THEN 'too_few'
            WHEN len(fields) > 12 THEN 'too_many'
            WHEN trim(fields[5], ' ') = '' THEN 'no_city'
            ELSE 'ok' END AS verdict,
       if(well_formed AND NOT blank, len(fields)::INT, NULL) AS field_count
FROM split"""


def roster_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each roster CSV line, store valid records and quarantine invalid ones."""
    return validation.validate_roster(
        read_table(spark, data_dir, "roster_lines"),
        roster=StoredTable(spark, new_scratch_path(spark, "valid-roster")),
        quarantine=StoredTable(spark, new_scratch_path(spark, "quarantined-lines")),
    )


_COLUMN_PROFILE = """
SELECT '{name}' AS column_name, count(*) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_rows
FROM (SELECT {name} AS value, count(*) OVER (PARTITION BY {name}) AS n FROM employees)"""
ROSTER_PROFILE_SQL = " UNION ALL ".join(
    _COLUMN_PROFILE.format(name=name) for name in ROSTER_COLUMNS
)


def roster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the roster's columns for missing, placeholder and overlong values."""
    return profiling.profile_columns(read_table(spark, data_dir, "employees"))


CITY_SPELLING_MERGE_SQL = """
WITH keyed AS (
    SELECT city, regexp_replace(trim(lower(city), ' '), ' +', ' ', 'g') AS city_key,
           count(*) OVER (PARTITION BY city) AS n
    FROM employees)
SELECT city_key, first(city ORDER BY n DESC, city) AS city_name, count(DISTINCT city) AS spellings,
       count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
FROM keyed WHERE city_key <> '' GROUP BY city_key"""


def city_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by headcount after normalizing case and spaces in their names."""
    return profiling.merge_city_spellings(read_table(spark, data_dir, "employees"))


HEADCOUNT_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping(state, county, city)))::INT AS depth, state, county, city,
       count(*) AS population, ceil(count(*) / 100)::BIGINT AS days_needed
FROM employees GROUP BY ROLLUP (state, county, city)"""


def headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and days needed by state, county and city, with a grand total."""
    return profiling.rollup_headcounts(read_table(spark, data_dir, "employees"))


ROSTER_UPSERT_SQL = f"WITH {UPDATED_ROSTER_CTE} SELECT * FROM changed_roster"


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the roster, upsert hires, updates and departures, and read back the result."""
    store = changes.RosterStore(spark, new_scratch_path(spark, "roster"))
    store.create(read_table(spark, data_dir, "employees"))
    store.merge(read_table(spark, data_dir, "roster_changes"), max_increments=0)
    return store.read()


_CITY_STARTS = (
    "SELECT city, population, min(serial_day) AS first_day FROM queue GROUP BY ALL"
)
REPLAN_AFTER_CHANGES_SQL = f"""
WITH {UPDATED_ROSTER_CTE},
old AS (WITH {build_queue_cte("employees")} {_CITY_STARTS}),
new AS (WITH {build_queue_cte("changed_roster")} {_CITY_STARTS})
SELECT city, coalesce(old.population, 0) AS old_population, coalesce(new.population, 0) AS new_population,
       old.first_day AS old_first_day, new.first_day AS new_first_day, new.first_day - old.first_day AS shift_days
FROM old FULL JOIN new USING (city)"""


def replan_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's headcount and serial start date before and after personnel changes."""
    roster = read_table(spark, data_dir, "employees")
    return replanning.replan_after_changes(
        roster, read_table(spark, data_dir, "roster_changes")
    )


_APPOINTMENTS = f"""
SELECT {PERSON_KEY_EXPR} AS person, city, parallel_day AS day FROM queue WHERE person IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person ORDER BY day, city) = 1"""
SCHEDULE_CHANGE_NOTICES_SQL = f"""
WITH {UPDATED_ROSTER_CTE},
old AS (WITH {build_queue_cte("employees")} {_APPOINTMENTS}),
new AS (WITH {build_queue_cte("changed_roster")} {_APPOINTMENTS})
SELECT person, CASE WHEN old.day IS NULL THEN 'added' WHEN new.day IS NULL THEN 'cancelled' ELSE 'moved' END AS notice,
       old.city AS old_city, old.day AS old_day, new.city AS new_city, new.day AS new_day
FROM old FULL JOIN new USING (person)
WHERE old.city IS DISTINCT FROM new.city OR old.day IS DISTINCT FROM new.day"""


def schedule_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List appointments added, moved or cancelled by rebuilding the parallel schedule after personnel changes."""
    roster = read_table(spark, data_dir, "employees")
    updated_roster = changes.apply_changes(
        roster, read_table(spark, data_dir, "roster_changes")
    )
    return replanning.change_notices(
        schedules.parallel_schedule(roster), schedules.parallel_schedule(updated_roster)
    )


DISTINCT_PEOPLE_SCHEDULE_SQL = f"""
WITH people AS (
    SELECT DISTINCT * FROM employees WHERE city IS NOT NULL
    QUALIFY {PERSON_KEY_EXPR} IS NULL OR row_number() OVER (PARTITION BY {PERSON_KEY_EXPR} ORDER BY {ROSTER_ORDER_SQL}) = 1),
{build_queue_cte("people")}
SELECT {ROSTER_COLUMNS_SQL}, population, serial_day AS slot_day FROM queue"""


def distinct_people_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serial schedule from the deduplicated roster, with one slot per person."""
    return schedules.build_deduplicated_schedule(
        read_table(spark, data_dir, "employees")
    )


PERSON_LINKAGE_SQL = f"""
WITH RECURSIVE listed AS (SELECT {PERSON_KEY_EXPR} AS person, phone1, phone2 FROM employees WHERE person IS NOT NULL),
numbers AS (SELECT DISTINCT person, regexp_replace(unnest([phone1, phone2]), '[^0-9]', '', 'g') AS phone FROM listed),
phones AS (
    SELECT person, min(person) OVER (PARTITION BY phone) AS other
    FROM numbers WHERE length(phone) = 10 AND phone <> '0000000000'),
links AS (SELECT person, other FROM phones UNION SELECT other, person FROM phones),
reach AS (
    SELECT person, person AS origin FROM listed
    UNION
    SELECT other, origin FROM reach JOIN links USING (person) WHERE origin < other),
groups AS (SELECT person AS email, min(origin) AS group_email FROM reach GROUP BY person)
SELECT *, count(*) OVER (PARTITION BY group_email) AS group_size FROM groups"""


def person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records by shared phone numbers to find people listed under multiple emails."""
    return duplicates.link_emails(read_table(spark, data_dir, "employees"))


def fuzzy_person_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate people by fuzzy name matching and select the canonical record to schedule."""
    return matching.match_people(read_table(spark, data_dir, "employees"))
