"""Line-level validation of incoming roster files before they are used for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, regexp_replace, trim, when

from slot_planner.scratch import checkpoint_table
from slot_planner.sources.roster_csv import QUOTED_TEXT, parse_lines
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import ROSTER_COLUMNS

FIELD_PATTERN = f'(?>"{QUOTED_TEXT}"|[^",]*+)'
WELL_FORMED_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in ROSTER_COLUMNS) + r"\z"
)
BLANK_CITY_PATTERN = (
    rf'\A(?:{FIELD_PATTERN},){{{ROSTER_COLUMNS.index("city")}}}(?:" *+"| *+),'
)

NON_ERROR_VERDICTS = ("ok", "header", "blank")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and a ``field_count`` (null if the line is blank or malformed) to each raw line.

    The first matching verdict is used, in this order: ``blank``, ``bad_quotes``, ``header``,
    ``bad_header`` (any other first line), ``too_few`` or ``too_many`` fields, ``no_city``, ``ok``.
    """
    line_text = col("line_text")
    field_count = col("field_count")
    is_blank = trim(line_text) == ""
    delimiter_count = length(regexp_replace(line_text, '"[^"]*+"|[^",]++', ""))
    verdict = (
        when(is_blank, "blank")
        .when(field_count.isNull(), "bad_quotes")
        .when(line_text.rlike(HEADER_PATTERN), "header")
        .when(col("line_no") == 1, "bad_header")
        .when(field_count < len(ROSTER_COLUMNS), "too_few")
        .when(field_count > len(ROSTER_COLUMNS), "too_many")
        .when(line_text.rlike(BLANK_CITY_PATTERN), "no_city")
        .otherwise("ok")
    )
    with_field_count = lines.withColumn(
        "field_count",
        when(~is_blank & line_text.rlike(WELL_FORMED_PATTERN), delimiter_count + 1),
    )
    return with_field_count.withColumn("verdict", verdict)


def validate_roster(
    lines: DataFrame, roster: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Overwrite ``roster`` with the valid records and ``quarantine`` with the invalid lines; return all verdicts."""
    classified_lines = checkpoint_table(classify_lines(lines))
    invalid_lines = classified_lines.filter(~col("verdict").isin(*NON_ERROR_VERDICTS))
    quarantine.replace(
        invalid_lines.select("file_name", "line_no", "line_text", "verdict")
    )
    roster.replace(parse_lines(classified_lines.filter("verdict = 'ok'")))
    return classified_lines.select("file_name", "line_no", "verdict", "field_count")
