"""Reading and writing CSV. The records and the damaged lines are made up for the tests."""

import csv
import re
from collections import Counter
from itertools import product

import pytest

from slot_planner import serial_report, write_lists, write_report
from slot_planner.roster.validation import validate_roster
from slot_planner.sources.csv_output import (
    read_output,
    list_previous_outputs,
    save_report,
)
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import read_table
from tests.helpers import row_multiset, nulls_first, make_roster, table
from tests.odd_tables import HEADER, EDGE_CASE_TEXTS

RECORD = 'Ada, Example ,"Sons, ""Best"" & Co",1 Way #2 \\,North Town,"",XA,01234,,,ada@mail.example,web'
FIELDS = (
    "Ada",
    " Example ",
    'Sons, "Best" & Co',
    "1 Way #2 \\",
    "North Town",
    None,
    "XA",
    "01234",
)
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def write_lines(path, *lines, end="\n"):
    path.write_text("".join(line + end for line in lines), newline="", encoding="utf-8")


def run_stream_to_parquet(stream_df, base_dir):
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(base_dir / "progress")
    )
    writer.start(str(base_dir / "streamed")).awaitTermination()
    return stream_df.sparkSession.read.parquet(str(base_dir / "streamed"))


def read_output_lines(output_dir):
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_validation_stores_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    oversized_line = '"' + '""x' * 100_000 + '"' + ",x" * 100_000
    texts = [
        HEADER,
        RECORD,
        " ",
        "a,b",
        'a,"cut',
        RECORD.replace("North Town", '" "'),
        oversized_line,
    ]
    lines_df = table(
        spark, [("f.csv", *line) for line in enumerate(texts, 1)], "roster_lines"
    )
    roster = StoredTable(spark, tmp_path / "roster")
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    validate_roster(lines_df, roster, quarantine)
    assert [row[: len(FIELDS)] for row in roster.read().collect()] == [FIELDS]
    verdicts = enumerate(["too_few", "bad_quotes", "no_city", "too_many"], 4)
    assert row_multiset(quarantine.read()) == Counter(
        ("f.csv", n, texts[n - 1], verdict) for n, verdict in verdicts
    )


def test_report_has_unnamed_index_and_overwrites_partial_output(spark, output):
    (output / "_temporary").mkdir(parents=True)
    write_lines(output / "part-00007-stale.csv", ",city", "0,Stale")
    report = serial_report(make_roster(spark, {"": 1, ' "B", c ': 2, "A": 1400}))
    write_report(report.drop("population"), str(output))
    assert read_output_lines(output) == [
        ",city,first_day,last_day,time_taken",
        "0,A,2021-08-25,2021-09-07,312 hours",
        '1," ""B"", c ",2021-09-08,2021-09-08,0 seconds',
        '2,"",2021-09-08,2021-09-08,0 seconds',
    ]


def test_failed_write_preserves_report_and_rerun_archives_it(spark, output):
    write_report(table(spark, [(0, "old")], "idx bigint, text string"), str(output))
    failing_df = spark.range(1).selectExpr(
        "id AS idx", "raise_error('a failure made up for the test') AS text"
    )
    with pytest.raises(Exception, match="made up"):
        write_report(failing_df, str(output))
    assert read_output_lines(output) == [",text", "0,old"]

    write_report(table(spark, [(0, "new")], "idx bigint, text string"), str(output))
    assert read_output_lines(output) == [",text", "0,new"]
    assert [
        read_output_lines(archive_dir)
        for archive_dir in output.parent.glob("_output.history/*-replaced")
    ] == [[",text", "0,old"]]


def test_saves_single_file_report_and_lists_previous_versions(spark, output):
    report = spark.range(0, 3, 1, 3).selectExpr("2 - id AS idx", "'A' AS city")
    write_report(report, str(output))
    assert save_report(
        report.filter("idx < 0"), str(output), single_file=True
    ).isEmpty()
    assert row_multiset(
        save_report(report, str(output), single_file=True)
    ) == row_multiset(report)
    assert output.read_text() == ",city\n0,A\n1,A\n2,A\n"
    assert len(list_previous_outputs(spark, str(output))) == 2


def test_save_report_adds_index_and_round_trips_values(spark, output):
    rows = [(text, len(text) if text else None) for text in EDGE_CASE_TEXTS]
    saved_df = save_report(table(spark, rows, "city string, letters int"), str(output))
    assert row_multiset(saved_df) == Counter(
        (idx, *row) for idx, row in enumerate(sorted(rows, key=nulls_first))
    )


def test_write_lists_preserves_values_and_removes_stale_partitions(spark, output):
    schema = "state string, text string"
    write_lists(table(spark, [("stale", "row")], schema), str(output), per="state")
    rows = list(product(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    write_lists(table(spark, rows, schema), str(output), per="state")
    assert row_multiset(read_output(spark, str(output), schema)) == Counter(rows)
    assert len(list(output.glob("list=*"))) == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_write_report_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_lines(tmp_path / "notes.txt", "keep me")
    with pytest.raises(ValueError, match="not replaced"):
        write_report(spark.range(1).toDF("idx"), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"
