"""The whole job and the command line. The roster is made up for the tests."""

from collections import Counter
from datetime import date

import pytest

from slot_planner import run_drive, run_sql, schedule_report
from slot_planner.cli import STREAMING_JOBS, main
from slot_planner.sources.stored_table import StoredTable
from tests.helpers import row_multiset, day
from tests.odd_tables import HEADER


@pytest.fixture
def roster_path(tmp_path):
    lines = [
        HEADER,
        *(
            f"{name},,,,{city},,,,,,,"
            for name, city in zip("pqrst", ["B", "A", "B", "", "C"])
        ),
        "u,short",
    ]
    (tmp_path / "roster.csv").write_text("\n".join(lines))
    return str(tmp_path / "roster")


def test_run_drive_saves_both_reports_and_registers_views(spark, roster_path, tmp_path):
    run_drive(spark, roster_path, tmp_path / "out", copies=1)
    reports_df = run_drive(
        spark, roster_path, tmp_path / "out", copies=3, capacity=4, start="25/8/2021"
    )
    assert row_multiset(reports_df) == Counter(
        [
            ("serial", "B", day(0), day(1), "24 hours"),
            ("serial", "A", day(1), day(2), "24 hours"),
            ("serial", "C", day(2), day(2), "0 seconds"),
            ("parallel", "B", day(0), day(1), "24 hours"),
            ("parallel", "A", day(0), day(0), "0 seconds"),
            ("parallel", "C", day(0), day(0), "0 seconds"),
        ]
    )
    assert spark.table("replicated_roster").count() == 18
    assert row_multiset(spark.table("serial_schedule"), "slot_day") == {
        (day(0),): 4,
        (day(1),): 4,
        (day(2),): 4,
    }
    cities_df = run_sql(
        spark,
        "SELECT city, population, sequence, count(*) FROM parallel_schedule GROUP BY ALL",
    )
    assert row_multiset(cities_df) == Counter(
        [("B", 6, 1, 6), ("A", 3, 3, 3), ("C", 3, 3, 3)]
    )


@pytest.mark.parametrize(("remainder", "served"), [("keep", 12), ("drop", 7)])
def test_saved_reports_match_schedule_views(
    spark, roster_path, tmp_path, remainder, served
):
    reports_df = run_drive(
        spark,
        roster_path,
        tmp_path,
        copies=3,
        capacity=7,
        remainder=remainder,
        single_file=True,
    )
    assert spark.table("serial_schedule").count() == served
    for mode in ("serial", "parallel"):
        saved_df = reports_df.filter(f"queue_mode = '{mode}'").drop("queue_mode")
        assert row_multiset(saved_df) == row_multiset(
            schedule_report(spark.table(f"{mode}_schedule"))
        )
        assert (tmp_path / f"{mode}_report.csv").is_file()


def test_dates_after_year_9999_are_null(spark, roster_path, tmp_path):
    reports_df = run_drive(
        spark, roster_path, tmp_path / "out", start="31/12/9999"
    ).filter("queue_mode = 'serial'")
    assert row_multiset(reports_df.drop("queue_mode")) == Counter(
        [
            ("B", date.max, None, "24 hours"),
            ("A", None, None, "0 seconds"),
            ("C", None, None, "0 seconds"),
        ]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"copies": 0},
        {"capacity": -1},
        {"start": "31/02/2021"},
        {"input_path": "/nowhere"},
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, roster_path, tmp_path, arguments
):
    with pytest.raises(ValueError):
        run_drive(
            spark,
            **{
                "input_path": roster_path,
                "output_folder": tmp_path / "out",
                **arguments,
            },
        )
    assert not (tmp_path / "out").exists()


def test_cli_runs_pipeline(spark, roster_path, tmp_path, capsys):
    main(
        ["run", roster_path, str(tmp_path / "out"), "--copies", "7", "--capacity", "1"]
    )
    assert "312 hours" in capsys.readouterr().out
    assert sorted(path.parent.name for path in tmp_path.glob("out/*/_SUCCESS")) == [
        "parallel_report",
        "serial_report",
    ]


def test_cli_accepts_any_csv_with_a_city_column(spark, tmp_path, capsys):
    (tmp_path / "other.csv").write_text("City Code,city\n1,North Town\n")
    main(["run", str(tmp_path / "other"), str(tmp_path / "out"), "--by-header"])
    assert "North Town" in capsys.readouterr().out


def test_cli_reports_full_days_and_lists_outdated_versions(
    spark, roster_path, tmp_path, capsys
):
    report_path = tmp_path / "report.csv"
    report_path.write_text(",city\n0,Half writ")
    main(
        [
            "report",
            roster_path,
            str(report_path),
            "--capacity",
            "3",
            "--remainder",
            "drop",
            "--single-file",
        ]
    )
    assert [line[:3] for line in report_path.read_text().splitlines()] == [
        ",ci",
        "0,B",
        "1,A",
    ]
    main(["outdated", str(report_path)])
    assert capsys.readouterr().out.count("_report.csv.history") == 1


def test_cli_loads_and_validates_roster(spark, roster_path, tmp_path):
    main(["load", roster_path, str(tmp_path / "all")])
    main(["validate", roster_path, str(tmp_path / "checked")])
    names = ("all", "checked/roster", "checked/quarantine")
    counts = [StoredTable(spark, tmp_path / name).read().count() for name in names]
    assert counts == [6, 4, 2]


def test_cli_exports_schedule_lists(spark, roster_path, tmp_path):
    main(
        [
            "export",
            roster_path,
            str(tmp_path / "lists"),
            "--capacity",
            "1",
            "--start",
            "1/2/2022",
        ]
    )
    lines = [
        line
        for part in tmp_path.glob("lists/*/part-*")
        for line in part.read_text().splitlines()[1:]
    ]
    dates_by_name = {line[0]: line.rpartition(",")[2] for line in lines}
    assert dates_by_name == {
        "p": "01/02/2022",
        "q": "01/02/2022",
        "r": "02/02/2022",
        "t": "01/02/2022",
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_cli_runs_streaming_jobs(spark, roster_path, data_root, tmp_path, capsys, job):
    source = f"{roster_path}*" if job == "city_density" else str(data_root / "sf0.001")
    main(["follow", job, source, str(tmp_path / "live")])
    assert "city" in capsys.readouterr().out
    assert (tmp_path / "live/progress/commits/0").exists()


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    main(["queries"])
    assert "city_density: Count employees" in capsys.readouterr().out
    main(
        [
            "query",
            "city_density",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "density"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "density")).columns == [
        "city_name",
        "population",
        "sequence",
    ]


def test_cli_prints_error_for_invalid_arguments(spark, roster_path, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", roster_path, str(tmp_path / "out"), "--capacity", "0"])
    assert "capacity must be" in capsys.readouterr().err
