"""Tests for file-based jobs: parsing, strict mode, overwriting output, and resuming after a failure."""

import math
import os
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from embergrid.cli import main
from embergrid.jobs import file_counts
from embergrid.jobs.hotspot_files import backfill_months, write_hotspots
from embergrid.jobs.ingest import PickupIngest
from embergrid.sources.batch_tables import AppendTable
from embergrid.sources.filesystem import Storage
from embergrid.sources.trip_files import parse_lines, read_lines, extract_valid_points
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_after
from tests.support.tables import (
    EXPECTED_LINE_ERRORS,
    centre,
    line,
    make_trip,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a raw file to the input directory and returns the directory path."""
    input_dir = tmp_path / "input"
    input_dir.mkdir()

    def write_file(name, *lines, end="\n"):
        (input_dir / name).write_bytes("".join(text + end for text in lines).encode())
        return str(input_dir)

    return write_file


def list_output_files(directory):
    return sorted(
        path.name
        for path in directory.iterdir()
        if not path.name.endswith((".crc", "_counts"))
    )


def test_parse_lines_assigns_expected_errors(spark, deliver):
    lines = parse_lines(
        read_lines(spark, deliver("a b+c%.csv", *EXPECTED_LINE_ERRORS, end="\r\n"))
    )
    expected = [
        ("a b+c%.csv", text, error) for text, error in EXPECTED_LINE_ERRORS.items()
    ]
    assert_same_rows(lines.select("file_name", "line", "fault"), expected)


def test_parses_wall_clock_timestamps_and_exact_coordinates(spark, deliver):
    input_dir = deliver(
        "a.csv",
        line("2015/3/8T2:30:59.9999999", "1e-1", "NaN"),
        line("2012-2-29", " -73. ", "+.5"),
    )
    expected = [
        (datetime(2015, 3, 8, 2, 30, 59, 999999), 0.1, math.nan),
        (datetime(2012, 2, 29), -73.0, 0.5),
    ]
    assert_same_rows(
        extract_valid_points(read_lines(spark, input_dir), strict=True), expected
    )


def test_hotspots_command_writes_single_sorted_file_and_overwrites_on_rerun(
    spark, deliver, tmp_path
):
    output = tmp_path / "out" / "hot.csv"
    assert main(["hotspots", deliver("a.csv", "header", line()), str(output)]) == 0
    rows = [text.split(",") for text in output.read_text().splitlines()]
    assert (
        len(rows) == 50
        and rows[0][:3] == ["4074", "-7400", "13"]
        and rows[27][:3] == ["4050", "-7425", "0"]
    )
    assert float(rows[0][3]) == pytest.approx(50.248641036)

    options = "--top 2 --envelope 40 41 -74 -73 --cell-size 0.25 --period 2015-01-01 2015-01-31 --step-days 7"
    main(
        [
            "hotspots",
            deliver("a.csv", line()),
            str(output),
            "--strict",
            *options.split(),
        ]
    )
    assert [text.rpartition(",")[0] for text in output.read_text().splitlines()] == [
        "163,-296,1",
        "163,-296,2",
    ]
    assert list_output_files(output.parent) == ["hot.csv"]


def test_strict_mode_fails_on_malformed_out_of_bounds_line_and_writes_nothing(
    spark, deliver, tmp_path
):
    input_dir = deliver("a.csv", line(), line("2015-02-31", "0", "0"))
    with pytest.raises(Exception, match=r"malformed line \(bad_time\) in a.csv"):
        write_hotspots(spark, input_dir, str(tmp_path / "hot.csv"), strict=True)
    assert list_output_files(tmp_path) == ["input"]


def test_errors_propagate_and_directory_is_never_overwritten(spark, deliver, tmp_path):
    with pytest.raises(AnalysisException):
        write_hotspots(spark, str(tmp_path / "missing"), str(tmp_path / "hot.csv"))
    input_dir = deliver("a.csv", line())
    with pytest.raises(IsADirectoryError):
        write_hotspots(spark, input_dir, input_dir)
    assert list_output_files(tmp_path / "input") == ["a.csv"]


def test_backfill_skips_completed_months_unless_redo_is_requested(
    spark, deliver, tmp_path
):
    output = tmp_path / "months"
    months = ["2014-12", "2015-01", "2015-02"]
    input_dir = deliver("a.csv", *(line(f"{month}-10") for month in months))

    def read_top_hotspot_days():
        return [
            (output / name).read_text().split(",")[2]
            for name in list_output_files(output)
        ]

    with stopped_after(Storage, "publish", 2):
        backfill_months(spark, input_dir, str(output))
    assert read_top_hotspot_days() == ["8", "8"]
    deliver("a.csv", *(line(f"{month}-20") for month in months))
    backfill_months(spark, input_dir, str(output))
    assert read_top_hotspot_days() == ["8", "8", "18"]
    main(["backfill", input_dir, str(output), "--redo", "2014-12"])
    assert read_top_hotspot_days() == ["18", "8", "18"] and list_output_files(
        output
    ) == [f"{month}.csv" for month in months]


def test_backfill_does_not_reparse_processed_files(
    spark, deliver, monkeypatch, tmp_path
):
    monkeypatch.setattr(file_counts, "BYTES_PER_BATCH", 1)
    output = tmp_path / "months"
    file_names = ["a [1]+%20.csv", "b.csv", "c.csv"]
    for month, name in enumerate(file_names, start=1):
        input_dir = deliver(name, line(f"2015-0{month}-10"))
    with stopped_after(AppendTable, "write", 2):
        backfill_months(spark, input_dir, str(output))

    # Rewrite each file with the same size and mtime, so the new content appears only if the file is parsed on resume.
    for month, name in enumerate(file_names, start=1):
        original_stat = os.stat(f"{input_dir}/{name}")
        deliver(name, line(f"2015-0{month}-20"))
        os.utime(
            f"{input_dir}/{name}",
            ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
        )
    backfill_months(spark, input_dir, str(output))
    assert [
        (output / name).read_text().split(",")[2] for name in list_output_files(output)
    ] == ["8", "8", "18"]


def test_step_days_requires_period(capsys):
    with pytest.raises(SystemExit):
        main(["hotspots", "in", "out", "--step-days", "7"])
    assert "--step-days needs --period" in capsys.readouterr().err


def test_ingest_is_exactly_once_across_failures_and_reruns(spark, deliver, tmp_path):
    store = PickupIngest(spark, str(tmp_path / "store"))
    input_dir = deliver("a.csv", line(), line(), "header")
    store.load(input_dir)

    # Clear both commit logs to simulate a crash just after the data files were written.
    for log_dir in ("progress/commits", "lines/_spark_metadata"):
        for commit_file in (tmp_path / "store" / log_dir).iterdir():
            commit_file.unlink()
    deliver("old.csv", line("2009-05-06"), "")
    os.utime(f"{input_dir}/old.csv", (10**9, 10**9))
    store.load(input_dir)
    main(["ingest", input_dir, store.folder])

    stored = store.pickups().select("file_name", "pickup_month")
    assert_same_rows(
        stored, [("a.csv", date(2015, 1, 1))] * 2 + [("old.csv", date(2009, 5, 1))]
    )
    assert sorted(collect_rows(store.quarantine())) == [
        ("a.csv", "short", "header"),
        ("old.csv", "blank", ""),
    ]
    assert list_output_files(tmp_path / "store/lines/kind=pickups") == [
        "pickup_month=2009-05-01",
        "pickup_month=2015-01-01",
    ]


def test_validate_reports_every_file_and_fails_if_any_is_invalid(
    spark, deliver, capsys
):
    assert main(["validate", deliver("good.csv", line(), line(lon="0"))]) == 0
    assert main(["validate", deliver("bad.csv", "")]) == 1
    report = [text.split() for text in capsys.readouterr().out.splitlines()[-2:]]
    assert report == [
        "bad.csv 1 1 0 0 0 0 0 False".split(),
        "good.csv 2 0 0 0 0 1 1 True".split(),
    ]


def test_watch_processes_only_new_files(spark, deliver, tmp_path):
    job_dir = tmp_path / "job"
    main(["watch", deliver("a.csv", line(), line(), "header"), str(job_dir), "--once"])
    deliver("a.csv")
    main(["watch", deliver("b.csv", line("2015-01-25")), str(job_dir), "--once"])
    rows = [
        text.split(",")[:4]
        for text in (job_dir / "hotspots.csv").read_text().splitlines()
    ]
    assert (rows[0], rows[27]) == (
        ["1", "4074", "-7400", "13"],
        ["28", "4074", "-7400", "23"],
    )


def test_run_command_writes_named_analysis(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, trips=[make_trip("2015-01-15", centre(25, 26))] * 2
    )
    main(["run", "cell_counts", input_dir, str(tmp_path / "result")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (25, 26, 14, 4075, -7399, 2)
    ]
