"""Each streaming job, fed in a random order and stopped after storing a batch, ends with the exact result."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from embergrid.plans import replays_sql
from embergrid.sources.batch_tables import AppendTable
from embergrid.sources.filesystem import Storage
from embergrid.sources.tables import read_table
from embergrid.sources.trip_files import stream_lines
from embergrid.sources.uploads import stream_uploads
from embergrid.streaming.bursts import PickupBursts
from embergrid.streaming.busiest import BusiestSquares
from embergrid.streaming.daily_close import DailyClose
from embergrid.streaming.fare_waits import NextFareWaits
from embergrid.streaming.hotspots import LiveHotspots
from embergrid.streaming.hourly import HourlyCounts, SurgeAlerts
from embergrid.streaming.zone_demand import ZoneDemand
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.faults import stopped_after
from tests.support.tables import (
    EDGE_CASE_LINES,
    make_arrow_table,
    make_edge_case_trips,
    centre,
    make_table_df,
    make_trip,
    write_tables,
    make_zone,
)

EXPECTED_SQL_BY_JOB = {
    HourlyCounts: replays_sql.STREAM_HOURLY_COUNTS,
    SurgeAlerts: replays_sql.STREAM_SURGE_ALERTS,
    BusiestSquares: replays_sql.STREAM_BUSIEST_SQUARES,
    PickupBursts: replays_sql.STREAM_PICKUP_BURSTS,
    DailyClose: replays_sql.STREAM_DAILY_CLOSE,
    ZoneDemand: replays_sql.STREAM_ZONE_DEMAND,
    NextFareWaits: replays_sql.STREAM_NEXT_FARE_WAIT,
    LiveHotspots: replays_sql.STREAM_FILE_HOTSPOTS,
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """The same made-up rows as whole tables and, shuffled, as two files for each kind of feed."""
    folder = tmp_path_factory.mktemp("deliveries")
    trips = make_edge_case_trips()
    random.Random(9).shuffle(trips)
    lines = [(n, "a.csv", text) for n, text in enumerate(EDGE_CASE_LINES)]
    write_tables(
        folder,
        trips=trips,
        trip_lines=lines,
        zones=[make_zone(1, (40.5, -74.0), (40.5, -73.7), (40.9, -73.9))],
    )
    for kind in ("trips", "lines"):
        (folder / kind).mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table("trips", trips[part::2]),
            folder / "trips" / f"{part}.parquet",
        )
        (folder / "lines" / f"{part}.csv").write_text(
            "\n".join(EDGE_CASE_LINES[part::2]), encoding="utf-8"
        )
    return folder


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_resume_after_a_stop_and_fold_the_tables(spark, deliveries, tmp_path, kind):
    def run():
        zones = (
            [read_table(spark, str(deliveries), "zones")] if kind is ZoneDemand else []
        )
        stream, feed = (
            (stream_lines, "lines")
            if kind is LiveHotspots
            else (stream_uploads, "trips")
        )
        job = kind(spark, str(tmp_path), *zones)
        for table in vars(job).values():
            if isinstance(table, AppendTable):
                table.fold_every = 2
        return job.catch_up(stream(spark, str(deliveries / feed), files_per_batch=1))

    settings = spark.conf.getAll
    with stopped_after(AppendTable, "write", 1):
        run()
    assert_same_rows(run(), query(deliveries, EXPECTED_SQL_BY_JOB[kind]).fetchall())
    assert spark.conf.getAll == settings


def test_batches_leave_no_scratch_data_and_list_no_history(
    spark, monkeypatch, tmp_path
):
    job = PickupBursts(spark, str(tmp_path))
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    patterns = []
    job.runs.fold_every, glob, before = 2, Storage.glob, set(shared.glob("*/*"))
    for batch in range(5):
        job.store(
            job.prepare(
                make_table_df(
                    spark, "trips", [make_trip(f"2015-01-05 08:0{batch}", centre(1, 1))]
                )
            ),
            batch,
        )
        monkeypatch.setattr(
            Storage,
            "glob",
            lambda self, pattern: patterns.append(pattern) or glob(self, pattern),
        )
    assert [row.cnt for row in job.result().collect()] == [5]
    assert set(shared.glob("*/*")) == before and not any(
        "*" in pattern for pattern in patterns
    )


def test_late_trips_withdraw_an_alert_and_free_the_one_it_silenced(spark, tmp_path):
    job = SurgeAlerts(spark, str(tmp_path / "job"))
    feed = tmp_path / "feed"
    feed.mkdir()

    def alerts_after(name, sizes):
        trips = [
            make_trip(time, centre(1, 1))
            for time, size in sizes.items()
            for _ in range(size)
        ]
        pq.write_table(make_arrow_table("trips", trips), feed / name)
        return [
            (row[2].hour, *row[3:])
            for row in collect_rows(job.catch_up(stream_uploads(spark, str(feed))))
        ]

    assert alerts_after(
        "0.parquet", {"2015-01-02 22:00": 5, "2015-01-03 03:00": 6}
    ) == [(22, 5, 0)]
    assert alerts_after(
        "1.parquet", {"2015-01-01 22:00": 3, "2015-01-01 23:00": 2}
    ) == [(3, 6, 5)]
