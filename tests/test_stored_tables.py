"""Test that stored tables apply each batch exactly once despite replays, interruptions and out-of-order data."""

import math
from datetime import date
from pathlib import Path

import pytest

from embergrid import Envelope
from embergrid.jobs.amendments import IncrementalCube, PickupLedger
from embergrid.jobs.daily_counts import DailyCounts
from embergrid.jobs.trip_store import TripStore
from embergrid.operators import joins
from embergrid.runtime import create_small_df
from embergrid.sources import batch_tables
from embergrid.sources.batch_tables import AppendTable, UpsertTable, build_date_filter
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_after
from tests.support.tables import make_amendment, at, centre, make_table_df, make_trip

SCHEMA = "key INT, value STRING"


@pytest.mark.parametrize("kind", [AppendTable, UpsertTable])
def test_batch_writes_replays_and_compaction(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    assert collect_rows(table.read()) == []
    batches = {
        0: [(1, "a"), (2, "b")],
        2: [(1, None)],
        9: [(3, "c")],
        10: [(2, "d")],
        11: [],
        12: [(3, "e")],
        13: [],
    }
    for batch_id, rows in batches.items():
        assert table.write(batch_id, create_small_df(spark, rows, SCHEMA))
    assert not table.write(2, create_small_df(spark, [(1, "replayed")], SCHEMA))
    with pytest.raises(ValueError, match="comes after"):
        table.write(5, create_small_df(spark, [], SCHEMA))

    all_rows = [row for rows in batches.values() for row in rows]
    assert_same_rows(
        table.read(), all_rows if kind is AppendTable else dict(all_rows).items()
    )
    assert_same_rows(table.read_batch(9), batches[9])
    assert table.batches() == list(batches)
    assert {int(Path(path).name.split("_")[1]) for path in table.unused_folders()} == {
        0,
        2,
        9,
        11,
    }


@pytest.mark.parametrize(("limit", "n_admitted"), [(1000, 6), (1, 31)])
def test_date_filter_includes_all_required_dates(spark, monkeypatch, limit, n_admitted):
    monkeypatch.setattr(batch_tables, "MAX_LISTED_DATES", limit)
    january_df = spark.range(31).selectExpr("DATE '2015-01-01' + int(id) AS day")
    date_filter = build_date_filter(
        january_df.filter("day(day) IN (5, 20)"), "day", margin=1
    )
    assert january_df.filter(date_filter).count() == n_admitted


def test_daily_counts_recover_from_uncommitted_batch(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    january = date(2015, 1, 1)
    march = date(2015, 3, 1)
    initial_df = make_table_df(
        spark,
        "trips",
        [make_trip("2015-01-05", centre(1, 2))] * 2
        + [make_trip("2015-01-05", centre(3, 3))],
    )
    late_df = make_table_df(
        spark,
        "trips",
        [make_trip("2015-01-05", centre(1, 2)), make_trip("2001-01-01", centre(1, 2))],
    )
    counts.merge(january, initial_df)
    counts.merge(march, late_df)

    # Delete the second batch's _SUCCESS marker to simulate a writer that crashed mid-write.
    next(tmp_path.glob("batch_201503_*/_SUCCESS")).unlink()
    assert counts.applied_months() == [january]
    for month, uploads_df in (
        (january, initial_df),
        (march, late_df),
        (march, late_df),
    ):
        counts.merge(month, uploads_df)
    pickup_date = date(2015, 1, 5)
    expected = [
        (1, 2, pickup_date, 2, 2, march),
        (3, 3, pickup_date, 1, 1, january),
        (1, 2, date(2001, 1, 1), 1, 1, march),
    ]
    assert_same_rows(counts.read(), expected)


@pytest.mark.parametrize(
    ("newest_first", "broadcast_limit"), [(False, joins.MAX_BROADCAST_BYTES), (True, 0)]
)
def test_latest_amendment_wins_regardless_of_arrival_order(
    spark, monkeypatch, tmp_path, newest_first, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    ledger = PickupLedger(spark, str(tmp_path))
    amended_pickup = ("2015-05-05", (1.0, 2.0))
    ledger.load(
        make_table_df(
            spark,
            "trips",
            [make_trip(None, (None, None), trip_id=n) for n in (1, 2, 3, 3)],
        )
    )
    older = [
        make_amendment(1, 1, "2015-06-01", *amended_pickup),
        make_amendment(2, 2, "2015-06-01", is_void=True),
    ]
    newer = [
        make_amendment(3, 1, "2015-06-02", is_void=True),
        make_amendment(4, 2, "2015-06-01", *amended_pickup),
    ]
    older += [
        make_amendment(5, 8, "2015-06-01", *amended_pickup),
        make_amendment(6, 9, "2015-06-01", is_void=True),
    ]
    newer += [
        make_amendment(7, 8, "2015-06-02", is_void=True),
        make_amendment(0, 9, "2015-06-02"),
    ]
    for batch_id, rows in enumerate(
        [newer, older] if newest_first else [older, newer, older], start=1
    ):
        ledger.amend(batch_id, make_table_df(spark, "trip_amendments", rows))
    expected = [
        (2, at("2015-05-05"), 2.0, 1.0, "amended"),
        (3, *[None] * 3, "original"),
        (9, *[None] * 3, "added"),
    ]
    assert_same_rows(ledger.read(), expected)


def test_cube_recovers_from_crash_and_ignores_duplicate_amendments(spark, tmp_path):
    cube = IncrementalCube(spark, str(tmp_path))
    amendments_df = make_table_df(
        spark,
        "trip_amendments",
        [make_amendment(1, 1, "2015-06-01", "2015-01-09", centre(4, 4))],
    )
    with pytest.raises(RuntimeError, match="must be loaded"):
        cube.amend(1, amendments_df)
    cube.load(
        make_table_df(
            spark,
            "trips",
            [make_trip("2015-01-01", centre(1, 1), trip_id=n) for n in (1, 2, 3)],
        )
    )
    with stopped_after(AppendTable, "write", 2):
        cube.amend(1, amendments_df)
    cube.amend(2, amendments_df)
    assert_same_rows(cube.changes(1).drop("z"), [(1, 1, 0, 3, 2), (4, 4, 8, 0, 1)])
    assert collect_rows(cube.changes(2)) == []
    assert_same_rows(
        cube.read().filter("cnt != 0").drop("z"), [(1, 1, 0, 2), (4, 4, 8, 1)]
    )


def test_trip_store_preserves_rows_and_prunes_partitions_by_month_and_tile(
    spark, tmp_path
):
    target_trip = make_trip("2015-01-05", centre(25, 26), meter_note="ü" * 12_000)
    other_trips = [
        make_trip("2015-02-05", centre(25, 26)),
        make_trip("2015-01-05", centre(1, 1)),
        make_trip(None, (math.nan, None)),
    ]
    trips_df = make_table_df(spark, "trips", [target_trip, target_trip, *other_trips])
    store = TripStore(spark, str(tmp_path / "store"))
    store.write(trips_df)
    store.verify(trips_df)
    assert_same_rows(
        store.read().select(*trips_df.columns),
        make_table_df(spark, "trips", [target_trip, *other_trips]),
    )
    with pytest.raises(RuntimeError, match="1 trips"):
        store.verify(make_table_df(spark, "trips", other_trips))

    # Deliberately corrupt all files outside the target partition: a pruned read never opens them.
    for file in Path(store.folder).rglob("*.parquet"):
        if "pickup_month=2015-01-01/tile=14/" not in str(file):
            file.write_bytes(b"not parquet")
    pruned_df = store.read(date(2015, 1, 20), Envelope(40.75, 40.76, -73.99, -73.98))
    assert collect_rows(pruned_df.select("trip_id")) == [(target_trip["trip_id"],)]
