"""Test streaming jobs against hand-computed results for small synthetic trip sets that arrive months apart."""

from collections import Counter
from datetime import date, timedelta

from embergrid.plans import replays, replays_sql
from embergrid.sources.batch_tables import AppendTable
from embergrid.streaming import fare_waits
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import (
    at,
    centre,
    make_table_df,
    make_trip_between,
    make_trip,
    write_tables,
    make_zone,
)
from tests.support.work import measured_work

HERE = centre(3, 4)
THERE = centre(30, 30)
NOWHERE = (0.0, 0.0)


def test_hourly_counts_deduplicate_and_include_late_and_future_dated_trips(
    spark, tmp_path
):
    trips = [make_trip("2015-03-08 02:00", HERE)] * 3 + [
        make_trip("2015-03-08 02:59:59", HERE, uploaded_ts="2015-06-01")
    ]
    trips += [
        make_trip("2015-03-08 03:00", HERE),
        make_trip("2036-01-01 00:30", HERE, uploaded_ts="2015-01-01"),
    ]
    counts_df = replays.stream_hourly_counts(
        spark, write_tables(tmp_path, trips=[*trips, make_trip("2015-03-08", NOWHERE)])
    )
    expected = {"2015-03-08 02:00": 2, "2015-03-08 03:00": 1, "2036-01-01": 1}
    assert_same_rows(
        counts_df, [(3, 4, at(hour), count) for hour, count in expected.items()]
    )


def test_late_pickup_merges_two_bursts_across_midnight(spark, tmp_path):
    times = [
        "01-31 23:45",
        "01-31 23:50",
        "02-01 00:10",
        "02-01 00:20:01",
        "02-01 00:21",
    ]
    trips = [make_trip(f"2015-{time}", HERE) for time in times] + [
        make_trip("2015-02-01", HERE, uploaded_ts="2015-04-01")
    ]
    bursts_df = replays.stream_pickup_bursts(
        spark,
        write_tables(tmp_path, trips=trips + [make_trip("2015-02-01", THERE)] * 3),
    )
    merged_burst = (3, 4, at("2015-01-31 23:45"), at("2015-02-01 00:10"), 4)
    assert_same_rows(
        bursts_df, [merged_burst, (30, 30, at("2015-02-01"), at("2015-02-01"), 3)]
    )


def test_daily_close_cutoff_is_2am_next_day(spark, tmp_path):
    upload_times = [
        "2015-01-01",
        "2015-02-01 02:00",
        "2015-02-01 02:00:01",
        "2015-03-01 02:00",
    ]
    trips = [
        make_trip("2015-01-31 12:00", HERE, uploaded_ts=upload_time)
        for upload_time in upload_times
    ]
    daily_df = replays.stream_daily_close(
        spark, write_tables(tmp_path, trips=trips * 2 + [make_trip("2015-02-01", HERE)])
    )
    assert_same_rows(
        daily_df,
        [(date(2015, 1, 31), 2, 2, 28 * 86_400), (date(2015, 2, 1), 1, 0, None)],
    )


def test_pickup_in_overlapping_zones_is_assigned_to_lowest_zone_id(spark, tmp_path):
    small_zone = make_zone(
        1, (40.5, -74.25), (40.5, -74.1), (40.65, -74.25), name="Twin"
    )
    large_zone = make_zone(
        2, (40.5, -74.25), (40.5, -73.9), (40.85, -73.9), (40.85, -74.25), name="Twin"
    )
    trips = [make_trip("2015-01-02", HERE)] * 2 + [
        make_trip("2015-01-02", HERE, uploaded_ts="2015-05-01")
    ]
    trips += [make_trip("2015-01-03", THERE), make_trip("2015-01-03", centre(39, 54))]
    demand_df = replays.stream_zone_demand(
        spark, write_tables(tmp_path, trips=trips, zones=[large_zone, small_zone])
    )
    assert_same_rows(
        demand_df, [(1, date(2015, 1, 2), "Twin", 3), (2, date(2015, 1, 3), "Twin", 1)]
    )


def test_late_pickup_shortens_two_wait_times(spark, tmp_path):
    dropoffs = [
        make_trip_between(f"2015-01-10 {time}", 600, NOWHERE, HERE)
        for time in ("07:50", "07:52", "08:10", "08:09:59")
    ]
    pickups = [
        make_trip_between("2015-01-10 08:20", 600, HERE, NOWHERE),
        make_trip_between("2015-01-10 08:50:01", 600, HERE, THERE),
    ]
    pickups += [
        make_trip_between(
            "2015-01-10 08:05", 600, HERE, NOWHERE, uploaded_ts="2015-03-01"
        )
    ]
    waits_df = replays.stream_next_fare_wait(
        spark, write_tables(tmp_path, trips=dropoffs * 2 + pickups)
    )
    assert_same_rows(
        waits_df, [(3, 4, 4, 3, (300 + 180 + 1) / 3), (30, 30, 1, 0, None)]
    )


def test_wait_times_spread_large_batch_across_partitions(spark, tmp_path, monkeypatch):
    trips = [
        make_trip_between(
            at("2015-01-10") + timedelta(minutes=17 * n), 600 + n, HERE, HERE
        )
        for n in range(1000)
    ]
    original_write = AppendTable.write
    max_partition_shares = []

    def spy_write(table, batch_id, df):
        partition_sizes = Counter(collect_rows(df.selectExpr("spark_partition_id()")))
        max_partition_shares.append(
            max(partition_sizes.values()) / partition_sizes.total()
        )
        return original_write(table, batch_id, df)

    monkeypatch.setattr(AppendTable, "write", spy_write)
    monkeypatch.setattr(fare_waits, "EVENTS_PER_TASK", 100)
    job = fare_waits.NextFareWaits(spark, str(tmp_path / "job"))
    job.store(job.prepare(make_table_df(spark, "trips", trips)), 0)
    expected = query(
        write_tables(tmp_path, trips=trips), replays_sql.STREAM_NEXT_FARE_WAIT
    ).fetchall()
    assert_same_rows(job.result(), expected)
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.15


def test_wait_times_scan_batch_of_new_days_at_most_three_times(spark, tmp_path):
    job = fare_waits.NextFareWaits(spark, str(tmp_path / "job"))
    for batch_id, day in enumerate(("2015-01-10", "2015-03-10")):
        trips = [
            make_trip_between(at(day) + timedelta(minutes=17 * n), 600, HERE, HERE)
            for n in range(200)
        ]
        with measured_work(spark) as metrics:
            job.store(job.prepare(make_table_df(spark, "trips", trips)), batch_id)
        assert 0 < metrics["read_rows"] <= 3 * 2 * len(trips)
    assert_same_rows(job.result(), [(3, 4, 400, 398, 420.0)])


def test_wait_times_span_midnight_with_empty_replayed_and_incomplete_batches(
    spark, tmp_path
):
    dropoff_only_trips = [
        make_trip_between(f"2015-01-{day} 23:45", 600, NOWHERE, HERE)
        for day in (10, 20)
    ]
    pickup_only_trips = [
        make_trip(f"2015-01-{day} 00:05", HERE, dropoff_ts=None) for day in (11, 21)
    ]
    batches = [
        [
            make_trip(None, HERE),
            make_trip("2015-01-10", (None, None), dropoff_lat=None),
        ],
        [
            dropoff_only_trips[0],
            pickup_only_trips[1],
            make_trip_between("2015-01-11 12:00", 600, NOWHERE, THERE),
        ]
        * 2,
        [],
        [
            pickup_only_trips[0],
            dropoff_only_trips[1],
            make_trip_between("2015-02-01 08:00", -60, HERE, HERE),
        ],
    ]
    job = fare_waits.NextFareWaits(spark, str(tmp_path / "job"))
    for batch_id in (0, 1, 1, 2, 3, 3):
        job.store(
            job.prepare(make_table_df(spark, "trips", batches[batch_id])), batch_id
        )
    assert_same_rows(job.result(), [(3, 4, 3, 2, 600.0), (30, 30, 1, 0, None)])


def test_matching_partition_count_accounts_for_stored_events_and_replicated_pickups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fare_waits, "EVENTS_PER_TASK", 10)
    job = fare_waits.NextFareWaits(spark, str(tmp_path / "job"))
    partition_counts = []
    monkeypatch.setattr(
        job.waits,
        "write",
        lambda batch_id, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    for batch_id in range(2):
        trips = [
            make_trip_between(f"2015-01-10 {hour:02}:05", 600, HERE, HERE)
            for hour in range(20)
        ]
        job.store(job.prepare(make_table_df(spark, "trips", trips)), batch_id)
    assert partition_counts == [6, 12]
