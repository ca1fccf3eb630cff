"""Tests that sample- and sketch-based estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pandas as pd

from embergrid.operators.points import sample_trips
from embergrid.operators.sketches import find_heavy_hitter_squares
from embergrid.plans import estimates
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import make_unit_grid


def test_sampled_gi_star_matches_brute_force(spark, data_dir):
    pickups = brute_force.read_pickups(data_dir).drop_duplicates("trip_id")
    counts = brute_force.tally([pickups.i, pickups.j, pickups.day], (40, 55, 31))
    rows = np.array(
        sorted(collect_rows(estimates.gi_star_sampled(spark, data_dir))), float
    )
    sample, z, rank = rows[:, 3:].T.reshape(3, *counts.shape)
    assert (sample <= counts).all()
    for axes in ((), (2,), (0, 1), (0, 1, 2)):
        assert (
            abs(sample.sum(axes) - counts.sum(axes) / 10)
            <= 2 * np.sqrt(counts.sum(axes)) + 3
        ).all()
    np.testing.assert_allclose(z, brute_force.gi_star(sample), atol=1e-9)
    assert [rank[cell] for cell in brute_force.rank_cells(z)] == list(
        range(1, counts.size + 1)
    )


def test_sample_is_independent_of_row_order(spark):
    trips = spark.range(20_000).toDF("trip_id")
    sample = collect_rows(sample_trips(trips, 0.1))
    assert 1800 < len(sample) < 2200
    assert_same_rows(sample_trips(trips.repartition(7), 0.1), sample)


def assert_valid_heavy_hitters(rows, counts, share):
    total = sum(counts.values())
    reported = {row[:2]: row[2:] for row in rows}
    assert {
        square for square, cnt in counts.items() if cnt >= share * total
    } <= reported.keys()
    for square, (estimate, reported_total) in reported.items():
        assert reported_total == total and counts[square] >= share / 2 * total >= abs(
            estimate - counts[square]
        )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    pickups = brute_force.read_pickups(data_dir, 0.0005)
    assert_valid_heavy_hitters(
        collect_rows(estimates.heavy_pickup_spots(spark, data_dir)),
        Counter(zip(pickups.i, pickups.j)),
        0.001,
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    square_expr = "if(id % 100 < 30, id % 100, id)"
    points = spark.range(200_000, numPartitions=5).selectExpr(
        "TIMESTAMP_NTZ '2015-01-01' AS ts",
        f"double({square_expr} div 1000) AS lat",
        f"double({square_expr} % 1000) AS lon",
    )
    counts = Counter(
        divmod(n % 100 if n % 100 < 30 else n, 1000) for n in range(200_000)
    )
    assert_valid_heavy_hitters(
        collect_rows(
            find_heavy_hitter_squares(points, make_unit_grid(200, 1000), share=0.01)
        ),
        counts,
        0.01,
    )


def test_fare_quantiles_within_rank_error(spark, data_dir):
    fares = dict(
        iter(
            brute_force.read_pickups(data_dir)
            .query("fare_cents > 0")
            .groupby(["i", "j"])
            .fare_cents
        )
    )
    rows = collect_rows(estimates.fare_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*square, len(values)) for square, values in fares.items()
    )
    for i, j, cnt, *estimated in rows:
        values = fares[i, j].to_numpy()
        for q, fare in zip((0.5, 0.9, 0.99), estimated):
            assert fare in values
            assert (values < fare).sum() - 1 <= (q + 0.005) * cnt and (
                q - 0.005
            ) * cnt <= (values <= fare).sum() + 1


def test_distinct_destinations_within_error_bounds(spark, data_dir):
    trips = brute_force.read_pickups(data_dir)
    trips = trips[brute_force.is_in_bounds(trips, "dropoff")]
    row, col = brute_force.squares(trips, 0.001, "dropoff")
    trips = trips.assign(
        end=1000 * row + col, period=trips.pickup_ts.dt.strftime("%Y-%m")
    )
    exact = (
        pd.concat([trips, trips.assign(period="all")])
        .groupby(["i", "j", "period"])
        .end.agg(["size", "nunique"])
    )
    rows = sorted(collect_rows(estimates.distinct_destinations(spark, data_dir)))
    assert [row[:4] for row in rows] == [
        (*key, size) for key, size in exact["size"].items()
    ]
    assert all(
        abs(row[4] - distinct) <= max(2, 0.05 * distinct)
        for row, distinct in zip(rows, exact["nunique"])
    )
