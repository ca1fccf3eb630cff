"""Tests for demand change-point detection, using exhaustive search and a synthetic closure."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.operators.change_points import SegmentationConfig
from embergrid.plans.timeline import demand_change_points
from tests.support.brute_force import build_count_array
from tests.support.compare import assert_same_rows
from tests.support.tables import at, centre, make_trip, write_tables


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 9]), min_size=2, max_size=10),
    st.sampled_from([1e-6, 0.7]),
)
def test_best_bounds_match_exhaustive_search_including_ties(counts, tolerance):
    def score_split(bounds):
        periods = [
            (sum(counts[start:end]), 2 * (end - start))
            for start, end in pairwise(bounds)
        ]
        return sum(
            (observed and observed * math.log(observed / expected)) - 1
            for observed, expected in periods
        )

    n = len(counts)
    splits = [
        [0, *cuts, n]
        for n_cuts in range(n)
        for cuts in combinations(range(1, n), n_cuts)
    ]
    splits = [bounds for bounds in splits if min(np.diff(bounds)) >= 2]
    best_score = max(map(score_split, splits))
    expected = min(
        (bounds for bounds in splits if score_split(bounds) >= best_score - tolerance),
        key=lambda x: x[::-1],
    )
    assert (
        SegmentationConfig(2, 1.0, tolerance).best_bounds(
            np.array(counts), np.full(n, 2.0)
        )
        == expected
    )


def test_change_points_match_reference(spark, data_dir):
    counts = build_count_array(data_dir, layer="date")
    rows = []
    totals = counts.sum(axis=(0, 1))
    days = [date(2015, 1, 1) + timedelta(days=day) for day in range(181)]
    for square in np.argwhere(counts.any(axis=2)):
        series = counts[tuple(square)]
        expected = np.array(
            [
                series[d % 7 :: 7].sum() * totals[d] / (totals[d % 7 :: 7].sum() or 1)
                for d in range(181)
            ]
        )
        for start, end in pairwise(SegmentationConfig().best_bounds(series, expected)):
            c = series[start:end].sum()
            e = expected[start:end].sum()
            rows.append(
                (*square, days[start], days[end - 1], c, e, c / e if e else None)
            )
    assert_same_rows(demand_change_points(spark, data_dir), rows)


def test_detects_relocation_but_ignores_weekly_seasonality_and_citywide_outage(
    spark, tmp_path
):
    trips = []
    for day in (
        at("2015-01-01") + timedelta(days=offset)
        for offset in range(181)
        if not 30 <= offset < 44
    ):
        trips += [make_trip(day, centre(5, 5) if day.month < 4 else centre(6, 6))]
        trips += [make_trip(day, centre(9, 9))] * (8 if day.weekday() == 5 else 1)
    periods = demand_change_points(spark, write_tables(tmp_path, trips=trips))
    first = date(2015, 1, 1)
    day_before = date(2015, 3, 31)
    change_day = date(2015, 4, 1)
    last = date(2015, 6, 30)
    expected = [
        (5, first, day_before, 76),
        (5, change_day, last, 0),
        (6, first, day_before, 0),
        (6, change_day, last, 91),
    ]
    assert_same_rows(
        periods.select("lat_idx", "first_day", "last_day", "observed"),
        [*expected, (9, first, last, 335)],
    )
