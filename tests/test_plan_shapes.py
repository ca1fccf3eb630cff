"""Test physical plans for scalability: one pruned scan, partial aggregation before shuffles, and no cross joins."""

import re

import pytest

from embergrid.lattice import Axis, Lattice
from embergrid.operators import grid_requests
from embergrid.plans import cube, inference, timeline, upkeep, variants
from embergrid.runtime import materialize
from tests.support.frames import make_points_df
from tests.support.tables import centre, make_table_df, make_trip

SINGLE_PASS_PLANS = [
    cube.hotspot_report,
    cube.gi_star,
    cube.zscore_slice,
    variants.hotspots_hex_grid,
    variants.hotspots_distance_weighted,
    inference.hotspot_grid_sensitivity,
    timeline.hotspot_episodes,
]


def get_executed_plan(df, capsys):
    """Run the query and return its final physical plan, omitting the initial plans that AQE also prints."""
    df.toArrow()
    df.explain()
    plan_lines, skip_depth = [], None
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.mark.parametrize("plan", SINGLE_PASS_PLANS, ids=lambda plan: plan.__name__)
def test_trips_are_scanned_once_and_aggregated_before_shuffle(
    spark, data_root, capsys, plan
):
    plan_text = get_executed_plan(plan(spark, str(data_root / "sf0.001")), capsys)
    above_scan, scan = plan_text.split("FileScan")
    assert (
        "ReadSchema: struct<pickup_ts:timestamp_ntz,pickup_lon:double,pickup_lat:double>"
        in scan
    )
    assert "PushedFilters: [IsNotNull(pickup_" in scan
    assert "partial_count(1)" in above_scan.rpartition("Exchange")[2]
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_text)


def test_large_top_k_preserves_window_group_limit_for_other_requests(spark, capsys):
    specs_df = make_table_df(
        spark,
        "grid_specs",
        [(k, 40.5, 40.9, -74.25, -73.7, 0.01, k) for k in (50, 1500)],
    )
    hotspots_df = grid_requests.find_hotspots_per_request(
        make_points_df(spark, [make_trip("2015-01-05", centre(1, 1))]), specs_df
    )
    assert re.search(
        r"WindowGroupLimit .*, 50, Partial", get_executed_plan(hotspots_df, capsys)
    )
    assert dict(hotspots_df.groupBy("spec_id").count().collect()) == {
        50: 50,
        1500: 1500,
    }


def test_single_row_grid_request_spans_multiple_partitions(spark):
    constants = {
        "spec_id": 1,
        "top_k": 5,
        "n_lat": 1,
        "n_lon": 100,
        "lat_idx": 0,
        "t_idx": 0,
        "cnt": 1,
    }
    counts_df = spark.range(100).selectExpr(
        "id AS lon_idx", *(f"{value}L AS {name}" for name, value in constants.items())
    )
    lattice = Lattice(
        (Axis("lat_idx", "n_lat"), Axis("lon_idx", "n_lon"), Axis("t_idx", 31))
    )
    # Materialize as with real counts; otherwise Spark would constant-fold the literal keys and plan another shuffle.
    sums_df = grid_requests._block_sums_by_longest_axis(materialize(counts_df), lattice)
    assert sums_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_ledger_read_aggregates_only_amended_trips(spark, data_root, capsys):
    plan_text = get_executed_plan(
        upkeep.trips_apply_amendments(spark, str(data_root / "sf0.001")), capsys
    )
    (merge_subplan,) = re.findall(
        r"partial_max_by.*?FileScan[^\n]*", plan_text, re.DOTALL
    )
    assert "IsNotNull(amendment_id)" in merge_subplan and "LeftAnti" in plan_text


def test_top_k_avoids_global_sort(spark, data_root, capsys):
    plan_text = get_executed_plan(
        cube.hotspot_report(spark, str(data_root / "sf0.001")), capsys
    )
    assert (
        "TakeOrderedAndProject(limit=50" in plan_text
        and "rangepartitioning" not in plan_text
    )
