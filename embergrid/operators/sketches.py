"""Approximate aggregations using Spark's mergeable sketches, with memory use independent of the data size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from embergrid.functions.clock import truncate_to_month
from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells

# The count error of a frequent-items sketch is at most this factor * total items / capacity.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 1024
# 2**14 registers give a standard error of 0.8 percent in at most 16 kB.
_HLL_BITS = 14


def find_heavy_hitter_squares(
    points: DataFrame, grid: Grid, share: float = 0.001
) -> DataFrame:
    """Return the heavy-hitter squares with their estimated count (`est_cnt`) and the exact `total` of all points.

    The result includes every square with at least `share` of all points, and none with less than half of that.
    Each task keeps one frequent-items sketch. The sketches are merged in two stages, so that no single task has
    to read all of them.
    """
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    report_threshold = 0.75 * share
    items = assign_cells(points, grid).selectExpr(
        f"{grid.squares.cell_id()} AS item",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    partial_sketches = items.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch"),
        expr("count(1) AS total"),
    )
    # Group by a constant, because Spark's global merge of these sketches fails on an empty partition.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        expr("sum(total) AS total"),
    )
    estimates = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
    )
    heavy_hitters = estimates.filter(f"count >= {double(report_threshold)} * total")
    return heavy_hitters.selectExpr(
        *grid.squares.indices_of("item"), "count AS est_cnt", "total"
    )


def sketch_destinations(
    pickups: DataFrame, origins: Grid, destinations: Grid
) -> DataFrame:
    """Return the trip `cnt` and an HLL `sketch` of destination squares per origin square and `month`.

    Trips that end outside the envelope of `destinations` are excluded.
    """
    destination_id = destinations.square_id("dropoff_lat", "dropoff_lon")
    trips = assign_cells(pickups, origins).filter(
        destinations.envelope.contains("dropoff_lat", "dropoff_lon")
    )
    return trips.groupBy(*SQUARE_KEYS, expr(f"{truncate_to_month('ts')} AS month")).agg(
        expr("count(1) AS cnt"),
        expr(f"hll_sketch_agg({destination_id}, {_HLL_BITS}) AS sketch"),
    )


def estimate_destinations(sketches: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches into `est_destinations` per square and `period`, a SQL expression over `month`."""
    return sketches.groupBy(*SQUARE_KEYS, expr(f"{period} AS period")).agg(
        expr("sum(cnt) AS cnt"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS est_destinations"),
    )
