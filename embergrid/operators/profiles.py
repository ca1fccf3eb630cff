"""Summary statistics of trips by location: fleets, fares, tips and hours."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array, double
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.joins import Lookup
from embergrid.operators.neighborhoods import block, scatter_to_neighbors
from embergrid.operators.points import assign_cells
from embergrid.runtime import materialize

# Tips are recorded for card payments only; fares above 1,000 dollars are meter faults.
HAS_KNOWN_TIP = "lower(trim(payment_type)) = 'card' AND fare_cents BETWEEN 1 AND 100000 AND tip_cents >= 0"


def compute_tip_rates(points: DataFrame, grid: Grid) -> DataFrame:
    """Return `cnt` and `tip_rate` (total tips divided by total fares) per square, over trips with a known tip."""
    grouped = assign_cells(points.filter(HAS_KNOWN_TIP), grid).groupBy(*SQUARE_KEYS)
    return grouped.agg(
        expr("count(1) AS cnt"), expr("sum(tip_cents) / sum(fare_cents) AS tip_rate")
    )


def estimate_quantiles(
    points: DataFrame,
    grid: Grid,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return `cnt` and a column per named quantile of `value_col` per square, using bounded-size mergeable sketches."""
    probabilities = array(map(double, quantiles.values()))
    estimates_sql = f"percentile_approx({value_col}, {probabilities}, {round(1 / rank_error)}) AS estimates"
    squares = (
        assign_cells(points, grid)
        .groupBy(*SQUARE_KEYS)
        .agg(expr(f"count({value_col}) AS cnt"), expr(estimates_sql))
    )
    return squares.selectExpr(
        *SQUARE_KEYS,
        "cnt",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def profile_blocks(points: DataFrame, hotspots: DataFrame, grid: Grid) -> DataFrame:
    """Summarize the trips in each ranked cell's block: `cnt`, `fleets`, exact `median_fare_cents` and `peak_hour`.

    Trips are pre-aggregated into per-cell histograms before being replicated to the overlapping blocks, and the
    median is computed from the cumulative histogram, so no task has to hold all of a block's trips.
    """
    lattice = grid.lattice
    cell_keys = grid.lattice.names
    hotspots = materialize(hotspots.select("rank", *cell_keys))
    ranks_by_cell = (
        scatter_to_neighbors(hotspots, lattice.axes, block(len(cell_keys)))
        .groupBy(*cell_keys)
        .agg(expr("collect_list(rank) AS ranks"))
    )
    ranks_by_cell = Lookup.of(ranks_by_cell, "256")
    features = "array(fleet_id, if(fare_cents > 0, fare_cents, NULL), hour(ts))"
    is_fleet, is_fare, is_hour = (f"feature = {i}" for i in range(3))
    cell_histograms = (
        ranks_by_cell.join_to(assign_cells(points, grid), cell_keys, "left_semi")
        .selectExpr(*cell_keys, f"posexplode({features}) AS (feature, value)")
        .filter("value IS NOT NULL")
        .groupBy(*cell_keys, "feature", "value")
        .agg(expr("count(1) AS n"))
    )
    block_histograms = (
        ranks_by_cell.join_to(cell_histograms, cell_keys)
        .selectExpr("explode(ranks) AS rank", "feature", "value", "n")
        .groupBy("rank", "feature", "value")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY rank, feature ORDER BY value) AS n_up_to",
            "sum(n) OVER (PARTITION BY rank, feature) AS n_all",
        )
    )
    lower_median, upper_median = (
        f"min(if({is_fare} AND 2 * n_up_to {op} n_all, value, NULL))"
        for op in (">=", ">")
    )
    profiles = block_histograms.groupBy("rank").agg(
        expr(f"sum(if({is_hour}, n, 0)) AS cnt"),
        expr(f"count_if({is_fleet}) AS fleets"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_fare_cents"),
        expr(f"int(min(if({is_hour}, struct(-n, value), NULL)).value) AS peak_hour"),
    )
    return hotspots.join(profiles, "rank", "left").fillna({"cnt": 0, "fleets": 0})
