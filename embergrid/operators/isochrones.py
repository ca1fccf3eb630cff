"""Travel times between squares: shortest paths over median observed ride durations, in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.clock import MICROS_PER_SECOND
from embergrid.grid import Grid
from embergrid.operators.gi_star import HOT_Z, find_hot_cells
from embergrid.operators.joins import Lookup
from embergrid.operators.rides import ENDS
from embergrid.runtime import materialize, materialize_with_metric


def compute_isochrones(
    rides: DataFrame, grid: Grid, min_rides: int = 3, threshold: float = HOT_Z
) -> DataFrame:
    """Return `seconds` and `legs` from each square to each reachable hot square (`hot_lat_idx`, `hot_lon_idx`).

    A leg is a directed edge between two squares with at least `min_rides` timed rides, weighted by their lower median
    duration in whole seconds. The rides are scanned once into a duration histogram per pair of squares, which is also
    used to find the hot pickup squares.
    """
    src, dst = (grid.square_id(f"{end}_lat", f"{end}_lon") for end in ENDS)
    durations = rides.selectExpr(
        f"{src} AS src",
        f"{dst} AS dst",
        f"duration_micros div {MICROS_PER_SECOND} AS seconds",
    )
    histogram = materialize(
        durations.groupBy(*durations.columns).agg(expr("count(1) AS cnt")),
        as_table=True,
    )
    pickups = (
        histogram.groupBy("src")
        .agg(expr("sum(cnt) AS cnt"))
        .selectExpr(*grid.squares.indices_of("src"), "cnt")
    )
    targets = find_hot_cells(pickups, grid.squares, threshold=threshold).selectExpr(
        f"{grid.squares.cell_id()} AS target"
    )
    paths = find_shortest_paths(
        _median_leg_durations(histogram, min_rides), targets, grid.squares.n_cells
    )
    indices = (
        *grid.squares.indices_of("src"),
        *grid.squares.indices_of("target", "hot_"),
    )
    return paths.selectExpr(*indices, "seconds", "legs")


def find_shortest_paths(
    edges: DataFrame, targets: DataFrame, n_nodes: int
) -> DataFrame:
    """Return the minimum `seconds` from each `src` to each `target` over `edges` (`src`, `dst`, `seconds`).

    Runs Bellman-Ford for all targets at once; each iteration extends only the paths that the previous one improved.
    A path has fewer legs than there are nodes, so `seconds` and `legs` are packed into one integer cost whose minimum
    breaks ties by fewest legs.
    """
    edge_lookup = Lookup.of(
        edges.selectExpr("src", "dst", f"seconds * {n_nodes}L + 1 AS step"), "48"
    )
    paths = targets.selectExpr(
        "BIGINT(target) AS target", "target AS src", "0L AS cost", "true AS is_new"
    )
    n_updated = 1
    while n_updated:
        frontier = paths.filter("is_new").withColumnRenamed("src", "dst")
        candidates = edge_lookup.join_to(frontier, ["dst"], skewed=False).selectExpr(
            "target", "src", "cost + step AS offer"
        )
        best_paths = paths.unionByName(candidates, allowMissingColumns=True).groupBy(
            "target", "src"
        )
        min_cost = "least(min(cost), min(offer))"
        best_paths = best_paths.agg(
            expr(f"{min_cost} AS cost"), expr(f"NOT {min_cost} <=> min(cost) AS is_new")
        )
        paths, n_updated = materialize_with_metric(
            best_paths, "count_if(is_new)", as_table=True
        )
    return paths.selectExpr(
        "src",
        "target",
        f"cost div {n_nodes} AS seconds",
        f"INT(cost % {n_nodes}) AS legs",
    )


def _median_leg_durations(histogram: DataFrame, min_rides: int) -> DataFrame:
    cumulative = histogram.filter("src != dst").selectExpr(
        "*",
        "sum(cnt) OVER (PARTITION BY src, dst ORDER BY seconds) AS n_up_to",
        "sum(cnt) OVER (PARTITION BY src, dst) AS n_rides",
    )
    at_or_above_median = cumulative.filter(
        f"n_rides >= {min_rides} AND 2 * n_up_to >= n_rides"
    )
    return at_or_above_median.groupBy("src", "dst").agg(expr("min(seconds) AS seconds"))
