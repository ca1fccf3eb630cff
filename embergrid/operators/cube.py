"""Build, zero-fill and reshape the cube of counts per cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.grid import Grid
from embergrid.lattice import Lattice
from embergrid.operators.points import assign_cells

CELLS_PER_TASK = 250_000
SQUARE_KEYS = ["lat_idx", "lon_idx"]


def count_cells(
    points: DataFrame, grid: Grid, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count the points in each occupied cell as `cnt`, or sum their `weight`, separately per `by` group.

    For most analyses this is the only step that scans every point. Partial aggregation runs before the
    shuffle, so a cell holding most of the data does not cause skew.
    """
    agg_sql = f"coalesce(sum({weight}), 0)" if weight else "count(1)"
    return (
        assign_cells(points, grid)
        .groupBy(*by, *grid.lattice.names)
        .agg(expr(f"{agg_sql} AS cnt"))
    )


def generate_all_cells(spark: SparkSession, lattice: Lattice) -> DataFrame:
    """Generate the indices of every cell on the executors."""
    ids = spark.range(
        0, lattice.n_cells, numPartitions=-(-lattice.n_cells // CELLS_PER_TASK)
    )
    return ids.selectExpr(*lattice.indices_of("id"))


def fill_empty_cells(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Return one row per cell, with `cnt` set to 0 for cells missing from `counts`."""
    zeros = generate_all_cells(counts.sparkSession, lattice).selectExpr(
        "*", "0L AS cnt"
    )
    return (
        counts.unionByName(zeros).groupBy(*lattice.names).agg(expr("sum(cnt) AS cnt"))
    )


def label(cells: DataFrame, grid: Grid) -> DataFrame:
    """Add `lat_label` and `lon_label`: the cell's south-west corner in units of the cell size."""
    lat_offset, lon_offset = grid.label_offsets
    return cells.selectExpr(
        "*",
        f"lat_idx + {lat_offset} AS lat_label",
        f"lon_idx + {lon_offset} AS lon_label",
    )


def series(counts: DataFrame, n_layers: int) -> DataFrame:
    """Return one row per occupied square with its total `cnt` and `series`, its counts in all `n_layers` time layers."""
    by_layer_sql = "map_from_entries(collect_list(struct(t_idx, cnt))) AS by_layer"
    squares = counts.groupBy(*SQUARE_KEYS).agg(
        expr("sum(cnt) AS cnt"), expr(by_layer_sql)
    )
    series_sql = f"transform(sequence(0, {n_layers - 1}), t -> coalesce(by_layer[t], 0L)) AS series"
    return squares.selectExpr(*SQUARE_KEYS, "cnt", series_sql)


def pivot_by_longitude(squares: DataFrame, grid: Grid, value_col: str) -> DataFrame:
    """Pivot each square's `value_col` into one row per latitude with the columns `lon_0`, `lon_1` and so on."""
    lon_indices = list(range(grid.n_lon))
    pivoted = (
        squares.groupBy("lat_idx")
        .pivot("lon_idx", lon_indices)
        .agg(expr(f"max({value_col})"))
    )
    return pivoted.toDF("lat_idx", *(f"lon_{lon_idx}" for lon_idx in lon_indices))


def pyramid(counts: DataFrame, n_levels: int) -> DataFrame:
    """Roll square counts up into zoom levels that each halve the resolution, with the largest input count as `peak_cnt`."""
    parents = counts.selectExpr(
        "*", f"explode(sequence(0, {n_levels - 1})) AS zoom_level"
    ).selectExpr(
        "zoom_level",
        *(f"shiftright({name}, zoom_level) AS {name}" for name in SQUARE_KEYS),
        "cnt",
    )
    return parents.groupBy("zoom_level", *SQUARE_KEYS).agg(
        expr("sum(cnt) AS cnt"), expr("max(cnt) AS peak_cnt")
    )
