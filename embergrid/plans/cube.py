"""Each stage of the hot spot job on typed trips, from bounding-box filtering to the ranked report."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.cube import (
    SQUARE_KEYS,
    generate_all_cells,
    pivot_by_longitude,
    fill_empty_cells,
    label,
    pyramid,
)
from embergrid.operators.gi_star import (
    TOP_K,
    find_hotspots,
    compute_moments,
    score_all_cells,
)
from embergrid.operators.neighborhoods import block_sums
from embergrid.operators.points import clip_to_envelope, assign_cells, tag
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    MAP_GRID,
    count_pickups,
    make_map_grid,
    read_pickups,
)
from embergrid.runtime import create_scratch_dir


def clip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups that have a timestamp and lie within the study area."""
    return clip_to_envelope(read_pickups(spark, data_dir), CUBE_GRID.envelope).select(
        "trip_id", "pickup_lon", "pickup_lat"
    )


def assign_spatial_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup in the study area to a grid square."""
    return assign_cells(read_pickups(spark, data_dir), MAP_GRID).select(
        "trip_id", *SQUARE_KEYS
    )


def assign_day_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a day index to each trip, regardless of its pickup location."""
    return tag(read_pickups(spark, data_dir), CUBE_GRID).select("trip_id", "t_idx")


def assign_trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's in-envelope flag and cell indices, for joining to hot spot results."""
    return tag(read_pickups(spark, data_dir), CUBE_GRID).select(
        "trip_id", "inside", *CELL_COLUMNS
    )


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse count cube with both cell indices and coordinate labels."""
    return label(count_pickups(spark, data_dir), CUBE_GRID).select(
        *CELL_COLUMNS, "lat_label", "lon_label", "cnt"
    )


def label_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts keyed by coordinate labels, for consumers that do not have the grid definition."""
    return cell_counts(spark, data_dir).select("lat_label", "lon_label", "t_idx", "cnt")


def dense_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count of every cell, with empty cells filled with zero."""
    return fill_empty_cells(count_pickups(spark, data_dir), CUBE_GRID.lattice)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of cells, the total pickups and the mean count per cell."""
    moments_df = compute_moments(count_pickups(spark, data_dir), CUBE_GRID.lattice)
    return moments_df.selectExpr("bigint(n_cells) AS n_cells", "total", "mean")


def global_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of the counts over all cells."""
    return compute_moments(count_pickups(spark, data_dir), CUBE_GRID.lattice).select(
        "stddev"
    )


def neighbor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the pickups in each cell's 3x3x3 neighborhood."""
    sums_df = block_sums(
        count_pickups(spark, data_dir),
        CUBE_GRID.lattice,
        include=generate_all_cells(spark, CUBE_GRID.lattice),
    )
    return sums_df.select(*CELL_COLUMNS, "nbr_sum")


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and non-empty cells in each neighborhood, to show how much data supports a score."""
    occupied_df = count_pickups(spark, data_dir).selectExpr(*CELL_COLUMNS, "1L AS cnt")
    sums_df = block_sums(
        occupied_df,
        CUBE_GRID.lattice,
        include=generate_all_cells(spark, CUBE_GRID.lattice),
    )
    return sums_df.selectExpr(*CELL_COLUMNS, "nbr_cells", "nbr_sum AS occupied_cells")


def gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's Gi* z-score and its intermediate terms, without rounding."""
    scores_df = score_all_cells(count_pickups(spark, data_dir), CUBE_GRID.lattice)
    return scores_df.select(
        *CELL_COLUMNS, "cnt", "nbr_cells", "nbr_sum", "numerator", "denominator", "z"
    )


def gi_numerator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's Gi* numerator: the observed minus the expected neighborhood sum."""
    return gi_star(spark, data_dir).select(*CELL_COLUMNS, "numerator")


def gi_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's Gi* denominator: the standard error of the neighborhood sum."""
    return gi_star(spark, data_dir).select(*CELL_COLUMNS, "denominator")


def top_k_hotspots(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the indices and z-scores of the `k` highest-scoring cells."""
    return find_hotspots(read_pickups(spark, data_dir), CUBE_GRID, k).select(
        *CELL_COLUMNS, "z"
    )


def hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranked top 50 cells with their counts and the cube's total, mean and standard deviation."""
    hotspots_df = find_hotspots(read_pickups(spark, data_dir))
    return hotspots_df.select(
        "rank", "lat_label", "lon_label", "t_idx", "z", "cnt", "total", "mean", "stddev"
    )


def count_slice(spark: SparkSession, data_dir: str, layer: int = 0) -> DataFrame:
    """Pivot one time layer's counts into a latitude-by-longitude table."""
    counts_df = count_pickups(spark, data_dir).filter(f"t_idx = {layer}").drop("t_idx")
    return pivot_by_longitude(
        fill_empty_cells(counts_df, CUBE_GRID.squares), CUBE_GRID, "cnt"
    )


def zscore_slice(spark: SparkSession, data_dir: str, layer: int = 14) -> DataFrame:
    """Pivot one time layer's z-scores into a latitude-by-longitude table, rounded to two decimals."""
    return pivot_by_longitude(
        gi_star(spark, data_dir).filter(f"t_idx = {layer}"), CUBE_GRID, "round(z, 2)"
    )


def count_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts for a tiled heat map at ten zoom levels from 0.001 degrees up, partitioned by level."""
    output_dir = output_dir or f"{create_scratch_dir(spark, 'pyramid')}/levels"
    pyramid_df = pyramid(
        count_pickups(spark, data_dir, make_map_grid(0.001)), n_levels=10
    )
    pyramid_df.write.partitionBy("zoom_level").parquet(output_dir)
    return (
        spark.read.schema(pyramid_df.schema)
        .parquet(output_dir)
        .select(*pyramid_df.columns)
    )
