"""Significance tests, peak detection, spatial autocorrelation and robustness checks for hot spots."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.autocorrelation import correlogram, local_moran
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.gi_star import score_all_cells
from embergrid.operators.peaks import find_peaks, find_secondary_hotspots
from embergrid.operators.robustness import (
    compute_alignment_sensitivity,
    find_critical_distances,
    compute_hit_rates,
)
from embergrid.operators.scan_statistic import find_strongest_outbreaks
from embergrid.operators.scan_trials import compute_outbreak_p_values
from embergrid.operators.significance import control_false_discoveries, permutation_test
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    DAILY_GRID,
    MAP_GRID,
    WEEKLY_GRID,
    count_pickups,
    make_map_grid,
    read_pickups,
)

ALARM_LEVEL = 0.05
_PERIOD_COLUMNS = (
    f"{DAILY_GRID.layers.start('first_t')} AS first_day",
    "n_layers AS n_days",
)
_OUTBREAK_COLUMNS = [
    *_PERIOD_COLUMNS,
    *SQUARE_KEYS,
    "radius",
    "observed",
    "expected",
    "llr",
]


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell a confidence class, with false discovery rate correction for multiple testing."""
    scores_df = score_all_cells(
        count_pickups(spark, data_dir), CUBE_GRID.lattice
    ).select(*CELL_COLUMNS, "z")
    return control_false_discoveries(scores_df, CUBE_GRID.lattice.n_cells)


def hotspot_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p-values from 999 permutations, since the normal approximation overstates significance on skewed counts."""
    return permutation_test(count_pickups(spark, data_dir), CUBE_GRID.lattice)


def hotspot_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct hot spots by their peak cells (local maxima); no two peaks are adjacent."""
    return find_peaks(count_pickups(spark, data_dir), CUBE_GRID.lattice).select(
        "rank", *CELL_COLUMNS, "cnt", "z"
    )


def secondary_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 20 hot spot squares, iteratively removing the stronger ones that mask the rest."""
    return find_secondary_hotspots(
        count_pickups(spark, data_dir, MAP_GRID), MAP_GRID.lattice
    ).withColumnRenamed("pick_no", "round_no")


def local_moran_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local Moran's I for each cell, to distinguish clusters from spatial outliers."""
    return local_moran(count_pickups(spark, data_dir), CUBE_GRID.lattice)


def global_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of counts at distances 1 to 5, for choosing a neighborhood size."""
    return correlogram(count_pickups(spark, data_dir), CUBE_GRID.lattice)


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest local outbreak for each start date, relative to its location and date baselines."""
    return find_strongest_outbreaks(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    ).selectExpr(*_OUTBREAK_COLUMNS)


def space_time_scan_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outbreak's p-value from 999 date permutations, flagging only significant ones as alarms."""
    outbreaks_df = compute_outbreak_p_values(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    )
    return outbreaks_df.selectExpr(
        *_OUTBREAK_COLUMNS, "p_value", f"p_value <= {ALARM_LEVEL}D AS is_alarm"
    )


def hotspot_grid_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which hot spots persist when the grid shifts by half a square and which are alignment artifacts."""
    return compute_alignment_sensitivity(read_pickups(spark, data_dir), MAP_GRID)


def hotspot_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each 0.002-degree hot spot's extent as the neighborhood radius that maximizes its z-score."""
    grid = make_map_grid(0.002)
    return find_critical_distances(count_pickups(spark, data_dir, grid), grid.lattice)


def hotspot_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's pickups that fall in the previous week's hot spot squares."""
    hit_rates_df = compute_hit_rates(
        count_pickups(spark, data_dir, WEEKLY_GRID), WEEKLY_GRID
    )
    week_start_expr = f"{WEEKLY_GRID.layers.start('t_idx')} AS week_start"
    return hit_rates_df.selectExpr(
        week_start_expr, "hot_squares", "cnt AS pickups", "hit_rate", "lift"
    )
