"""Time-series analyses of hotspots and demand over the six-month study period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.layers import BeforeAfterLayers
from embergrid.operators.change_points import detect_change_points
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.history import (
    classify_emerging,
    compare_periods,
    find_hot_episodes,
    find_rolling_hotspots,
)
from embergrid.operators.time_series import (
    detect_seasonal_anomalies,
    compute_trend_tests,
)
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    DAILY_GRID,
    FIRST_DAY,
    LAST_DAY,
    WEEKLY_GRID,
    count_pickups,
)


def hotspots_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots for the 31-day rolling window ending on each day."""
    rankings = find_rolling_hotspots(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    )
    return rankings.selectExpr(
        f"{DAILY_GRID.layers.start('end_t')} AS end_day", "rank", *CELL_COLUMNS, "z"
    )


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify squares by their 25 weekly z-scores into categories such as new, persistent and former hotspots.

    23 weeks is about 90% of the period, and a Mann-Kendall statistic of 85 is roughly significant at the 5% level.
    """
    squares = classify_emerging(
        count_pickups(spark, data_dir, WEEKLY_GRID),
        WEEKLY_GRID,
        steady_layers=23,
        strong_trend=85,
    )
    return squares.withColumnRenamed("hot_layers", "hot_weeks")


def hotspot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each square's runs of consecutive hot days, with their date range, pickup count and peak z-score."""
    episodes = find_hot_episodes(count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID)
    date_exprs = (
        f"{DAILY_GRID.layers.start(f'{bound}_t')} AS {bound}_day"
        for bound in ("first", "last")
    )
    return episodes.selectExpr(*SQUARE_KEYS, *date_exprs, "cnt AS pickups", "peak_z")


def hotspot_period_change(
    spark: SparkSession, data_dir: str, split_date: date = date(2015, 4, 1)
) -> DataFrame:
    """Return the hot squares gained, lost and kept between the periods around `split_date` (Q1 and Q2 by default)."""
    grid = CUBE_GRID.with_layers(BeforeAfterLayers(FIRST_DAY, LAST_DAY, split_date))
    return compare_periods(count_pickups(spark, data_dir, grid), grid)


def demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each square's weekly demand for a monotonic trend (Mann-Kendall) and estimate its Theil-Sen slope."""
    return compute_trend_tests(count_pickups(spark, data_dir, WEEKLY_GRID), WEEKLY_GRID)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a square's demand was far above or below its median for that weekday over the prior four weeks."""
    anomalies = detect_seasonal_anomalies(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    )
    return anomalies.selectExpr(
        *SQUARE_KEYS,
        f"{DAILY_GRID.layers.start('t_idx')} AS pickup_date",
        "cnt",
        "baseline",
        "score",
    )


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each square's daily demand into segments of at least a week at change points, such as openings or closures."""
    segments = detect_change_points(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    )
    date_exprs = (
        f"{DAILY_GRID.layers.start(f'{bound}_t')} AS {bound}_day"
        for bound in ("first", "last")
    )
    return segments.selectExpr(
        *SQUARE_KEYS, *date_exprs, "observed", "expected", "ratio"
    )
