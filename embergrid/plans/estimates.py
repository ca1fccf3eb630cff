"""Low-cost previews and estimates with known error, computed from samples and sketches."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.cube import count_cells
from embergrid.operators.gi_star import score_all_cells
from embergrid.operators.points import clip_to_envelope, deduplicate_trips, sample_trips
from embergrid.operators.profiles import estimate_quantiles
from embergrid.operators.ranking import order_by_score_desc, add_global_rank
from embergrid.operators.sketches import (
    estimate_destinations,
    find_heavy_hitter_squares,
    sketch_destinations,
)
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    MAP_GRID,
    make_map_grid,
    read_pickups,
)
from embergrid.runtime import create_scratch_dir


def gi_star_sampled(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Preview all Gi* scores and their ranks using a deterministic sample of deduplicated trips."""
    sample_df = deduplicate_trips(
        sample_trips(
            clip_to_envelope(read_pickups(spark, data_dir), CUBE_GRID.envelope),
            fraction,
        )
    )
    scores_df = score_all_cells(
        count_cells(sample_df, CUBE_GRID), CUBE_GRID.lattice
    ).selectExpr(*CELL_COLUMNS, "cnt AS sample_cnt", "z")
    return add_global_rank(scores_df, order_by_score_desc(CUBE_GRID.lattice))


def heavy_pickup_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 0.0005-degree squares with at least 0.1% of all pickups, without counting every square."""
    return find_heavy_hitter_squares(
        read_pickups(spark, data_dir), make_map_grid(0.0005)
    )


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per square, to distinguish high-fare areas from high-volume ones."""
    paid_trips_df = read_pickups(spark, data_dir).filter("fare_cents > 0")
    return estimate_quantiles(
        paid_trips_df, MAP_GRID, "fare_cents", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def distinct_destinations(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct destinations per square, by month and overall, from monthly sketches written to `sketch_dir`."""
    sketch_dir = sketch_dir or f"{create_scratch_dir(spark, 'destinations')}/sketches"
    sketches_df = sketch_destinations(
        read_pickups(spark, data_dir), MAP_GRID, make_map_grid(0.001)
    )
    sketches_df.write.partitionBy("month").parquet(sketch_dir)
    stored_df = spark.read.schema(sketches_df.schema).parquet(sketch_dir)
    return estimate_destinations(stored_df, "left(string(month), 7)").union(
        estimate_destinations(stored_df, "'all'")
    )
