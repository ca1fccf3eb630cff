"""Location-level analyses: pickup density, taxi stands, stuck GPS positions and hot spot trip profiles."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.crowding import count_neighbors
from embergrid.operators.gi_star import find_hotspots
from embergrid.operators.points import clip_to_envelope, deduplicate_trips
from embergrid.operators.profiles import profile_blocks
from embergrid.operators.quality import find_stuck_positions
from embergrid.operators.stands import place_stands, compute_stand_demand
from embergrid.plans.study import CUBE_GRID, count_pickups, make_map_grid, read_pickups
from embergrid.sources.tables import read_table


def pickup_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other pickups within 100 metres and five minutes of each pickup, as a grid-independent density measure."""
    return count_neighbors(
        deduplicate_trips(
            clip_to_envelope(read_pickups(spark, data_dir), CUBE_GRID.envelope)
        ),
        "trip_id",
    )


def nearest_stand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest taxi stand and aggregate counts and distances per stand."""
    demand_df = compute_stand_demand(
        read_pickups(spark, data_dir), read_table(spark, data_dir, "taxi_stands")
    )
    return demand_df.withColumnRenamed("cnt", "pickups")


def stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 new stand sites, each covering the most pickups that have no stand within about 200 metres."""
    grid = make_map_grid(0.001)
    sites_df = place_stands(
        count_pickups(spark, data_dir, grid),
        read_table(spark, data_dir, "taxi_stands"),
        grid,
    )
    return sites_df.withColumnRenamed("pick_no", "round_no")


def stuck_gps_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact coordinates that dominate their square, a sign of faulty GPS receivers that create false hot spots."""
    column_mapping = {
        "lat": "pickup_lat",
        "lon": "pickup_lon",
        "cnt": "pickups",
        "square_cnt": "square_pickups",
    }
    return find_stuck_positions(
        read_pickups(spark, data_dir), make_map_grid(0.001)
    ).withColumnsRenamed(column_mapping)


def hotspot_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet count, median fare and peak hour of the trips in each top-50 hot spot's neighborhood."""
    points_df = read_pickups(spark, data_dir)
    return profile_blocks(
        points_df, find_hotspots(points_df), CUBE_GRID
    ).withColumnRenamed("cnt", "pickups")
