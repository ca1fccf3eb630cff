"""Ride-level analyses: travel times, fare audits, fleet utilization, pooling and anonymization."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from embergrid.jobs.privacy import anonymize_rides
from embergrid.operators.duties import plan_duties
from embergrid.operators.isochrones import compute_isochrones
from embergrid.operators.peers import audit_fares
from embergrid.operators.pooling import pool_rides
from embergrid.operators.rebalancing import compute_hourly_surpluses, plan_moves
from embergrid.operators.rides import get_rides_in_envelope
from embergrid.operators.travel import compute_congestion, travel_matrix
from embergrid.operators.zones import ZoneIndex
from embergrid.plans.study import FIRST_DAY, MAP_GRID, read_rides, read_timed_rides
from embergrid.runtime import create_scratch_dir
from embergrid.sources.result_files import publish_table
from embergrid.sources.tables import read_table

MAX_MILES = 200
METRES_PER_MILE = 1609


def zone_travel_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ride counts and p50/p90 durations by zone pair and hour as the new table in `output_dir`."""
    matrix_df = travel_matrix(
        read_timed_rides(spark, data_dir),
        ZoneIndex.build(read_table(spark, data_dir, "zones")),
    )
    return publish_table(
        matrix_df, output_dir or create_scratch_dir(spark, "travel-matrix")
    )


def route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and speed per square and hour, using rides with a plausible metered distance."""
    rides_df = read_timed_rides(
        spark, data_dir, f"trip_distance > 0 AND trip_distance <= {MAX_MILES}"
    )
    return compute_congestion(rides_df, MAP_GRID)


def hotspot_isochrones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times from each square to each hot spot, excluding rides shorter than the straight-line distance."""
    straight_line_expr = MAP_GRID.envelope.metres(
        "dropoff_lat - pickup_lat", "dropoff_lon - pickup_lon"
    )
    distance_filter = f"trip_distance BETWEEN {straight_line_expr} / {METRES_PER_MILE} AND {MAX_MILES}"
    return compute_isochrones(
        read_timed_rides(spark, data_dir, distance_filter), MAP_GRID
    )


def fare_peer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fare with its ten nearest neighbors by origin and destination, flagging those over twice the peer fare."""
    return audit_fares(
        get_rides_in_envelope(
            read_table(spark, data_dir, "trips").filter("fare_cents > 0"),
            MAP_GRID.envelope,
        )
    )


def cab_duty_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain all rides into a near-minimal number of cab duties, with at most 15 minutes between rides."""
    return plan_duties(read_timed_rides(spark, data_dir))


def cab_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan minimum-distance moves of empty cabs from surplus to deficit squares for each hour of the day."""
    return plan_moves(
        compute_hourly_surpluses(read_rides(spark, data_dir), MAP_GRID), MAP_GRID
    )


def ride_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pairs of rides that could have shared a four-seat cab. Each pair represents one ride saved by pooling."""
    return pool_rides(read_rides(spark, data_dir))


def trip_privacy_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish k-anonymous ride groups (k=5) to `<output_dir>/release` and suppressed trip IDs to `<output_dir>/withheld`."""
    output_dir = output_dir or create_scratch_dir(spark, "privacy")
    release = anonymize_rides(
        read_rides(spark, data_dir),
        MAP_GRID,
        origin=datetime.combine(FIRST_DAY, time()),
    )
    return release.publish(f"{output_dir}/release", f"{output_dir}/withheld")
