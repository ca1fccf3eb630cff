"""Rides: deduplicated trips with known pickup and dropoff locations."""

from pyspark.sql import DataFrame

from embergrid.functions.clock import MICROS_PER_SECOND, to_micros
from embergrid.grid import Envelope, Grid
from embergrid.operators.points import deduplicate_trips

ENDS = ("pickup", "dropoff")
POSITION_COLUMNS = [f"{end}_{axis}" for end in ENDS for axis in ("lat", "lon")]
SHORTEST_SECONDS, LONGEST_SECONDS = 60, 6 * 3600


def get_rides_in_envelope(trips: DataFrame, envelope: Envelope) -> DataFrame:
    """Return deduplicated trips with both endpoints within the envelope, regardless of their timestamps."""
    return deduplicate_trips(
        trips.filter(
            " AND ".join(envelope.contains(f"{end}_lat", f"{end}_lon") for end in ENDS)
        )
    )


def get_rides_with_pickup_time(trips: DataFrame, envelope: Envelope) -> DataFrame:
    """Return deduplicated trips with a pickup time and both endpoints within the envelope."""
    return get_rides_in_envelope(trips.filter("pickup_ts IS NOT NULL"), envelope)


def get_timed_rides(trips: DataFrame, envelope: Envelope) -> DataFrame:
    """Return rides lasting between one minute and six hours of wall-clock time, with their `duration_micros`."""
    with_duration = trips.selectExpr(
        "*", f"{to_micros('dropoff_ts')} - {to_micros('pickup_ts')} AS duration_micros"
    )
    min_micros = SHORTEST_SECONDS * MICROS_PER_SECOND
    max_micros = LONGEST_SECONDS * MICROS_PER_SECOND
    return get_rides_with_pickup_time(
        with_duration.filter(f"duration_micros BETWEEN {min_micros} AND {max_micros}"),
        envelope,
    )


def square_indices_sql(end: str, grid: Grid, prefix: str = "") -> tuple[str, str]:
    """Return SQL expressions for the latitude and longitude indices of a ride's pickup or dropoff square."""
    return (
        f"{grid.lat_index(f'{end}_lat')} AS {prefix}lat_idx",
        f"{grid.lon_index(f'{end}_lon')} AS {prefix}lon_idx",
    )
