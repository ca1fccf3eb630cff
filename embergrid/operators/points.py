"""Convert trips to points and assign points to grid cells."""

from pyspark.sql import DataFrame

from embergrid.grid import Envelope, Grid
from embergrid.layers import TimeLayers


def pickups(trips: DataFrame) -> DataFrame:
    """Return each trip as its pickup point. All trip columns are kept; Spark prunes the unused ones."""
    return trips.selectExpr(
        "*", "pickup_ts AS ts", "pickup_lat AS lat", "pickup_lon AS lon"
    )


def to_dropoff_points(trips: DataFrame) -> DataFrame:
    """Return each trip as its dropoff point."""
    return trips.selectExpr(
        "*", "dropoff_ts AS ts", "dropoff_lat AS lat", "dropoff_lon AS lon"
    )


def to_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into its pickup and dropoff points, distinguished by `is_pickup`, in a single scan."""
    stack_args = "pickup_ts, pickup_lat, pickup_lon, true, dropoff_ts, dropoff_lat, dropoff_lon, false"
    return trips.selectExpr("*", f"stack(2, {stack_args}) AS (ts, lat, lon, is_pickup)")


def deduplicate_trips(df: DataFrame) -> DataFrame:
    """Deduplicate by `trip_id`. Repeated uploads are exact copies, so apply filters first to shuffle fewer rows."""
    return df.dropDuplicates(["trip_id"])


def sample_trips(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample trips with probability `fraction`. Sampling hashes `trip_id`, so it is independent of row order."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.filter(
        f"shiftrightunsigned(xxhash64(trip_id, {seed}), 11) < {round(fraction * 2**53)}L"
    )


def clip_to_envelope(points: DataFrame, envelope: Envelope) -> DataFrame:
    """Filter to the points that have a timestamp and lie within the envelope."""
    return points.filter(f"ts IS NOT NULL AND {envelope.contains()}")


def assign_layers(points: DataFrame, layers: TimeLayers) -> DataFrame:
    """Filter to the points covered by `layers` and add their layer index `t_idx`."""
    # With a nullable index, Spark adds null checks to only some consumers of a scan and then runs that scan twice.
    return points.filter(layers.covers("ts")).selectExpr(
        "*", f"coalesce({layers.index('ts')}, 0) AS t_idx"
    )


def assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Filter to the points within the grid and add their cell indices."""
    clipped = clip_to_envelope(points, grid.envelope)
    indexed = clipped.selectExpr(
        "*", f"{grid.lat_index()} AS lat_idx", f"{grid.lon_index()} AS lon_idx"
    )
    return indexed if grid.layers is None else assign_layers(indexed, grid.layers)


def tag(points: DataFrame, grid: Grid) -> DataFrame:
    """Add an `inside` flag and cell indices to every point. Indices are null where they are undefined."""
    is_inside = grid.envelope.contains()
    columns = [
        f"coalesce({is_inside}, false) AS inside",
        f"if({is_inside}, {grid.lat_index()}, NULL) AS lat_idx",
        f"if({is_inside}, {grid.lon_index()}, NULL) AS lon_idx",
    ]
    if grid.layers is not None:
        columns.append(
            f"if({grid.layers.covers('ts')}, {grid.layers.index('ts')}, NULL) AS t_idx"
        )
    return points.selectExpr("*", *columns)
