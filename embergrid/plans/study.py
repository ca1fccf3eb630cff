"""Grids, date ranges and input readers shared by the taxi study's analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import Grid
from embergrid.layers import DateSteps
from embergrid.operators.cube import count_cells
from embergrid.operators.points import pickups
from embergrid.operators.rides import get_rides_with_pickup_time, get_timed_rides
from embergrid.runtime import create_scratch_dir
from embergrid.sources.tables import read_table
from embergrid.sources.trip_files import unpack_archive
from embergrid.sources.uploads import write_upload_batches

FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2015, 6, 30)

# All grids are 40 x 55 squares of 0.01 degrees. Their time axes, in order: day of month, none, date, full week.
CUBE_GRID = Grid()
MAP_GRID = CUBE_GRID.with_layers(None)
DAILY_GRID = CUBE_GRID.with_layers(DateSteps(FIRST_DAY, LAST_DAY))
WEEKLY_GRID = CUBE_GRID.with_layers(
    DateSteps(date(2015, 1, 5), date(2015, 6, 28), step_days=7)
)

CELL_COLUMNS = CUBE_GRID.lattice.names


def make_map_grid(cell_size: float) -> Grid:
    """Create a grid over the study area with the given cell size and no time axis."""
    return Grid(cell_size=cell_size, layers=None)


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `trips` table as pickup points."""
    return pickups(read_table(spark, data_dir, "trips"))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated trips that start and end in the study area."""
    return get_rides_with_pickup_time(
        read_table(spark, data_dir, "trips"), MAP_GRID.envelope
    )


def read_timed_rides(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Read rides with a plausible duration, applying the SQL filter `condition` before deduplication."""
    return get_timed_rides(
        read_table(spark, data_dir, "trips").filter(condition), MAP_GRID.envelope
    )


def count_pickups(
    spark: SparkSession, data_dir: str, grid: Grid = CUBE_GRID
) -> DataFrame:
    """Count pickups per non-empty cell, including duplicate uploads."""
    return count_cells(read_pickups(spark, data_dir), grid)


def archive_files(spark: SparkSession, data_dir: str, named: bool = False) -> str:
    """Unpack the raw `trip_lines` archive to text files on shared storage and return their directory."""
    output_dir = f"{create_scratch_dir(spark, 'archive')}/files"
    unpack_archive(read_table(spark, data_dir, "trip_lines"), output_dir, named)
    return output_dir


def stage_monthly_uploads(
    spark: SparkSession, data_dir: str, endpoints: tuple[str, ...] = ("pickup",)
) -> str:
    """Stage the timestamps and coordinates of the given trip `endpoints` as monthly uploads and return their directory."""
    output_dir = f"{create_scratch_dir(spark, 'uploads')}/trips"
    columns = (
        f"{endpoint}_{suffix}"
        for endpoint in endpoints
        for suffix in ("ts", "lat", "lon")
    )
    write_upload_batches(
        read_table(spark, data_dir, "trips").select("trip_id", "uploaded_ts", *columns),
        output_dir,
    )
    return output_dir
