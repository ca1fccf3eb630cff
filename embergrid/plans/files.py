"""Plans that read or write text files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.jobs.hotspot_files import (
    RESULT_COLUMNS,
    backfill_months,
    read_hotspots,
    read_monthly_hotspots,
    write_hotspots,
)
from embergrid.jobs.ingest import PickupIngest
from embergrid.layers import DateSteps
from embergrid.operators.gi_star import find_hotspots
from embergrid.operators.quality import summarize_line_quality
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    LAST_DAY,
    archive_files,
    read_pickups,
)
from embergrid.runtime import create_scratch_dir
from embergrid.sources.result_files import publish_ranking
from embergrid.sources.trip_files import (
    parse_lines,
    read_lines,
    split_fields,
    extract_valid_points,
)


def hotspots_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job on raw trip files, write the top 50 hot spots to one CSV file and return its rows."""
    output_file = f"{create_scratch_dir(spark, 'hotspots')}/hotspots.csv"
    write_hotspots(spark, archive_files(spark, data_dir), output_file)
    return read_hotspots(spark, output_file)


def hotspots_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 50 hot spots of each archived month as one CSV file per month, and read them back."""
    output_dir = create_scratch_dir(spark, "backfill")
    backfill_months(spark, archive_files(spark, data_dir), output_dir)
    return read_monthly_hotspots(spark, output_dir).withColumnRenamed(
        "month", "pickup_month"
    )


def hotspots_time_step(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2009, 1, 1),
    last_day: date = LAST_DAY,
    step_days: int = 7,
) -> DataFrame:
    """Find the archive's top 50 hot spots on a calendar time axis, so different months and years are not merged."""
    points_df = extract_valid_points(read_lines(spark, archive_files(spark, data_dir)))
    return find_hotspots(
        points_df, CUBE_GRID.with_layers(DateSteps(origin, last_day, step_days))
    ).select("rank", *CELL_COLUMNS, "z")


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's files into a typed table, quarantining malformed lines, and return the table."""
    ingest_job = PickupIngest(spark, create_scratch_dir(spark, "ingest"))
    ingest_job.load(archive_files(spark, data_dir, named=True))
    return ingest_job.pickups().drop("pickup_month")


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status and flag the files that a strict run would accept."""
    return summarize_line_quality(
        read_lines(spark, archive_files(spark, data_dir, named=True))
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line with its file name and error reason, for reporting to the data provider."""
    parsed_df = parse_lines(
        read_lines(spark, archive_files(spark, data_dir, named=True))
    )
    return parsed_df.filter("fault IS NOT NULL").selectExpr(
        "file_name", "fault AS reason", "line"
    )


def scan_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw pickup timestamp and coordinates as strings, for inspecting files before parsing."""
    return split_fields(read_lines(spark, archive_files(spark, data_dir))).select(
        "raw_ts", "raw_lon", "raw_lat"
    )


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid raw line into a typed pickup record, without storing the result."""
    points_df = extract_valid_points(read_lines(spark, archive_files(spark, data_dir)))
    return points_df.selectExpr(
        "ts AS pickup_ts", "lon AS pickup_lon", "lat AS pickup_lat"
    )


def write_hotspots_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 50 hot spots of the typed trips in the job's CSV format, and return the file's rows."""
    output_file = f"{create_scratch_dir(spark, 'export')}/hotspots.csv"
    publish_ranking(
        find_hotspots(read_pickups(spark, data_dir)), RESULT_COLUMNS, output_file
    )
    return read_hotspots(spark, output_file)
