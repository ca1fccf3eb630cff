"""Run the streaming jobs by replaying historical data in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans.study import archive_files, stage_monthly_uploads
from embergrid.runtime import create_scratch_dir
from embergrid.sources.tables import read_table
from embergrid.sources.trip_files import stream_lines
from embergrid.sources.uploads import batch_size, stream_uploads
from embergrid.streaming.bursts import PickupBursts
from embergrid.streaming.busiest import BusiestSquares
from embergrid.streaming.daily_close import DailyClose
from embergrid.streaming.fare_waits import NextFareWaits
from embergrid.streaming.hotspots import LiveHotspots
from embergrid.streaming.hourly import HourlyCounts, SurgeAlerts
from embergrid.streaming.zone_demand import ZoneDemand

REPLAY_BATCHES = 3


def stream_file_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive's files in micro-batches and return the last published top 50 hot spots."""
    input_dir = archive_files(spark, data_dir, named=True)
    stream_df = stream_lines(
        spark, input_dir, batch_size(spark, f"{input_dir}/*/part-*", REPLAY_BATCHES)
    )
    return LiveHotspots(spark, create_scratch_dir(spark, "live-hotspots")).catch_up(
        stream_df
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per square and hour, counting each trip once however late it or a duplicate arrives."""
    return HourlyCounts(spark, create_scratch_dir(spark, "hourly")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_busiest_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest squares in each one-hour window, sliding every 15 minutes."""
    return BusiestSquares(spark, create_scratch_dir(spark, "busiest")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each square's hourly pickups, suppressing repeat alerts during an ongoing surge."""
    return SurgeAlerts(spark, create_scratch_dir(spark, "surges")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous bursts of pickups in each square, such as a crowd leaving a venue."""
    return PickupBursts(spark, create_scratch_dir(spark, "bursts")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late pickups per date, using an upload cutoff of 02:00 the next day."""
    return DailyClose(spark, create_scratch_dir(spark, "close")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and date."""
    job = ZoneDemand(
        spark,
        create_scratch_dir(spark, "zone-demand"),
        read_table(spark, data_dir, "zones"),
    )
    return job.catch_up(_read_trip_stream(spark, data_dir))


def stream_next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each square's wait time from a drop-off to the next pickup in the same square."""
    stream_df = _read_trip_stream(spark, data_dir, ("pickup", "dropoff"))
    return NextFareWaits(spark, create_scratch_dir(spark, "waits")).catch_up(stream_df)


def _read_trip_stream(
    spark: SparkSession, data_dir: str, endpoints: tuple[str, ...] = ("pickup",)
) -> DataFrame:
    input_dir = stage_monthly_uploads(spark, data_dir, endpoints)
    return stream_uploads(
        spark, input_dir, batch_size(spark, f"{input_dir}/*/part-*", REPLAY_BATCHES)
    )
