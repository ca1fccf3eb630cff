"""Jobs that build and incrementally update tables from the trips, each in a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.jobs.amendments import IncrementalCube, PickupLedger, split_into_batches
from embergrid.jobs.daily_counts import DailyCounts
from embergrid.jobs.trip_store import TripStore
from embergrid.plans.study import stage_monthly_uploads
from embergrid.runtime import create_scratch_dir
from embergrid.sources.tables import read_table
from embergrid.sources.uploads import iter_monthly_uploads


def cube_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily counts per square incrementally, merging one month of uploads at a time."""
    counts = DailyCounts(spark, create_scratch_dir(spark, "daily-counts"))
    for month, uploads in iter_monthly_uploads(
        spark, stage_monthly_uploads(spark, data_dir)
    ):
        counts.merge(month, uploads)
    return counts.read()


def trips_apply_amendments(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Merge all amendments into the stored pickups, in batches ordered by arrival, and return the result."""
    ledger = PickupLedger(spark, create_scratch_dir(spark, "pickups"))
    ledger.load(read_table(spark, data_dir, "trips"))
    batches = split_into_batches(
        read_table(spark, data_dir, "trip_amendments"), n_batches
    )
    for batch_id, amendments in enumerate(batches, start=1):
        ledger.amend(batch_id, amendments)
    return ledger.read()


def cube_apply_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amendments to a stored cube and return the changed cells with their updated scores."""
    cube = IncrementalCube(spark, create_scratch_dir(spark, "cube"))
    cube.load(read_table(spark, data_dir, "trips"))
    cube.amend(1, read_table(spark, data_dir, "trip_amendments"))
    return cube.changes(1)


def trip_store_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and verify the trip store, then query it for monthly pickup counts per requested bounding box."""
    trips = read_table(spark, data_dir, "trips")
    store = TripStore(spark, f"{create_scratch_dir(spark, 'store')}/trips")
    store.write(trips)
    store.verify(trips)
    return store.summarize(read_table(spark, data_dir, "grid_specs"))
