"""Batch and streaming access to the landing directory of uploaded trips, partitioned by upload month."""

import math
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.clock import truncate_to_month
from embergrid.sources.filesystem import Storage, create_file_stream_reader
from embergrid.sources.tables import SCHEMAS


def write_upload_batches(trips_df: DataFrame, folder: str) -> None:
    """Write historical trips partitioned by upload month so they can be replayed through an incremental job."""
    with_month_df = trips_df.selectExpr(
        "*", f"{truncate_to_month('uploaded_ts')} AS upload_month"
    )
    with_month_df.write.partitionBy("upload_month").parquet(folder)


def iter_monthly_uploads(
    spark: SparkSession, folder: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each upload month and its trips in chronological order."""
    for path in Storage(spark).glob(f"{folder}/upload_month=*"):
        yield date.fromisoformat(path.rpartition("=")[2]), spark.read.schema(
            SCHEMAS["trips"]
        ).parquet(path)


def stream_uploads(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read uploaded trips as a stream that ingests each Parquet file once, as it arrives."""
    return create_file_stream_reader(spark, SCHEMAS["trips"], files_per_batch).parquet(
        folder, recursiveFileLookup=True
    )


def batch_size(spark: SparkSession, pattern: str, num_batches: int) -> int:
    """Return the files per batch needed to process all files matching `pattern` within `num_batches` batches."""
    return max(1, math.ceil(Storage(spark).count(pattern) / num_batches))
