"""Streaming deduplication of trips."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from embergrid.operators.points import deduplicate_trips


def deduplicate_trip_stream(trips: DataFrame) -> DataFrame:
    """Emit each trip on first arrival and drop its duplicates, however late they arrive.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every duplicate. Each task therefore
    deduplicates its Arrow batches first, so that a gateway stuck resending one trip cannot skew the shuffle.
    """
    return deduplicate_trips(trips.mapInArrow(_deduplicate_batches, trips.schema))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["trip_id"].to_numpy(), return_index=True)[1])
