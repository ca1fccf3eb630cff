"""Base class for streaming jobs: a per-job directory, exactly-once writes and checkpoint recovery."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from embergrid.runtime import task_count
from embergrid.sources.batch_tables import AppendTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder` and resumes from them on restart.

    No job uses a watermark. Uploads arrive weeks late, and a clock reset to a future year would advance the
    watermark past all valid events, so rows must never be dropped based on event time. The trade-off is state
    that grows with the input; it is kept off-heap in RocksDB unless the session configures another state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the source stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all batches written so far."""

    def start(self, source_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start a background query on `source_df`; `trigger` is forwarded to `DataStreamWriter.trigger`.

        The query runs in an isolated session, so keep the returned handle: `spark.streams` does not list it.
        """
        writer = (
            _with_isolated_session(self.prepare(source_df))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()


def write_batch(table: AppendTable, batch_id: int, batch_df: DataFrame) -> None:
    """Write a micro-batch idempotently. A replayed batch is still evaluated so that the streaming state advances."""
    if not table.write(batch_id, batch_df):
        batch_df.write.format("noop").mode("append").save()


def _with_isolated_session(stream_df: DataFrame) -> DataFrame:
    """Rebind a stream to a copy of its session to isolate its config. User state store settings take precedence.

    Adaptive query execution does not resize stateful shuffles, so the partition count is sized to the cluster here.
    """
    state_store_conf = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    }
    parent_session = stream_df.sparkSession
    isolated_session = stream_df.sparkSession.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    inherited_conf = isolated_session.conf.getAll
    for key, value in (
        state_store_conf
        | parent_session.conf.getAll
        | {"spark.sql.shuffle.partitions": task_count(parent_session)}
    ).items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
