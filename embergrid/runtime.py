"""Spark session utilities for shared storage, checkpointing and parallelism."""

import pickle
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid.sources.filesystem import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_DIR_KEY = "embergrid.scratch.folder"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, local mode falls back to a temporary directory that is deleted when the application exits.
    Any other mode raises a RuntimeError.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = Storage(spark).make_temporary(
            f"{tempfile.gettempdir()}/embergrid-{uuid.uuid4().hex}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory on shared storage that is deleted when the application exits."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_shared_dir(spark).rstrip("/")
    return Storage(spark).make_temporary(f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def owned_scratch(spark: SparkSession) -> Iterator[Storage]:
    """Yield a `Storage` whose `remove_temporary` deletes the scratch directories this thread creates in the block."""
    storage = Storage(spark)
    previous_dir = spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    scratch_dir = storage.make_temporary(
        f"{get_shared_dir(spark).rstrip('/')}/owned-{uuid.uuid4().hex}"
    )
    spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    try:
        yield storage
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Eagerly compute `df` and persist it to shared storage so that it survives executor loss.

    Checkpointing, the default, is fastest for small results. Set `as_table` to write Parquet for trip-level data or
    in iterative algorithms: a checkpoint inherits its plan's size estimate, which every self-join squares.
    """
    spark = df.sparkSession
    if not as_table:
        get_shared_dir(spark)
        return df.checkpoint()
    staging_dir = f"{create_scratch_dir(spark, 'staged')}/rows"
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def materialize_with_metric(
    df: DataFrame, metric_expr: str = "count(1)", as_table: bool = False
) -> tuple[DataFrame, Any]:
    """Materialize `df` and evaluate the aggregate `metric_expr` in the same pass, returning both results."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"{metric_expr} AS measure")), as_table
    )
    return materialized_df, observation.get["measure"]


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a compute-heavy stage with a small input.

    Adaptive query execution sizes a stage by its input bytes and would coalesce such a stage into a single task.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all cores before costly per-row work if it has few partitions. Otherwise skip the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions, which executors may not have installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
