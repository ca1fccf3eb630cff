"""Range partitioning of a corpus by document id into shards of equal byte size.

Row sizes are sorted and summed without the texts: each key range computes a local running sum, which is then offset by
the totals of the preceding ranges. A shard ends at the key where the sum crosses a multiple of the shard size. Only
these boundary keys are collected to the driver, one per `SHARD_BYTES` for a large corpus, like Spark's input splits.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from embergrid.llm.addresses import row_address, ensure_addressable
from embergrid.llm.frames import text_or_empty
from embergrid.operators.ranking import range_partition, add_running_aggregate
from embergrid.runtime import task_count

SHARD_BYTES = 128 * 2**20
MIN_SHARDS = 1024
ROW_SIZE = "octet_length(text) + 64L"

_LOTS = 2**32
_SORT_KEY = """concat(
    coalesce('1' || lpad(hex(doc_id ^ shiftleft(1L, 63)), 16, '0'), repeat('0', 17)), lpad(hex(xxhash64(text)), 16, '0')
)"""


def partition_into_shards(docs: DataFrame, unit_bytes: int) -> DataFrame:
    """Return `doc_id`, `text`, `sort_key` and a `shard` id that increases with the key, partitioned by shard.

    The key orders by id, nulls first, and then by text hash, so a single id can span shards. Duplicates of one row that
    exceed the shard size are spread across shards by salting. The shard size is a multiple of `unit_bytes` that grows
    up to `SHARD_BYTES` once there are `MIN_SHARDS` shards; actual sizes may differ by one row. The number of tasks
    scales with the input size.
    """
    spark = docs.sparkSession
    docs = ensure_addressable(docs.select("doc_id", "text"))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty(), row_address(docs))
    texts = texts.selectExpr("*", f"{_SORT_KEY} AS sort_key")
    sizes = texts.groupBy("sort_key").agg(
        expr("count(1) AS n_copies"), expr(f"sum({ROW_SIZE}) AS n_bytes")
    )
    partitioned = range_partition(sizes, ["sort_key"])
    total_bytes = partitioned.selectExpr("sum(n_bytes)").first()[0] or 0
    cumulative = add_running_aggregate(
        partitioned, ["sort_key"], "sum", "n_bytes", "through"
    ).selectExpr("*", "through - n_bytes AS before")
    shard_bytes = unit_bytes * max(
        1, min(total_bytes // MIN_SHARDS, SHARD_BYTES) // unit_bytes
    )
    upper_bounds = spark.sparkContext.broadcast(
        _shard_upper_bounds(cumulative, shard_bytes)
    )

    @arrow_udf("int")
    def get_shard_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(upper_bounds.value, _to_bytes_array(keys)), pa.int32()
        )

    sharded = texts.withColumn(
        "shard",
        get_shard_id(expr(_sort_key_with_salt(f"pmod(xxhash64(address), {_LOTS})"))),
    )
    return sharded.drop("address").repartitionById(
        max(task_count(spark), math.ceil(total_bytes / SHARD_BYTES)), "shard"
    )


def _shard_upper_bounds(cumulative: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the inclusive upper bound of each full shard as a salted sort key, in ascending order."""
    first = f"before div {shard_bytes} + 1"
    last = f"through div {shard_bytes}"
    boundaries = cumulative.filter(f"{first} <= {last}").selectExpr(
        "*", f"explode(sequence({first}, {last})) AS number"
    )
    fraction = f"if(n_copies > 1 AND n_bytes > {shard_bytes}, (number * {shard_bytes} - before) / n_bytes, 1)"
    return np.sort(
        _to_bytes_array(
            boundaries.selectExpr(
                _sort_key_with_salt(f"floor({fraction} * {_LOTS - 1})")
            ).toArrow()[0]
        )
    )


def _sort_key_with_salt(salt: str) -> str:
    return f"sort_key || lpad(hex({salt}), 8, '0')"


def _to_bytes_array(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(keys.to_pylist(), "S")
