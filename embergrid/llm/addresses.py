"""Filter a stored corpus by physical row address, so that dropping rows never shuffles the remaining text.

A row's *address* is its file and its row index within that file. Operators shuffle addresses instead of rows. A set
of addresses is encoded as one bitmap per fixed-size row range of a file, which the task scanning that range probes.
Everything is implemented in Spark SQL.

Bitmaps use one bit per row and are broadcast. When their total size exceeds `BITMAP_BYTES_PER_PASS` (about a billion
rows), the files are split across several passes. Each pass opens only its own files, so the corpus is still read once.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from embergrid.llm.driver_memory import release_driver_memory
from embergrid.runtime import materialize, materialize_with_metric

BITMAP_BYTES_PER_PASS = 128 * 2**20

# Capacity, in bits, of a bitmap built by Spark's `bitmap_construct_agg`.
_STRETCH = 32_768


def ensure_addressable(docs: DataFrame) -> DataFrame:
    """Return `docs` unchanged if each of its rows is one row of a Parquet file, or a materialized copy otherwise."""
    plan = root_plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    if is_parquet_scan and root_plan.deterministic():
        return docs
    renamed_df = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    return materialize(renamed_df, as_table=True).toDF(*docs.columns)


def row_address(docs: DataFrame) -> Column:
    """Return the `address` column for a result of `ensure_addressable`. Even duplicate rows get distinct addresses."""
    metadata = docs.metadataColumn("_metadata")
    file_hash = xxhash64(metadata.file_path)
    position = metadata.row_index
    return struct(file_hash.alias("file"), position.alias("position")).alias("address")


def select_by_address(
    docs: DataFrame, addresses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the rows of an addressable table whose `address` is in `addresses`, with `columns` (default: all)."""
    return _join_on_address(docs, addresses, "left_semi", columns)


def exclude_by_address(
    docs: DataFrame, addresses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the rows whose `address` is not in `addresses`: the complement of `select_by_address`."""
    return _join_on_address(docs, addresses, "left_anti", columns)


def select_one_per_key(docs: DataFrame, addresses: DataFrame, key: str) -> DataFrame:
    """Like `select_by_address`, but deduplicate `addresses` by `key` first."""
    return select_by_address(
        docs, addresses.groupBy(key).agg(F.min("address").alias("address"))
    )


def _join_on_address(
    docs: DataFrame, addresses: DataFrame, how: str, columns: tuple[Column | str, ...]
) -> DataFrame:
    row_ranges = addresses.groupBy(
        "address.file", expr(f"address.position div {_STRETCH} AS stretch")
    )
    bitmaps = row_ranges.agg(
        expr(f"bitmap_construct_agg(address.position % {_STRETCH}) AS bitmap")
    )
    bitmaps, n_bytes = materialize_with_metric(
        bitmaps, "coalesce(sum(length(bitmap)), 0)", as_table=True
    )
    release_driver_memory(docs.sparkSession)
    n_passes = max(1, math.ceil(n_bytes / BITMAP_BYTES_PER_PASS))

    rows = docs.select(row_address(docs), struct(*columns or ["*"]).alias("row"))
    byte_expr = f"INT(conv(hex(substring(bitmap, INT(address.position % {_STRETCH} div 8) + 1, 1)), 16, 10))"
    join_condition = expr(
        f"""address.file = file AND address.position div {_STRETCH} = stretch
        AND getbit({byte_expr}, INT(address.position % 8)) = 1"""
    )

    def build_pass(pass_index: int) -> DataFrame:
        pass_bitmaps = broadcast(
            bitmaps.filter(f"pmod(file, {n_passes}) = {pass_index}")
        )
        pass_rows = rows.filter(f"pmod(address.file, {n_passes}) = {pass_index}")
        return pass_rows.join(pass_bitmaps, join_condition, how).select("row.*")

    # Materialize the other passes first so that only one broadcast is in use at a time.
    other_passes = (
        materialize(build_pass(pass_index), as_table=True)
        for pass_index in range(1, n_passes)
    )
    return reduce(DataFrame.unionAll, other_passes, build_pass(0))
