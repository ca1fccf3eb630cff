"""Shared DataFrame helpers for the text operators: document keys, salted joins for skewed keys, and bucketed tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64

from embergrid.llm.bloom import bloom_prefilter
from embergrid.llm.driver_memory import release_driver_memory
from embergrid.runtime import materialize, materialize_with_metric, task_count

MIN_ROWS_PER_SALT = 64
SALTS_PER_TASK = 4
BATCH_BYTES = 4 * 2**20


def doc_key() -> Column:
    """Return a key that identifies a document even if its id is null or reused. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_key`, a non-null `text`, and any `extra_cols`."""
    return docs.select(doc_key().alias("doc_key"), text_or_empty(), *extra_cols)


def prepare_join_side(table: DataFrame, row_size_sql: str = "64") -> DataFrame:
    """Materialize `table` and add a broadcast hint if the sum of `row_size_sql` is within the session's threshold."""
    return _with_join_hint(
        *materialize_with_metric(
            table, f"coalesce(sum({row_size_sql}), 0)", as_table=True
        )
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    is_sparse: bool = False,
) -> DataFrame:
    """Inner join `df` to a per-group `summary`, salting hot keys to avoid skew. The join is null-safe.

    `summary` has one row per key, with the group size in `n_rows`. Groups above the per-salt row limit are salted by
    hashing the `spread_by` column. Only these hot keys are always broadcast, and there are at most `SALTS_PER_TASK`
    of them per task. Set `is_sparse` when most rows have no match in the summary, so that a Bloom filter drops them
    before the shuffle.
    """
    join_key = struct(*keys).alias("group")
    value_cols = [name for name in summary.columns if name not in keys]
    size_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in summary.dtypes
        if dtype in ("string", "binary")
    ]
    row_size_sql = " + ".join([str(16 * len(summary.columns)), *size_exprs])
    metrics_sql = f"struct(count(1), sum(n_rows), sum({row_size_sql}))"
    summary, (n_groups, total, n_bytes) = materialize_with_metric(summary, metrics_sql)
    release_driver_memory(df.sparkSession)
    summary, df = summary.select(join_key, *value_cols), df.select("*", join_key)
    if _fits_broadcast(df.sparkSession, n_bytes or 0):
        return df.join(broadcast(summary), "group").drop("group")
    df = bloom_prefilter(df, summary, "xxhash64(group)", n_groups) if is_sparse else df
    salted_df, replicated_df = _apply_salt(
        df, summary, _find_hot_keys(summary, ["group"], total or 0), spread_by
    )
    return salted_df.join(replicated_df.hint("merge"), ["group", "salt"]).drop(
        "group", "salt"
    )


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides for a join or cogroup on `keys` and `salt`. Keys must be non-null.

    `df` is materialized and salted as in `join_summary`. Only the rows of `table` with a hot key are replicated, once
    per salt. Use `max_rows_per_salt` when there are few keys and each salt's rows must fit in memory.
    """
    df, total = materialize_with_metric(df, as_table=True)
    return _apply_salt(
        df,
        table,
        materialize(
            _find_hot_keys(summarize_groups(df, keys), keys, total, max_rows_per_salt)
        ),
        spread_by,
    )


def summarize_groups(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Return one row per group with `n_rows` and the given SQL aggregates, as expected by `join_summary`."""
    return df.groupBy(*keys).agg(expr("count(1) AS n_rows"), *map(expr, aggregates))


@contextmanager
def bucketed_table(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> Iterator[str]:
    """Temporarily register the Parquet files in `folder` as a table bucketed and sorted by `key`, yielding its name.

    The table is external, so its files and any DataFrames read from it remain valid after it is dropped.
    """
    table_name = f"embergrid_{uuid.uuid4().hex}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (compression 'zstd')
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"""
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `BATCH_BYTES`, since the JVM keeps several off-heap copies of each batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _find_hot_keys(
    summary: DataFrame,
    keys: Sequence[str],
    total: int,
    max_rows_per_salt: int | None = None,
) -> DataFrame:
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, total // (SALTS_PER_TASK * task_count(summary.sparkSession))
    )
    rows_per_salt = min(rows_per_salt, max_rows_per_salt or rows_per_salt)
    return summary.filter(f"n_rows > {rows_per_salt}").selectExpr(
        *keys, f"(n_rows + {rows_per_salt - 1}) div {rows_per_salt} AS n_salts"
    )


def _apply_salt(
    df: DataFrame, table: DataFrame, hot_keys: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    def with_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        return side.join(broadcast(hot_keys), hot_keys.columns[:-1], "left").selectExpr(
            "* EXCEPT (n_salts)", f"{salt_sql} AS salt"
        )

    hashed_salt = f"pmod(xxhash64({spread_by}), coalesce(n_salts, 1))"
    all_salts = "explode(sequence(0L, coalesce(n_salts, 1) - 1))"
    return with_salt(df, hashed_salt), with_salt(table, all_salts)


def _with_join_hint(table: DataFrame, n_bytes: int) -> DataFrame:
    return table.hint(
        "broadcast" if _fits_broadcast(table.sparkSession, n_bytes) else "merge"
    )


def _fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return (
        n_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
