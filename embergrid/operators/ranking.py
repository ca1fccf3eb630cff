"""Ranks and running aggregates that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc_nulls_last, expr, row_number

from embergrid.lattice import Lattice
from embergrid.runtime import materialize, task_count

SortOrder = Sequence[Column | str]


def order_by_score_desc(lattice: Lattice, score_column: str = "z") -> SortOrder:
    """Return a sort order by descending score, with nulls last and ties broken by cell order."""
    return [desc_nulls_last(score_column), *lattice.names]


def top(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows, per `by` group if given, with a 1-based `rank`.

    Each task limits its own rows to `k` per group before the shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        return df.withColumn("rank", rank).filter(f"rank <= {k}")
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as `part`.

    The result is materialized because the range boundaries are sampled and must not change between uses.
    """
    partitioned_df = df.repartitionByRange(task_count(df.sparkSession), *order)
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS part"))


def add_running_aggregate(
    partitioned_df: DataFrame,
    order: SortOrder,
    agg_func: Literal["sum", "min"],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running sum or minimum of `value`, as column `name`, to the output of `range_partition`.

    Partitions are scanned in parallel, each starting from the aggregate of all preceding partitions. Those
    offsets take only one row per partition.
    """
    offset_sql = f"{agg_func}(total) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    partition_totals = partitioned_df.groupBy("part").agg(
        expr(f"{agg_func}({value}) AS total")
    )
    offsets = broadcast(partition_totals.selectExpr("part", f"{offset_sql} AS carried"))
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined_sql = (
        f"{name} + coalesce(carried, 0)"
        if agg_func == "sum"
        else f"least({name}, carried)"
    )
    running_df = partitioned_df.withColumn(
        name, expr(f"{agg_func}({value})").over(running_window)
    )
    return (
        running_df.join(offsets, "part")
        .withColumn(name, expr(combined_sql))
        .drop("carried")
    )


def add_global_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based global `rank` to every row. `order` must be a total order."""
    ranked_df = add_running_aggregate(
        range_partition(df, order), order, "sum", "1", "rank"
    )
    return ranked_df.selectExpr("* EXCEPT (part, rank)", "int(rank) AS rank")
