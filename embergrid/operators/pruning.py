"""Exact pruning bounds that let a top-k search skip most of a large cube. Counts must be non-negative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from embergrid.lattice import Axis, Lattice
from embergrid.operators.joins import join_summary
from embergrid.operators.neighborhoods import (
    block,
    scatter_to_neighbors,
    zero_offset_sql,
)
from embergrid.operators.ranking import top
from embergrid.runtime import materialize

# Below this many occupied cells, scoring all of them is faster than pruning.
PRUNE_FROM_CELLS = 500_000


def generate_empty_candidates(
    groups: DataFrame, lattice: Lattice, k: int | str
) -> DataFrame:
    """For each row of `groups`, generate a small superset of the cells that can reach the top `k` with an empty block.

    Cells on the boundary of the same axes have blocks of the same size. Within each such class, an empty block
    scores lowest and ties are broken by cell order, so only the first `k` cells of the class are candidates.
    """
    cells_per_index = "1D"
    for axis in reversed(lattice.axes):
        last_index = f"{axis.size} - 1"
        leading_indices = (
            f"sequence(0, int(least({last_index}, ceil({k} / ({cells_per_index})))))"
        )
        groups = groups.selectExpr(
            "*",
            f"explode(array_union({leading_indices}, array({last_index}))) AS {axis.name}",
        )
        cells_per_index += f" * if({axis.name} IN (0, {last_index}), least({axis.size}, 2), {axis.size} - 2)"
    return groups


def prune_to_top_k_candidates(
    counts: DataFrame,
    summary: DataFrame,
    lattice: Lattice,
    k: int,
    by: Sequence[str] = (),
    k_column: str | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Filter the materialized `counts` to rows that may lie in the block of one of their group's top `k` cells.

    Bucketing the cube into boxes of 3 cells per side yields a subset of the block sums in a single aggregation.
    If the `k`-th largest box averages above the `mean` in `summary`, a block can only match its score with at
    least the same average, so it must contain a *heavy* cell: one whose count reaches that average. Counts far
    from every heavy cell can be dropped, since that only lowers scores that are already outside the top `k`.

    `k_column` optionally names one of the `by` columns that holds a smaller per-group `k`. Set `gathered` if the
    counts are already partitioned by the `by` columns, to preserve that partitioning.
    """
    if any(axis.wraps and axis.size % 3 for axis in lattice.axes):
        return counts
    box_axes = [
        Axis(
            f"{axis.name}_box",
            axis.size // 3 if axis.wraps else f"(({axis.size} + 2L) div 3)",
            axis.wraps,
        )
        for axis in lattice.axes
    ]
    box_keys = [*by, *(axis.name for axis in box_axes)]
    boxed_counts = counts.selectExpr(
        "*", *(f"{name} div 3 AS {name}_box" for name in lattice.names)
    )
    if gathered:
        return _prune_within_groups(
            boxed_counts, summary, box_axes, k_column or k, by
        ).select(*counts.columns)
    top_boxes = top(
        boxed_counts.groupBy(*box_keys).agg(expr("sum(cnt) AS cnt")),
        [desc("cnt")],
        k,
        by,
    )
    thresholds = top_boxes.groupBy(*by).agg(
        expr(f"max(if(rank = {k_column or k}, cnt, 0)) / {3 ** len(box_axes)} AS bar")
    )
    thresholds = materialize(
        join_summary(thresholds, summary, by).selectExpr(
            *by, "if(bar >= mean, bar, 0) AS heavy_from"
        )
    )

    with_thresholds = join_summary(boxed_counts, thresholds, by)
    heavy_boxes = (
        with_thresholds.filter("heavy_from > 1 AND cnt >= heavy_from")
        .select(*box_keys)
        .distinct()
    )
    candidates = boxed_counts.join(
        scatter_to_neighbors(heavy_boxes, box_axes, block(len(box_axes))),
        box_keys,
        "left_semi",
    )
    return candidates.select(*counts.columns).union(
        with_thresholds.filter("heavy_from <= 1").select(*counts.columns)
    )


def _prune_within_groups(
    boxed_counts: DataFrame,
    summary: DataFrame,
    box_axes: Sequence[Axis],
    k: int | str,
    by: Sequence[str],
) -> DataFrame:
    """Prune with window functions, since a join on boxes would reshuffle the counts. Zero-count rows are kept."""
    group_keys = ", ".join(by)
    box_keys = ", ".join(axis.name for axis in box_axes)
    group_window = f"PARTITION BY {group_keys}"
    box_window = f"PARTITION BY {group_keys}, {box_keys}"
    with_box_stats = (
        boxed_counts.selectExpr(
            "*", f"row_number() OVER ({box_window} ORDER BY cnt DESC) = 1 AS is_peak"
        )
        .selectExpr("*", f"sum(cnt) OVER ({box_window}) AS box_sum")
        .selectExpr(
            "*",
            f"dense_rank() OVER ({group_window} ORDER BY box_sum DESC, {box_keys}) AS box_rank",
        )
        .selectExpr(
            "*",
            f"max(if(box_rank = {k}, box_sum, 0)) OVER ({group_window}) / {3 ** len(box_axes)} AS bar",
        )
    )
    with_thresholds = join_summary(with_box_stats, summary, by).selectExpr(
        "*", "if(bar >= mean, bar, 0) AS heavy_from"
    )
    # Check only each box's largest cell: if heavy, replicate it to the neighbouring boxes so their cells are retained.
    is_heavy = "(is_peak AND heavy_from > 1 AND cnt >= heavy_from)"
    replicated = scatter_to_neighbors(
        with_thresholds, box_axes, block(len(box_axes)), stays=f"NOT {is_heavy}"
    )
    flagged = replicated.selectExpr(
        "*",
        f"{zero_offset_sql(box_axes)} AS is_own",
        f"bool_or({is_heavy}) OVER ({box_window}) AS is_near",
    )
    return flagged.filter("is_own AND (is_near OR heavy_from <= 1 OR cnt = 0)")
