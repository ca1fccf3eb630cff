"""Hot spots over time: rolling-window rankings, long-term trends, episodes and period comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.functions.statistics import mann_kendall
from embergrid.grid import Grid
from embergrid.lattice import Axis, Lattice
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.gi_star import (
    HOT_Z,
    TOP_K,
    find_hot_cells,
    moments_from_sums,
    score_layers,
    add_z_scores,
)
from embergrid.operators.neighborhoods import scatter_block_counts
from embergrid.operators.pruning import generate_empty_candidates
from embergrid.operators.ranking import order_by_score_desc, top
from embergrid.runtime import materialize


def find_rolling_hotspots(
    counts: DataFrame, grid: Grid, length: int = 31, k: int = TOP_K
) -> DataFrame:
    """Return the top `k` cells of each rolling window of `length` layers, keyed by its last layer `end_t`.

    Windows are scored independently. A block's sum is the same in every window unless its layer is the window's first
    or last. These three variants are computed once, and only each layer's `k` highest block sums per footprint are
    replicated to the windows that contain it.
    """
    if not 2 <= length <= grid.layers.size:
        raise ValueError(
            f"length must lie between 2 and the {grid.layers.size} layers, not {length}"
        )
    counts = materialize(counts)
    last = length - 1
    window = Lattice((*grid.squares.axes, Axis("t_idx", length)))
    window_ends = counts.sparkSession.range(
        last, grid.layers.size, numPartitions=1
    ).selectExpr("int(id) AS end_t")
    is_full_window = f"end_t BETWEEN {last} AND {grid.layers.size - 1}"

    positions = f"array(array(0), slice(sequence(0, {last}), 2, {last - 1}), array({last}))[role]"
    blocks = _top_blocks_per_layer(counts, grid, k).selectExpr(
        "*", f"explode({positions}) AS position"
    )
    blocks = blocks.selectExpr(
        f"t_idx - position + {last} AS end_t",
        *SQUARE_KEYS,
        "position AS t_idx",
        "nbr_sum",
    )
    sums = (
        blocks.filter(is_full_window)
        .unionByName(
            generate_empty_candidates(window_ends, window, k).selectExpr(
                "*", "0L AS nbr_sum"
            )
        )
        .groupBy("end_t", *window.names)
        .agg(expr("max(nbr_sum) AS nbr_sum"))
        .selectExpr("*", f"{window.block_size()} AS nbr_cells")
    )

    layer_totals = counts.groupBy("t_idx").agg(
        expr("sum(cnt) AS total"), expr("sum(double(cnt) * cnt) AS squares")
    )
    window_totals = (
        layer_totals.selectExpr(
            f"explode(sequence(t_idx, t_idx + {last})) AS end_t", "total", "squares"
        )
        .unionByName(window_ends.selectExpr("*", "0L AS total", "0D AS squares"))
        .groupBy("end_t")
        .agg(expr("sum(total) AS total"), expr("sum(squares) AS squares"))
    )
    scores = add_z_scores(
        sums, moments_from_sums(window_totals, window), ["end_t"]
    ).select("end_t", *window.names, "z")
    return top(scores, order_by_score_desc(window), k, ["end_t"])


def _top_blocks_per_layer(counts: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Return each layer's top `k` block sums per footprint and `role` in the window (0 first, 1 interior, 2 last)."""
    role_sums = "array(sum(if(t_idx_step <= 0, cnt, 0)), sum(cnt), sum(if(t_idx_step >= 0, cnt, 0))) AS sums"
    cells = (
        scatter_block_counts(counts, grid.lattice)
        .groupBy(*grid.lattice.names)
        .agg(expr(role_sums))
    )
    variants = cells.selectExpr(
        *grid.lattice.names,
        f"{grid.squares.block_size()} AS footprint",
        "posexplode(sums) AS (role, nbr_sum)",
    )
    return top(
        variants,
        order_by_score_desc(grid.squares, "nbr_sum"),
        k,
        ["t_idx", "role", "footprint"],
    )


def classify_emerging(
    counts: DataFrame,
    grid: Grid,
    steady_layers: int,
    strong_trend: int,
    threshold: float = HOT_Z,
) -> DataFrame:
    """Return `hot_layers`, the z-score `trend` and a `category` for each square that is hot in any layer.

    A square that is hot in the latest layer and in at least `steady_layers` layers is intensifying or diminishing if
    its Mann-Kendall trend reaches `strong_trend` in either direction, and persistent otherwise.
    """
    is_hot = f"z >= {double(threshold)}"
    squares = (
        score_layers(counts, grid)
        .groupBy(*SQUARE_KEYS)
        .agg(
            expr(f"int(count_if({is_hot})) AS hot_layers"),
            expr(f"min(if({is_hot}, t_idx, NULL)) AS first_hot"),
            expr(f"max(if({is_hot}, t_idx, NULL)) AS last_hot"),
            expr(
                "array_compact(sort_array(collect_list(struct(t_idx, z))).z) AS scores"
            ),
        )
    )
    trends = squares.filter("hot_layers > 0").selectExpr(
        "*", f"{mann_kendall('scores')} AS trend"
    )
    return trends.selectExpr(
        *SQUARE_KEYS,
        "hot_layers",
        "trend",
        f"""CASE WHEN last_hot < {grid.layers.size - 1} THEN 'former'
                 WHEN hot_layers = 1 THEN 'new'
                 WHEN hot_layers >= {steady_layers} AND trend >= {strong_trend} THEN 'intensifying'
                 WHEN hot_layers >= {steady_layers} AND trend <= -{strong_trend} THEN 'diminishing'
                 WHEN hot_layers >= {steady_layers} THEN 'persistent'
                 WHEN last_hot - first_hot + 1 = hot_layers THEN 'consecutive'
                 ELSE 'sporadic' END AS category""",
    )


def find_hot_episodes(
    counts: DataFrame, grid: Grid, threshold: float = HOT_Z
) -> DataFrame:
    """Return each square's runs of consecutive hot layers, with `first_t`, `last_t`, its total `cnt` and `peak_z`."""
    run_id = f"t_idx - row_number() OVER (PARTITION BY {', '.join(SQUARE_KEYS)} ORDER BY t_idx) AS run"
    runs = find_hot_cells(counts, grid.squares, ["t_idx"], threshold).selectExpr(
        "*", run_id
    )
    return (
        runs.groupBy(*SQUARE_KEYS, "run")
        .agg(
            *map(
                expr,
                (
                    "min(t_idx) AS first_t",
                    "max(t_idx) AS last_t",
                    "sum(cnt) AS cnt",
                    "max(z) AS peak_z",
                ),
            )
        )
        .drop("run")
    )


def compare_periods(
    counts: DataFrame, grid: Grid, threshold: float = HOT_Z
) -> DataFrame:
    """Return squares hot in either layer of a `BeforeAfterLayers` grid, with both counts, both scores and `status`."""
    period_aggs = [
        expr(f"max(if(t_idx = {layer}, {metric}, NULL)) AS {metric}_{period}")
        for metric in ("cnt", "z")
        for layer, period in enumerate(("before", "after"))
    ]
    was_hot = f"z_before >= {double(threshold)}"
    is_hot = f"z_after >= {double(threshold)}"
    squares = (
        score_layers(counts, grid)
        .groupBy(*SQUARE_KEYS)
        .agg(*period_aggs)
        .filter(f"{was_hot} OR {is_hot}")
    )
    return squares.selectExpr(
        "*",
        f"CASE WHEN {was_hot} AND {is_hot} THEN 'kept' WHEN {is_hot} THEN 'gained' ELSE 'lost' END AS status",
    )
