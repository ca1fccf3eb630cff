"""Significance testing for scores: false discovery rate control and permutation tests."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from embergrid.functions.literals import array, double
from embergrid.functions.statistics import two_sided_p_value
from embergrid.lattice import Lattice
from embergrid.operators.cube import generate_all_cells
from embergrid.operators.joins import Lookup
from embergrid.operators.neighborhoods import block_sums
from embergrid.operators.ranking import range_partition, add_running_aggregate
from embergrid.runtime import materialize

# (confidence class, maximum false discovery rate) pairs, strictest first.
CONFIDENCE_CLASSES = ((99, 0.01), (95, 0.05), (90, 0.1))


def control_false_discoveries(scores: DataFrame, n_tests: int) -> DataFrame:
    """Add `p_value`, the Benjamini-Hochberg `q_value` and a signed `confidence` class to all `n_tests` scores.

    The correction runs over the distinct values of `abs(z)` in ascending order, range-partitioned for parallelism.
    """
    scores = materialize(scores.selectExpr("*", "abs(z) AS strength"))
    levels = (
        scores.filter("z IS NOT NULL")
        .groupBy("strength")
        .agg(expr("count(1) AS n_equal"))
    )
    order = ["strength"]
    levels = range_partition(
        levels.selectExpr("*", f"{two_sided_p_value('strength')} AS p_value"), order
    )
    levels = add_running_aggregate(levels, order, "sum", "n_equal", "n_so_far")
    levels = add_running_aggregate(
        levels,
        order,
        "min",
        f"{n_tests} * p_value / ({n_tests} - n_so_far + n_equal)",
        "q_value",
    )
    corrected = Lookup.of(levels.select("strength", "p_value", "q_value")).join_to(
        scores, ["strength"], "left"
    )
    when_clauses = " ".join(
        f"WHEN q_value <= {double(rate)} THEN {level}"
        for level, rate in CONFIDENCE_CLASSES
    )
    return corrected.selectExpr(
        "* EXCEPT (strength)",
        f"if(z < 0, -1, 1) * CASE {when_clauses} ELSE 0 END AS confidence",
    )


def permutation_test(
    counts: DataFrame, lattice: Lattice, trials: int = 999, seed: int = 0
) -> DataFrame:
    """Return every cell with `cnt`, `nbr_sum` and the `p_value` of a conditional permutation test.

    The p-value estimates how often a random sample of other cells sums to at least the cell's neighbour total.
    All cells share one set of samples, so each needs a binary search rather than `trials` sums. If a trial samples
    the cell under test, the trial's next draw replaces it for that test only. Each cell is therefore compared with
    uniform samples, without replacement, of all the other cells.
    """
    spark = counts.sparkSession
    counts = materialize(counts)
    trial_results = materialize(_run_permutation_trials(counts, lattice, trials, seed))
    totals = trial_results.groupBy("nbr_cells").agg(
        expr("sort_array(collect_list(total)) AS totals")
    )
    swaps = (
        trial_results.selectExpr("nbr_cells", "total", "spare", "inline(drawn)")
        .groupBy("cell_id", "nbr_cells")
        .agg(
            expr("collect_list(struct(total, total - cnt + spare AS swapped)) AS swaps")
        )
    )
    cells = block_sums(counts, lattice, include=generate_all_cells(spark, lattice))
    cells = cells.selectExpr(
        "*", f"{lattice.cell_id()} AS cell_id", "nbr_sum - cnt AS needed"
    )

    # Both broadcast tables hold only a few values per trial, regardless of the data volume or grid size.
    strides = array(2**power for power in reversed(range(trials.bit_length())))
    n_below = f"aggregate({strides}, 0, (n, stride) -> if(get(totals, n + stride - 1) < needed, n + stride, n))"
    swap_delta = "aggregate(swaps, 0, (n, s) -> n + int(s.swapped >= needed) - int(s.total >= needed))"
    joined = cells.join(broadcast(swaps), ["cell_id", "nbr_cells"], "left").join(
        broadcast(totals), "nbr_cells"
    )
    p_value = f"(1 + {trials} - {n_below} + coalesce({swap_delta}, 0)) / {trials + 1} AS p_value"
    return joined.selectExpr(*lattice.names, "cnt", "nbr_sum", p_value)


def _run_permutation_trials(
    counts: DataFrame, lattice: Lattice, trials: int, seed: int
) -> DataFrame:
    """Return sampled neighbours (`drawn`), their `total` and a replacement count (`spare`) per trial and block size."""
    spans = ({min(2, size), min(3, size)} for size in lattice.shape)
    block_sizes = sorted({math.prod(shape) for shape in itertools.product(*spans)})
    rng = np.random.default_rng(seed)
    cell_ids = np.array(
        [
            rng.choice(lattice.n_cells, block_sizes[-1], replace=False)
            for _ in range(trials)
        ]
    )
    trial_idx, draw_idx = np.indices(cell_ids.shape)
    draws = counts.sparkSession.createDataFrame(
        pa.table(
            {
                "trial": trial_idx.ravel(),
                "place": draw_idx.ravel(),
                "cell_id": cell_ids.ravel(),
            }
        )
    )
    samples = (
        draws.join(
            counts.selectExpr(f"{lattice.cell_id()} AS cell_id", "cnt"),
            "cell_id",
            "left",
        )
        .groupBy("trial")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, cell_id, coalesce(cnt, 0) AS cnt))) AS hand"
            )
        )
    )
    blocks = samples.selectExpr(
        "hand", f"explode({array(f'{size}L' for size in block_sizes)}) AS nbr_cells"
    ).selectExpr(
        "nbr_cells",
        "slice(hand, 1, int(nbr_cells) - 1) AS drawn",
        "hand[nbr_cells - 1].cnt AS spare",
    )
    return blocks.selectExpr(
        "*", "aggregate(drawn.cnt, 0L, (total, cnt) -> total + cnt) AS total"
    )
