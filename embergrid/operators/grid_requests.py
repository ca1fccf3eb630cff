"""Batched hot spot requests, each with its own envelope, cell size and `top_k`, run in one pass over the points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.fields import is_finite
from embergrid.functions.literals import double
from embergrid.grid import AXIS_TOLERANCE, bin_index
from embergrid.lattice import Axis, Lattice
from embergrid.layers import DayOfMonth, TimeLayers
from embergrid.operators import pruning
from embergrid.operators.gi_star import compute_moments, add_z_scores
from embergrid.operators.joins import BOUNDS, Lookup, join_boxes
from embergrid.operators.neighborhoods import block_sums
from embergrid.operators.points import assign_layers
from embergrid.operators.ranking import order_by_score_desc, top
from embergrid.runtime import materialize_with_metric, task_count

# The largest rank limit that Spark, by default, pushes down into each task before the shuffle.
TOP_K_PUSHDOWN_LIMIT = 1000

_AXES = ("lat", "lon")
_REQUEST_COLUMNS = ("spec_id", "top_k", "n_lat", "n_lon")


def validate_requests(specs: DataFrame) -> DataFrame:
    """Add a `problem` column with each request's validation error, or NULL if the request is valid."""
    all_finite = " AND ".join(
        is_finite(name) for name in (*BOUNDS, "cell_size", "top_k")
    )
    return specs.selectExpr(
        "*",
        f"""CASE WHEN NOT ({all_finite}) THEN 'a bound, cell_size or top_k is missing or not finite'
                 WHEN lat_max <= lat_min OR lon_max <= lon_min THEN 'an upper bound is not above its lower bound'
                 WHEN cell_size <= 0 THEN 'cell_size is not positive'
                 WHEN top_k <= 0 THEN 'top_k is not positive'
                 WHEN greatest(lat_max - lat_min, lon_max - lon_min) / cell_size >= {double(2**63)}
                     THEN 'cell_size is too small for 64-bit indices' END AS problem""",
    )


def find_hotspots_per_request(
    points: DataFrame, specs: DataFrame, layers: TimeLayers = DayOfMonth()
) -> DataFrame:
    """Return the `top_k` cells of each valid request, keyed by `spec_id` and `rank`. Spatial indices are BIGINT."""
    axis_sizes = (
        f"greatest(ceil(({axis}_max - {axis}_min) / cell_size - {double(AXIS_TOLERANCE)}), 1) AS n_{axis}"
        for axis in _AXES
    )
    valid_specs = validate_requests(specs).filter("problem IS NULL")
    requests = valid_specs.selectExpr(
        "spec_id", "top_k", "cell_size", *BOUNDS, *axis_sizes
    )
    lattice = Lattice(
        (
            Axis("lat_idx", "n_lat"),
            Axis("lon_idx", "n_lon"),
            Axis("t_idx", layers.size, layers.wraps),
        )
    )

    indices = (
        f"{bin_index(axis, f'{axis}_min', 'cell_size', f'n_{axis}', 'bigint')} AS {axis}_idx"
        for axis in _AXES
    )
    counts, (n_occupied, n_requests, max_pushdown_k, max_k) = materialize_with_metric(
        join_boxes(assign_layers(points, layers).select(*_AXES, "t_idx"), requests)
        .selectExpr(*_REQUEST_COLUMNS, *indices, "t_idx")
        .groupBy(*_REQUEST_COLUMNS, *lattice.names)
        .agg(expr("count(1) AS cnt"))
        .unionByName(
            pruning.generate_empty_candidates(
                requests.selectExpr(*_REQUEST_COLUMNS, "0L AS cnt"), lattice, "top_k"
            )
        ),
        f"""struct(count(1), count_if(cnt = 0 AND greatest(lat_idx, lon_idx, t_idx) = 0),
                   coalesce(max(if(top_k <= {TOP_K_PUSHDOWN_LIMIT}, top_k, 1)), 1), coalesce(max(top_k), 1))""",
    )

    def rank_top_cells(cells: DataFrame, k: int) -> DataFrame:
        moments = compute_moments(cells, lattice, _REQUEST_COLUMNS)
        if n_occupied > pruning.PRUNE_FROM_CELLS:
            cells = pruning.prune_to_top_k_candidates(
                cells, moments, lattice, k, _REQUEST_COLUMNS, "top_k"
            ).union(cells.filter("cnt = 0"))
        ranked = add_z_scores(
            _block_sums_by_longest_axis(cells, lattice),
            Lookup(moments, 128 * n_requests),
            _REQUEST_COLUMNS,
        )
        if k > TOP_K_PUSHDOWN_LIMIT:
            salt_expr = f"pmod(xxhash64(lat_idx, lon_idx), {task_count(cells.sparkSession)}) AS band"
            salted = ranked.selectExpr("*", salt_expr)
            ranked = top(
                salted, order_by_score_desc(lattice), k, [*_REQUEST_COLUMNS, "band"]
            ).filter("rank <= top_k")
        ranked = top(ranked, order_by_score_desc(lattice), k, _REQUEST_COLUMNS).filter(
            "rank <= top_k"
        )
        return ranked.select("spec_id", "rank", *lattice.names, "cnt", "z")

    # Requests with a large `top_k` need an extra shuffle to avoid ranking in a single task, so they get a separate plan.
    small_k_results = rank_top_cells(
        counts.filter(f"top_k <= {max_pushdown_k}"), max_pushdown_k
    )
    if max_k <= max_pushdown_k:
        return small_k_results
    return small_k_results.union(
        rank_top_cells(counts.filter(f"top_k > {max_pushdown_k}"), max_k)
    )


def _block_sums_by_longest_axis(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Run `block_sums`, transposing each request as needed so that it is partitioned along its longer spatial axis."""
    spatial_axes = Axis("lat_idx", "greatest(n_lat, n_lon)"), Axis(
        "lon_idx", "least(n_lat, n_lon)"
    )
    transpose = {
        "lat_idx": expr("if(n_lon > n_lat, lon_idx, lat_idx)"),
        "lon_idx": expr("if(n_lon > n_lat, lat_idx, lon_idx)"),
    }
    return block_sums(
        counts.withColumns(transpose),
        Lattice((*spatial_axes, lattice.axes[-1])),
        _REQUEST_COLUMNS,
    ).withColumns(transpose)
