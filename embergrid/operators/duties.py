"""Chain rides into a near-minimum number of cab duties (after Vazifeh et al., Nature 557, 2018).

Every drop-off matched with a later pickup saves one cab, so a maximum bipartite matching minimizes the number of
duties. It is approximated by block coordinate ascent: the *turns* (matched pairs and unmatched endpoints) are
partitioned into space-time tiles, and a maximum matching is computed within each tile. This never reduces the number
of pairs. The tile boundaries are then shifted, until a full round yields a negligible gain.

A *lot* is the group of turns matched in one UDF call. For inputs larger than one lot, the tile length is chosen to
half fill a lot. The first pass then misses at most one pair per drop-off just before a tile boundary. That bound
usually proves that the matching reaches `LEAST_SHARE` of the optimum, so the remaining passes can be skipped.

An oversized tile is salted into several lots, and is followed by a pass with smaller tiles that see the full density
again. The work per task is therefore bounded at any input size, and candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.clock import MICROS_PER_SECOND, to_micros
from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope
from embergrid.operators.joins import Lookup
from embergrid.operators.matching import maximize_bipartite_matching
from embergrid.runtime import materialize, materialize_with_metric, task_count

TURNS_PER_LOT = 2**20
# A lot needs one bit for every (drop-off, pickup) pair within the maximum wait time.
BITS_PER_LOT = 2**32
TURNS_PER_TASK = 2**17
RIDES_PER_SLICE = 2**19
LEAST_GAIN = 0.0002
LEAST_SHARE = 0.99
# Tile sizes, largest first, as multiples of (the maximum wait time, the distance a cab covers in that time).
TILE_SIZES = ((96, math.inf), (16, 8), (6, 3), (3, 1.5), (2, 0.5))
MOST_WAITS = 384

_ROWS_PER_STEP = 256
_PAIRS_PER_PRODUCT = 2**15
# Per-pass tile shifts along time, north and east. They approximate irrationals, so tile boundaries do not repeat.
_SHIFTS = (0.618034, 0.754878, 0.569840)


@dataclass(frozen=True)
class TurnaroundRule:
    """A cab can take a pickup up to `seconds` after its drop-off, if it can arrive in time at `metres_per_second`."""

    seconds: int = 900
    metres_per_second: float = 5.0
    envelope: Envelope = NEW_YORK

    def __post_init__(self) -> None:
        if self.seconds < 1 or self.metres_per_second <= 0:
            raise ValueError("seconds and metres_per_second must be positive")


def plan_duties(rides: DataFrame, rule: TurnaroundRule = TurnaroundRule()) -> DataFrame:
    """Assign each timestamped ride a `duty_id` (the `trip_id` of its duty's first ride) and a 1-based `position`.

    `gap_seconds` and `empty_m` are the time and distance from the previous ride, and are null for the first. The
    result is deterministic: it does not depend on row order or on the cluster.
    """
    turns, n_rides = _match(rides, rule)
    chained = turns.filter("pickup IS NOT NULL").selectExpr(
        "pickup.trip_id",
        "dropoff.trip_id AS previous_id",
        "pickup.micros",
        f"(pickup.micros - dropoff.micros) / {MICROS_PER_SECOND} AS gap_seconds",
        f"{rule.envelope.metres('pickup.lat - dropoff.lat', 'pickup.lon - dropoff.lon')} AS empty_m",
    )
    return _assign_duty_positions(chained, n_rides).select(
        "trip_id", "duty_id", "position", "gap_seconds", "empty_m"
    )


def _match(rides: DataFrame, rule: TurnaroundRule) -> tuple[DataFrame, int]:
    """Match drop-offs to pickups. Return the turns (rows with a `dropoff`, a `pickup` or both) and the ride count."""
    dropoff_sql, pickup_sql = (
        f"struct(trip_id, {to_micros(f'{endpoint}_ts')} AS micros, {endpoint}_lat AS lat, {endpoint}_lon AS lon)"
        for endpoint in ("dropoff", "pickup")
    )
    turns = rides.selectExpr(
        f"stack(2, {dropoff_sql}, NULL, NULL, {pickup_sql}) AS (dropoff, pickup)"
    )
    turns, n_turns = materialize_with_metric(turns, as_table=True)
    n_endpoints = n_turns
    pass_counter = count()
    tile_sizes = TILE_SIZES
    n_boundary_dropoffs = max_pairs = math.inf
    if n_endpoints > TURNS_PER_LOT:
        n_waits = _estimate_tile_length(turns, rule)
        tile_sizes = ((n_waits, math.inf), *TILE_SIZES[1:])
        n_boundary_dropoffs = _count_boundary_dropoffs(turns, rule, n_waits)
    while True:
        prev_n_turns = n_turns
        for tile_size, pass_idx in zip(tile_sizes, pass_counter):
            lots, is_salted = _assign_tiles_and_lots(
                turns, rule, _tile(rule, *tile_size, pass_idx), pass_idx
            )
            n_tasks = max(task_count(rides.sparkSession), n_turns // TURNS_PER_TASK)
            lots = lots.repartition(n_tasks, "tile", "lot").groupBy("tile", "lot")
            rematched = lots.applyInArrow(
                lambda lot: _maximize_matching(lot, rule), turns.schema
            )
            turns, n_turns = materialize_with_metric(rematched, as_table=True)
            if not is_salted:
                break
        if pass_idx == 0:
            max_pairs = n_endpoints - n_turns + n_boundary_dropoffs
        if (
            n_endpoints - n_turns >= LEAST_SHARE * max_pairs
            or prev_n_turns - n_turns <= LEAST_GAIN * (n_endpoints - n_turns)
        ):
            return turns, n_endpoints // 2


def _estimate_tile_length(ends: DataFrame, rule: TurnaroundRule) -> int:
    """Estimate the city-wide tile length, in maximum waits, that half fills a lot at the endpoint-weighted mean density."""
    (default_length, _), (min_length, _) = TILE_SIZES[:2]
    tile_counts = ends.groupBy(expr(_tile(rule, default_length, math.inf, 0))).agg(
        expr("DOUBLE(count(1)) AS n")
    )
    (weighted_mean_count,) = tile_counts.selectExpr("sum(n * n) / sum(n)").first()
    return min(
        max(
            min_length, int(default_length * TURNS_PER_LOT / (2 * weighted_mean_count))
        ),
        MOST_WAITS,
    )


def _count_boundary_dropoffs(
    ends: DataFrame, rule: TurnaroundRule, n_waits: int
) -> int:
    """Count the drop-offs whose wait window crosses a boundary of the unshifted city-wide tiles."""
    wait_micros = rule.seconds * MICROS_PER_SECOND
    return ends.filter(
        f"dropoff.micros div {n_waits * wait_micros} < (dropoff.micros + {wait_micros}) div {n_waits * wait_micros}"
    ).count()


def _tile(rule: TurnaroundRule, n_waits: int, n_radii: float, pass_idx: int) -> str:
    """Return SQL for a turn's tile key, based on its drop-off if it has one and otherwise on its pickup."""
    endpoint = "coalesce(dropoff, pickup)"
    envelope = rule.envelope
    tile_micros = n_waits * rule.seconds * MICROS_PER_SECOND
    time_shift, *spatial_shifts = (pass_idx * step % 1 for step in _SHIFTS)
    index_exprs = [
        f"({endpoint}.micros + {round(time_shift * tile_micros)}) div {tile_micros}"
    ]
    if n_radii < math.inf:
        tile_metres = n_radii * rule.seconds * rule.metres_per_second
        coords = envelope.north(f"{endpoint}.lat"), envelope.east(f"{endpoint}.lon")
        index_exprs += [
            f"floor({coord} / {double(tile_metres)} + {double(shift)})"
            for coord, shift in zip(coords, spatial_shifts)
        ]
    return f"xxhash64({', '.join(index_exprs)})"


def _assign_tiles_and_lots(
    turns: DataFrame, rule: TurnaroundRule, tile_sql: str, pass_idx: int
) -> tuple[DataFrame, bool]:
    """Add each turn's `tile` and `lot`, and also return whether any tile was salted into several lots."""
    tiled = turns.selectExpr("*", f"{tile_sql} AS tile")
    wait_window = expr(
        f"coalesce(dropoff.micros, pickup.micros) div {rule.seconds * MICROS_PER_SECOND}"
    )
    count_exprs = map(
        expr,
        [
            "count(1) AS n_turns",
            "count(dropoff.micros) + count(pickup.micros) AS n_ends",
        ],
    )
    # Salting a tile into n lots gives each lot 1 / n of its turns and 1 / n ** 2 of its bits.
    n_lots_sql = f"greatest(sum(n_turns) / {TURNS_PER_LOT}, sqrt(sum(n_ends * n_ends) / {4 * BITS_PER_LOT}))"
    lot_counts = (
        tiled.groupBy("tile", wait_window)
        .agg(*count_exprs)
        .groupBy("tile")
        .agg(expr(f"ceil({n_lots_sql}) AS n_lots"))
    )
    oversized_tiles = Lookup.of(lot_counts.filter("n_lots > 1"), "32")
    lot_sql = f"pmod(xxhash64(dropoff.trip_id, pickup.trip_id, {pass_idx}), coalesce(n_lots, 1)) AS lot"
    return (
        oversized_tiles.join_to(tiled, ["tile"], "left").selectExpr(
            "* EXCEPT (n_lots)", lot_sql
        ),
        oversized_tiles.n_bytes > 0,
    )


def _maximize_matching(turns: pa.Table, rule: TurnaroundRule) -> pa.Table:
    """Return the same drop-offs and pickups, re-paired into a maximum matching."""
    endpoints = [turns[name].combine_chunks() for name in ("dropoff", "pickup")]
    sort_keys = [("micros", "ascending"), ("trip_id", "ascending")]
    sorted_rows = [
        pc.sort_indices(pa.table(dict(zip(side.type.names, side.flatten()))), sort_keys)
        for side in endpoints
    ]
    sorted_rows = [
        order.to_numpy()[: len(side) - side.null_count]
        for order, side in zip(sorted_rows, endpoints)
    ]
    dropoffs, pickups = (
        side.take(order) for side, order in zip(endpoints, sorted_rows)
    )
    dropoff_by_row = np.full(len(turns), -1)
    dropoff_by_row[sorted_rows[0]] = np.arange(len(dropoffs))
    matches = dropoff_by_row[sorted_rows[1]].tolist()
    adjacency, offsets = _options(dropoffs, pickups, rule)
    maximize_bipartite_matching(adjacency, matches, offsets)
    unmatched = np.setdiff1d(np.arange(len(dropoffs)), matches)
    dropoff_idx = np.append(matches, unmatched).astype(int)
    pickup_idx = np.append(np.arange(len(pickups)), np.full(len(unmatched), -1))
    columns = [
        side.take(pa.array(indices, mask=indices < 0))
        for side, indices in ((dropoffs, dropoff_idx), (pickups, pickup_idx))
    ]
    return pa.table(columns, ["dropoff", "pickup"])


def _options(
    dropoffs: pa.StructArray, pickups: pa.StructArray, rule: TurnaroundRule
) -> tuple[list[int], list[int]]:
    """Return each drop-off's bitset of feasible pickups and its byte offset. Both inputs must be sorted by time."""
    origins, targets = (
        [field.to_numpy() for field in side.flatten()[1:]]
        for side in (dropoffs, pickups)
    )
    window_starts, window_ends = np.searchsorted(
        targets[0], [origins[0], origins[0] + rule.seconds * MICROS_PER_SECOND + 1]
    )
    adjacency, offsets = [], []
    for start in range(0, len(dropoffs), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        first, end = int(window_starts[start]) // 8 * 8, window_ends[chunk][-1]
        is_feasible = _is_reachable(
            [axis[chunk] for axis in origins],
            [axis[first:end] for axis in targets],
            rule,
        )
        for row, (lo, hi) in enumerate(
            zip(
                (window_starts[chunk] - first).tolist(),
                (window_ends[chunk] - first).tolist(),
            )
        ):
            is_feasible[row, :lo] = is_feasible[row, hi:] = False
        adjacency += [
            int.from_bytes(bits, "little")
            for bits in np.packbits(is_feasible, 1, "little")
        ]
        offsets += [first // 8] * len(is_feasible)
    return adjacency, offsets


def _is_reachable(
    origins: list[np.ndarray], targets: list[np.ndarray], rule: TurnaroundRule
) -> np.ndarray:
    """Return a boolean matrix of whether the time between each origin and target is enough to cover their distance.

    Points are given as arrays of micros, latitude and longitude. A matrix product gives the squared range minus the
    squared distance. Pairs within the rounding tolerance are rechecked with the direct formula.
    """
    envelope = rule.envelope
    speed = rule.metres_per_second
    scale = np.array(
        [speed / MICROS_PER_SECOND, envelope.metres_per_lat, envelope.metres_per_lon]
    )
    signs = np.array([1, -1, -1])
    a, b = (
        np.column_stack(
            [axis - origin_axis[0] for axis, origin_axis in zip(side, origins)]
        )
        * scale
        for side in (origins, targets)
    )
    tolerance = 1e-12 * max(np.square(a).max(), np.square(b).max(initial=1))
    a = np.column_stack([-2 * signs * a, np.square(a) @ signs, np.ones(len(a))])
    b = np.array([*b.T, np.ones(len(b)), np.square(b) @ signs])
    reachable = np.empty((len(a), b.shape[1]), bool)
    chunk_size = max(4, _PAIRS_PER_PRODUCT // (b.shape[1] + 1))
    for start in range(0, len(a), chunk_size):
        slack = a[start : start + chunk_size] @ b
        is_clearly_reachable = np.greater(
            slack, tolerance, out=reachable[start : start + chunk_size]
        )
        if (is_borderline := (slack >= -tolerance) ^ is_clearly_reachable).any():
            row, column = np.nonzero(is_borderline)
            d_micros, d_lat, d_lon = (
                target_axis[column] - origin_axis[start + row]
                for origin_axis, target_axis in zip(origins, targets)
            )
            metres = np.sqrt(
                np.square(envelope.metres_per_lat * d_lat)
                + np.square(envelope.metres_per_lon * d_lon)
            )
            reachable[start + row, column] = metres <= speed * (
                np.abs(d_micros) / MICROS_PER_SECOND
            )
    return reachable


def _assign_duty_positions(links: DataFrame, n_rides: int) -> DataFrame:
    """Derive `duty_id` and `position` from `previous_id`, first within each time-range partition (slice).

    Only rides whose duty continues in another slice are then resolved across slices.
    """
    n_slices = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rides / RIDES_PER_SLICE),
    )
    schema = f"{links.drop('previous_id', 'micros').schema.toDDL()}, duty_id BIGINT, position INT, is_known BOOLEAN"
    slices = links.repartitionByRange(n_slices, "micros", "trip_id")
    rides = materialize(
        slices.mapInArrow(_assign_slice_positions, schema), as_table=True
    )
    boundary_ids = Lookup.of(
        rides.filter("NOT is_known").selectExpr("duty_id AS trip_id").distinct(), "32"
    )
    boundary_rides = _resolve_duty_ids(
        boundary_ids.join_to(
            rides.drop("gap_seconds", "empty_m"), ["trip_id"], skewed=False
        )
    )
    return _advance_pointers(
        rides,
        Lookup.of(_as_ancestor_lookup(boundary_rides), "64").join_to(
            rides, ["duty_id"], skewed=False
        ),
    )


def _assign_slice_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number rides from their duty's first ride if it is in this slice (`is_known`), else from its last ride before it."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    previous_idx = (
        pc.index_in(links["previous_id"], links["trip_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    head = np.where(previous_idx < 0, np.arange(len(links)), previous_idx)
    depth = (previous_idx >= 0).astype(np.int32)
    while depth[head].any():
        head, depth = head[head], depth + depth[head]
    external_ancestor_id = links["previous_id"].take(head)
    duty_columns = {
        "duty_id": pc.coalesce(external_ancestor_id, links["trip_id"].take(head)).cast(
            pa.int64()
        ),
        "position": depth + 1 + external_ancestor_id.is_valid().to_numpy(),
        "is_known": external_ancestor_id.is_null(),
    }
    links = links.drop_columns(["previous_id", "micros"])
    yield from pa.table(
        dict(zip(links.column_names, links.columns)) | duty_columns
    ).to_batches()


def _resolve_duty_ids(rides: DataFrame) -> DataFrame:
    """Resolve every ride's `duty_id` by pointer jumping, which doubles the look-back distance on each pass."""
    rides, n_unresolved = materialize_with_metric(
        rides, "count_if(NOT is_known)", as_table=True
    )
    while n_unresolved:
        advanced = _advance_pointers(
            rides, rides.join(_as_ancestor_lookup(rides), "duty_id")
        )
        rides, n_unresolved = materialize_with_metric(
            advanced, "count_if(NOT is_known)", as_table=True
        )
    return rides


def _as_ancestor_lookup(rides: DataFrame) -> DataFrame:
    return rides.selectExpr(
        "trip_id AS duty_id", "struct(duty_id, position, is_known) AS ahead"
    )


def _advance_pointers(rides: DataFrame, joined: DataFrame) -> DataFrame:
    """Union the resolved `rides` with the unresolved rows of `joined`, renumbered from their ancestor (`ahead`)."""
    advanced = joined.filter("NOT is_known").selectExpr(
        "* EXCEPT (duty_id, position, is_known, ahead)",
        "ahead.duty_id",
        "position + ahead.position - 1 AS position",
        "ahead.is_known",
    )
    return rides.filter("is_known").unionByName(advanced)
