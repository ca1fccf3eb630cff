"""Greedy matching of rides with the same start timestamp, without enumerating candidate pairs.

Processing these pairs in id order is equivalent to scanning the rides in id order and matching each to the earliest
compatible unmatched ride. A typical timestamp is matched as one group. A dense one is split into tiles: a ride on a
tile boundary may have a partner outside the tile, so it stays unresolved, as does any ride whose match depends on it.
Rides that no tile resolves are retried with shifted tiles, which are widened only when a pass resolves too few rides.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice, product, takewhile
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from embergrid.functions.literals import array
from embergrid.operators.joins import Lookup
from embergrid.operators.sharing import (
    CELLS_PER_TILE,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    SharingRule,
    by_tile,
    replicate_to_tiles,
    exclude_paired_rides,
)
from embergrid.runtime import materialize, materialize_with_metric

RIDES_PER_INSTANT = 10_000
LEAST_PROGRESS = 0.25


class _Ride(NamedTuple):
    trip_id: int
    passenger_count: int
    pickup_lat: float
    pickup_lon: float
    dropoff_lat: float
    dropoff_lon: float
    cells: np.ndarray
    cells_depth: int
    tile: int


def pair_simultaneous(
    rides: DataFrame, n_rides: int, sharing: SharingRule
) -> DataFrame:
    """Greedily match rides with a zero time gap. `rides` must be materialized, with the start time in `micros`."""
    hot_keys = Lookup.of(
        rides.groupBy("micros")
        .agg(expr("count(1) AS crowd"))
        .where(f"crowd > {RIDES_PER_INSTANT}")
    )
    rides = hot_keys.join_to(rides, ["micros"], "left").selectExpr(
        "*", f"{array(sharing.bins())} AS cells"
    )
    sparse_rides = rides.where("crowd IS NULL").selectExpr(
        "*", "xxhash64(micros) AS tile", "1 AS cells_depth"
    )
    pair_dfs = [_match_tiles(sparse_rides, n_rides, sharing, lists_singles=False)]
    if hot_keys.n_bytes:
        pair_dfs += _match_dense_groups(rides.where("crowd IS NOT NULL"), sharing)
    return reduce(DataFrame.unionAll, pair_dfs)


def _match_dense_groups(rides: DataFrame, sharing: SharingRule) -> Iterator[DataFrame]:
    rides, n_unresolved = materialize_with_metric(rides, as_table=True)
    tile_width, attempt = CELLS_PER_TILE, 0
    while n_unresolved:
        tiled = replicate_to_tiles(
            rides, ["cells"], [tile_width] * 4, attempt
        ).withColumn("tile", xxhash64("tile", "micros"))
        resolved = _match_tiles(tiled, n_unresolved, sharing, lists_singles=True)
        yield resolved.where("trip_id < partner_id").distinct()
        rides, n_remaining = materialize_with_metric(
            exclude_paired_rides(rides, resolved, "trip_id"), as_table=True
        )
        tile_width *= 2 if n_remaining > (1 - LEAST_PROGRESS) * n_unresolved else 1
        n_unresolved, attempt = n_remaining, attempt + 1


def _match_tiles(
    tiled: DataFrame, n_rides: int, sharing: SharingRule, lists_singles: bool
) -> DataFrame:
    """Return each tile's confirmed pairs. With `lists_singles`, rides confirmed as unmatched appear as self-pairs."""

    def match_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf if lists_singles else pdf[pdf.duplicated("tile", keep=False)]
        rides = map(
            _Ride._make,
            pdf.sort_values(["tile", "trip_id"])[list(_Ride._fields)].itertuples(
                index=False
            ),
        )
        pairs = [
            (left.trip_id, right.trip_id, 0, *_endpoint_distances(left, right, sharing))
            for _, tile_rides in groupby(rides, attrgetter("tile"))
            for left, right in _find_confirmed_pairs(tile_rides, sharing)
            if lists_singles or left is not right
        ]
        return pd.DataFrame(pairs, columns=PAIR_COLUMNS)

    return materialize(
        by_tile(tiled.select(*_Ride._fields), n_rides).applyInPandas(
            match_group, PAIR_SCHEMA
        ),
        as_table=True,
    )


def _find_confirmed_pairs(
    sorted_rides: Iterable[_Ride], sharing: SharingRule
) -> Iterator[tuple[_Ride, _Ride]]:
    unmatched = _RideQueues(sharing)
    unresolved = _RideQueues(sharing)
    for ride in sorted_rides:
        partner = min(
            unmatched.suiting(ride, ride.trip_id),
            key=attrgetter("trip_id"),
            default=None,
        )
        if partner:
            unmatched.remove(partner)
        if not ride.cells_depth or any(
            unresolved.suiting(ride, (partner or ride).trip_id)
        ):
            unresolved.add(*filter(None, (partner, ride)))
        elif partner:
            yield partner, ride
        else:
            unmatched.add(ride)
    yield from ((ride, ride) for queue in unmatched.queues.values() for ride in queue)


class _RideQueues:
    """Index of rides in `queues`, keyed by passenger count and two-cell blocks, with each queue sorted by trip id."""

    def __init__(self, sharing: SharingRule) -> None:
        self._sharing = sharing
        self.queues = defaultdict(deque)
        self._lat_reach = sharing.reach / sharing.envelope.metres_per_lat

    def add(self, *rides: _Ride) -> None:
        for ride in rides:
            queue = self._queue(ride)
            n_after = next(
                (
                    n
                    for n, other in enumerate(reversed(queue))
                    if other.trip_id < ride.trip_id
                ),
                len(queue),
            )
            queue.insert(len(queue) - n_after, ride)

    def remove(self, ride: _Ride) -> None:
        self._queue(ride).remove(ride)

    def suiting(self, ride: _Ride, below_id: int) -> Iterator[_Ride]:
        """Yield each nearby queue's first compatible ride with an id under `below_id`, starting at `ride`'s block."""
        party_sizes = range(1, self._sharing.seats - ride.passenger_count + 1)
        blocks = (
            (cell // 2, cell // 2 + (1 if cell % 2 else -1))
            for cell in ride.cells.tolist()
        )
        for queue in filter(
            None,
            map(self.queues.get, product(party_sizes, *blocks) if self.queues else ()),
        ):
            candidates = takewhile(lambda other: other.trip_id < below_id, queue)
            yield from islice(
                (other for other in candidates if self._is_near(ride, other)), 1
            )

    def _queue(self, ride: _Ride) -> deque:
        return self.queues[(ride.passenger_count, *(ride.cells // 2).tolist())]

    def _is_near(self, left: _Ride, right: _Ride) -> bool:
        d_lat = max(
            abs(left.pickup_lat - right.pickup_lat),
            abs(left.dropoff_lat - right.dropoff_lat),
        )
        return (
            d_lat <= self._lat_reach
            and max(_endpoint_distances(left, right, self._sharing))
            <= self._sharing.metres
        )


def _endpoint_distances(
    left: _Ride, right: _Ride, sharing: SharingRule
) -> tuple[float, float]:
    def distance_metres(d_lat: float, d_lon: float) -> float:
        north = sharing.envelope.metres_per_lat * d_lat
        east = sharing.envelope.metres_per_lon * d_lon
        return math.sqrt(north * north + east * east)

    return (
        distance_metres(
            left.pickup_lat - right.pickup_lat, left.pickup_lon - right.pickup_lon
        ),
        distance_metres(
            left.dropoff_lat - right.dropoff_lat, left.dropoff_lon - right.dropoff_lon
        ),
    )
