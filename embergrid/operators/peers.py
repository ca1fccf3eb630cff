"""Audit fares against those of the most similar rides, using an exact k-nearest-neighbor join in four dimensions.

A k-d tree built on a sample splits the rides into partitions of about equal size, regardless of skew. Nearby rides in
the same partition bound each ride's search radius, so it only queries the partitions within that radius. The nearest
rides found there are copied to the querying partition, deduplicated across queries. Each partition then finds its
rides' peers locally, so peer lists are never shuffled or stored.
Among rides with identical endpoints, only the first few can be peers of any ride. When such hot routes are large or
common, their remaining rides are excluded from the search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope
from embergrid.operators.joins import Lookup
from embergrid.operators.kd_tree import KdTree
from embergrid.operators.ranking import top
from embergrid.operators.rides import POSITION_COLUMNS
from embergrid.runtime import (
    broadcast_object,
    materialize,
    materialize_with_metric,
    task_count,
)

RIDES_PER_PART = 250_000
SAMPLES_PER_PART = 32
# Capping hot routes costs two scans, so it is skipped when together they hold at most this fraction of all rides
# and none holds more than this fraction of `RIDES_PER_PART`.
CROWDED_SHARE = 0.01

_LEAF_SIZE = 16
_ASKERS_PER_STEP = 256
_LEAVES_PER_STEP = 2**16
_ENDS = ", ".join(POSITION_COLUMNS)
_RIDE = ["trip_id", "fare_cents", *POSITION_COLUMNS]
_PEERS = "peers ARRAY<STRUCT<metres: DOUBLE, fare_cents: BIGINT>>"


@dataclass(frozen=True)
class FareAuditConfig:
    """Parameters for selecting peers and flagging fares.

    A ride's peers are its `n_peers` nearest neighbors within `metres`, measured over both endpoints together, with
    ties broken by lowest id. A ride is flagged if it has at least `min_peers` peers and its fare exceeds `factor`
    times their median fare.
    """

    n_peers: int = 10
    metres: float = 2000.0
    min_peers: int = 5
    factor: float = 2.0
    envelope: Envelope = NEW_YORK

    def __post_init__(self) -> None:
        if min(self.n_peers, self.min_peers) < 1 or self.metres < 0:
            raise ValueError(
                "the numbers of peers must be positive, and metres may not be negative"
            )

    @property
    def scale(self) -> np.ndarray:
        """Metres per degree for each of the `POSITION_COLUMNS`."""
        return np.array(
            [self.envelope.metres_per_lat, self.envelope.metres_per_lon] * 2
        )


def audit_fares(
    rides: DataFrame, config: FareAuditConfig = FareAuditConfig()
) -> DataFrame:
    """Return `trip_id`, `fare_cents`, the number of `peers` and `is_flagged` per ride. `rides` must be deduplicated.

    `farthest_m` is the largest distance to a peer and `peer_fare_cents` is the peers' exact median fare. Both are null
    for a ride with no peers.
    """
    rides, n_rides = materialize_with_metric(rides.select(*_RIDE), as_table=True)
    n_tasks = max(task_count(rides.sparkSession), math.ceil(n_rides / RIDES_PER_PART))
    keyed_rides = rides.selectExpr("*", f"xxhash64({_ENDS}) AS route")
    hot_routes, sample = _find_hot_routes_and_sample(
        keyed_rides, n_rides, SAMPLES_PER_PART * n_tasks, config
    )
    search_rides, route_stats = _cap_hot_routes(keyed_rides, hot_routes, config)
    sorted_fares = "array_sort(peers.fare_cents)"
    n = "size(peers)"
    peer_stats = _add_nearest_peers(search_rides, sample, n_tasks, config).selectExpr(
        "trip_id",
        "fare_cents",
        f"{n} AS peers",
        "array_max(peers.metres) AS farthest_m",
        f"(get({sorted_fares}, INT(({n} - 1) div 2)) + get({sorted_fares}, INT({n} div 2))) / 2 AS peer_fare_cents",
    )
    # Rides excluded from a hot route have the same peers as the last ride kept for that route.
    excluded_rides = (
        Lookup.of(route_stats)
        .join_to(rides, POSITION_COLUMNS)
        .filter("trip_id > last_id")
    )
    is_overpriced = f"peers >= {config.min_peers} AND fare_cents > {double(config.factor)} * peer_fare_cents"
    return peer_stats.unionAll(excluded_rides.select(*peer_stats.columns)).selectExpr(
        "*", f"{is_overpriced} AS is_flagged"
    )


def _find_hot_routes_and_sample(
    keyed_rides: DataFrame, n_rides: int, n_samples: int, config: FareAuditConfig
) -> tuple[Lookup, np.ndarray]:
    """Return the hot routes worth capping and the coordinates of about `n_samples` rides, in a single scan."""
    observation = Observation()
    is_sampled = f"pmod(xxhash64(trip_id), {max(n_rides, 1)}) < {n_samples}"
    keyed_rides = keyed_rides.observe(
        observation,
        expr(f"collect_set(if({is_sampled}, array({_ENDS}), NULL)) AS places"),
    )
    hot_routes = (
        keyed_rides.groupBy("route")
        .agg(expr("count(1) AS crowd"))
        .filter(f"crowd > {config.n_peers}")
    )
    hot_routes, (n_hot_routes, n_hot_rides, max_route_size) = materialize_with_metric(
        hot_routes, "struct(count(1), sum(crowd), max(crowd))"
    )
    # Spark drops the observation from the plan when the input is empty.
    sample = np.reshape(
        observation.get["places"] if n_rides else [], (-1, len(POSITION_COLUMNS))
    )
    if (
        n_hot_routes
        and max(n_hot_rides / n_rides, max_route_size / RIDES_PER_PART) > CROWDED_SHARE
    ):
        return Lookup(hot_routes, 32 * n_hot_routes), sample
    return Lookup(hot_routes.limit(0), 0), sample


def _cap_hot_routes(
    keyed_rides: DataFrame, hot_routes: Lookup, config: FareAuditConfig
) -> tuple[DataFrame, DataFrame]:
    """Cap each hot route at `n_peers + 1` rides. Return the rides to search and the peer stats of each last kept ride.

    The peers of a route's last kept ride are the rides before it, so its stats do not depend on the search.
    """
    keyed_rides = hot_routes.join_to(keyed_rides, ["route"], "left")
    capped_rides = top(
        keyed_rides.filter("crowd IS NOT NULL"),
        ["trip_id"],
        config.n_peers + 1,
        POSITION_COLUMNS,
    ).selectExpr(
        *_RIDE,
        f"rank > {config.n_peers} AS is_last",
        f"median(if(rank <= {config.n_peers}, fare_cents, NULL)) OVER (PARTITION BY {_ENDS}) AS peer_fare_cents",
    )
    capped_rides = materialize(capped_rides, as_table=True)
    route_stats = capped_rides.filter("is_last").selectExpr(
        *POSITION_COLUMNS,
        "trip_id AS last_id",
        f"{config.n_peers} AS peers",
        "0D AS farthest_m",
        "peer_fare_cents",
    )
    return (
        keyed_rides.filter("crowd IS NULL")
        .select(*_RIDE)
        .unionAll(capped_rides.select(*_RIDE)),
        route_stats,
    )


def _add_nearest_peers(
    rides: DataFrame, sample: np.ndarray, n_tasks: int, config: FareAuditConfig
) -> DataFrame:
    """Add each ride's `peers`, nearest first. The coordinates in `sample` determine the partition boundaries."""
    partitioner = broadcast_object(
        rides.sparkSession, KdTree(sample, config.scale, SAMPLES_PER_PART)
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part", pa.array(partitioner.value.leaf_of(_places(batch)), pa.int32())
            )

    def build_remote_queries(local_rides: pa.Table) -> pa.Table:
        radii = _PartitionIndex(local_rides, config).reaches(local_rides)
        ride_idx, target_part = partitioner.value.leaves_within(
            _places(local_rides), radii
        )
        is_remote = target_part != local_rides["part"][0].as_py()
        queries = (
            local_rides.select(POSITION_COLUMNS)
            .append_column("home", local_rides["part"])
            .append_column("radius", [radii])
        )
        return queries.take(ride_idx[is_remote]).append_column(
            "part", [target_part[is_remote].astype(np.int32)]
        )

    def find_remote_candidates(local_rides: pa.Table, queries: pa.Table) -> pa.Table:
        index = _PartitionIndex(local_rides, config)
        query_idx, ride_idx, _ = index.nearest(queries, queries["radius"].to_numpy())
        source_part, ride_idx = np.divmod(
            np.unique(
                queries["home"].to_numpy()[query_idx].astype(int) * len(local_rides)
                + ride_idx
            ),
            len(local_rides),
        )
        return (
            index.rides.drop_columns("part")
            .take(ride_idx)
            .append_column("part", [source_part.astype(np.int32)])
        )

    def find_peers(local_rides: pa.Table, remote_candidates: pa.Table) -> pa.Table:
        candidates = pa.concat_tables(
            [local_rides, remote_candidates], promote_options="default"
        )
        return local_rides.append_column(
            "peers", _PartitionIndex(candidates, config).peers(local_rides)
        )

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, "part").groupBy("part")

    ride_schema = f"{rides.schema.toNullable().toDDL()}, part INT"
    query_schema = f"{rides.select(*POSITION_COLUMNS).schema.toDDL()}, home INT, radius DOUBLE, part INT"
    partitions = group_by_partition(rides.mapInArrow(assign_partitions, ride_schema))
    remote_candidates = partitions.cogroup(
        group_by_partition(partitions.applyInArrow(build_remote_queries, query_schema))
    ).applyInArrow(find_remote_candidates, ride_schema)
    return partitions.cogroup(group_by_partition(remote_candidates)).applyInArrow(
        find_peers, f"{ride_schema}, {_PEERS}"
    )


class _PartitionIndex:
    """An in-memory k-d tree index over the `rides` of one partition. Rides within each leaf are sorted by id."""

    def __init__(self, rides: pa.Table, config: FareAuditConfig) -> None:
        id_order = np.argsort(rides["trip_id"].to_numpy().astype(np.int64))
        self._audit = config
        self._tree = KdTree(_places(rides)[id_order], config.scale, _LEAF_SIZE)
        self.rides = rides.take(id_order[self._tree.order])
        self._places = _places(self.rides)
        self._ids, self._fares = (
            self.rides[name].to_numpy().astype(np.int64)
            for name in ("trip_id", "fare_cents")
        )

    def reaches(self, queries: pa.Table) -> np.ndarray:
        """Return an upper bound on the distance from each query to its peers, valid across all partitions."""
        batches = np.split(
            _places(queries), range(_ASKERS_PER_STEP, len(queries), _ASKERS_PER_STEP)
        )
        return np.minimum(
            np.concatenate([self._bound(coords) for coords in batches]),
            self._audit.metres,
        )

    def peers(self, queries: pa.Table) -> pa.ListArray:
        """Return the peers of each ride in `queries`, a subset of the indexed rides, excluding the ride itself."""
        query_idx, ride_idx, distances = self.nearest(
            queries, np.inf, queries["trip_id"].to_numpy()
        )
        peers = pa.record_batch(
            {"metres": distances, "fare_cents": self._fares[ride_idx]}
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)),
            peers.to_struct_array(),
        )

    def nearest(
        self,
        queries: pa.Table,
        radii: np.ndarray | float,
        ids: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Return the query indices, ride indices and distances of each query's nearest neighbors within its radius.

        If `ids` is given, a query never matches the ride with its own id.
        """
        coords = _places(queries)
        radii = np.minimum(radii, self.reaches(queries))
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(0, len(queries), _ASKERS_PER_STEP):
            batch = slice(start, start + _ASKERS_PER_STEP)
            query_idx, ride_idx, distances = self._search(
                coords[batch], None if ids is None else ids[batch], radii[batch]
            )
            results.append((start + query_idx, ride_idx, distances))
        return list(map(np.concatenate, zip(*results)))

    def _bound(self, coords: np.ndarray) -> np.ndarray:
        """Return a radius per query that contains `n_peers + 1` rides, using the rides stored around its leaf.

        The extra ride is needed because one of them may be the query itself.
        """
        k = self._audit.n_peers
        width = min(2 * (self._audit.n_peers + _LEAF_SIZE), len(self._ids))
        if width <= k:
            return np.full(len(coords), np.inf)
        midpoints = self._tree.spans[self._tree.leaf_of(coords)].sum(axis=1) // 2
        window_idx = np.clip(midpoints - width // 2, 0, len(self._ids) - width)[
            :, None
        ] + np.arange(width)
        return np.partition(self._metres(coords[:, None], window_idx), k, axis=1)[:, k]

    def _search(
        self, coords: np.ndarray, ids: np.ndarray | None, radii: np.ndarray
    ) -> list[np.ndarray]:
        top_k = [np.empty(0, int), np.empty(0, int), np.empty(0)]
        leaf_queries, leaves = self._tree.leaves_within(coords, radii)
        for start in range(0, len(leaves), _LEAVES_PER_STEP):
            leaf_starts, leaf_ends = self._tree.spans[
                leaves[start : start + _LEAVES_PER_STEP]
            ].T
            # A leaf is only oversized if its rides have identical coordinates, and ties go to the lowest ids,
            # so the later rides can be skipped.
            leaf_ends = np.minimum(
                leaf_ends, leaf_starts + max(_LEAF_SIZE, self._audit.n_peers + 1)
            )
            query_idx = np.repeat(
                leaf_queries[start : start + _LEAVES_PER_STEP], leaf_ends - leaf_starts
            )
            ride_idx = np.arange(len(query_idx)) + np.repeat(
                leaf_ends - np.cumsum(leaf_ends - leaf_starts), leaf_ends - leaf_starts
            )
            distances = self._metres(coords.take(query_idx, axis=0), ride_idx)
            is_candidate = (distances <= radii[query_idx]) & (
                ids is None or self._ids[ride_idx] != ids[query_idx]
            )
            query_idx, ride_idx, distances = (
                np.concatenate([old, new[is_candidate]])
                for old, new in zip(top_k, (query_idx, ride_idx, distances))
            )
            order = np.lexsort((self._ids[ride_idx], distances, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = [
                values[order[ranks < self._audit.n_peers]]
                for values in (query_idx, ride_idx, distances)
            ]
        return top_k

    def _metres(self, coords: np.ndarray, ride_idx: np.ndarray) -> np.ndarray:
        squared_diffs = np.square(
            self._audit.scale * (coords - self._places.take(ride_idx, axis=0))
        )
        return np.sqrt(
            (squared_diffs[..., 0] + squared_diffs[..., 1])
            + (squared_diffs[..., 2] + squared_diffs[..., 3])
        )


def _places(rides: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rides[name].to_numpy() for name in POSITION_COLUMNS])
