"""Ride matching within time slices, which resolves most rides without shuffling their candidate pairs.

Each task processes the pairs of its slice in greedy order. Once the time gap reaches a ride's distance from the slice
boundary, a ride in another slice may have matched it, so it stays unresolved, as does any ride whose match depends on
it. All other rides are confirmed as matched or unmatched, and removing them does not change the matching of the rest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from embergrid.functions.clock import MICROS_PER_SECOND
from embergrid.operators.rides import POSITION_COLUMNS
from embergrid.operators.sharing import PAIR_COLUMNS, PAIR_SCHEMA, SharingRule
from embergrid.runtime import materialize_with_metric

RIDES_PER_SLICE = 100_000
CANDIDATES_PER_BAND = 2**20

_BAND_GROWTH = 4
_REACHES_PER_BIN = 3


def match_time_slices(
    rides: DataFrame, n_rides: int, sharing: SharingRule
) -> tuple[list[DataFrame], DataFrame, int]:
    """Return the confirmed pairs (one DataFrame per pass), the unresolved rides, and the unresolved count.

    `rides` must be materialized and have a `micros` column. Unresolved rides are repartitioned and retried as long
    as more than `RIDES_PER_SLICE` remain and each pass at least halves their number.
    """
    schema = f"{PAIR_SCHEMA}, {rides.drop('trip_id').schema.toDDL()}"
    pair_dfs = []
    while True:
        n_slices = max(
            rides.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_rides / RIDES_PER_SLICE),
        )
        slices = rides.repartitionByRange(n_slices, "micros", "trip_id")
        results = slices.mapInArrow(
            lambda batches: _match_slice(batches, sharing), schema
        )
        results, n_unresolved = materialize_with_metric(
            results, "count_if(partner_id IS NULL)", as_table=True
        )
        pair_dfs.append(results.filter("partner_id IS NOT NULL").select(*PAIR_COLUMNS))
        rides = results.filter("partner_id IS NULL").select(*rides.columns)
        if not RIDES_PER_SLICE < n_unresolved <= n_rides / 2:
            return pair_dfs, rides, n_unresolved
        n_rides = n_unresolved


def _match_slice(
    batches: Iterator[pa.RecordBatch], sharing: SharingRule
) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed pairs of one slice, followed by its unresolved rides with a null `partner_id`."""
    if not (batches := list(batches)):
        return
    rides = pa.Table.from_batches(batches).sort_by("micros")
    time_slice = _TimeSlice(rides, sharing)
    matches, is_unresolved = time_slice.choose()
    pairs = pa.table(
        [
            *time_slice.rank(*matches),
            *(time_slice.metres(end, *matches) for end in (0, 1)),
        ],
        PAIR_COLUMNS,
    )
    yield from pa.concat_tables(
        [pairs, rides.filter(is_unresolved)], promote_options="permissive"
    ).to_batches()


class _TimeSlice:
    """The rides of one partition, numbered in time order and indexed by passenger count, origin and destination."""

    def __init__(self, rides: pa.Table, sharing: SharingRule) -> None:
        self._sharing = sharing
        self._longest = sharing.seconds * MICROS_PER_SECOND
        self._ids, self._micros = (
            rides[name].to_numpy().astype(np.int64) for name in ("trip_id", "micros")
        )
        self._places = [rides[name].to_numpy() for name in POSITION_COLUMNS]
        self._scale = [
            sharing.envelope.metres_per_lat,
            sharing.envelope.metres_per_lon,
        ] * 2
        self._filed, self._asks = self._file(
            rides["passenger_count"].to_numpy().astype(np.int64)
        )

    def choose(self) -> tuple[np.ndarray, np.ndarray]:
        """Run the greedy matching and return the row indices of confirmed pairs and a mask of unresolved rides."""
        boundary_gap = np.minimum(
            self._micros - self._micros[0], self._micros[-1] - self._micros
        )
        matched = bytearray(len(boundary_gap))
        unresolved = bytearray(len(boundary_gap))
        matches = []
        scanned_gap = -1
        is_matched = np.frombuffer(matched, bool)
        is_unresolved = np.frombuffer(unresolved, bool)
        while scanned_gap < self._longest and (
            band := self._next_band(scanned_gap, is_matched)
        ):
            scanned_gap, earlier, later = band
            lower_id, higher_id, gap = self.rank(earlier, later)
            order, at_boundary = np.lexsort(
                (higher_id, lower_id, gap)
            ), gap >= np.minimum(boundary_gap[earlier], boundary_gap[later])
            for left, right, is_at_boundary in zip(
                *(values[order].tolist() for values in (earlier, later, at_boundary))
            ):
                if matched[left] or matched[right]:
                    continue
                if is_at_boundary or unresolved[left] or unresolved[right]:
                    unresolved[left] = unresolved[right] = True
                else:
                    matched[left] = matched[right] = True
                    matches += left, right
        may_pair = (
            is_unresolved
            | (boundary_gap <= self._longest)
            | (scanned_gap < self._longest)
        )
        return np.array(matches, int).reshape(-1, 2).T, may_pair & ~is_matched

    def rank(
        self, earlier: np.ndarray, later: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lower trip id, the higher trip id and the time gap of each pair."""
        ids = self._ids[earlier], self._ids[later]
        return (
            np.minimum(*ids),
            np.maximum(*ids),
            self._micros[later] - self._micros[earlier],
        )

    def metres(self, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the distance in metres between each pair's pickups (`end=0`) or drop-offs (`end=1`)."""
        axes = zip(self._scale, self._places[2 * end : 2 * end + 2])
        north, east = (
            scale * (degrees[left] - degrees[right]) for scale, degrees in axes
        )
        return np.sqrt(north * north + east * east)

    def _file(self, party_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the sorted index keys and probe keys, both encoded as `bin * n + ride`.

        Each ride has one index key for its own bin, and a probe key for every occupied bin that may hold a partner.
        """
        n, reach = len(party_sizes), self._sharing.reach
        dimensions = [
            (
                party_sizes,
                np.ones(n, np.int64),
                np.minimum(self._sharing.seats - party_sizes, party_sizes.max()),
            )
        ]
        for scale, degrees in zip(self._scale, self._places):
            metres = scale * (degrees - degrees.min()) + np.array(
                [[reach], [0], [2 * reach]]
            )
            dimensions.append((metres / (_REACHES_PER_BIN * reach)).astype(np.int64))
        ride_bins = np.zeros(n, np.int64)
        probe_bins = np.zeros(n, np.int64)
        probe_rides = np.arange(n)
        for own_bin, first_bin, last_bin in dimensions:
            width = max(own_bin.max(), last_bin.max()) + 1
            occupied, ride_bins = np.unique(
                ride_bins * width + own_bin, return_inverse=True
            )
            probe_idx, bin_idx = _expand_ranges(
                first_bin[probe_rides], last_bin[probe_rides] + 1
            )
            target_bins = probe_bins[probe_idx] * width + bin_idx
            probe_bins = np.minimum(
                np.searchsorted(occupied, target_bins), len(occupied) - 1
            )
            is_occupied = occupied[probe_bins] == target_bins
            probe_bins = probe_bins[is_occupied]
            probe_rides = probe_rides[probe_idx[is_occupied]]
        return np.sort(ride_bins * n + np.arange(n)), np.sort(
            probe_bins * n + probe_rides
        )

    def _next_band(
        self, scanned_gap: int, is_matched: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray] | None:
        """Return the upper bound of the next band of time gaps above `scanned_gap`, and its pairs of unmatched rides.

        Returns None if even a single gap value has more than `CANDIDATES_PER_BAND` candidate pairs.
        """
        n, micros = len(self._micros), self._micros
        self._filed, self._asks = (
            keys[~is_matched[keys % n]] for keys in (self._filed, self._asks)
        )
        probe_rides = self._asks % n

        def find_first_beyond(gap: int) -> np.ndarray:
            later = np.maximum(
                np.searchsorted(micros, micros + gap, "right"), np.arange(1, n + 1)
            )
            return np.searchsorted(
                self._filed, self._asks - probe_rides + later[probe_rides]
            )

        starts = find_first_beyond(scanned_gap)
        max_gap = min(max(scanned_gap * _BAND_GROWTH, MICROS_PER_SECOND), self._longest)
        while (
            (ends := find_first_beyond(max_gap)) - starts
        ).sum() > CANDIDATES_PER_BAND:
            if max_gap == scanned_gap + 1:
                return None
            max_gap = (scanned_gap + max_gap) // 2
        probe_idx, key_idx = _expand_ranges(starts, ends)
        earlier, later = probe_rides[probe_idx], (self._filed % n)[key_idx]
        for end in (1, 0):
            is_near = self.metres(end, earlier, later) <= self._sharing.metres
            earlier, later = earlier[is_near], later[is_near]
        return max_gap, earlier, later


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges `[start, end)` into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (ends - np.cumsum(ends - starts))[range_idx],
    )
