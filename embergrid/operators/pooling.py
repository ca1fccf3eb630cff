"""Pair rides that could have shared a cab, using an exact greedy matching in order of increasing time gap.

Enumerating all candidate pairs would be quadratic in dense areas, so they are generated in bands of increasing time
gaps. Rides left unmatched by one band cannot be paired within that gap, so each has few candidates in the next band,
however dense the input was. A band's pairs are matched in overlapping tiles of time, origin and destination, whose
size is therefore also bounded. Bands and tiles affect performance but not the result.

The join for a band replicates each ride many times. `time_slices` therefore processes the bands within tasks first,
and only the rides it leaves unresolved, near a slice boundary or in an area too dense for one task, are joined here.
"""

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from embergrid.functions.clock import MICROS_PER_SECOND, to_micros
from embergrid.functions.literals import array, double
from embergrid.operators.rides import ENDS, POSITION_COLUMNS
from embergrid.operators.sharing import (
    CELLS_PER_TILE,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    SharingRule,
    by_tile,
    replicate_to_tiles,
    exclude_paired_rides,
)
from embergrid.operators.simultaneous import pair_simultaneous
from embergrid.operators.time_slices import match_time_slices
from embergrid.runtime import materialize, materialize_with_metric

FIRST_BAND_CROWD = 256
BAND_GROWTH = 8
GAPS_PER_SLICE = 32
REACHES_PER_BIN = 4


def pool_rides(rides: DataFrame, rule: SharingRule = SharingRule()) -> DataFrame:
    """Greedily match rides that can share a cab, taking pairs in order of time gap, lower id and higher id.

    Returns the lower `trip_id`, the higher `partner_id`, `gap_seconds`, and the distances `pickup_m` and `dropoff_m`.
    """
    eligible = rides.where(f"passenger_count BETWEEN 1 AND {rule.seats - 1}")
    unmatched = eligible.selectExpr(
        "trip_id",
        f"{to_micros('pickup_ts')} AS micros",
        "passenger_count",
        *POSITION_COLUMNS,
    )
    match_dfs, unmatched, n_rides = match_time_slices(
        *materialize_with_metric(unmatched, as_table=True), rule
    )
    match_dfs.append(pair_simultaneous(unmatched, n_rides, rule))
    band_start = 0
    max_gap = rule.seconds * MICROS_PER_SECOND
    while band_start < max_gap:
        unmatched = materialize(
            exclude_paired_rides(unmatched, match_dfs[-1], "trip_id"), as_table=True
        )
        band_end = min(
            band_start * BAND_GROWTH or _estimate_first_band_micros(unmatched, rule),
            max_gap,
        )
        match_dfs += _match_greedily(
            _find_candidate_pairs(unmatched, band_start, band_end, rule)
        )
        band_start = band_end
    gap_sql = f"gap / {MICROS_PER_SECOND} AS gap_seconds"
    return reduce(DataFrame.unionAll, match_dfs).selectExpr(
        "trip_id", "partner_id", gap_sql, "pickup_m", "dropoff_m"
    )


def _estimate_first_band_micros(rides: DataFrame, rule: SharingRule) -> int:
    """Estimate the band width, in microseconds, at which the busiest bin has about `FIRST_BAND_CROWD` rides.

    Each estimate is checked again, since a short burst of rides can still overfill a narrower bin.
    """
    micros = rule.seconds * MICROS_PER_SECOND
    while True:
        bins = map(expr, [f"micros div {micros}", *rule.bins(REACHES_PER_BIN)])
        bin_counts = rides.groupBy(*bins).agg(
            expr("count(1) AS n_rides"), expr("min(micros) < max(micros) AS lasts")
        )
        max_count = bin_counts.where("lasts").agg(F.max("n_rides")).first()[0] or 0
        if max_count <= 2 * FIRST_BAND_CROWD:
            return micros
        micros = max(1, micros * FIRST_BAND_CROWD // max_count)


def _find_candidate_pairs(
    rides: DataFrame, band_start: int, band_end: int, rule: SharingRule
) -> DataFrame:
    """Return the candidate pairs with a time gap in `(band_start, band_end]`, along with the cells of both rides.

    The earlier ride is replicated to every bin that could contain its partner.
    """
    bin_cols = [f"bin_{axis}" for axis in range(5)]
    own_bins = [f"micros div {band_end}", *rule.bins(REACHES_PER_BIN)]
    min_bins = [
        f"(micros + {band_start}) div {band_end}",
        *rule.bins(REACHES_PER_BIN, -rule.reach),
    ]
    max_bins = [f"micros div {band_end} + 1", *rule.bins(REACHES_PER_BIN, rule.reach)]
    later = rides.selectExpr(
        "struct(*) AS b",
        *(f"{bin_sql} AS {name}" for name, bin_sql in zip(bin_cols, own_bins)),
    )
    earlier = rides.selectExpr("*", "struct(*) AS a")
    for name, min_bin, max_bin in zip(bin_cols, min_bins, max_bins):
        earlier = earlier.selectExpr(
            "*", f"explode(sequence({min_bin}, {max_bin})) AS {name}"
        )
    # Large parties cannot pair with each other and stay dense across bands, so party size is part of the join key.
    earlier = earlier.selectExpr(
        "a", *bin_cols, f"explode(sequence(1, {rule.seats} - passenger_count)) AS party"
    )
    joined = earlier.join(
        later.selectExpr("*", "b.passenger_count AS party"), [*bin_cols, "party"]
    )
    distances = {
        end: rule.envelope.metres(
            f"a.{end}_lat - b.{end}_lat", f"a.{end}_lon - b.{end}_lon"
        )
        for end in ENDS
    }
    cells = {
        alias: array([f"{alias}.micros div {band_end}", *rule.bins(ride=f"{alias}.")])
        for alias in "ab"
    }
    return joined.selectExpr(
        "least(a.trip_id, b.trip_id) AS trip_id",
        "greatest(a.trip_id, b.trip_id) AS partner_id",
        "b.micros - a.micros AS gap",
        *(f"{distance_sql} AS {end}_m" for end, distance_sql in distances.items()),
        *(f"{cell_sql} AS {alias}" for alias, cell_sql in cells.items()),
    ).where(
        f"gap > {band_start} AND gap <= {band_end} AND greatest(pickup_m, dropoff_m) <= {double(rule.metres)}"
    )


def _match_greedily(pairs: DataFrame) -> Iterator[DataFrame]:
    """Yield the greedy matching of `pairs` in rounds, shifting the tiles each round to resolve the remaining pairs."""
    pairs, n_remaining = materialize_with_metric(pairs, as_table=True)
    attempt = 0
    while n_remaining:
        tiled = replicate_to_tiles(
            pairs, ["a", "b"], [GAPS_PER_SLICE, *[CELLS_PER_TILE] * 4], attempt
        )
        tiled = tiled.selectExpr(
            *PAIR_COLUMNS, "tile", "least(a_depth, b_depth) < 0 AS crosses"
        )
        matches = materialize(
            by_tile(tiled, n_remaining)
            .applyInPandas(_match_within_tiles, PAIR_SCHEMA)
            .distinct(),
            as_table=True,
        )
        yield matches
        pairs, n_remaining = materialize_with_metric(
            exclude_paired_rides(pairs, matches, "trip_id", "partner_id"), as_table=True
        )
        attempt += 1


def _match_within_tiles(pairs: pd.DataFrame) -> pd.DataFrame:
    """Return the pairs that the greedy matching selects regardless of the data outside their tile.

    A pair that crosses the tile boundary leaves both rides unresolved, which propagates to their later pairs.
    """
    pairs = pairs.sort_values(["gap", "trip_id", "partner_id"])
    matched = set()
    unresolved = set()
    selected_rows = []
    ride_keys = (zip(pairs["tile"], pairs[name]) for name in ("trip_id", "partner_id"))
    for row_idx, (crosses_boundary, *pair_keys) in enumerate(
        zip(pairs["crosses"], *ride_keys)
    ):
        if not matched.isdisjoint(pair_keys):
            continue
        if crosses_boundary or not unresolved.isdisjoint(pair_keys):
            unresolved.update(pair_keys)
        else:
            matched.update(pair_keys)
            selected_rows.append(row_idx)
    return pairs.iloc[selected_rows][PAIR_COLUMNS]
