"""Taxi stands: nearest-stand assignment for pickups and greedy maximum-coverage placement of new stands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.fields import is_finite
from embergrid.functions.literals import array, double
from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.joins import Lookup
from embergrid.operators.neighborhoods import disc_offsets, scatter_to_neighbors
from embergrid.operators.points import clip_to_envelope, assign_cells
from embergrid.operators.ranking import order_by_score_desc, top
from embergrid.runtime import repartition_if_small, create_small_df

# A tile with more than `_FEW` candidate stands is split into `_SPLIT` by `_SPLIT` tiles, at most `_LEVELS` times.
_FEW, _SPLIT, _LEVELS = 4, 5, 4
_SQUARES_PER_SIDE = _SPLIT**_LEVELS
# Widens distance bounds slightly, so that rounding error cannot prune the true nearest stand.
_TOLERANCE_FACTOR = 1 + 1e-8


def assign_nearest_stand(
    points: DataFrame, stands: DataFrame, envelope: Envelope = NEW_YORK
) -> DataFrame:
    """Return the points within the envelope, with the nearest `stand_id` (lowest id on ties) and its `distance`.

    The result is exact at any distance. Points are not shuffled: each looks up the few candidate stands for its tile.
    """
    extent = max(
        envelope.lat_max - envelope.lat_min, envelope.lon_max - envelope.lon_min
    )
    tiles = Grid(envelope, extent / _SQUARES_PER_SIDE, layers=None)
    candidates = _find_candidate_stands(_filter_valid_positions(stands), tiles).groupBy(
        expr(f"{_tile_id_sql(*SQUARE_KEYS)} AS tile")
    )
    candidates = candidates.agg(
        expr("collect_list(struct(stand_id, lat, lon)) AS rivals")
    )

    # Each point gets a join key for every level; exactly one of those tiles is a leaf and will match.
    spans = f"explode({array(_SPLIT**level for level in range(_LEVELS))}) AS span"
    tile_key = f"{_tile_id_sql('lat_idx div span', 'lon_idx div span')} AS tile"
    keyed_points = (
        assign_cells(points, tiles)
        .selectExpr("*", spans)
        .selectExpr(*points.columns, tile_key)
    )
    distance = envelope.metres("lat - s.lat", "lon - s.lon")
    nearest = f"array_min(transform(rivals, s -> struct({distance} AS distance, s.stand_id AS stand_id)))"
    joined = Lookup.of(candidates, "64 + 40 * size(rivals)").join_to(
        keyed_points, ["tile"]
    )
    return joined.selectExpr(*points.columns, f"inline(array({nearest}))")


def compute_stand_demand(
    points: DataFrame, stands: DataFrame, envelope: Envelope = NEW_YORK
) -> DataFrame:
    """Return the `cnt` of points nearest to each stand with valid coordinates, with `mean_m` and `max_m` distances."""
    positions = repartition_if_small(
        clip_to_envelope(points, envelope).select("ts", "lat", "lon")
    )
    by_stand = assign_nearest_stand(positions, stands, envelope).groupBy("stand_id")
    demand = by_stand.agg(
        expr("count(1) AS cnt"),
        expr("avg(distance) AS mean_m"),
        expr("max(distance) AS max_m"),
    )
    return (
        _filter_valid_positions(stands)
        .select("stand_id")
        .join(demand, "stand_id", "left")
        .fillna({"cnt": 0})
    )


def _filter_valid_positions(stands: DataFrame) -> DataFrame:
    return stands.filter(f"{is_finite('lat')} AND {is_finite('lon')}").select(
        "stand_id", "lat", "lon"
    )


def _tile_id_sql(row: str, col: str) -> str:
    return f"(span * {_SQUARES_PER_SIDE}L + {row}) * {_SQUARES_PER_SIDE} + {col}"


def _find_candidate_stands(stands: DataFrame, tiles: Grid) -> DataFrame:
    """Partition the envelope into tiles `span` squares wide, and pair each with its nearest-stand candidates.

    Tiles are refined top-down from the whole envelope. At each level a stand is pruned from a tile if the `leader`,
    the stand nearest to the tile's centre, is closer everywhere in the tile. The difference of two squared
    distances is linear in the position, so it can fall below its value at the centre by at most a known `slack`.
    """
    envelope = tiles.envelope
    tile_size = f"({double(tiles.cell_size)} * span)"
    centre_distance = envelope.metres(
        f"{double(envelope.lat_min)} + (lat_idx + 0.5D) * {tile_size} - lat",
        f"{double(envelope.lon_min)} + (lon_idx + 0.5D) * {tile_size} - lon",
    )
    slack = f"""{tile_size} * ({double(envelope.metres_per_lat**2)} * abs(lat - leader.lat)
                        + {double(envelope.metres_per_lon**2)} * abs(lon - leader.lon))"""
    tile_window = "OVER (PARTITION BY span, lat_idx, lon_idx)"
    positions = stands.groupBy("lat", "lon").agg(expr("min(stand_id) AS stand_id"))
    candidates = positions.selectExpr(
        "*",
        "0 AS lat_idx",
        "0 AS lon_idx",
        f"{_SQUARES_PER_SIDE} AS span",
        f"{_SPLIT} AS cuts",
    )
    for _ in range(_LEVELS):
        candidates = (
            candidates.selectExpr("*", "explode(sequence(0, cuts * cuts - 1)) AS child")
            .selectExpr(
                *stands.columns,
                "lat_idx * cuts + child div cuts AS lat_idx",
                "lon_idx * cuts + child % cuts AS lon_idx",
                "span div cuts AS span",
            )
            .filter(
                f"lat_idx * span < {tiles.n_lat} AND lon_idx * span < {tiles.n_lon}"
            )
            .selectExpr("*", f"pow({centre_distance}, 2) AS squared")
            .selectExpr("*", f"min(struct(squared, lat, lon)) {tile_window} AS leader")
            .filter(
                f"squared <= {double(_TOLERANCE_FACTOR)} * (leader.squared + {slack})"
            )
            .selectExpr(
                "*", f"if(count(1) {tile_window} > {_FEW}, {_SPLIT}, 1) AS cuts"
            )
        )
    return candidates


def place_stands(
    counts: DataFrame, stands: DataFrame, grid: Grid, n_new: int = 20, radius: int = 2
) -> DataFrame:
    """Greedily pick up to `n_new` squares, each covering the most points not yet within `radius` squares of a stand.

    Returns `pick_no`, the square and the number of points `gained`. Spark scores every square once. A new stand lowers
    the gain of only a fixed number of squares, so a shortlist of that many per pick always retains an unaffected
    entry that outranks every excluded square. Picking from it is exact, and its size does not grow with the data.
    """
    squares = grid.squares
    offsets = disc_offsets(radius)
    existing = stands.filter(grid.envelope.contains()).selectExpr(
        f"{grid.lat_index()} AS lat_idx", f"{grid.lon_index()} AS lon_idx"
    )
    uncovered = counts.join(
        scatter_to_neighbors(existing, squares.axes, offsets), SQUARE_KEYS, "left_anti"
    )
    sites = (
        scatter_to_neighbors(
            uncovered.selectExpr("*", f"{squares.cell_id()} AS source"),
            squares.axes,
            offsets,
        )
        .groupBy(*SQUARE_KEYS)
        .agg(
            expr("sum(cnt) AS gain"),
            expr("map_from_entries(collect_list(struct(source, cnt))) AS covers"),
        )
    )
    overlap_offsets = {(a[0] + b[0], a[1] + b[1]) for a in offsets for b in offsets}
    shortlist = top(
        sites, order_by_score_desc(squares, "gain"), n_new * len(overlap_offsets)
    ).collect()

    candidates = dict(
        sorted(((row.lat_idx, row.lon_idx), row.covers) for row in shortlist)
    )
    picks = []
    while candidates and len(picks) < n_new:
        best_site, covered = max(
            candidates.items(), key=lambda entry: sum(entry[1].values())
        )
        picks.append((len(picks) + 1, *best_site, sum(covered.values())))
        remaining = (
            (site, {s: n for s, n in coverage.items() if s not in covered})
            for site, coverage in candidates.items()
        )
        candidates = {site: coverage for site, coverage in remaining if coverage}
    return create_small_df(
        counts.sparkSession,
        picks,
        "pick_no INT, lat_idx INT, lon_idx INT, gained BIGINT",
    )
