"""Polygonal zones: point-in-polygon joins, and using zones as the study area or as units of analysis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.operators.cube import SQUARE_KEYS, generate_all_cells
from embergrid.operators.gi_star import compute_row_moments, add_z_scores
from embergrid.operators.joins import Lookup
from embergrid.operators.points import clip_to_envelope
from embergrid.runtime import materialize, task_count

TILES_PER_SIDE = 200

# Positive if the point lies west of an edge, which always runs from south to north.
_EDGE_CROSS_PRODUCT = (
    "((e.lon1 - e.lon0) * (lat - e.lat0) - (e.lat1 - e.lat0) * (lon - e.lon0))"
)
# Eastward ray casting: the state is the parity of crossed edges, or 2 once the point is found to lie on an edge.
_CONTAINS_POINT = f"""aggregate(z.edges, 0, (state, e) -> CASE
    WHEN state = 2 OR lat < e.lat0 OR lat > e.lat1 THEN state
    WHEN {_EDGE_CROSS_PRODUCT} = 0 AND lon >= least(e.lon0, e.lon1) AND lon <= greatest(e.lon0, e.lon1) THEN 2
    WHEN lat < e.lat1 AND {_EDGE_CROSS_PRODUCT} > 0 THEN 1 - state
    ELSE state END) > 0"""


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of zones by map tile, which turns point-in-polygon into an equi-join that also works on streams.

    Each tile lists the zones that fully cover it, which need no containment test. For each zone whose boundary may
    cross the tile, it stores the few edges that an eastward ray from the tile can intersect.
    """

    tiles: Grid
    lookup: Lookup

    @classmethod
    def build(cls, zones: DataFrame, envelope: Envelope = NEW_YORK) -> "ZoneIndex":
        """Index `zones` (`zone_id`, and `ring` as a closed array of `lon`, `lat`) within the envelope."""
        extent = max(
            envelope.lat_max - envelope.lat_min, envelope.lon_max - envelope.lon_min
        )
        tiles = Grid(envelope, extent / TILES_PER_SIDE, layers=None)
        ray_lat = tiles.centre_lat("tile_row")
        if tiles.n_lat * tiles.cell_size > envelope.lat_max - envelope.lat_min:
            ray_lat = f"least({ray_lat}, {double(envelope.lat_max)})"
        zone_tiles = _group_edges_by_tile_row(zones, tiles).selectExpr(
            "*",
            "explode(sequence(array_min(edges.first_col), array_max(edges.last_col))) AS tile_col",
        )
        zone_tiles = zone_tiles.filter(
            f"tile_col BETWEEN 0 AND {tiles.n_lon - 1}"
        ).selectExpr(
            "* EXCEPT (edges)", "filter(edges, e -> e.last_col >= tile_col) AS edges"
        )
        on_boundary = "array_min(edges.first_col) <= tile_col"
        is_covered = f"size(filter(edges.ends, e -> e.lat0 <= {ray_lat} AND {ray_lat} < e.lat1)) % 2 = 1"
        index = (
            zone_tiles.filter(f"{on_boundary} OR {is_covered}")
            .selectExpr(
                "tile_row",
                "tile_col",
                "zone_id",
                f"if({on_boundary}, edges.ends, array()) AS edges",
            )
            .groupBy("tile_row", "tile_col")
            .agg(
                expr("sort_array(collect_list(struct(zone_id, edges))) AS tile_zones"),
                expr("sum(128 + 48 * size(edges)) AS tile_bytes"),
            )
        )
        return cls(tiles, Lookup.of(index, "tile_bytes"))

    def assign(self, points: DataFrame) -> DataFrame:
        """Return the points (`lat`, `lon`) inside a zone or on its boundary, with the lowest matching `zone_id`."""
        tiled = points.filter(self.tiles.envelope.contains()).selectExpr(
            "*",
            f"{self.tiles.lat_index()} AS tile_row",
            f"{self.tiles.lon_index()} AS tile_col",
        )
        matching_zone_ids = (
            f"filter(tile_zones, z -> size(z.edges) = 0 OR {_CONTAINS_POINT}).zone_id"
        )
        joined = self.lookup.join_to(tiled, ["tile_row", "tile_col"])
        return joined.selectExpr(
            *points.columns, f"explode(slice({matching_zone_ids}, 1, 1)) AS zone_id"
        )


def _group_edges_by_tile_row(zones: DataFrame, tiles: Grid) -> DataFrame:
    """Return, per zone and tile row, the `edges` that intersect the row and the tile columns that they span.

    Edges are oriented northward, so two zones that share an edge get bit-identical results for the side test.
    """
    envelope = tiles.envelope

    def row_sql(lat: str) -> str:
        return f"if({lat} < {double(envelope.lat_min)}, 0, {tiles.lat_index(f'least({lat}, {double(envelope.lat_max)})')})"

    def col_sql(lon: str) -> str:
        return f"""CASE WHEN {lon} < {double(envelope.lon_min)} THEN -1 WHEN {lon} > {double(envelope.lon_max)} THEN {tiles.n_lon}
                        ELSE {tiles.lon_index(lon)} END"""

    orient_northward = "(a, b) -> if(a.lat <= b.lat, array(a, b), array(b, a))"
    segments = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), {orient_northward})"
    vertex_pairs = zones.filter("size(ring) > 1").selectExpr(
        "zone_id", f"explode({segments}) AS pair"
    )
    edges = vertex_pairs.selectExpr(
        "zone_id",
        *(f"pair[{n}].{axis} AS {axis}{n}" for n in (0, 1) for axis in ("lat", "lon")),
    )
    tiled_edges = edges.filter(
        f"lat1 >= {double(envelope.lat_min)} AND lat0 <= {double(envelope.lat_max)}"
    ).selectExpr(
        "zone_id",
        f"explode(sequence({row_sql('lat0')}, {row_sql('lat1')})) AS tile_row",
        "struct(lat0, lon0, lat1, lon1) AS ends",
        f"{col_sql('least(lon0, lon1)')} AS first_col",
        f"{col_sql('greatest(lon0, lon1)')} AS last_col",
    )
    by_row = tiled_edges.repartition(
        task_count(zones.sparkSession), "tile_row"
    ).groupBy("zone_id", "tile_row")
    return by_row.agg(expr("collect_list(struct(ends, first_col, last_col)) AS edges"))


def cells_in_zones(counts: DataFrame, grid: Grid, index: ZoneIndex) -> DataFrame:
    """Return all cells, including empty ones, whose square has its centre in a zone."""
    centres = generate_all_cells(counts.sparkSession, grid.squares).selectExpr(
        "*", f"{grid.centre_lat()} AS lat", f"{grid.centre_lon()} AS lon"
    )
    zone_cells = index.assign(centres).select(*SQUARE_KEYS)
    if grid.layers is not None:
        zone_cells = zone_cells.selectExpr(
            "*", f"explode(sequence(0, {grid.layers.size - 1})) AS t_idx"
        )
    return zone_cells.join(counts, grid.lattice.names, "left").fillna({"cnt": 0})


def score_zones(
    points: DataFrame, zones: DataFrame, envelope: Envelope = NEW_YORK
) -> DataFrame:
    """Compute Gi* of each zone's `cnt` over itself and the zones that share a vertex with it (`nbr_cells` in total)."""
    assigned = ZoneIndex.build(zones, envelope).assign(
        clip_to_envelope(points, envelope).select("lat", "lon")
    )
    point_counts = assigned.groupBy("zone_id").agg(expr("count(1) AS cnt"))
    counts = materialize(
        zones.select("zone_id", "zone_name")
        .join(point_counts, "zone_id", "left")
        .fillna({"cnt": 0})
    )

    # A long shared boundary repeats the same set of zones at every vertex, so deduplicate the sets before exploding.
    vertices = zones.selectExpr("zone_id", "inline(ring)")
    zone_sets = (
        vertices.groupBy("lat", "lon")
        .agg(expr("sort_array(collect_set(zone_id)) AS met"))
        .select("met")
    )
    zone_sets = zone_sets.union(zones.selectExpr("array(zone_id)")).distinct()
    neighbors = zone_sets.selectExpr("met", "explode(met) AS zone_id").selectExpr(
        "zone_id", "explode(met) AS other_id"
    )
    neighbor_sums = (
        neighbors.distinct()
        .join(counts.selectExpr("zone_id AS other_id", "cnt"), "other_id")
        .groupBy("zone_id")
        .agg(expr("count(1) AS nbr_cells"), expr("sum(cnt) AS nbr_sum"))
    )
    return add_z_scores(
        counts.join(neighbor_sums, "zone_id"), compute_row_moments(counts, "cnt")
    )
