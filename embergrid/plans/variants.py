"""Hotspot analyses with alternative grids, neighbourhoods, study areas and metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import Grid
from embergrid.layers import HourOfDay, HourOfWeek, HourSteps
from embergrid.operators.cube import SQUARE_KEYS, count_cells
from embergrid.operators.distance_weights import score_with_distance_decay
from embergrid.operators.gi_star import (
    TOP_K,
    find_hotspots,
    score_all_cells,
    score_irregular_area,
    find_top_cells,
)
from embergrid.operators.grid_requests import (
    validate_requests,
    find_hotspots_per_request,
)
from embergrid.operators.hexagons import HexGrid, count_hexagons, score_hexagons
from embergrid.operators.points import to_dropoff_points, to_trip_endpoints
from embergrid.operators.profiles import compute_tip_rates
from embergrid.operators.quality import count_raw_and_clean
from embergrid.operators.ranking import order_by_score_desc, add_global_rank, top
from embergrid.operators.zones import ZoneIndex, cells_in_zones, score_zones
from embergrid.plans.study import (
    CELL_COLUMNS,
    CUBE_GRID,
    FIRST_DAY,
    LAST_DAY,
    MAP_GRID,
    count_pickups,
    read_pickups,
)
from embergrid.runtime import materialize
from embergrid.sources.tables import read_table

log = logging.getLogger(__name__)


def hotspots_custom_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots for every valid request in `grid_specs`. Invalid requests are skipped and logged with the reason."""
    specs = read_table(spark, data_dir, "grid_specs")
    for spec in (
        validate_requests(specs)
        .filter("problem IS NOT NULL")
        .select("spec_id", "problem")
        .toLocalIterator()
    ):
        log.warning("skipping request %d: %s", spec.spec_id, spec.problem)
    return find_hotspots_per_request(read_pickups(spark, data_dir), specs)


def hotspots_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots after removing duplicate and implausible trips, with each cell's raw rank and score."""
    counts = materialize(count_raw_and_clean(read_pickups(spark, data_dir), CUBE_GRID))
    clean_hotspots = find_top_cells(
        counts.selectExpr(*CELL_COLUMNS, "clean AS cnt"), CUBE_GRID.lattice
    )
    raw_scores = score_all_cells(
        counts.selectExpr(*CELL_COLUMNS, "raw AS cnt"), CUBE_GRID.lattice
    ).select(*CELL_COLUMNS, "z")
    raw_scores = add_global_rank(raw_scores, order_by_score_desc(CUBE_GRID.lattice))
    joined = clean_hotspots.join(
        raw_scores.selectExpr(*CELL_COLUMNS, "rank AS raw_rank", "z AS raw_z"),
        CELL_COLUMNS,
    )
    return joined.select("rank", *CELL_COLUMNS, "z", "raw_rank", "raw_z")


def hotspots_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots by street block and hour. Of nearly a billion cells, only non-empty ones add cost."""
    grid = Grid(cell_size=0.001, layers=HourSteps(FIRST_DAY, LAST_DAY))
    return find_hotspots(read_pickups(spark, data_dir), grid).select(
        "rank", *CELL_COLUMNS, "cnt", "nbr_sum", "z"
    )


def hotspots_dropoff_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 drop-off hotspots weighted by passenger count, excluding trips with an implausible count."""
    dropoffs = to_dropoff_points(read_table(spark, data_dir, "trips")).filter(
        "passenger_count BETWEEN 1 AND 9"
    )
    return find_hotspots(dropoffs, weight="passenger_count").selectExpr(
        "rank", *CELL_COLUMNS, "cnt AS passengers", "z"
    )


def hotspots_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots by hour of week. The time axis wraps from Sunday's last hour to Monday's first."""
    hotspots = find_hotspots(
        read_pickups(spark, data_dir), CUBE_GRID.with_layers(HourOfWeek())
    )
    return hotspots.select("rank", *CELL_COLUMNS, "cnt", "z")


def hotspots_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots per fleet, scoring each fleet independently."""
    counts = count_cells(
        read_pickups(spark, data_dir).filter("fleet_id IS NOT NULL"),
        CUBE_GRID,
        ["fleet_id"],
    )
    return find_top_cells(counts, CUBE_GRID.lattice, by=["fleet_id"]).select(
        "fleet_id", "rank", *CELL_COLUMNS, "cnt", "z"
    )


def hotspots_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots using a 5x5x5 neighbourhood whose weights halve with each step in space or time."""
    scores = score_with_distance_decay(
        count_pickups(spark, data_dir), CUBE_GRID.lattice
    )
    return top(scores, order_by_score_desc(CUBE_GRID.lattice), TOP_K).select(
        "rank", *CELL_COLUMNS, "z"
    )


def hotspots_land_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots with the study area masked to the zones, so open water does not bias the statistic."""
    zone_index = ZoneIndex.build(read_table(spark, data_dir, "zones"))
    scores = score_irregular_area(
        cells_in_zones(count_pickups(spark, data_dir), CUBE_GRID, zone_index),
        CUBE_GRID.lattice,
    )
    ranked = top(scores, order_by_score_desc(CUBE_GRID.lattice), TOP_K)
    return ranked.selectExpr(
        "rank", *CELL_COLUMNS, "nbr_cells", "bigint(n_cells) AS n_cells", "z"
    )


def hotspots_hex_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots on a grid of 500-metre hexagons."""
    grid = HexGrid()
    scores = score_hexagons(count_hexagons(read_pickups(spark, data_dir), grid), grid)
    return top(scores, order_by_score_desc(grid.lattice), TOP_K).select(
        "rank", *grid.lattice.names, "cnt", "z"
    )


def net_flow_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cab shortage and top 50 surplus cells by hour of day, scored on pickups minus drop-offs."""
    grid = CUBE_GRID.with_layers(HourOfDay())
    net_flow = count_cells(
        to_trip_endpoints(read_table(spark, data_dir, "trips")),
        grid,
        weight="if(is_pickup, 1, -1)",
    )
    scores = score_all_cells(net_flow, grid.lattice).selectExpr(
        "*", "stack(2, 'shortage', z, 'surplus', -z) AS (side, extremity)"
    )
    ranked = top(
        scores, order_by_score_desc(grid.lattice, "extremity"), TOP_K, ["side"]
    )
    return ranked.selectExpr("side", "rank", *CELL_COLUMNS, "cnt AS net", "z")


def tip_rate_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tip rates to find hot and cold spots. Squares without card-paid trips are treated as missing, not zero."""
    scores = score_irregular_area(
        compute_tip_rates(read_pickups(spark, data_dir), MAP_GRID),
        MAP_GRID.lattice,
        "tip_rate",
    )
    return scores.select(*SQUARE_KEYS, "cnt", "tip_rate", "z")


def zone_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* scores per zone instead of per cell, using adjacent zones as neighbours."""
    scores = score_zones(
        read_pickups(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return scores.selectExpr(
        "zone_id", "zone_name", "cnt", "nbr_cells AS nbr_zones", "z"
    )
