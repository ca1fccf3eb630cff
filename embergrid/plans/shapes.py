"""Hotspot analyses over connected regions, clusters and density surfaces rather than individual cells."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.density import (
    assign_density_peaks,
    find_dense_clusters,
    estimate_kernel_density,
)
from embergrid.operators.gi_star import find_hot_cells
from embergrid.operators.growth import grow_hotspots
from embergrid.operators.outlines import dissolve_squares
from embergrid.operators.regions import find_hot_regions, track_areas
from embergrid.plans.study import (
    CUBE_GRID,
    DAILY_GRID,
    count_pickups,
    make_map_grid,
    read_pickups,
)
from embergrid.runtime import materialize, create_scratch_dir
from embergrid.sources.result_files import write_geojson_features


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells (0.005 degrees by one day) into space-time regions, one row per region."""
    grid = Grid(cell_size=0.005, layers=DAILY_GRID.layers)
    return find_hot_regions(
        count_pickups(spark, data_dir, grid), grid
    ).withColumnRenamed("cnt", "pickups")


def hotspot_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's hot areas with their lineage, showing when they appear, merge, split and disappear."""
    return track_areas(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID
    ).selectExpr(
        f"{DAILY_GRID.layers.start('t_idx')} AS pickup_date",
        *SQUARE_KEYS,
        "n_squares",
        "parents",
        "children",
        "age AS age_days",
    )


def hot_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot areas on a 0.002-degree grid as polygons, and write them as GeoJSON features for mapping tools."""
    grid = make_map_grid(0.002)
    hot_cells = find_hot_cells(count_pickups(spark, data_dir, grid), grid.lattice)
    areas = materialize(
        dissolve_squares(hot_cells, grid).withColumnRenamed("cnt", "pickups")
    )
    write_geojson_features(
        areas, "outline", f"{create_scratch_dir(spark, 'outlines')}/features"
    )
    return areas


def irregular_hotspot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find significant, non-overlapping space-time hotspots of arbitrary shape, one row per member cell."""
    return grow_hotspots(count_pickups(spark, data_dir), CUBE_GRID.lattice)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of arbitrary shape at about 20-metre resolution, treating isolated pickups as noise."""
    grid = make_map_grid(0.0002)
    clusters = find_dense_clusters(count_pickups(spark, data_dir, grid), grid.lattice)
    return clusters.withColumnsRenamed(
        {"core_cells": "core_spots", "n_cells": "n_spots", "cnt": "pickups"}
    )


def demand_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the city into basins by assigning each non-empty square to a local demand peak via hill climbing."""
    grid = make_map_grid(0.002)
    return assign_density_peaks(count_pickups(spark, data_dir, grid), grid.lattice)


def kernel_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density in pickups per square kilometre, free of cell-edge effects. Near-zero pixels are omitted."""
    surface = estimate_kernel_density(
        read_pickups(spark, data_dir), make_map_grid(0.001)
    )
    return surface.filter("density >= 0.01D").withColumnRenamed("cnt", "pickups")
