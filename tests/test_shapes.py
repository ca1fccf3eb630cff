"""Test regions, tracks, outlines, clusters and hot spot region growing against flood fills on dense arrays."""

import json
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pytest

from embergrid.operators import components
from embergrid.operators.density import assign_density_peaks
from embergrid.operators.growth import grow_hotspots
from embergrid.operators.outlines import dissolve_squares
from embergrid.plans import shapes
from embergrid.runtime import create_small_df
from embergrid.sources.result_files import write_geojson_features
from tests.support import brute_force
from tests.support.brute_force import cells_where, offsets, group_adjacent_cells
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import make_counts_df, make_lattice, make_unit_grid


def test_regions(spark, data_dir):
    counts = brute_force.build_count_array(data_dir, 0.005, "date")
    z, expected = brute_force.gi_star(counts), []
    for cells in group_adjacent_cells(cells_where(z >= 1.96), offsets(3)):
        peak = max(cells, key=z.__getitem__)
        days = [cell[2] for cell in cells]
        expected.append(
            (
                *peak,
                z[peak],
                len(cells),
                sum(counts[cell] for cell in cells),
                min(days),
                max(days),
            )
        )
    assert_same_rows(shapes.hotspot_regions(spark, data_dir), expected)


def test_tracks(spark, data_dir):
    counts = brute_force.build_count_array(data_dir, layer="date")
    daily_hot_cells = (
        cells_where(brute_force.gi_star(counts[:, :, day]) >= 1.96)
        for day in range(181)
    )
    daily_areas = [
        [],
        *(
            [frozenset(area) for area in group_adjacent_cells(cells, offsets(2))]
            for cells in daily_hot_cells
        ),
        [],
    ]
    ages, expected = {}, []
    for day in range(1, 182):
        for area in daily_areas[day]:
            parents, children = (
                [other for other in daily_areas[day + step] if other & area]
                for step in (-1, 1)
            )
            ages[day, area] = 1 + max(
                (ages[day - 1, parent] for parent in parents), default=0
            )
            date = (np.datetime64("2014-12-31") + day).item()
            expected.append(
                (
                    date,
                    *min(area),
                    len(area),
                    len(parents),
                    len(children),
                    ages[day, area],
                )
            )
    assert_same_rows(shapes.hotspot_tracks(spark, data_dir), expected)


def covered_squares(outline, origin=(0, 0), cell_size=1):
    """Return the squares inside a polygon, asserting that its rings are closed, simple and in GeoJSON winding order."""
    polygon, winding = json.loads(outline), Counter()
    assert polygon["type"] == "Polygon"
    for ring_idx, ring in enumerate(polygon["coordinates"]):
        vertices = (np.array(ring) - origin) / cell_size
        np.testing.assert_allclose(
            vertices * cell_size, vertices.round() * cell_size, atol=1e-10
        )
        vertices = list(map(tuple, vertices.round().astype(int).tolist()))
        assert vertices[0] == vertices[-1] and len(set(vertices)) == len(vertices) - 1
        assert (
            sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in pairwise(vertices)) > 0
        ) == (ring_idx == 0)
        for (x, y0), (_, y1) in pairwise(vertices):
            winding.update(
                {
                    (i, j): 1 if y1 > y0 else -1
                    for i in range(min(y0, y1), max(y0, y1))
                    for j in range(x)
                }
            )
    assert set(winding.values()) <= {0, 1}
    return sorted(+winding)


def expected_areas(hot_mask, counts):
    rook_offsets = offsets(2, radius=1)
    boundary_edges = 5 - brute_force.sum_neighborhood(hot_mask, rook_offsets)
    return sorted(
        (
            *cells[0],
            len(cells),
            sum(counts[cell] for cell in cells),
            sum(boundary_edges[cell] for cell in cells),
            cells,
        )
        for cells in group_adjacent_cells(cells_where(hot_mask), rook_offsets)
    )


def test_outlines(spark, data_dir):
    counts = brute_force.build_count_array(data_dir, 0.002)
    rows = sorted(collect_rows(shapes.hot_area_outlines(spark, data_dir)))
    actual = [
        (*row[:-1], covered_squares(row[-1], (-74.25, 40.5), 0.002)) for row in rows
    ]
    assert actual == expected_areas(brute_force.gi_star(counts) >= 1.96, counts)


def test_outlines_with_holes_islands_and_pinch_points_across_tiles(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(components, "CELLS_PER_TILE", 49)
    hot_mask = np.random.default_rng(2).random((30, 30)) < 0.66
    areas_df = dissolve_squares(make_counts_df(spark, hot_mask), make_unit_grid(30, 30))
    rows = sorted(collect_rows(areas_df))
    assert [(*row[:-1], covered_squares(row[-1])) for row in rows] == expected_areas(
        hot_mask, hot_mask.astype(int)
    )

    write_geojson_features(areas_df, "outline", str(tmp_path / "features"))
    features = [
        json.loads(line)
        for part in tmp_path.glob("features/part-*")
        for line in part.read_text().splitlines()
    ]
    features.sort(key=lambda feature: list(feature["properties"].values()))
    assert features == [
        {
            "type": "Feature",
            "geometry": json.loads(row[-1]),
            "properties": dict(zip(areas_df.columns, row[:-1])),
        }
        for row in rows
    ]


def test_connected_components_of_long_shuffled_chains_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    chains = np.split(np.random.default_rng(3).permutation(400), [250, 390])
    edges = [(int(a), int(b)) for chain in chains for a, b in pairwise(chain)] + [
        (-5, -5)
    ]
    labels_df = components.connected_components(
        create_small_df(spark, edges, "src BIGINT, dst BIGINT")
    )
    assert_same_rows(
        labels_df,
        [(node, chain.min()) for chain in chains for node in chain] + [(-5, -5)],
    )


def test_each_node_gets_one_label_regardless_of_edge_partitioning(spark, monkeypatch):
    edges_df = create_small_df(
        spark, [(leaf, 0) for leaf in range(1, 40)], "src BIGINT, dst BIGINT"
    )
    original_repartition = type(edges_df).repartitionByRange
    monkeypatch.setattr(
        type(edges_df),
        "repartitionByRange",
        lambda df, _, *keys: original_repartition(df, 7, *keys),
    )
    assert_same_rows(
        components.connected_components(edges_df), [(node, 0) for node in range(40)]
    )


def test_density_clusters(spark, data_dir):
    pickups = brute_force.read_pickups(data_dir, 0.0002)
    counts = Counter(zip(pickups.i.tolist(), pickups.j.tolist()))
    deltas = offsets(2, 5, 5)
    neighbors = {
        (i, j): [
            (a * a + b * b, (i + a, j + b))
            for a, b in deltas
            if (i + a, j + b) in counts
        ]
        for i, j in counts
    }
    core_cells = {
        cell
        for cell in counts
        if sum(counts[other] for _, other in neighbors[cell])
        >= max(5, len(pickups) / 2000)
    }
    labels = {
        cell: group[0]
        for group in group_adjacent_cells(core_cells, deltas)
        for cell in group
    }
    members = defaultdict(list)
    for cell in counts:
        if core_neighbors := [
            entry for entry in neighbors[cell] if entry[1] in core_cells
        ]:
            members[labels[min(core_neighbors)[1]]].append(cell)
    expected = [
        (*label, len(core_cells & set(cells)), len(cells), sum(map(counts.get, cells)))
        for label, cells in members.items()
    ]
    assert_same_rows(shapes.density_clusters(spark, data_dir), expected)


def test_hill_climbing_reaches_peak_of_long_gradient(spark):
    counts = np.arange(1, 301).reshape(1, -1)
    expected = [(0, j, j + 1, 0, 298, abs(298 - j)) for j in range(300)]
    assert_same_rows(
        assign_density_peaks(make_counts_df(spark, counts), make_lattice(counts)),
        expected,
    )


def test_region_growing_recovers_injected_shapes(spark):
    counts = np.random.default_rng(4).poisson(2, (30, 30))
    l_shape = [(5, j) for j in range(3, 15)] + [(i, 14) for i in range(6, 12)]
    cross_shape = [(20, 20), (19, 20), (21, 20), (20, 19), (20, 21)]
    for cell in l_shape + cross_shape:
        counts[cell] += 60
    counts[27, 3] = 25
    regions = defaultdict(list)
    for row in collect_rows(
        grow_hotspots(make_counts_df(spark, counts), make_lattice(counts))
    ):
        regions[row[:2]].append(row[2:4])
    assert sorted(map(sorted, regions.values())) == [
        sorted(l_shape),
        sorted(cross_shape),
    ]


def grow_region_from_seed(seed, counts):
    """Grow a region from one seed over the full array and return its z-score and cells."""

    def compute_z_score(cells):
        excess = sum(counts[cell] - counts.mean() for cell in cells)
        size = len(cells)
        return round(
            excess
            / counts.std()
            / np.sqrt(size * (counts.size - size) / (counts.size - 1)),
            9,
        )

    region = [seed]
    unvisited = set(cells_where(counts > counts.mean())) - {seed}
    while frontier := unvisited & {
        (i + a, j + b) for i, j in region for a, b in offsets(2, radius=1)
    }:
        unvisited -= frontier
        for cell in sorted(frontier, key=lambda cell: (-counts[cell], cell)):
            if compute_z_score([*region, cell]) <= compute_z_score(region):
                break
            region.append(cell)
    return compute_z_score(region), region


def test_windowed_region_growing_matches_full_grid(spark):
    counts = np.random.default_rng(11).poisson(0.4, (12, 90)) ** 2
    counts[6, 5:80] += 6
    neighborhood_max = np.max(
        [
            brute_force.sum_neighborhood(counts, [offset])
            for offset in offsets(2, radius=1)
        ],
        axis=0,
    )
    seeds = cells_where(
        (counts == neighborhood_max) & (counts >= counts.mean() + 1.96 * counts.std())
    )
    regions = {seed: grow_region_from_seed(seed, counts) for seed in seeds}
    expected = {}
    for seed in sorted(seeds, key=lambda seed: -regions[seed][0]):
        z, cells = regions[seed]
        if z >= -NormalDist().inv_cdf(
            0.05 / counts.size
        ) and expected.keys().isdisjoint(cells):
            expected |= {cell: (*seed, *cell, z) for cell in cells}
    hotspots_df = grow_hotspots(make_counts_df(spark, counts), make_lattice(counts))
    assert_same_rows(
        hotspots_df.select(*hotspots_df.columns[:4], "z"), expected.values()
    )


def test_grown_hotspots_are_connected_disjoint_and_significant(spark, data_dir):
    counts = brute_force.build_count_array(data_dir, layer="day")
    rows = collect_rows(shapes.irregular_hotspot_growth(spark, data_dir))
    regions = defaultdict(list)
    for row in rows:
        assert row[6] == counts[row[3:6]] and (row[7] == 0) == (row[:3] == row[3:6])
        regions[row[:3], *row[8:]].append(row[3:6])
    assert len({row[3:6] for row in rows}) == len(rows) and bool(rows) == counts.any()
    for (seed, size, total, z), cells in regions.items():
        assert (
            seed in cells
            and len(group_adjacent_cells(cells, offsets(3, radius=1))) == 1
        )
        assert (size, total) == (len(cells), sum(counts[cell] for cell in cells))
        std_error = counts.std() * np.sqrt(
            size * (counts.size - size) / (counts.size - 1)
        )
        assert (
            z == pytest.approx((total - size * counts.mean()) / std_error) and z > 4.8
        )
