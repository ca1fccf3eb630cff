"""k-means: waiting points near the pickups, and groups of squares with a like daily rhythm."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from embergrid.functions.literals import array, double
from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.models.fitting import aggregate_to_patches, project_points
from embergrid.operators.cube import SQUARE_KEYS, series
from embergrid.operators.joins import join_summary
from embergrid.runtime import materialize_with_metric, create_small_df

# MLlib seeds itself per partition, so a fixed layout makes the start independent of the cluster.
_SEEDING_PARTITIONS = 8


@dataclass(frozen=True)
class Centroids:
    """Cluster centres as the rows of `at`, over the feature `columns`."""

    columns: list[str]
    at: np.ndarray

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the nearest `centre`, numbered from 1 with ties to the lowest, and the squared distance `gap`."""
        steps = (
            [f"({name} - {double(value)})" for name, value in zip(self.columns, centre)]
            for centre in self.at
        )
        gaps = array(
            " + ".join(f"{step} * {step}" for step in per_axis) for per_axis in steps
        )
        return rows.selectExpr(
            "*", f"CAST({gaps} AS ARRAY<DOUBLE>) AS gaps"
        ).selectExpr(
            *rows.columns,
            "int(array_position(gaps, array_min(gaps))) AS centre",
            "array_min(gaps) AS gap",
        )


def fit_centroids(
    rows: DataFrame, summary: DataFrame, k: int, tolerance: float, seed: int = 0
) -> tuple[Centroids, list[tuple[int, int, float]]]:
    """Find `k` centres for all columns of `rows`, or one per distinct row if there are fewer.

    MLlib clusters `summary`, a smaller stand-in with a `weight` column. Lloyd passes over all rows then go on
    until every centre has rows and lies within `tolerance` of their mean. Also returns each centre's number,
    row count and summed squared distance.
    """
    columns = rows.columns
    at = init_centroids(summary, columns, k, tolerance, seed)
    figures = (
        "count(1) AS cnt",
        "sum(gap) AS sum_sq",
        f"{array(f'avg({name})' for name in columns)} AS mean",
    )
    while True:
        centres = Centroids(columns, np.unique(at, axis=0))
        assigned = centres.assign(rows)
        clusters = sorted(assigned.groupBy("centre").agg(*map(expr, figures)).collect())
        used = centres.at[[cluster.centre - 1 for cluster in clusters]]
        mean = np.reshape([cluster.mean for cluster in clusters], used.shape)
        adrift = np.linalg.norm(mean - used, axis=1) > tolerance
        if len(used) < k and any(cluster.sum_sq for cluster in clusters):
            farthest = (
                assigned.filter("gap > 0")
                .distinct()
                .orderBy(desc("gap"), *columns)
                .limit(k - len(used))
            )
            at = np.vstack([used, farthest.select(*columns).collect()])
        elif adrift.any() or len(used) < len(centres.at):
            at = np.where(adrift[:, None], _round_to_tolerance(mean, tolerance), used)
        else:
            return centres, [cluster[:3] for cluster in clusters]


def init_centroids(
    summary: DataFrame, columns: list[str], k: int, tolerance: float, seed: int = 0
) -> np.ndarray:
    """At most `k` centres of weighted rows by MLlib's k-means, the same ones whatever the rows' order."""
    dealt = summary.select(*columns, "weight").repartition(
        _SEEDING_PARTITIONS, *columns
    )
    arranged, n_rows = materialize_with_metric(dealt.sortWithinPartitions(*columns))
    if n_rows <= k or k == 1:
        return np.reshape(
            arranged.select(*columns).limit(k).collect(), (-1, len(columns))
        )
    features = VectorAssembler(inputCols=columns, outputCol="features").transform(
        arranged
    )
    model = KMeans(
        k=k, weightCol="weight", seed=seed, tol=tolerance / 2, maxIter=100
    ).fit(features)
    return _round_to_tolerance(np.array(model.clusterCenters()), tolerance)


def _round_to_tolerance(centres: np.ndarray, tolerance: float) -> np.ndarray:
    """Drop the digits far below `tolerance`, which depend on the order in which tasks added up their sums."""
    return centres.round(3 - int(np.log10(tolerance)))


def find_waiting_points(
    points: DataFrame,
    k: int = 50,
    envelope: Envelope = NEW_YORK,
    tolerance: float = 80.0,
) -> DataFrame:
    """`k` centres (`x`, `y` in metres) by ascending `centre_id`, with their points' `cnt` and `sum_sq`."""
    placed = project_points(points, envelope)
    centres, clusters = fit_centroids(
        placed, aggregate_to_patches(placed, tolerance), k, tolerance
    )
    rows = [
        (centre, *centres.at[centre - 1], cnt, sum_sq)
        for centre, cnt, sum_sq in clusters
    ]
    return create_small_df(
        points.sparkSession,
        rows,
        "centre_id INT, x DOUBLE, y DOUBLE, cnt BIGINT, sum_sq DOUBLE",
    )


def cluster_by_temporal_profile(
    counts: DataFrame, grid: Grid, k: int = 5, min_count: int = 10, one_in: int = 1000
) -> DataFrame:
    """Cluster the squares holding `min_count` points and one in `one_in` of all by their shares per layer.

    Gives each its `cnt`, its `cluster_id` (numbered by first square) and its `distance` from the group's mean.
    """
    squares, total = materialize_with_metric(
        series(counts, grid.layers.size), "coalesce(sum(cnt), 0)"
    )
    shares = [f"share_{layer}" for layer in range(grid.layers.size)]
    profiles = squares.filter(
        f"cnt >= {max(min_count, -(-total // one_in))}"
    ).selectExpr(
        *SQUARE_KEYS,
        "cnt",
        *(f"series[{layer}] / cnt AS {share}" for layer, share in enumerate(shares)),
    )
    centres, _ = fit_centroids(
        profiles.select(*shares),
        profiles.selectExpr("*", "1 AS weight"),
        k,
        tolerance=1e-9,
    )

    # The share threshold leaves at most `one_in` squares for this window.
    first = f"min({grid.squares.cell_id()}) OVER (PARTITION BY centre) AS first"
    grouped = centres.assign(profiles).selectExpr(*SQUARE_KEYS, "cnt", "gap", first)
    return join_summary(
        grouped, grouped.selectExpr("sort_array(collect_set(first)) AS firsts")
    ).selectExpr(
        *SQUARE_KEYS,
        "cnt",
        "int(array_position(firsts, first)) AS cluster_id",
        "sqrt(gap) AS distance",
    )
