"""Count each point's neighbours in space and time without enumerating the pairs.

The number of pairs is quadratic in the density, which is prohibitive at a rail terminal or for a stuck receiver. Instead:

1. Points with the same position and timestamp are aggregated into one weighted *site*. Each point is also a *query*
   (`asker` in column names).
2. Spark partitions queries into space-time buckets and replicates each site to every bucket within its range.
   Only dense areas get fine buckets, and an overloaded bucket is split into shards whose results are summed.
3. Within a task, a quadtree counts whole nodes of sites at once and descends only into those on the search boundary.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.clock import MICROS_PER_SECOND, to_micros
from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope
from embergrid.operators.joins import Lookup
from embergrid.operators.quadtree import SearchRange, SiteQuadtree
from embergrid.runtime import materialize, materialize_with_metric, task_count

ROWS_PER_SHARD = 250_000
# The cost of a search is roughly the number of queries times the square root of the number of sites.
WORK_PER_SHARD = 1_000_000
# Bucket widths in tiles, where a tile spans the search range. Wider buckets replicate fewer sites but fill up sooner.
_WIDE, _NARROW = 16, 2
_TILE = ["north", "east", "time"]
_WIDE_BUCKET, _BUCKET = (
    [f"{axis}_{width}" for axis in _TILE] for width in (_WIDE, _NARROW)
)
_SHARD = [*_BUCKET, "asker_shard", "site_shard"]
_IS_ROLE = {"asker": "weight = 0", "site": "weight > 0"}


def count_neighbors(
    points: DataFrame,
    key: str,
    metres: float = 100.0,
    seconds: float = 300.0,
    envelope: Envelope = NEW_YORK,
) -> DataFrame:
    """Return each point's count of `neighbors` in range and the distance to the nearest one, `nearest_m`.

    `key` is a unique BIGINT column that identifies the points. Every point must have a timestamp and a finite
    position; `envelope` only supplies the scale.
    """
    if metres <= 0 or seconds <= 0:
        raise ValueError(
            f"the range must be positive, not {metres} metres and {seconds} seconds"
        )
    search_range = SearchRange(
        metres,
        round(seconds * MICROS_PER_SECOND),
        envelope.metres_per_lat,
        envelope.metres_per_lon,
    )
    queries = points.selectExpr(
        f"{key} AS asker", f"{to_micros('ts')} AS micros", "lat", "lon", "0L AS weight"
    )
    queries, n_points = materialize_with_metric(queries, as_table=True)
    sites = queries.groupBy("micros", "lat", "lon").agg(
        expr("0L AS asker"), expr("count(1) AS weight")
    )
    combined = queries.unionByName(materialize(sites, as_table=True))
    shards, n_split_shards = _replicate_to_shards(
        _assign_tiles(combined, search_range, envelope),
        _assign_tiles(queries, search_range, envelope),
    )

    def search_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(root=pdf.groupby(_SHARD).ngroup())
        return SiteQuadtree(pdf[pdf["weight"] > 0], search_range).search(
            pdf[pdf["weight"] == 0]
        )

    # Most shards hold only a few rows, so batch many of them into each UDF call.
    n_batches = (
        max(
            2 * task_count(points.sparkSession),
            math.ceil(2 * n_points / ROWS_PER_SHARD),
        )
        + n_split_shards
    )
    partial_results = (
        shards.selectExpr(
            "*", f"pmod(xxhash64({', '.join(_SHARD)}), {n_batches}) AS pack"
        )
        .repartition(n_batches, "pack")
        .groupBy("pack")
        .applyInPandas(search_batch, "asker BIGINT, in_range BIGINT, nearest DOUBLE")
    )
    return partial_results.groupBy(expr(f"asker AS {key}")).agg(
        expr("sum(in_range) - 1 AS neighbors"),
        expr(f"min(if(nearest <= {double(metres)}, nearest, NULL)) AS nearest_m"),
    )


def _assign_tiles(
    df: DataFrame, search_range: SearchRange, envelope: Envelope
) -> DataFrame:
    # Pad tiles by 1% so that rounding cannot put a site at the limit of the range two tiles away.
    coords = (envelope.north(), envelope.east(), "micros")
    limits = (search_range.metres, search_range.metres, search_range.micros)
    tile_exprs = (
        f"floor({coord} / {double(1.01 * limit)}) AS {axis}"
        for axis, coord, limit in zip(_TILE, coords, limits)
    )
    return df.selectExpr("*", *tile_exprs)


def _replicate_to_shards(df: DataFrame, queries: DataFrame) -> tuple[DataFrame, int]:
    """Replicate rows so that each query and each site in its range are co-located in exactly one shard of bounded cost.

    Also returns the number of shards in split buckets. Points are counted once per tile, and those counts are then
    bucketed in place of the points to size all buckets.
    """
    counts = (
        queries.groupBy(*_TILE)
        .agg(expr("count(1) AS cnt"))
        .selectExpr("*", "explode(array(0, 1)) AS weight")
    )
    counts = _assign_coarse_buckets(counts).selectExpr(
        "*", f"sum(cnt) OVER (PARTITION BY {', '.join(_WIDE_BUCKET)}) AS n"
    )
    dense_counts, n_dense_rows = materialize_with_metric(
        counts.where(f"pow(n / 2, 1.5) > {WORK_PER_SHARD} OR n > {ROWS_PER_SHARD}")
    )
    df = _assign_coarse_buckets(df)
    if not n_dense_rows:
        unsplit = df.drop(*_TILE).withColumnsRenamed(dict(zip(_WIDE_BUCKET, _BUCKET)))
        return unsplit.selectExpr("*", "0L AS asker_shard", "0L AS site_shard"), 0
    split_buckets, (n_split_buckets, n_split_shards) = materialize_with_metric(
        _assign_fine_buckets(dense_counts.selectExpr("*", "true AS is_crowded"))
        .groupBy(*_BUCKET)
        .agg(
            *(
                expr(f"sum(if({has_role}, cnt, 0)) AS {role}s")
                for role, has_role in _IS_ROLE.items()
            )
        )
        .selectExpr("*", f"sites div {ROWS_PER_SHARD} + 1 AS site_shards")
        .selectExpr(
            "*",
            f"greatest(sqrt(sites / site_shards) / {WORK_PER_SHARD}, 1 / {ROWS_PER_SHARD}) AS load",
        )
        .selectExpr(*_BUCKET, "site_shards", "floor(askers * load) + 1 AS asker_shards")
        .where("asker_shards * site_shards > 1"),
        "struct(count(1), coalesce(sum(asker_shards * site_shards), 0))",
    )
    dense_buckets = Lookup(
        dense_counts.selectExpr(*_WIDE_BUCKET, "true AS is_crowded").distinct(),
        64 * n_dense_rows,
    )
    df = _assign_fine_buckets(dense_buckets.join_to(df, _WIDE_BUCKET, "left"))
    df = (
        Lookup(split_buckets, 128 * n_split_buckets)
        .join_to(df, _BUCKET, "left")
        .fillna({"asker_shards": 1, "site_shards": 1})
    )
    for role, has_role in _IS_ROLE.items():
        hash_shard_sql = (
            f"array(pmod(xxhash64(asker, micros, lat, lon), {role}_shards))"
        )
        df = df.selectExpr(
            "*",
            f"explode(if({has_role}, {hash_shard_sql}, sequence(0L, {role}_shards - 1))) AS {role}_shard",
        )
    return (
        df.drop("asker_shards", "site_shards", "is_crowded", *_TILE, *_WIDE_BUCKET),
        n_split_shards,
    )


def _assign_coarse_buckets(df: DataFrame) -> DataFrame:
    for axis, coarse_col in zip(_TILE, _WIDE_BUCKET):
        df = df.selectExpr(
            "*", f"explode({_buckets_in_range(axis, _WIDE)}) AS {coarse_col}"
        )
    return df


def _assign_fine_buckets(df: DataFrame) -> DataFrame:
    """Split dense coarse buckets into fine ones. Any other bucket stays whole, keyed by its first fine bucket."""
    for axis, coarse_col, fine_col in zip(_TILE, _WIDE_BUCKET, _BUCKET):
        buckets_sql = f"if(is_crowded, {_buckets_in_range(axis, _NARROW)}, array({coarse_col} * {_WIDE // _NARROW}))"
        df = df.selectExpr("*", f"explode({buckets_sql}) AS {fine_col}")
        df = df.where(f"floor({fine_col} / {_WIDE // _NARROW}) = {coarse_col}")
    return df


def _buckets_in_range(axis: str, width: int) -> str:
    """Return SQL for a row's buckets along one axis: a query's own bucket, or all buckets within one tile of a site."""
    margin_sql = f"int({_IS_ROLE['site']})"
    return f"sequence(floor(({axis} - {margin_sql}) / {width}), floor(({axis} + {margin_sql}) / {width}))"
