"""Join helpers that handle heavily skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from embergrid.functions.literals import array, double
from embergrid.runtime import materialize_with_metric

MAX_BROADCAST_BYTES = 128 * 2**20
SALTS = 32
BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")
_IN_BOX = "lat >= {} AND lat <= {} AND lon >= {} AND lon <= {}"


def join_summary(
    df: DataFrame, summary: "DataFrame | Lookup", by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of `summary`, which has at most one row per `by` group, or a single global row."""
    if isinstance(summary, Lookup):
        return summary.join_to(df, by, "left")
    if by:
        return df.join(summary, list(by), "left")
    with_summary = df.withColumn("summary", summary.selectExpr("struct(*)").scalar())
    return with_summary.selectExpr("* EXCEPT (summary)", "summary.*")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a size estimate, for joining to a much larger and possibly skewed DataFrame."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, row_bytes: str = "128") -> "Lookup":
        """Materialize `table` and estimate its size by summing `row_bytes`, a SQL expression for one row's size."""
        return cls(*materialize_with_metric(table, f"coalesce(sum({row_bytes}), 0)"))

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Broadcast the table if it is small. Otherwise sort-merge join, salting keys `SALTS` ways if `skewed`."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.table), list(on), how)
        if not skewed:
            return df.join(self.table.hint("merge"), list(on), how)
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {SALTS - 1})) AS salt"
        )
        salted = df.selectExpr("*", f"pmod(spark_partition_id(), {SALTS}) AS salt")
        return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the boxes that contain them, boundaries included. The `BOUNDS` columns of `boxes` must be finite.

    Each box is indexed by the tiles it overlaps (at most four) at a tile size just above its own extent, and each
    point is exploded to its tile at every size in use. This turns the range join into an equi-join. The overall
    bounding box is also pushed down to the scan as a filter.
    """
    extent = "greatest(lat_max - lat_min, lon_max - lon_min)"
    tiled_boxes = boxes.filter("lat_min <= lat_max AND lon_min <= lon_max").selectExpr(
        "*",
        f"pow(4, ceil(log(4, least(greatest({extent}, 0.001D), 1000D)))) AS tile_size",
    )
    for axis in ("lat", "lon"):
        tile_range = f"sequence({_tile(f'{axis}_min')}, {_tile(f'{axis}_max')})"
        tiled_boxes = tiled_boxes.selectExpr(
            "*", f"explode({tile_range}) AS {axis}_tile"
        )
    tiled_boxes, (n_rows, tile_sizes, *bbox) = materialize_with_metric(
        tiled_boxes,
        "struct(count(1), collect_set(tile_size), min(lat_min), max(lat_max), min(lon_min), max(lon_max))",
    )
    in_bbox = _IN_BOX.format(*map(double, bbox)) if n_rows else "false"
    tiled_points = (
        points.filter(in_bbox)
        .selectExpr(
            "*",
            f"explode({array(map(double, sorted(tile_sizes) or [1]))}) AS tile_size",
        )
        .selectExpr("*", f"{_tile('lat')} AS lat_tile", f"{_tile('lon')} AS lon_tile")
    )
    join_keys = ["tile_size", "lat_tile", "lon_tile"]
    return (
        Lookup(tiled_boxes, 256 * n_rows)
        .join_to(tiled_points, join_keys)
        .filter(_IN_BOX.format(*BOUNDS))
        .drop(*join_keys)
    )


def _tile(degrees: str) -> str:
    """Build SQL for a tile index. Clamping out-of-range coordinates to the outermost tiles keeps tile sizes to ten."""
    return f"floor(least(greatest({degrees}, -500D), 500D) / tile_size)"
