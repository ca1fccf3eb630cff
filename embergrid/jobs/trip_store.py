"""Full trip records partitioned by time and location, so that month and bounding-box queries avoid a full scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import truncate_to_month
from embergrid.functions.fields import is_finite
from embergrid.functions.literals import array, day, double
from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.operators.joins import BOUNDS, join_boxes
from embergrid.operators.points import pickups
from embergrid.runtime import create_small_df, task_count
from embergrid.sources.tables import SCHEMAS

# Sentinel tile for trips whose pickup location is missing or outside the envelope.
OUT_OF_BOUNDS_TILE = -1
_Z_ORDER_STEPS = 128


class TripStore:
    """A Parquet table partitioned by pickup month and map tile.

    Rows are Z-ordered within each partition, so row-group statistics can prune at a much finer level than a tile.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        envelope: Envelope = NEW_YORK,
        tile_size: float = 0.1,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tiles = Grid(envelope, tile_size, layers=None)

    def write(self, trips: DataFrame) -> None:
        """Deduplicate the trips and write them with all their columns. The target folder must not exist yet.

        Including `trip_id` in the range partitioning key spreads even a single skewed location over many tasks. It
        also co-locates duplicates, so full rows are shuffled only once, with at least one writer per input split.
        """
        tile_expr = self.tiles.square_id("pickup_lat", "pickup_lon")
        in_bounds = self.tiles.envelope.contains("pickup_lat", "pickup_lon")
        keyed_trips = trips.selectExpr(
            "*",
            f"{truncate_to_month('pickup_ts')} AS pickup_month",
            f"if({in_bounds}, {tile_expr}, {OUT_OF_BOUNDS_TILE}) AS tile",
            f"if({in_bounds}, {self._curve()}, 0) AS curve",
        )
        sort_keys = ["pickup_month", "tile", "curve", "trip_id"]
        n_partitions = max(task_count(self.spark), trips.rdd.getNumPartitions())
        sorted_trips = (
            keyed_trips.repartitionByRange(n_partitions, *sort_keys)
            .dropDuplicates(sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        sorted_trips.drop("curve").write.partitionBy("pickup_month", "tile").parquet(
            self.folder
        )

    def verify(self, trips: DataFrame) -> None:
        """Raise unless the store contains each of these trips exactly once, and no others."""
        trip_counts = (
            trips.selectExpr("trip_id", "1 AS wanted", "0 AS stored")
            .union(self.read().selectExpr("trip_id", "0", "1"))
            .groupBy("trip_id")
            .agg(expr("max(wanted) AS wanted"), expr("sum(stored) AS stored"))
        )
        if n_mismatched := trip_counts.filter("wanted != stored").count():
            raise RuntimeError(
                f"{n_mismatched} trips are missing, repeated or unknown in {self.folder}"
            )

    def read(
        self, month: date | None = None, bbox: Envelope | None = None
    ) -> DataFrame:
        """Read the trips, optionally filtered by pickup month, bounding box or both. Other partitions are pruned."""
        trips = self.spark.read.schema(
            f"{SCHEMAS['trips']}, pickup_month DATE, tile INT"
        ).parquet(self.folder)
        if month is not None:
            trips = trips.filter(f"pickup_month = {day(month.replace(day=1))}")
        if bbox is not None:
            schema = ", ".join(f"{name} DOUBLE" for name in BOUNDS)
            boxes = create_small_df(
                self.spark, [[getattr(bbox, name) for name in BOUNDS]], schema
            )
            trips = trips.filter(self._tiles_under(boxes)).filter(
                bbox.contains("pickup_lat", "pickup_lon")
            )
        return trips

    def summarize(self, requests: DataFrame) -> DataFrame:
        """Return `pickups`, `first_ts` and `last_ts` per request (`spec_id` with finite bounds) and `pickup_month`."""
        boxes = requests.filter(" AND ".join(map(is_finite, BOUNDS))).select(
            "spec_id", *BOUNDS
        )
        points = pickups(self.read().filter(self._tiles_under(boxes))).filter(
            "ts IS NOT NULL"
        )
        return (
            join_boxes(points.select("pickup_month", "ts", "lat", "lon"), boxes)
            .groupBy("spec_id", "pickup_month")
            .agg(
                expr("count(1) AS pickups"),
                expr("min(ts) AS first_ts"),
                expr("max(ts) AS last_ts"),
            )
        )

    def _tiles_under(self, boxes: DataFrame) -> str:
        """Build a partition filter for the tiles that overlap any of the bounding boxes."""
        tiles, envelope = self.tiles, self.tiles.envelope
        tile_ranges = boxes.selectExpr(
            f"NOT ({envelope.contains('lat_min', 'lon_min')} AND {envelope.contains('lat_max', 'lon_max')}) AS sticks_out",
            *(
                tiles.lat_index(_clamp(name, envelope.lat_min, envelope.lat_max))
                for name in BOUNDS[:2]
            ),
            *(
                tiles.lon_index(_clamp(name, envelope.lon_min, envelope.lon_max))
                for name in BOUNDS[2:]
            ),
        )
        tile_ids = set()
        for (
            exceeds_envelope,
            south,
            north,
            west,
            east,
        ) in tile_ranges.distinct().collect():
            tile_ids.update(
                row * tiles.n_lon + col
                for row in range(south, north + 1)
                for col in range(west, east + 1)
            )
            tile_ids.update([OUT_OF_BOUNDS_TILE] if exceeds_envelope else [])
        return (
            f"tile IN ({', '.join(map(str, sorted(tile_ids)))})"
            if tile_ids
            else "false"
        )

    def _curve(self) -> str:
        """Return SQL for a pickup's Z-order index within its tile, interleaving the fine-grid row and column bits."""
        fine_grid = Grid(
            self.tiles.envelope, self.tiles.cell_size / _Z_ORDER_STEPS, layers=None
        )
        morton_table = array(int(f"{step:b}", 4) for step in range(_Z_ORDER_STEPS))
        row = fine_grid.lat_index("pickup_lat")
        col = fine_grid.lon_index("pickup_lon")
        return f"2 * {morton_table}[{row} % {_Z_ORDER_STEPS}] + {morton_table}[{col} % {_Z_ORDER_STEPS}]"


def _clamp(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {double(low)}), {double(high)})"
