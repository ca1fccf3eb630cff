"""Daily pickup counts per zone, computed with a stream-static join against a polygon index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date
from embergrid.grid import NEW_YORK, Envelope
from embergrid.operators.points import clip_to_envelope, pickups
from embergrid.operators.zones import ZoneIndex
from embergrid.sources.batch_tables import UpsertTable
from embergrid.streaming.job import StreamJob, write_batch

_KEY_COLUMNS = ["pickup_date", "zone_id"]


class ZoneDemand(StreamJob):
    """Upserts the pickup count `cnt` per zone and `pickup_date`. Where zones overlap, the lowest `zone_id` is used."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: DataFrame,
        envelope: Envelope = NEW_YORK,
    ) -> None:
        super().__init__(spark, folder)
        self.zones = zones
        self.envelope = envelope
        self.counts = UpsertTable(
            spark,
            f"{folder}/counts",
            "zone_id BIGINT, pickup_date DATE, cnt BIGINT",
            _KEY_COLUMNS,
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        points = clip_to_envelope(pickups(source_df), self.envelope).selectExpr(
            "lat", "lon", f"{to_date('ts')} AS pickup_date"
        )
        zoned_points = ZoneIndex.build(self.zones, self.envelope).assign(points)
        return zoned_points.groupBy(*_KEY_COLUMNS).agg(expr("count(1) AS cnt"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self.counts, batch_id, batch_df)

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .join(self.zones, "zone_id")
            .select("zone_id", "pickup_date", "zone_name", "cnt")
        )
