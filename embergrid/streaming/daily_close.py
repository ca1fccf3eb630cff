"""Close each day at a cutoff time and route late-arriving trips to a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, pickups
from embergrid.sources.batch_tables import AppendTable
from embergrid.streaming.job import StreamJob, write_batch
from embergrid.streaming.repeats import deduplicate_trip_stream

_SCHEMA = """
    trip_id BIGINT, pickup_date DATE, lat_idx INT, lon_idx INT, pickup_ts TIMESTAMP_NTZ, uploaded_ts TIMESTAMP_NTZ,
    late_seconds BIGINT"""


class DailyClose(StreamJob):
    """Deduplicates trips and appends each to either the `main` or the `late` table.

    A trip is late if it was uploaded more than `grace_hours` after the end of its pickup date. Lateness is based
    on the upload timestamp rather than processing time, so a replay gives the same result as the live run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grid: Grid = Grid(layers=None),
        grace_hours: int = 2,
    ) -> None:
        super().__init__(spark, output_dir)
        self.grid = grid
        self.grace_hours = grace_hours
        self.main = AppendTable(spark, f"{output_dir}/main", _SCHEMA, ["pickup_date"])
        self.late = AppendTable(spark, f"{output_dir}/late", _SCHEMA, ["pickup_date"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cutoff_expr = f"(CAST({to_date('ts')} AS TIMESTAMP_NTZ) + INTERVAL '{24 + self.grace_hours}' HOUR)"
        trips_df = assign_cells(pickups(stream_df), self.grid).selectExpr(
            "trip_id",
            f"{to_date('ts')} AS pickup_date",
            *SQUARE_KEYS,
            "pickup_ts",
            "uploaded_ts",
            f"if(uploaded_ts > {cutoff_expr}, bigint(uploaded_ts - {cutoff_expr}), NULL) AS late_seconds",
        )
        return deduplicate_trip_stream(trips_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(self.main, batch_id, batch_df.filter("late_seconds IS NULL"))
            write_batch(
                self.late, batch_id, batch_df.filter("late_seconds IS NOT NULL")
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return the `on_time` and `late` trip counts and `max_late_seconds` for each `pickup_date`."""
        return (
            self.main.read()
            .union(self.late.read())
            .groupBy("pickup_date")
            .agg(
                expr("count_if(late_seconds IS NULL) AS on_time"),
                expr("count(late_seconds) AS late"),
                expr("max(late_seconds) AS max_late_seconds"),
            )
        )
