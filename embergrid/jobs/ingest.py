"""Ingest raw trip files into a typed table of pickups, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.clock import truncate_to_month
from embergrid.sources.trip_files import parse_lines, stream_lines

_SCHEMA = """
    file_name STRING, pickup_ts TIMESTAMP_NTZ, pickup_lon DOUBLE, pickup_lat DOUBLE, reason STRING, line STRING,
    kind STRING, pickup_month DATE"""


class PickupIngest:
    """Exactly-once ingestion of trip files into a table under `folder`.

    Valid lines go to `lines/kind=pickups/pickup_month=<date>/` and the rest to `lines/kind=quarantine/`. Spark's
    file source checkpoints the processed files and its file sink commits both kinds atomically, so it is safe to
    interrupt the job, rerun it or add input files at any time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def load(self, input_folder: str, files_per_batch: int | None = None) -> None:
        """Ingest all unprocessed files. `files_per_batch` bounds the work lost if the job is interrupted."""
        lines = parse_lines(
            stream_lines(self.spark, input_folder, files_per_batch)
        ).selectExpr(
            "file_name",
            *(f"{name} AS pickup_{name}" for name in ("ts", "lon", "lat")),
            "fault AS reason",
            "if(fault IS NULL, NULL, line) AS line",
            "if(fault IS NULL, 'pickups', 'quarantine') AS kind",
            f"if(fault IS NULL, {truncate_to_month('ts')}, NULL) AS pickup_month",
        )
        writer = lines.writeStream.partitionBy("kind", "pickup_month").trigger(
            availableNow=True
        )
        writer.start(
            f"{self.folder}/lines",
            "parquet",
            checkpointLocation=f"{self.folder}/progress",
        ).awaitTermination()

    def pickups(self) -> DataFrame:
        """Return one row per valid line, without deduplication or bounds filtering."""
        return self._read("pickups").select(
            "file_name", "pickup_ts", "pickup_lon", "pickup_lat", "pickup_month"
        )

    def quarantine(self) -> DataFrame:
        """Return every malformed `line` with its `file_name` and rejection `reason`."""
        return self._read("quarantine").select("file_name", "reason", "line")

    def _read(self, kind: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(f"{self.folder}/lines")
            .filter(f"kind = '{kind}'")
        )
