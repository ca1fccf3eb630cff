"""Incrementally update the hotspot ranking as raw trip files arrive."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import Grid
from embergrid.jobs.hotspot_files import RESULT_COLUMNS, RESULT_SCHEMA
from embergrid.operators.cube import count_cells, label
from embergrid.operators.gi_star import TOP_K, find_top_cells
from embergrid.sources.batch_tables import UpsertTable
from embergrid.sources.result_files import publish_ranking
from embergrid.sources.trip_files import extract_valid_points
from embergrid.streaming.job import StreamJob, write_batch


class LiveHotspots(StreamJob):
    """Follows a stream of raw lines and replaces `hotspots.csv` (rank, labels, layer, score) after each batch.

    The only state is the count cube, so a batch costs the same however many files came before it.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, grid: Grid = Grid(), k: int = TOP_K
    ) -> None:
        super().__init__(spark, output_dir)
        self.grid = grid
        self.k = k
        self.file = f"{output_dir}/hotspots.csv"
        schema = "lat_idx INT, lon_idx INT, t_idx INT, cnt BIGINT"
        self.counts = UpsertTable(
            spark, f"{output_dir}/counts", schema, grid.lattice.names
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_cells(extract_valid_points(stream_df), self.grid)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self.counts, batch_id, batch_df)
        publish_ranking(self._ranking(), ["rank", *RESULT_COLUMNS], self.file)

    def result(self) -> DataFrame:
        if not self.counts.batches():
            return self._ranking().select("rank", *RESULT_COLUMNS)
        return self.spark.read.csv(self.file, f"rank INT, {RESULT_SCHEMA}")

    def _ranking(self) -> DataFrame:
        return label(
            find_top_cells(self.counts.read(), self.grid.lattice, self.k), self.grid
        )
