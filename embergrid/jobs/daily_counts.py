"""Pickup counts per grid square and date, updated incrementally from monthly upload batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date
from embergrid.functions.literals import day
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, deduplicate_trips, pickups
from embergrid.runtime import materialize
from embergrid.sources.batch_tables import UpsertTable, build_date_filter

_KEY_COLUMNS = ["pickup_date", *SQUARE_KEYS]
_MERGE_AGGREGATES = (
    "sum(cnt) AS cnt",
    "int(sum(batches)) AS batches",
    "max(last_batch) AS last_batch",
)


class DailyCounts:
    """A table keyed by square and `pickup_date`, with `cnt`, the number of contributing `batches` and `last_batch`."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = Grid(layers=None)
    ) -> None:
        self.grid = grid
        schema = "lat_idx INT, lon_idx INT, pickup_date DATE, cnt BIGINT, batches INT, last_batch DATE"
        self.table = UpsertTable(spark, folder, schema, _KEY_COLUMNS)

    def applied_months(self) -> list[date]:
        """Return the upload months merged so far, oldest first."""
        return [date(*divmod(batch_id, 100), 1) for batch_id in self.table.batches()]

    def merge(self, month: date, uploads: DataFrame) -> None:
        """Upsert one month's uploads, whatever their pickup dates. Merge months oldest first; reruns are no-ops.

        Only the dates affected by the batch are read. Duplicates of a trip share an upload time, so they arrive in
        the same batch and there is no need to deduplicate against earlier batches.
        """
        month = month.replace(day=1)
        if month in self.applied_months():
            return
        trips = assign_cells(pickups(uploads), self.grid).selectExpr(
            "trip_id", *SQUARE_KEYS, f"{to_date('ts')} AS pickup_date"
        )
        new_counts = materialize(
            deduplicate_trips(trips).groupBy(*_KEY_COLUMNS).agg(expr("count(1) AS cnt"))
        )
        merged = (
            new_counts.selectExpr("*", "1 AS batches", f"{day(month)} AS last_batch")
            .unionByName(
                self.table.read().filter(build_date_filter(new_counts, "pickup_date"))
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(*map(expr, _MERGE_AGGREGATES))
        )
        self.table.write(
            100 * month.year + month.month, merged.filter(f"last_batch = {day(month)}")
        )

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.table.read()
