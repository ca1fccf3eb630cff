"""Apply back-office amendments (corrections, cancellations and missed trips) to the stored pickups and cube."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from embergrid.grid import Grid
from embergrid.operators.cube import count_cells
from embergrid.operators.gi_star import score_all_cells
from embergrid.operators.joins import Lookup
from embergrid.operators.points import deduplicate_trips, pickups
from embergrid.runtime import materialize, materialize_with_metric
from embergrid.sources.batch_tables import AppendTable, UpsertTable

BASE_BATCH = 0
_PICKUP_COLUMNS = ["pickup_ts", "pickup_lon", "pickup_lat"]
_LEDGER_SCHEMA = """
    trip_id BIGINT, pickup_ts TIMESTAMP_NTZ, pickup_lon DOUBLE, pickup_lat DOUBLE, is_known BOOLEAN, is_void BOOLEAN,
    amended_ts TIMESTAMP_NTZ, amendment_id BIGINT, was_ts TIMESTAMP_NTZ, was_lon DOUBLE, was_lat DOUBLE"""


class PickupLedger:
    """An upsert table with one pickup per trip and the latest amendment applied to it.

    Voided trips are kept as tombstones. Every row therefore retains its version, and a late-arriving older amendment
    is ignored even if the trip was voided. Updated rows also store their previous values for downstream tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, folder, _LEDGER_SCHEMA, ["trip_id"])

    def load(self, trips: DataFrame) -> None:
        """Deduplicate the trips and write them as batch 0."""
        base = deduplicate_trips(trips.select("trip_id", *_PICKUP_COLUMNS)).selectExpr(
            "*", "true AS is_known", "false AS is_void"
        )
        self.table.write(BASE_BATCH, base)

    def amend(self, batch_id: int, amendments: DataFrame) -> None:
        """Upsert a batch of amendments, writing only the amended trips. Batch ids increase from 1."""
        if self.table.has(batch_id):
            return
        latest_expr = f"max(struct(amended_ts, amendment_id, is_void, {', '.join(_PICKUP_COLUMNS)})) AS new"
        latest = amendments.groupBy("trip_id").agg(expr(latest_expr))
        latest, (n_trips, min_id, max_id) = materialize_with_metric(
            latest, "struct(count(1), min(trip_id), max(trip_id))"
        )
        # Files are sorted by trip_id, so min/max statistics prune data outside the batch's id range.
        lookup = Lookup(latest, 128 * n_trips)
        in_range = col("trip_id").between(min_id, max_id)
        existing = self.table.read(
            lambda df: lookup.join_to(
                df.filter(in_range), ["trip_id"], "semi", skewed=False
            )
        )
        newer_amendments = lookup.table.join(existing, "trip_id", "left").filter(
            "amendment_id IS NULL OR (new.amended_ts, new.amendment_id) > (amended_ts, amendment_id)"
        )
        upserts = newer_amendments.selectExpr(
            "trip_id",
            *(
                f"if(new.is_void, NULL, new.{name}) AS {name}"
                for name in _PICKUP_COLUMNS
            ),
            *(
                f"{name} AS {name.replace('pickup_', 'was_')}"
                for name in _PICKUP_COLUMNS
            ),
            *(f"new.{name}" for name in ("is_void", "amended_ts", "amendment_id")),
            "coalesce(is_known, false) AS is_known",
        )
        self.table.write(batch_id, upserts)

    def read(self) -> DataFrame:
        """Return the non-voided trips with their `status`: original, amended or added.

        Only amended trips have multiple versions to merge; all other rows pass through unchanged.
        """
        all_rows = self.table.stored_rows()
        is_amended = col("amendment_id").isNotNull()
        unamended = all_rows.filter(~is_amended).join(
            all_rows.filter(is_amended).select("trip_id"), "trip_id", "left_anti"
        )
        trips = self.table.read(lambda df: df.filter(is_amended)).unionByName(
            unamended.drop("batch_no")
        )
        status_expr = "CASE WHEN amendment_id IS NULL THEN 'original' WHEN is_known THEN 'amended' ELSE 'added' END"
        return trips.filter("NOT is_void").selectExpr(
            "trip_id", *_PICKUP_COLUMNS, f"{status_expr} AS status"
        )

    def movements(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog as points, with `change` -1 for a retracted pickup and +1 for an inserted one."""
        stack_args = (
            "was_ts, was_lat, was_lon, -1, pickup_ts, pickup_lat, pickup_lon, 1"
        )
        return self.table.read_batch(batch_id).selectExpr(
            f"stack(2, {stack_args}) AS (ts, lat, lon, change)"
        )


class IncrementalCube:
    """A stored cube of counts and scores, updated from a `PickupLedger` without recounting unamended trips."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid = Grid()) -> None:
        self.grid = grid
        self.ledger = PickupLedger(spark, f"{folder}/pickups")
        cell_keys = grid.lattice.names
        key_schema = ", ".join(f"{name} INT" for name in cell_keys)
        version_schema = f"{key_schema}, cnt BIGINT, z DOUBLE"
        change_schema = f"{key_schema}, cnt_before BIGINT, cnt_after BIGINT, z DOUBLE"
        self._versions = AppendTable(
            spark, f"{folder}/cube", version_schema, cell_keys, fold_every=None
        )
        self._changes = AppendTable(
            spark, f"{folder}/changes", change_schema, cell_keys, fold_every=None
        )

    def load(self, trips: DataFrame) -> None:
        """Write the initial pickups and their cube, before any amendments."""
        self.ledger.load(trips)
        counts = count_cells(
            pickups(self.ledger.table.read_batch(BASE_BATCH)), self.grid
        )
        self._versions.write(BASE_BATCH, score_all_cells(counts, self.grid.lattice))

    def amend(self, batch_id: int, amendments: DataFrame) -> None:
        """Apply a batch, write the updated cube and publish its changes. Also completes partially applied batches."""
        if BASE_BATCH not in self._versions.batches():
            raise RuntimeError("the cube must be loaded before it is amended")
        self.ledger.amend(batch_id, amendments)
        published_ids = self._changes.batches()
        for previous_id, current_id in pairwise(self.ledger.table.batches()):
            if current_id not in published_ids:
                self._advance(previous_id, current_id)

    def read(self) -> DataFrame:
        """Return the current `cnt` and `z` of every cell."""
        return self._versions.read_batch(
            max(self._versions.batches(), default=BASE_BATCH)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the cells whose count changed in a batch, with `cnt_before`, `cnt_after` and the new `z`."""
        return self._changes.read_batch(batch_id)

    def _advance(self, previous_id: int, batch_id: int) -> None:
        """Apply a batch's deltas and write a full snapshot, since any changed count shifts the mean and every score."""
        cell_keys = self.grid.lattice.names
        deltas = materialize(
            count_cells(
                self.ledger.movements(batch_id), self.grid, weight="change"
            ).filter("cnt != 0")
        )
        previous_counts = (
            self._versions.read_batch(previous_id).drop("z").filter("cnt != 0")
        )
        counts = (
            previous_counts.unionByName(deltas)
            .groupBy(*cell_keys)
            .agg(expr("sum(cnt) AS cnt"))
        )
        self._versions.write(batch_id, score_all_cells(counts, self.grid.lattice))
        changed_cells = self._versions.read_batch(batch_id).join(
            deltas.withColumnRenamed("cnt", "change"), cell_keys
        )
        self._changes.write(
            batch_id,
            changed_cells.selectExpr(
                "*", "cnt - change AS cnt_before", "cnt AS cnt_after"
            ),
        )


def split_into_batches(amendments: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of amendments into batches by `amendment_id` range, in arrival order."""
    min_id, max_id = amendments.selectExpr(
        "coalesce(min(amendment_id), 0)", "coalesce(max(amendment_id), 0)"
    ).first()
    step = (max_id - min_id) // n_batches + 1
    starts = range(min_id, max_id + 1, step)
    return [
        amendments.filter(
            f"amendment_id BETWEEN {start} AND {min(start + step - 1, max_id)}"
        )
        for start in starts
    ]
