"""Measure the wait from each drop-off to another trip's next pickup in the same square with a streaming as-of join."""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import (
    MICROS_PER_SECOND,
    to_date,
    to_micros,
    to_time_slot,
)
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, to_trip_endpoints
from embergrid.runtime import materialize_with_metric, owned_scratch, task_count
from embergrid.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    build_date_filter,
    build_date_filter_from_dates,
    distinct_dates_expr,
)
from embergrid.streaming.job import StreamJob
from embergrid.streaming.repeats import deduplicate_trip_stream

EVENTS_PER_TASK = 250_000

_HOUR = ["hour_no", *SQUARE_KEYS]
_HOUR_SCHEMA = "hour_no BIGINT, lat_idx INT, lon_idx INT"
_EVENTS_SCHEMA = f"day DATE, {_HOUR_SCHEMA}, micros BIGINT, is_pickup BOOLEAN, own_pickup BIGINT, n BIGINT"
_WAITS_SCHEMA = f"{_HOUR_SCHEMA}, dropoffs BIGINT, matched BIGINT, seconds DOUBLE"
_SECONDS_PER_HOUR = 3600


class NextFareWaits(StreamJob):
    """Computes per-square `dropoffs`, the number `matched` within `max_wait_seconds`, and `mean_wait_seconds`.

    A stream-stream join would emit every pair in the time range. Instead, each batch appends event counts per
    square and timestamp, then recomputes each affected (square, hour) bucket with one sorted scan. Bucketing by
    hour reduces skew from busy squares, and a late pickup still shortens the waits of earlier drop-offs.
    Aggregation and matching use one task per `EVENTS_PER_TASK` events, so larger batches need more tasks rather
    than more memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = Grid(layers=None),
        max_wait_seconds: int = 1800,
    ) -> None:
        if not 0 < max_wait_seconds <= _SECONDS_PER_HOUR:
            raise ValueError(
                f"max_wait_seconds must be positive and at most an hour, not {max_wait_seconds}"
            )
        super().__init__(spark, folder)
        self.grid = grid
        self.max_wait = max_wait_seconds * MICROS_PER_SECOND
        self._is_early = f"is_pickup AND pmod(micros, {_SECONDS_PER_HOUR * MICROS_PER_SECOND}) < {self.max_wait}"
        self._n_served = f"count(1) + count_if({self._is_early})"
        self.events = AppendTable(
            spark, f"{folder}/events", _EVENTS_SCHEMA, ["day", "hour_no"]
        )
        self.waits = UpsertTable(spark, f"{folder}/waits", _WAITS_SCHEMA, _HOUR)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate trips and expand them into pickup and drop-off events.

        A drop-off records `own_pickup` if a clock error puts the same trip's pickup after it in the same square.
        """
        columns = (
            f"{endpoint}_{field}"
            for endpoint in ("pickup", "dropoff")
            for field in ("ts", "lat", "lon")
        )
        endpoints_df = assign_cells(
            to_trip_endpoints(
                deduplicate_trip_stream(stream_df.select("trip_id", *columns))
            ),
            self.grid,
        )
        is_self_match_candidate = f"""pickup_ts > ts AND {self.grid.envelope.contains("pickup_lat", "pickup_lon")}
            AND {self.grid.lat_index("pickup_lat")} = lat_idx AND {self.grid.lon_index("pickup_lon")} = lon_idx"""
        return endpoints_df.selectExpr(
            f"{to_date('ts')} AS day",
            f"{to_time_slot('ts', 60)} AS hour_no",
            *SQUARE_KEYS,
            f"{to_micros('ts')} AS micros",
            "is_pickup",
            f"if({is_self_match_candidate}, {to_micros('pickup_ts')}, NULL) AS own_pickup",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        num_new_events, batch_dates = self._append(batch_df, batch_id)
        events_df = self.events.stored_rows().filter(
            build_date_filter_from_dates(batch_dates, "day", margin=1)
        )
        observation = Observation()
        existing_df = events_df.filter(f"batch_no != {batch_id}").observe(
            observation, expr(f"{self._n_served} AS n")
        )
        # New events are always processed, so their bucket keys are only needed on days with existing events to look up.
        overlap_df = self.events.read_batch(batch_id).filter(
            build_date_filter(existing_df, "day", margin=1)
        )
        affected_df = self._by_hour_served(overlap_df).select(*_HOUR).distinct()
        events_df = self._by_hour_served(
            events_df.selectExpr("*", f"batch_no = {batch_id} AS is_new")
        )
        # Spark falls back to `spark.sql.shuffle.partitions` in a semi-join, or if one side has that many partitions.
        num_partitions = self._tasks_for(num_new_events + observation.get["n"])
        affected_df = affected_df.repartition(num_partitions, *_HOUR).hint(
            "shuffle_hash"
        )
        # A join never uses fewer partitions than that. With no overlap, Spark eliminates the join and this minimum too.
        events_df = events_df.repartition(
            max(
                num_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            ),
            *_HOUR,
        )
        to_match_df = events_df.join(affected_df, _HOUR, "left").filter(
            events_df["is_new"] | affected_df["hour_no"].isNotNull()
        )
        self.waits.write(batch_id, self._match(to_match_df))

    def result(self) -> DataFrame:
        waits_by_square = self.waits.read().groupBy(*SQUARE_KEYS)
        return waits_by_square.agg(
            expr("sum(dropoffs) AS dropoffs"),
            expr("sum(matched) AS matched"),
            expr("try_divide(sum(seconds), sum(matched)) AS mean_wait_seconds"),
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> tuple[int, list[int]]:
        """Stage a batch to measure its size, then append event counts per input partition to avoid skew on busy hours.

        Returns two metrics collected during staging: the row count after `_by_hour_served` expansion, and the
        result of `distinct_dates_expr`.
        """
        with owned_scratch(self.spark) as scratch_storage:
            try:
                metrics_expr = (
                    f"struct(count(1), {self._n_served}, {distinct_dates_expr('day')})"
                )
                staged_df, (num_events, num_expanded, dates) = materialize_with_metric(
                    batch_df, metrics_expr, as_table=True
                )
                events_df = staged_df.selectExpr("*", "spark_partition_id() AS split")
                partitioned_df = events_df.repartitionByRange(
                    self._tasks_for(num_events), "hour_no", "split"
                )
                self.events.write(
                    batch_id,
                    partitioned_df.groupBy(*events_df.columns).agg(
                        expr("count(1) AS n")
                    ),
                )
            finally:
                scratch_storage.remove_temporary()
        return num_expanded, dates

    def _tasks_for(self, num_events: int) -> int:
        return max(task_count(self.spark), math.ceil(num_events / EVENTS_PER_TASK))

    def _by_hour_served(self, events_df: DataFrame) -> DataFrame:
        """Replicate pickups near the start of an hour into the previous hour, whose last drop-offs they may match."""
        return events_df.withColumn(
            "hour_no",
            expr(f"explode(sequence(hour_no - int({self._is_early}), hour_no))"),
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Match each drop-off to the next pickup and aggregate the waits per (square, hour) bucket.

        Scans in reverse time order and tracks the next two pickups, since the first may belong to the same trip.
        """
        lookahead_window = f"""OVER (PARTITION BY {', '.join(_HOUR)} ORDER BY micros DESC, is_pickup
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        second_pickup_expr = (
            f"if(n > 1, micros, coalesce(next, micros + {self.max_wait + 1}))"
        )
        waits_df = (
            events_df.groupBy(*_HOUR, "micros", "is_pickup", "own_pickup")
            .agg(expr("sum(n) AS n"))
            .selectExpr(
                "*", f"min(if(is_pickup, micros, NULL)) {lookahead_window} AS next"
            )
            .selectExpr(
                "*",
                f"last(if(is_pickup, {second_pickup_expr}, NULL), true) {lookahead_window} AS second",
            )
            .filter("NOT is_pickup")
            .selectExpr(
                *_HOUR, "n", "if(next = own_pickup, second, next) - micros AS wait"
            )
        )
        matched_count_expr = f"if(wait <= {self.max_wait}, n, 0)"
        return waits_df.groupBy(*_HOUR).agg(
            expr("sum(n) AS dropoffs"),
            expr(f"sum({matched_count_expr}) AS matched"),
            expr(f"sum(wait / {MICROS_PER_SECOND} * {matched_count_expr}) AS seconds"),
        )
