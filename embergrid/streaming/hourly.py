"""Hourly trip counts and surge alerts per grid square, from a stream with duplicate and late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date, to_time_slot, slot_start_time
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, pickups
from embergrid.sources.batch_tables import UpsertTable, build_date_filter
from embergrid.streaming.job import StreamJob, write_batch
from embergrid.streaming.repeats import deduplicate_trip_stream

_DAY_KEY_COLUMNS = ["day", *SQUARE_KEYS]
_KEY_COLUMNS = [*_DAY_KEY_COLUMNS, "hour_no"]
_KEY_SCHEMA = "day DATE, lat_idx INT, lon_idx INT, hour_no BIGINT"
_HOUR_START_EXPR = f"{slot_start_time('hour_no', 60)} AS hour_start"
_HOURLY_WINDOW_SPEC = "PARTITION BY lat_idx, lon_idx ORDER BY hour_no"


class HourlyCounts(StreamJob):
    """Upserts the distinct trip count (`cnt`) per square and wall-clock `hour_start`."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, grid: Grid = Grid(layers=None)
    ) -> None:
        super().__init__(spark, output_dir)
        self.grid = grid
        self.counts = UpsertTable(
            spark, f"{output_dir}/counts", f"{_KEY_SCHEMA}, cnt BIGINT", _KEY_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        trips_df = assign_cells(pickups(stream_df), self.grid).selectExpr(
            "trip_id",
            f"{to_date('ts')} AS day",
            *SQUARE_KEYS,
            f"{to_time_slot('ts', 60)} AS hour_no",
        )
        return (
            deduplicate_trip_stream(trips_df)
            .groupBy(*_KEY_COLUMNS)
            .agg(expr("count(1) AS cnt"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self.counts, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.counts.read().selectExpr(*SQUARE_KEYS, _HOUR_START_EXPR, "cnt")


class SurgeAlerts(HourlyCounts):
    """Alerts when a square's hourly count is at least `min_count` and exceeds its total for the previous 24 hours.

    Further alerts for that square are suppressed for `cooldown_hours`. A late trip can trigger or retract an alert,
    which shifts later cooldowns. Each batch therefore re-evaluates the affected days and reapplies the cooldown to
    the stored surges of the updated squares.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grid: Grid = Grid(layers=None),
        min_count: int = 5,
        cooldown_hours: int = 6,
    ) -> None:
        super().__init__(spark, output_dir, grid)
        self.min_count = min_count
        self.pause_hours = cooldown_hours
        schema = f"{_KEY_SCHEMA}, cnt BIGINT, prior_cnt BIGINT, is_alert BOOLEAN"
        self.surges = UpsertTable(spark, f"{output_dir}/alerts", schema, _KEY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        updated_keys_df = (
            self.counts.read_batch(batch_id).select(*_DAY_KEY_COLUMNS).distinct()
        )
        is_surge = f"cnt >= {self.min_count} AND cnt > prior_cnt"
        state_expr = "struct(cnt, prior_cnt, is_alert)"
        existing_df = self.surges.read(
            lambda df: df.join(updated_keys_df, SQUARE_KEYS, "left_semi")
        )
        candidates_df = (
            self._retested(updated_keys_df)
            .join(
                existing_df.selectExpr(*_KEY_COLUMNS, f"{state_expr} AS old"),
                _KEY_COLUMNS,
                "full",
            )
            .filter(f"{is_surge} OR old IS NOT NULL")
            .selectExpr(
                *_KEY_COLUMNS,
                "old",
                *(
                    f"coalesce({col}, old.{col}) AS {col}"
                    for col in ("cnt", "prior_cnt")
                ),
            )
        )
        flagged_df = _with_alert_flag(
            candidates_df.selectExpr("*", f"{is_surge} AS is_surge"), self.pause_hours
        )
        self.surges.write(
            batch_id, flagged_df.filter(f"old IS DISTINCT FROM {state_expr}")
        )

    def result(self) -> DataFrame:
        return (
            self.surges.read()
            .filter("is_alert")
            .selectExpr(*SQUARE_KEYS, _HOUR_START_EXPR, "cnt", "prior_cnt")
        )

    def _retested(self, updated_keys_df: DataFrame) -> DataFrame:
        """Return the hourly `cnt` and recomputed `prior_cnt` for each updated (day, square) and the following day."""
        affected_df = updated_keys_df.selectExpr(
            "explode(array(day, day + 1)) AS day", *SQUARE_KEYS
        )
        lookup_keys_df = updated_keys_df.selectExpr(
            "explode(array(day - 1, day, day + 1)) AS day", *SQUARE_KEYS
        )
        date_filter = build_date_filter(updated_keys_df, "day", margin=1)
        hourly_df = self.counts.read(
            lambda df: df.filter(date_filter).join(
                lookup_keys_df, _DAY_KEY_COLUMNS, "left_semi"
            )
        )
        prior_count_expr = f"sum(cnt) OVER ({_HOURLY_WINDOW_SPEC} RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)"
        return hourly_df.selectExpr(
            "*", f"coalesce({prior_count_expr}, 0) AS prior_cnt"
        ).join(affected_df, _DAY_KEY_COLUMNS, "left_semi")


def _with_alert_flag(hourly_df: DataFrame, cooldown_hours: int) -> DataFrame:
    """Add `is_alert`, which is true for surges outside the cooldown of the previous alert.

    A gap longer than the cooldown resets suppression, so only short chains of surges need a sequential scan.
    """
    chain_window_spec = "PARTITION BY lat_idx, lon_idx, chain ORDER BY hour_no"
    last_alert_expr = f"aggregate(surges, bigint(NULL), (last, hour) -> if(hour - last <= {cooldown_hours}, last, hour))"
    return (
        hourly_df.selectExpr(
            "*",
            f"hour_no - lag(hour_no) OVER ({_HOURLY_WINDOW_SPEC}) > {cooldown_hours} AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({_HOURLY_WINDOW_SPEC}) AS chain")
        .selectExpr(
            "*",
            f"collect_list(if(is_surge, hour_no, NULL)) OVER ({chain_window_spec}) AS surges",
        )
        .selectExpr(*hourly_df.columns, f"hour_no <=> {last_alert_expr} AS is_alert")
    )
