"""Detect pickup bursts per grid square using gap-based sessionization.

Spark's session windows either require a watermark or re-emit every session on each batch, and they shuffle all
of a busy square's trips to one task. This job pre-aggregates trips into time spans within each task and merges
only the spans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date, to_time_slot
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, pickups
from embergrid.sources.batch_tables import UpsertTable, build_date_filter
from embergrid.streaming.job import StreamJob

_KEY_COLUMNS = ["day", *SQUARE_KEYS]
_SCHEMA = """
    day DATE, lat_idx INT, lon_idx INT,
    spans ARRAY<STRUCT<first_ts: TIMESTAMP_NTZ, last_ts: TIMESTAMP_NTZ, cnt: BIGINT>>"""
_SPAN_AGGREGATES = (
    "min(first_ts) AS first_ts",
    "max(last_ts) AS last_ts",
    "sum(cnt) AS cnt",
)


class PickupBursts(StreamJob):
    """Finds sessions of at least `min_count` pickups with no gap over `gap_minutes`: `first_ts`, `last_ts`, `cnt`.

    The table stores all sessions per square and day, even those below `min_count`, because a late pickup may
    extend or merge them. Each batch rewrites only the affected days; sessions that cross midnight are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grid: Grid = Grid(layers=None),
        gap_minutes: int = 10,
        min_count: int = 3,
    ) -> None:
        super().__init__(spark, output_dir)
        self.grid = grid
        self.gap_minutes = gap_minutes
        self.min_count = min_count
        self.runs = UpsertTable(spark, f"{output_dir}/runs", _SCHEMA, _KEY_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot_expr = f"{to_time_slot('ts', self.gap_minutes)} AS slot"
        return assign_cells(pickups(stream_df), self.grid).selectExpr(
            f"{to_date('ts')} AS day",
            *SQUARE_KEYS,
            slot_expr,
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS cnt",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pickups in the same slot are less than `gap_minutes` apart, so they always belong to the same session.
        new_spans_df = (
            batch_df.groupBy(*_KEY_COLUMNS, "slot")
            .agg(*map(expr, _SPAN_AGGREGATES))
            .drop("slot")
            .persist()
        )
        try:
            self.runs.write(batch_id, self._merged_days(new_spans_df))
        finally:
            new_spans_df.unpersist()

    def _merged_days(self, new_spans_df: DataFrame) -> DataFrame:
        date_filter = build_date_filter(new_spans_df, "day")
        existing_df = self.runs.read(
            lambda df: df.filter(date_filter).join(
                new_spans_df, _KEY_COLUMNS, "left_semi"
            )
        )
        merged_df = merge_spans(
            existing_df.selectExpr(*_KEY_COLUMNS, "inline(spans)").unionByName(
                new_spans_df
            ),
            _KEY_COLUMNS,
            self.gap_minutes,
        )
        return merged_df.groupBy(*_KEY_COLUMNS).agg(
            expr("collect_list(struct(first_ts, last_ts, cnt)) AS spans")
        )

    def result(self) -> DataFrame:
        spans_df = self.runs.read().selectExpr(*SQUARE_KEYS, "inline(spans)")
        return merge_spans(spans_df, SQUARE_KEYS, self.gap_minutes).filter(
            f"cnt >= {self.min_count}"
        )


def merge_spans(
    spans_df: DataFrame, group_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each group's spans (`first_ts`, `last_ts`, `cnt`) that overlap or are at most `gap_minutes` apart."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY first_ts"
    prev_end_expr = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = spans_df.selectExpr(
        "*",
        f"first_ts - {prev_end_expr} > INTERVAL '{gap_minutes}' MINUTE AS after_gap",
    )
    sessionized_df = flagged_df.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_spec}) AS run"
    )
    return (
        sessionized_df.groupBy(*group_cols, "run")
        .agg(*map(expr, _SPAN_AGGREGATES))
        .drop("run")
    )
