"""Rank the busiest grid squares in each sliding window for dispatchers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import (
    MINUTES_PER_DAY,
    to_date,
    to_time_slot,
    slot_start_time,
)
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.points import assign_cells, pickups
from embergrid.operators.ranking import order_by_score_desc, top
from embergrid.runtime import task_count
from embergrid.sources.batch_tables import AppendTable, UpsertTable, build_date_filter
from embergrid.streaming.job import StreamJob

_COUNTS_SCHEMA = "day DATE, step BIGINT, lat_idx INT, lon_idx INT, cnt BIGINT"
_TOP_K_SCHEMA = "first_step BIGINT, rank INT, lat_idx INT, lon_idx INT, cnt BIGINT"


class BusiestSquares(StreamJob):
    """Maintains the top `k` squares by pickup count in each sliding window, with `rank` and `cnt`.

    A window spans `steps_per_window` steps of `step_minutes`. Each batch appends its counts per step and square,
    and only the windows containing those steps are re-ranked and upserted. Counts never decrease, so a new
    ranking always overwrites every row of the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grid: Grid = Grid(layers=None),
        k: int = 3,
        step_minutes: int = 15,
        steps_per_window: int = 4,
    ) -> None:
        super().__init__(spark, output_dir)
        self.grid = grid
        self.k = k
        self.step_minutes = step_minutes
        self.steps = steps_per_window
        self.counts = AppendTable(
            spark, f"{output_dir}/counts", _COUNTS_SCHEMA, ["day", "step"]
        )
        self.leaders = UpsertTable(
            spark, f"{output_dir}/leaders", _TOP_K_SCHEMA, ["first_step", "rank"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        step_expr = to_time_slot("ts", self.step_minutes)
        return assign_cells(pickups(stream_df), self.grid).selectExpr(
            f"{to_date('ts')} AS day", f"{step_expr} AS step", *SQUARE_KEYS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(
            batch_id,
            batch_df.groupBy("day", "step", *SQUARE_KEYS).agg(expr("count(1) AS cnt")),
        )
        new_counts_df = self.counts.read_batch(batch_id)
        date_filter = build_date_filter(
            new_counts_df,
            "day",
            margin=-(-self.steps * self.step_minutes // MINUTES_PER_DAY),
        )
        window_starts_expr = (
            f"explode(sequence(step - {self.steps - 1}, step)) AS first_step"
        )
        totals_df = (
            self.counts.read()
            .filter(date_filter)
            .selectExpr(window_starts_expr, *SQUARE_KEYS, "cnt")
            .join(
                new_counts_df.select("step").distinct().selectExpr(window_starts_expr),
                "first_step",
                "left_semi",
            )
            .repartition(task_count(self.spark), "first_step")
            .groupBy("first_step", *SQUARE_KEYS)
            .agg(expr("sum(cnt) AS cnt"))
        )
        self.leaders.write(
            batch_id,
            top(
                totals_df,
                order_by_score_desc(self.grid.squares, "cnt"),
                self.k,
                ["first_step"],
            ),
        )

    def result(self) -> DataFrame:
        window_start_expr = (
            f"{slot_start_time('first_step', self.step_minutes)} AS window_start"
        )
        return self.leaders.read().selectExpr(
            window_start_expr, "rank", *SQUARE_KEYS, "cnt"
        )
