"""Parquet tables with idempotent, exactly-once writes keyed by batch ID.

Each write attempt goes to a new directory, which is committed only once Spark writes its `_SUCCESS` marker.
A crash therefore loses no data, replaying a batch adds no duplicates, and data is never overwritten.
A manifest tracks the active directories to avoid listing the table's full history. Only one writer at a time
is supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from embergrid.sources.filesystem import Storage

MAX_LISTED_DATES = 1000


class _BatchDir(NamedTuple):
    batch: int
    level: int
    name: str


class AppendTable:
    """An append-only table written in batches.

    Files are sorted by `order`, so a filter on the first sort column skips most row groups. Every `fold_every`
    directories at one level are compacted into one directory at the next level. This limits the number of
    directories that readers open, while each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        fold_every: int | None = 16,
    ) -> None:
        if fold_every is not None and fold_every < 2:
            raise ValueError(f"fold_every must be at least 2, not {fold_every}")
        self.spark = spark
        self.path = path
        self.order = list(order)
        self.fold_every = fold_every
        self._storage = Storage(spark)
        self._schema = StructType.fromDDL(f"{schema}, batch_no BIGINT")
        self.columns = self._schema.names[:-1]

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [batch_dir.batch for batch_dir in self._finished("batch_*")]

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(self._folders_of(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch and return True, or return False if it is already committed.

        Batch IDs must be increasing. Columns missing from `df` are read back as NULL.
        """
        active_dirs = self._live()
        if active_dirs and batch_id <= active_dirs[-1].batch:
            if self.has(batch_id):
                return False
            raise ValueError(
                f"batch {batch_id} comes after batch {active_dirs[-1].batch} in {self.path}"
            )
        df = batch_df = df.selectExpr(
            *(col for col in df.columns if col in self.columns),
            f"{batch_id}L AS batch_no",
        )
        level, dirs_to_compact = self._due_for_folding(active_dirs)
        dir_name = f"batch_{batch_id}_{level}_{uuid.uuid4().hex}"
        self._storage.write_note(
            f"{self.path}/_in_use", " ".join([*(d.name for d in active_dirs), dir_name])
        )
        try:
            if dirs_to_compact:
                # Persist because range partitioning scans its input twice and a micro-batch should be evaluated once.
                df = self._scan(dirs_to_compact).unionByName(
                    batch_df.persist(), allowMissingColumns=True
                )
                df = self._current(df).repartitionByRange(*self.order)
            writer = df.sortWithinPartitions(*self.order).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(f"{self.path}/{dir_name}")
        finally:
            if dirs_to_compact:
                batch_df.unpersist()
        return True

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current snapshot. `key_filter` can filter stored rows by key before they are merged."""
        return self._current(key_filter(self.stored_rows())).select(*self.columns)

    def stored_rows(self) -> DataFrame:
        """Return the unmerged rows in the active directories, each with the `batch_no` that wrote it."""
        return self._scan(self._live())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch."""
        return (
            self._scan(self._folders_of(batch_id))
            .filter(f"batch_no = {batch_id}")
            .drop("batch_no")
        )

    def unused_folders(self) -> list[str]:
        """Return uncommitted directories and those superseded by compaction, for a retention policy to clean up."""
        active_names = {batch_dir.name for batch_dir in self._live()}
        return [
            path
            for path in self._storage.glob(f"{self.path}/batch_*")
            if path.rpartition("/")[2] not in active_names
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, batch_dirs: list[_BatchDir]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{d.name}" for d in batch_dirs)
        )

    def _finished(self, patterns: str) -> list[_BatchDir]:
        committed_dirs = {}
        for pattern in patterns.split():
            for marker in self._storage.glob(f"{self.path}/{pattern}/_SUCCESS"):
                dir_name = marker.split("/")[-2]
                _, batch_id, level, _ = dir_name.split("_")
                committed_dirs.setdefault(
                    batch_id, _BatchDir(int(batch_id), int(level), dir_name)
                )
        return sorted(committed_dirs.values())

    def _live(self) -> list[_BatchDir]:
        """Return the active directories. A compacted directory supersedes all earlier ones at a lower level."""
        active_dirs: list[_BatchDir] = []
        for batch_dir in self._finished(
            self._storage.read_note(f"{self.path}/_in_use") or "batch_*"
        ):
            active_dirs = [d for d in active_dirs if d.level >= batch_dir.level] + [
                batch_dir
            ]
        return active_dirs

    def _folders_of(self, batch_id: int) -> list[_BatchDir]:
        candidates = [d for d in self._live() if d.batch >= batch_id]
        return (
            candidates[:1]
            if not candidates or candidates[0].batch == batch_id
            else self._finished(f"batch_{batch_id}_*")
        )

    def _due_for_folding(
        self, active_dirs: list[_BatchDir]
    ) -> tuple[int, list[_BatchDir]]:
        """Return the compaction level of the next directory and the directories to compact into it."""
        level = 0
        while (
            self.fold_every
            and sum(d.level == level for d in active_dirs) >= self.fold_every - 1
        ):
            level += 1
        return level, [d for d in active_dirs if d.level < level]


class UpsertTable(AppendTable):
    """A table that upserts each batch, using the `order` columns as the key."""

    def _current(self, df: DataFrame) -> DataFrame:
        value_cols = [col for col in df.columns if col not in self.order]
        return df.groupBy(*self.order).agg(
            *(expr(f"max_by({col}, batch_no) AS {col}") for col in value_cols)
        )


def build_date_filter(df: DataFrame, column: str, margin: int = 0) -> str:
    """Build a SQL predicate matching dates within `margin` days of those in `df[column]`.

    The predicate can be pushed down to Parquet scans. It matches all dates if there are too many to list.
    """
    (epoch_days,) = df.selectExpr(distinct_dates_expr(column)).first()
    return build_date_filter_from_dates(epoch_days, column, margin)


def distinct_dates_expr(column: str) -> str:
    """Return the aggregate that feeds `build_date_filter_from_dates`, so callers can compute it in an existing scan."""
    return f"slice(collect_set(unix_date({column})), 1, {MAX_LISTED_DATES + 1})"


def build_date_filter_from_dates(
    epoch_days: Sequence[int], column: str, margin: int = 0
) -> str:
    """Build the same predicate as `build_date_filter` from the result of `distinct_dates_expr`."""
    if len(epoch_days) > MAX_LISTED_DATES:
        return "true"
    days = sorted(
        {day + offset for day in epoch_days for offset in range(-margin, margin + 1)}
    )
    date_literals = ", ".join(f"DATE '{np.datetime64(day, 'D')}'" for day in days)
    return f"{column} IN ({date_literals})" if days else "false"
