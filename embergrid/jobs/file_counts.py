"""Persisted pickup counts per raw trip file, so that each file version is parsed only once."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from embergrid.functions.clock import truncate_to_month
from embergrid.grid import Grid
from embergrid.operators.cube import count_cells
from embergrid.operators.joins import Lookup
from embergrid.runtime import create_small_df
from embergrid.sources.batch_tables import AppendTable
from embergrid.sources.trip_files import parse_lines

BYTES_PER_BATCH = 256 * 2**30


class FileCounts:
    """Pickup counts per file, month and cell, under `folder`. A file's version hashes its path, size and mtime."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid) -> None:
        self.spark = spark
        self.grid = grid
        self._cell = ["month", *grid.lattice.names]
        schema = f"version STRING, month DATE, {''.join(f'{name} INT, ' for name in grid.lattice.names)}cnt BIGINT"
        grid_hash = hashlib.sha256(repr(grid).encode()).hexdigest()[:16]
        self._table = AppendTable(
            spark, f"{folder}/grid-{grid_hash}", schema, ["month"], fold_every=None
        )

    def by_month(self, input_path: str) -> DataFrame:
        """Process new and modified files, then return `cnt` per `month` and cell for the files now in `input_path`.

        Files are committed in batches of about `BYTES_PER_BATCH`, which bounds the work lost if the job is interrupted.
        """
        version_expr = "sha2(concat_ws(' ', _metadata.file_path, length, unix_micros(modificationTime)), 256) AS version"
        listing = self.spark.read.format("binaryFile").load(input_path)
        files = sorted(
            listing.selectExpr("_metadata.file_path", version_expr, "length").collect()
        )
        processed_versions = {
            row.version
            for row in self._table.read()
            .filter("month IS NULL")
            .select("version")
            .collect()
        }
        batches, n_bytes = {}, 0
        for file in files:
            if file.version not in processed_versions:
                batches.setdefault(n_bytes // BYTES_PER_BATCH, []).append(file)
                n_bytes += file.length
        for batch_id, batch_files in enumerate(
            batches.values(), start=len(self._table.batches())
        ):
            self._table.write(batch_id, self._count(batch_files))
        current_counts = self._lookup(files).join_to(
            self._table.read().filter("month IS NOT NULL"), ["version"], "left_semi"
        )
        return current_counts.groupBy(*self._cell).agg(expr("sum(cnt) AS cnt"))

    def _count(self, files: list[Row]) -> DataFrame:
        """Return the counts for `files`, plus one row per file with a NULL month that marks it as processed."""
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.file_path)) for file in files
        ]
        lines = self.spark.read.text(escaped_paths).selectExpr(
            "_metadata.file_path", "value AS line"
        )
        points = parse_lines(lines).selectExpr(
            "*", f"{truncate_to_month('ts')} AS month"
        )
        file_lookup = self._lookup(files)
        counts = file_lookup.join_to(
            count_cells(points, self.grid, ["file_path", "month"]), ["file_path"]
        )
        return counts.unionByName(file_lookup.table, allowMissingColumns=True)

    def _lookup(self, files: list[Row]) -> Lookup:
        files_df = create_small_df(
            self.spark, files, "file_path STRING, version STRING"
        )
        return Lookup(files_df, sum(128 + len(file.file_path) for file in files))
