"""Compute ranked hot spots from raw trip files and write them as CSV, for the whole dataset or per month."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import Grid
from embergrid.jobs.file_counts import FileCounts
from embergrid.operators.cube import label
from embergrid.operators.gi_star import TOP_K, find_hotspots, find_top_cells
from embergrid.sources.filesystem import Storage
from embergrid.sources.result_files import publish_ranking, publish_rankings
from embergrid.sources.trip_files import read_lines, extract_valid_points

RESULT_COLUMNS = ["lat_label", "lon_label", "t_idx", "z"]
RESULT_SCHEMA = "lat_label INT, lon_label INT, t_idx INT, z DOUBLE"
_MONTH_FILE_GLOB = "????-??.csv"


def write_hotspots(
    spark: SparkSession,
    input_path: str,
    output_file: str,
    grid: Grid = Grid(),
    k: int = TOP_K,
    strict: bool = False,
) -> None:
    """Write the top `k` hot spots of the trip files to a single headerless CSV file, highest score first.

    Malformed lines are dropped; with `strict` the first one fails the job and nothing is written.
    """
    points = extract_valid_points(read_lines(spark, input_path), strict)
    publish_ranking(find_hotspots(points, grid, k), RESULT_COLUMNS, output_file)


def read_hotspots(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking written by `write_hotspots`."""
    return spark.read.csv(path, RESULT_SCHEMA)


def backfill_months(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    grid: Grid = Grid(),
    k: int = TOP_K,
    redo: Iterable[str] = (),
) -> None:
    """Write `<yyyy-MM>.csv` for every calendar month in the trip files, scoring each month independently.

    Counts are checkpointed in batches under `_counts`, and each monthly file is written atomically. On restart the
    job therefore parses only unprocessed files and writes only missing months. Months listed in `redo` as `yyyy-MM`
    are overwritten, using counts refreshed from every modified input file.
    """
    existing_paths = Storage(spark).glob(f"{output_folder}/{_MONTH_FILE_GLOB}")
    completed_months = {
        path.rpartition("/")[2].removesuffix(".csv") for path in existing_paths
    } - set(redo)
    counts = FileCounts(spark, f"{output_folder}/_counts", grid).by_month(input_path)
    counts = counts.filter(
        ~counts.month.isin([f"{month}-01" for month in sorted(completed_months)])
    )
    rankings = label(find_top_cells(counts, grid.lattice, k, ["month"]), grid)
    publish_rankings(
        rankings.selectExpr("*", "left(string(month), 7) AS name"),
        "name",
        RESULT_COLUMNS,
        output_folder,
    )


def read_monthly_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rankings written by `backfill_months`, adding `month` and the line number as `rank`."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=_MONTH_FILE_GLOB)
    lines = files.selectExpr(
        "date(left(_metadata.file_name, 7) || '-01') AS month",
        r"posexplode(split(value, r'\r?\n')) AS (place, line)",
    )
    fields_expr = f"inline(array(from_csv(line, '{RESULT_SCHEMA}')))"
    return lines.filter("line != ''").selectExpr(
        "month", "place + 1 AS rank", fields_expr
    )
