"""Read and parse raw trip files: comma-separated text with positional fields.

Files are read as plain text rather than with the CSV reader because quotes are literal characters in this
format, and blank or ragged lines must be accounted for rather than skipped.
"""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.fields import parse_number, parse_time
from embergrid.runtime import repartition_if_small
from embergrid.sources.filesystem import Storage, create_file_stream_reader

# Zero-based field indexes of the pickup time, longitude and latitude.
TIME_FIELD, LON_FIELD, LAT_FIELD = 1, 5, 6
# Error types for malformed lines, in the order they are checked.
PARSE_ERROR_TYPES = ("blank", "short", "bad_time", "bad_position")
_LINES_PER_RUN = 4096


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name` and `line` for every line under `path`, which may be a file, directory or glob pattern.

    A large file may also be delivered as part files in a partition directory named `file_name=<name>`.
    """
    return _with_file_name(spark.read.schema(_get_line_schema(spark, path)).text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_lines` that ingests each file once, as it arrives."""
    return _with_file_name(
        create_file_stream_reader(
            spark, _get_line_schema(spark, path), files_per_batch
        ).text(path)
    )


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Add the pickup fields as trimmed strings: `raw_ts`, `raw_lon` and `raw_lat`. Missing fields are NULL."""
    split_expr = f"split(line, ',', {LAT_FIELD + 2})"
    return _with_columns_evaluated_once(
        lines_df.selectExpr("*", f"{split_expr} AS fields"),
        raw_ts=f"trim(get(fields, {TIME_FIELD}))",
        raw_lon=f"trim(get(fields, {LON_FIELD}))",
        raw_lat=f"trim(get(fields, {LAT_FIELD}))",
    ).drop("fields")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add typed `ts`, `lon` and `lat` columns, plus `fault`: one of `PARSE_ERROR_TYPES`, or NULL for a valid line."""
    typed_df = _with_columns_evaluated_once(
        split_fields(lines_df),
        ts=parse_time("raw_ts"),
        lon=parse_number("raw_lon"),
        lat=parse_number("raw_lat"),
    )
    return typed_df.selectExpr(
        "* EXCEPT (raw_ts, raw_lon, raw_lat)",
        """CASE WHEN raw_lat IS NULL THEN if(trim(line) = '', 'blank', 'short')
                WHEN ts IS NULL THEN 'bad_time'
                WHEN lon IS NULL OR lat IS NULL THEN 'bad_position' END AS fault""",
    )


def extract_valid_points(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid lines into points. Malformed lines are dropped, or fail the job if `strict` is set."""
    parsed_df = parse_lines(lines_df)
    if not strict:
        return parsed_df.select("ts", "lon", "lat").filter(
            "ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"
        )
    error_expr = "concat('malformed line (', fault, ') in ', file_name, ': ', line)"
    # Derive every column from the validation so no filter can be pushed below it and hide a malformed line.
    return parsed_df.selectExpr(
        f"inline(array(if(fault IS NULL, struct(ts, lon, lat), raise_error({error_expr}))))"
    )


def unpack_archive(
    archive_df: DataFrame, output_dir: str, partition_by_file: bool = True
) -> None:
    """Write a table of `line_id`, `file_name` and `line` back to text files that `read_lines` can read.

    Large files are split into part files so that no single task has to process a whole file. Jobs that do not
    need the source file name can disable `partition_by_file` to get fewer, larger files.
    """
    if partition_by_file:
        chunked_df = archive_df.selectExpr(
            "file_name", "line", f"line_id div {_LINES_PER_RUN} AS run"
        )
        repartition_if_small(chunked_df, "run").drop("run").write.partitionBy(
            "file_name"
        ).text(output_dir)
    else:
        repartition_if_small(archive_df.select("line")).write.text(output_dir)


def _with_columns_evaluated_once(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add expensive columns via a generator so Spark does not inline them into every filter that uses them."""
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _get_line_schema(spark: SparkSession, path: str) -> str:
    is_partitioned = Storage(spark).count(f"{path}/file_name=*") > 0
    return "value STRING, file_name STRING" if is_partitioned else "value STRING"


def _with_file_name(text_df: DataFrame) -> DataFrame:
    basename_expr = (
        "url_decode(replace(substring_index(input_file_name(), '/', -1), '+', '%2B'))"
    )
    file_name_expr = (
        "coalesce(file_name, '')" if "file_name" in text_df.columns else basename_expr
    )
    return text_df.selectExpr(f"{file_name_expr} AS file_name", "value AS line")
