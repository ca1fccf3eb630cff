"""Outputs for downstream tools: top-k rankings as single headerless CSV files, versioned tables, and GeoJSON.

Rankings are written to a hidden staging directory and then renamed into place, so a failed run leaves the
previous output intact.
"""

from pyspark.sql import DataFrame, SparkSession

from embergrid.runtime import task_count
from embergrid.sources.filesystem import Storage


def publish_ranking(
    ranking_df: DataFrame, columns: list[str], output_path: str
) -> None:
    """Write `columns` of a top-k ranking to `output_path` in `rank` order, overwriting any existing file."""
    storage = Storage(ranking_df.sparkSession)
    with storage.staging(storage.parent(output_path)) as staging_dir:
        ranking_df.coalesce(1).sortWithinPartitions("rank").select(*columns).write.csv(
            f"{staging_dir}/list"
        )
        (part_file,) = storage.glob(f"{staging_dir}/list/part-*")
        storage.publish(part_file, output_path)


def publish_rankings(
    rankings_df: DataFrame, partition_col: str, columns: list[str], output_dir: str
) -> None:
    """Write one top-k ranking per value of `partition_col` to `<output_dir>/<value>.csv`."""
    spark = rankings_df.sparkSession
    storage = Storage(spark)
    with storage.staging(output_dir) as staging_dir:
        sorted_df = rankings_df.repartition(
            task_count(spark), partition_col
        ).sortWithinPartitions(partition_col, "rank")
        sorted_df.select(partition_col, *columns).write.partitionBy(partition_col).csv(
            f"{staging_dir}/lists"
        )
        for part_file in storage.glob(f"{staging_dir}/lists/*/part-*"):
            partition_value = part_file.split("/")[-2].removeprefix(f"{partition_col}=")
            storage.publish(part_file, f"{output_dir}/{partition_value}.csv")


def publish_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write `df` as the latest version of the table in `table_dir` and return a DataFrame that reads it back.

    Each version has a numbered subdirectory and becomes visible once committed. Cleanup of older versions is left
    to a retention policy.
    """
    versions = Storage(df.sparkSession).glob(f"{table_dir}/version-*")
    path = f"{table_dir}/version-{int(versions[-1].rpartition('-')[2]) + 1 if versions else 1:09}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest committed version of a table written by `publish_table`."""
    if not (success_markers := Storage(spark).glob(f"{table_dir}/version-*/_SUCCESS")):
        raise FileNotFoundError(f"no table has been published in {table_dir}")
    return spark.read.parquet(success_markers[-1].rpartition("/")[0])


def write_geojson_features(df: DataFrame, geometry_col: str, output_dir: str) -> None:
    """Write one GeoJSON feature per line. `geometry_col` holds GeoJSON text; all other columns become properties."""
    properties_expr = f"to_json(struct(* EXCEPT ({geometry_col})))"
    feature_expr = f"""concat('{{"type":"Feature","geometry":', {geometry_col}, ',"properties":', {properties_expr}, '}}')"""
    df.selectExpr(feature_expr).write.text(output_dir)
