"""A local Spark session tuned for many small jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.log.level": "ERROR",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.codegen.cache.maxEntries": 5000,
    # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
    "spark.sql.session.timeZone": "America/New_York",
}


def create_local_session(base_dir):
    dir_conf = {
        "spark.checkpoint.dir": f"{base_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
    }
    return (
        SparkSession.builder.master("local[3]")
        .config(map=SPARK_CONF | dir_conf)
        .getOrCreate()
    )
