"""Input table schemas and reader. Schemas are explicit, so reading a table triggers no schema inference job."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trips": """
        trip_id BIGINT, fleet_id BIGINT, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ,
        passenger_count INT, trip_distance DOUBLE, pickup_lon DOUBLE, pickup_lat DOUBLE,
        dropoff_lon DOUBLE, dropoff_lat DOUBLE, payment_type STRING, fare_cents INT, tip_cents INT,
        meter_note STRING, uploaded_ts TIMESTAMP_NTZ""",
    "trip_lines": "line_id BIGINT, file_name STRING, line STRING",
    "trip_amendments": """
        amendment_id BIGINT, trip_id BIGINT, amended_ts TIMESTAMP_NTZ, is_void BOOLEAN,
        pickup_ts TIMESTAMP_NTZ, pickup_lon DOUBLE, pickup_lat DOUBLE, remark STRING""",
    "zones": "zone_id BIGINT, zone_name STRING, ring ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>",
    "taxi_stands": "stand_id BIGINT, stand_name STRING, lon DOUBLE, lat DOUBLE",
    "grid_specs": """
        spec_id BIGINT, spec_name STRING, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE,
        cell_size DOUBLE, top_k INT""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
