"""DuckDB reference queries for the `journeys` plans that can be expressed in SQL."""

from embergrid.plans.study_sql import DISTINCT_TRIPS, inside, square, zone_of

RIDES_CTES = f"""rides AS (
  SELECT *, epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS micros FROM {DISTINCT_TRIPS}
  WHERE pickup_ts IS NOT NULL AND {inside()} AND {inside("dropoff")}),
timed AS (SELECT * FROM rides WHERE micros BETWEEN 60000000 AND 21600000000)"""
_ENDPOINTS_QUERY = "SELECT unnest([pickup_lat, dropoff_lat]) AS lat, unnest([pickup_lon, dropoff_lon]) AS lon FROM timed"
_INDEX_COLUMNS = "lat_idx, lon_idx, to_lat_idx, to_lon_idx, t_idx"

ZONE_TRAVEL_MATRIX = f"""
WITH {RIDES_CTES}, {zone_of(_ENDPOINTS_QUERY)},
routes AS (
  SELECT a.zone_id AS from_zone_id, b.zone_id AS to_zone_id, hour(pickup_ts)::INT AS hour_of_day,
         count(*) AS cnt, list_sort(list(micros // 1000000)) AS seconds
  FROM timed JOIN zone_of a ON a.lat = pickup_lat AND a.lon = pickup_lon
             JOIN zone_of b ON b.lat = dropoff_lat AND b.lon = dropoff_lon
  GROUP BY ALL)
SELECT * EXCLUDE (seconds), seconds[(cnt + 1) // 2] AS p50_seconds, seconds[(9 * cnt + 9) // 10] AS p90_seconds
FROM routes"""


def _bin_intervals_sql(axis: str) -> str:
    """Build a subquery for the fractions of each ride at which it enters and exits each bin along `axis`."""
    edge_fractions = ", ".join(
        f"({edge} - {axis}0) / ({axis}1 - {axis}0)" for edge in ("bin", "bin + 1")
    )
    bins_expr = f"unnest(generate_series(floor(least({axis}0, {axis}1))::INT, floor(greatest({axis}0, {axis}1))::INT))"
    return f"""(SELECT trip_id, bin, if({axis}0 = {axis}1, 0, greatest(0, least({edge_fractions}))) AS enters,
                       if({axis}0 = {axis}1, 1, least(1, greatest({edge_fractions}))) AS leaves
                FROM (SELECT *, {bins_expr} AS bin FROM lines))"""


ROUTE_CONGESTION = f"""
WITH {RIDES_CTES},
lines AS (
  SELECT trip_id, micros, trip_distance, (pickup_lat - 40.5e0) / 0.01e0 AS u0, (dropoff_lat - 40.5e0) / 0.01e0 AS u1,
         (pickup_lon + 74.25e0) / 0.01e0 AS v0, (dropoff_lon + 74.25e0) / 0.01e0 AS v1,
         (epoch_us(pickup_ts) - epoch_us(pickup_ts::DATE)) / 3.6e9 AS h0, h0 + micros / 3.6e9 AS h1
  FROM timed WHERE trip_distance > 0 AND trip_distance <= 200),
shares AS (
  SELECT u.bin::INT AS lat_idx, v.bin::INT AS lon_idx, (h.bin % 24)::INT AS hour_of_day, micros, trip_distance,
         least(u.leaves, v.leaves, h.leaves) - greatest(u.enters, v.enters, h.enters) AS part
  FROM lines JOIN {_bin_intervals_sql("u")} u USING (trip_id) JOIN {_bin_intervals_sql("v")} v USING (trip_id)
             JOIN {_bin_intervals_sql("h")} h USING (trip_id))
SELECT lat_idx, lon_idx, hour_of_day, sum(part * micros / 1e6) AS cab_seconds, sum(part * trip_distance) AS miles,
       3600 * miles / cab_seconds AS mph
FROM shares WHERE part > 0 GROUP BY lat_idx, lon_idx, hour_of_day HAVING cab_seconds >= 0.5 - 1e-9"""


def _rollup_level_cte(level: int) -> str:
    spatial_columns = ", ".join(
        f"{name} // 2 AS {name}" for name in _INDEX_COLUMNS.split(", ")[:4]
    )
    return f"""level_{level} AS (
  SELECT {spatial_columns}, floor(t_idx / 4)::BIGINT AS t_idx, sum(cnt)::BIGINT AS cnt
  FROM (SELECT * FROM level_{level - 1} WHERE cnt < 5) GROUP BY ALL)"""


TRIP_PRIVACY_RELEASE = f"""
WITH {RIDES_CTES},
level_0 AS (
  SELECT {square()}, {square("dropoff", prefix="to_")},
         date_diff('hour', TIMESTAMP '2015-01-01', date_trunc('hour', pickup_ts)) AS t_idx, count(*) AS cnt
  FROM rides GROUP BY ALL),
{", ".join(map(_rollup_level_cte, range(1, 6)))}
{" UNION ALL ".join(f"SELECT {level} AS level, * FROM level_{level} WHERE cnt >= 5" for level in range(6))}"""
