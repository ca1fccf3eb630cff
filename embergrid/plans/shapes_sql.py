"""DuckDB reference queries for the `shapes` analyses that can be expressed in SQL."""

from embergrid.plans.study_sql import dense, metres, pairs, pickups, scored

DEMAND_BASINS = f"""
WITH RECURSIVE {pickups(size=0.002, layer="0")}, {dense(1, "SELECT 0 AS g, 200 AS n_lat, 275 AS n_lon")}, {scored()},
{pairs("blocks", "nbr_sum")},
pointers AS MATERIALIZED (
  SELECT DISTINCT ON (lat_idx, lon_idx) lat_idx AS peak_lat_idx, lon_idx AS peak_lon_idx, d_lat, d_lon, steps
  FROM pairs ORDER BY b DESC, d_lat, d_lon),
walks AS (
  SELECT lat_idx, lon_idx, cnt, lat_idx AS peak_lat_idx, lon_idx AS peak_lon_idx, 0 AS moves FROM counts UNION ALL
  SELECT lat_idx, lon_idx, cnt, peak_lat_idx + d_lat::INT, peak_lon_idx + d_lon::INT, moves + 1
  FROM walks JOIN pointers USING (peak_lat_idx, peak_lon_idx) WHERE steps > 0)
SELECT DISTINCT ON (lat_idx, lon_idx) * FROM walks ORDER BY moves DESC"""

KERNEL_DENSITY_SURFACE = f"""
WITH {pickups(size=0.001)},
reached AS (
  SELECT (lat_idx + k // 11 - 5)::INT AS i, (lon_idx + k % 11 - 5)::INT AS j,
         {metres("pickup_lat - (40.5005e0 + 0.001e0 * i)", "pickup_lon - (-74.2495e0 + 0.001e0 * j)")} AS d
  FROM (SELECT pickup_lat, pickup_lon, lat_idx, lon_idx, unnest(range(121)) AS k FROM pickups))
SELECT i AS lat_idx, j AS lon_idx, count(*) AS pickups, sum(3 / (pi() * 0.09) * (1 - (d / 300) ^ 2) ^ 2) AS density
FROM reached WHERE d < 300 AND i BETWEEN 0 AND 399 AND j BETWEEN 0 AND 549 GROUP BY ALL HAVING density >= 0.01"""
