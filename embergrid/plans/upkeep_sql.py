"""DuckDB reference queries that compute the `upkeep` results from scratch instead of incrementally."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DISTINCT_TRIPS,
    dense,
    pickups,
    scored,
)

_AMENDED_CTES = f"""
latest AS (SELECT DISTINCT ON (trip_id) * FROM trip_amendments ORDER BY amended_ts DESC, amendment_id DESC),
original AS (SELECT trip_id, pickup_ts, pickup_lon, pickup_lat, 'original' AS status FROM {DISTINCT_TRIPS}),
amended AS (
  SELECT * FROM original WHERE trip_id NOT IN (SELECT trip_id FROM latest) UNION ALL
  SELECT trip_id, pickup_ts, pickup_lon, pickup_lat, if(trip_id IN (SELECT trip_id FROM trips), 'amended', 'added')
  FROM latest WHERE NOT is_void)"""

CUBE_INCREMENTAL_LOAD = f"""
WITH {pickups(DISTINCT_TRIPS, group="date_trunc('month', uploaded_ts)::DATE")}
SELECT lat_idx, lon_idx, pickup_ts::DATE AS pickup_date, count(*) AS cnt,
       count(DISTINCT g)::INT AS batches, max(g) AS last_batch
FROM pickups GROUP BY ALL"""

TRIPS_APPLY_AMENDMENTS = f"WITH {_AMENDED_CTES} SELECT * FROM amended"

CUBE_APPLY_AMENDMENTS = f"""
WITH {_AMENDED_CTES}, versions AS (SELECT *, 1 AS version FROM original UNION ALL SELECT *, 2 FROM amended),
{pickups("versions", group="version")},
{dense(groups="SELECT unnest([1, 2]) AS g, 40 AS n_lat, 55 AS n_lon")}, {scored()}
SELECT {CELL_COLUMNS}, a.cnt AS cnt_before, b.cnt AS cnt_after, b.z
FROM scored a JOIN scored b USING ({CELL_COLUMNS}) WHERE a.g = 1 AND b.g = 2 AND a.cnt != b.cnt"""

TRIP_STORE_EXTRACTS = f"""
SELECT spec_id, date_trunc('month', pickup_ts)::DATE AS pickup_month, count(*) AS pickups,
       min(pickup_ts) AS first_ts, max(pickup_ts) AS last_ts
FROM {DISTINCT_TRIPS} JOIN grid_specs
  ON pickup_lat BETWEEN lat_min AND lat_max AND pickup_lon BETWEEN lon_min AND lon_max
WHERE pickup_ts IS NOT NULL AND isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
GROUP BY ALL"""
