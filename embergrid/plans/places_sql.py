"""DuckDB reference queries for the `places` plans that can be expressed in SQL."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DISTINCT_TRIPS,
    SCORED_CUBE,
    metres,
    pickups,
    top_k_sql,
)

PICKUP_NEIGHBOR_COUNTS = f"""
WITH {pickups(DISTINCT_TRIPS)},
near AS (
  SELECT a.trip_id, {metres("a.pickup_lat - b.pickup_lat", "a.pickup_lon - b.pickup_lon")} AS d
  FROM pickups a JOIN pickups b
    ON b.pickup_ts BETWEEN a.pickup_ts - INTERVAL 300 SECOND AND a.pickup_ts + INTERVAL 300 SECOND
  WHERE a.trip_id != b.trip_id AND d <= 100)
SELECT trip_id, count(d) AS neighbors, min(d) AS nearest_m FROM pickups LEFT JOIN near USING (trip_id) GROUP BY ALL"""

NEAREST_STAND_DEMAND = f"""
WITH {pickups()}, stands AS (SELECT * FROM taxi_stands WHERE isfinite(lat) AND isfinite(lon)),
best AS MATERIALIZED (
  SELECT (SELECT min({{'d': {metres("pickup_lat - lat", "pickup_lon - lon")}, 'id': stand_id}}) FROM stands) AS stand
  FROM pickups),
served AS (SELECT stand.id AS stand_id, stand.d FROM best)
SELECT stand_id, count(d) AS pickups, avg(d) AS mean_m, max(d) AS max_m
FROM stands LEFT JOIN served USING (stand_id) GROUP BY ALL"""

STUCK_GPS_POINTS = f"""
WITH {pickups(DISTINCT_TRIPS, 0.001, "0")}
SELECT pickup_lat, pickup_lon, count(*) AS pickups, cnt AS square_pickups,
       count(DISTINCT pickup_ts::DATE) AS active_days, count(DISTINCT fleet_id) AS fleets
FROM pickups JOIN counts USING ({CELL_COLUMNS}) GROUP BY pickup_lat, pickup_lon, cnt HAVING count(*) >= greatest(5, cnt / 2)"""

HOTSPOT_TRIP_PROFILE = f"""
WITH {SCORED_CUBE}, best AS ({top_k_sql(f"rank, {CELL_COLUMNS}")}),
members AS (
  SELECT rank, fleet_id, fare_cents, hour(pickup_ts)::INT AS hour FROM best b JOIN pickups p
    ON abs(b.lat_idx - p.lat_idx) <= 1 AND abs(b.lon_idx - p.lon_idx) <= 1 AND abs(b.t_idx - p.t_idx) <= 1),
hours AS (
  SELECT DISTINCT ON (rank) rank, hour AS peak_hour FROM members GROUP BY rank, hour ORDER BY count(*) DESC, hour)
SELECT rank, {CELL_COLUMNS}, count(hour) AS pickups, count(DISTINCT fleet_id) AS fleets,
       median(fare_cents) FILTER (fare_cents > 0) AS median_fare_cents, peak_hour
FROM best LEFT JOIN members USING (rank) LEFT JOIN hours USING (rank) GROUP BY ALL"""
