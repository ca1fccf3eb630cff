"""DuckDB reference queries for the `movement` plans that can be expressed in SQL."""

from embergrid.plans.study_sql import dense, inside, pickups, scored, square

HOTSPOT_DESTINATIONS = f"""
WITH {pickups(layer="0")}, {dense(1)}, {scored()},
flows AS (
  SELECT lat_idx, lon_idx, {square("dropoff", prefix="to_")}, count(*) AS cnt
  FROM pickups JOIN scored USING (lat_idx, lon_idx) WHERE z >= 1.96 AND {inside("dropoff")} GROUP BY ALL)
SELECT lat_idx, lon_idx,
       (row_number() OVER (PARTITION BY lat_idx, lon_idx ORDER BY cnt DESC, to_lat_idx, to_lon_idx))::INT AS rank,
       to_lat_idx, to_lon_idx, cnt, cnt / sum(cnt) OVER (PARTITION BY lat_idx, lon_idx) AS share
FROM flows QUALIFY rank <= 5"""
