"""DuckDB reference queries that compute the final results of the `replays` streams in batch."""

from embergrid.plans.study_sql import (
    DISTINCT_TRIPS,
    LABEL_COLUMNS,
    SCORED_LINES,
    ZONED_PICKUPS,
    inside,
    pickups,
    top_k_sql,
    square,
)

_HOURLY_COUNTS_CTES = f"""{pickups(DISTINCT_TRIPS)},
hours AS (
  SELECT lat_idx, lon_idx, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS cnt FROM pickups GROUP BY ALL)"""

STREAM_FILE_HOTSPOTS = (
    f"WITH {SCORED_LINES} {top_k_sql(f'rank, {LABEL_COLUMNS}, t_idx, z')}"
)

STREAM_HOURLY_COUNTS = f"WITH {_HOURLY_COUNTS_CTES} SELECT * FROM hours"

STREAM_BUSIEST_SQUARES = f"""
WITH {pickups()},
windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(back) AS window_start, lat_idx, lon_idx,
         count(*) AS cnt
  FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM pickups) GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, lat_idx, lon_idx))::INT AS rank,
       lat_idx, lon_idx, cnt
FROM windows QUALIFY rank <= 3"""

STREAM_SURGE_ALERTS = f"""
WITH RECURSIVE {_HOURLY_COUNTS_CTES},
tested AS (
  SELECT *, (sum(cnt) OVER (PARTITION BY lat_idx, lon_idx ORDER BY hour_start
                            RANGE INTERVAL 24 HOUR PRECEDING) - cnt)::BIGINT AS prior_cnt FROM hours),
surges AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY lat_idx, lon_idx ORDER BY hour_start) AS nth
  FROM tested WHERE cnt >= 5 AND cnt > prior_cnt),
walk AS (
  SELECT *, hour_start AS last_alert FROM surges WHERE nth = 1 UNION ALL
  SELECT s.*, if(s.hour_start > last_alert + INTERVAL 6 HOUR, s.hour_start, last_alert)
  FROM walk w JOIN surges s ON s.lat_idx = w.lat_idx AND s.lon_idx = w.lon_idx AND s.nth = w.nth + 1)
SELECT lat_idx, lon_idx, hour_start, cnt, prior_cnt FROM walk WHERE hour_start = last_alert"""

STREAM_PICKUP_BURSTS = f"""
WITH {pickups()},
gaps AS (
  SELECT *, pickup_ts > lag(pickup_ts) OVER (PARTITION BY lat_idx, lon_idx ORDER BY pickup_ts) + INTERVAL 10 MINUTE
            AS starts FROM pickups),
bursts AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY lat_idx, lon_idx ORDER BY pickup_ts) AS nth FROM gaps)
SELECT lat_idx, lon_idx, min(pickup_ts) AS first_ts, max(pickup_ts) AS last_ts, count(*) AS cnt
FROM bursts GROUP BY lat_idx, lon_idx, nth HAVING count(*) >= 3"""

STREAM_DAILY_CLOSE = f"""
WITH {pickups(DISTINCT_TRIPS)},
overdue AS (SELECT *, epoch_us(uploaded_ts) - epoch_us(pickup_ts::DATE + INTERVAL 26 HOUR) AS micros FROM pickups)
SELECT pickup_ts::DATE AS pickup_date, count(*) FILTER (micros <= 0) AS on_time, count(*) FILTER (micros > 0) AS late,
       max(micros // 1000000) FILTER (micros > 0) AS max_late_seconds
FROM overdue GROUP BY ALL"""

STREAM_ZONE_DEMAND = f"""
WITH {ZONED_PICKUPS}
SELECT zone_id, pickup_ts::DATE AS pickup_date, zone_name, count(*) AS cnt
FROM zoned JOIN zones USING (zone_id) GROUP BY ALL"""

STREAM_NEXT_FARE_WAIT = f"""
WITH {pickups(DISTINCT_TRIPS)},
dropoffs AS MATERIALIZED (
  SELECT trip_id, dropoff_ts, {square("dropoff")}
  FROM {DISTINCT_TRIPS} WHERE dropoff_ts IS NOT NULL AND {inside("dropoff")}),
waits AS (
  SELECT d.trip_id, d.lat_idx, d.lon_idx, min(epoch_us(p.pickup_ts) - epoch_us(d.dropoff_ts)) / 1e6 AS wait
  FROM dropoffs d LEFT JOIN pickups p ON p.lat_idx = d.lat_idx AND p.lon_idx = d.lon_idx AND p.trip_id != d.trip_id
   AND p.pickup_ts > d.dropoff_ts AND p.pickup_ts <= d.dropoff_ts + INTERVAL 1800 SECOND
  GROUP BY ALL)
SELECT lat_idx, lon_idx, count(*) AS dropoffs, count(wait) AS matched, avg(wait) AS mean_wait_seconds
FROM waits GROUP BY ALL"""
