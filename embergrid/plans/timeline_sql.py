"""DuckDB reference queries for the `timeline` analyses."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DAY_OF_STUDY,
    SCORED_DAYS,
    SCORED_WEEKS,
    WEEK_OF_STUDY,
    dense,
    pickups,
    top_k_sql,
    scored,
)

HOTSPOTS_ROLLING_WINDOW = f"""
WITH {pickups(layer=DAY_OF_STUDY)},
windowed AS (
  SELECT t_idx - place AS g, lat_idx, lon_idx, place AS t_idx, cnt
  FROM (SELECT *, unnest(range(31)) AS place FROM counts)),
{dense(groups="SELECT unnest(range(151)) AS g, 40 AS n_lat, 55 AS n_lon", counts="windowed")}, {scored()}
{top_k_sql(f"DATE '2015-01-31' + g::INT AS end_day, rank, {CELL_COLUMNS}, z")}"""

EMERGING_HOTSPOTS = f"""
WITH {SCORED_WEEKS},
hot AS (
  SELECT lat_idx, lon_idx, count(*)::INT AS hot_weeks, min(t_idx) AS first_week, max(t_idx) AS last_week
  FROM scored WHERE z >= 1.96 GROUP BY ALL),
trends AS (
  SELECT lat_idx, lon_idx, coalesce(sum(sign(b.z - a.z)), 0)::INT AS trend
  FROM scored a JOIN scored b USING (lat_idx, lon_idx) WHERE a.t_idx < b.t_idx GROUP BY ALL)
SELECT lat_idx, lon_idx, hot_weeks, trend,
       CASE WHEN last_week != 24 THEN 'former' WHEN hot_weeks = 1 THEN 'new'
            WHEN hot_weeks < 23 THEN if(first_week + hot_weeks = 25, 'consecutive', 'sporadic')
            WHEN trend >= 85 THEN 'intensifying' WHEN trend <= -85 THEN 'diminishing' ELSE 'persistent' END AS category
FROM hot JOIN trends USING (lat_idx, lon_idx)"""

HOTSPOT_EPISODES = f"""
WITH {SCORED_DAYS},
runs AS (
  SELECT *, DATE '2015-01-01' + t_idx AS day,
         count(*) FILTER (z < 1.96 OR z IS NULL) OVER (PARTITION BY lat_idx, lon_idx ORDER BY t_idx) AS cold_days
  FROM scored)
SELECT lat_idx, lon_idx, min(day) AS first_day, max(day) AS last_day, sum(cnt)::BIGINT AS pickups, max(z) AS peak_z
FROM runs WHERE z >= 1.96 GROUP BY lat_idx, lon_idx, cold_days"""

HOTSPOT_PERIOD_CHANGE = f"""
WITH {pickups(layer="4 * (year(pickup_ts) - 2015) + quarter(pickup_ts) - 1")}, {dense(2)}, {scored(by_layer=True)}
SELECT lat_idx, lon_idx, a.cnt AS cnt_before, b.cnt AS cnt_after, a.z AS z_before, b.z AS z_after,
       if(a.z >= 1.96, if(b.z >= 1.96, 'kept', 'lost'), 'gained') AS status
FROM scored a JOIN scored b USING (lat_idx, lon_idx)
WHERE a.t_idx = 0 AND b.t_idx = 1 AND (a.z >= 1.96 OR b.z >= 1.96)"""

DEMAND_TRENDS = f"""
WITH {pickups(layer=WEEK_OF_STUDY)}, {dense(25)},
trends AS (
  SELECT lat_idx, lon_idx, sum(sign(b.cnt - a.cnt))::INT AS trend,
         median((b.cnt - a.cnt) / (b.t_idx - a.t_idx)) AS slope
  FROM dense a JOIN dense b USING (lat_idx, lon_idx) WHERE a.t_idx < b.t_idx GROUP BY ALL),
variances AS (
  SELECT lat_idx, lon_idx, (25 * 24 * 55 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
  FROM (SELECT lat_idx, lon_idx, cnt, count(*) AS t FROM dense GROUP BY ALL) GROUP BY ALL HAVING max(cnt) > 0)
SELECT lat_idx, lon_idx, trend, if(v = 0, 0, (trend - sign(trend)) / sqrt(v)) AS trend_z, slope
FROM trends JOIN variances USING (lat_idx, lon_idx)"""

DEMAND_ANOMALIES = f"""
WITH {pickups(layer=DAY_OF_STUDY)}, {dense(181)},
history AS (
  SELECT *, median(cnt) OVER (PARTITION BY lat_idx, lon_idx, t_idx % 7 ORDER BY t_idx
                              ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline FROM dense)
SELECT lat_idx, lon_idx, DATE '2015-01-01' + t_idx AS pickup_date, cnt, baseline,
       (cnt - baseline) / sqrt(baseline + 1) AS score
FROM history WHERE t_idx >= 28 AND abs(score) >= 4"""
