"""DuckDB reference queries for the `inference` plans that can be expressed in SQL."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DAY_OF_STUDY,
    SCORED_CUBE,
    SCORED_WEEKS,
    Z_SCORE,
    dense,
    pairs,
    pickups,
    top_k_sql,
    scored,
)

HOTSPOT_PEAKS = f"""
WITH {SCORED_CUBE}, {pairs("scored", "z")},
peaks AS (
  SELECT {CELL_COLUMNS} FROM pairs WHERE a >= 1.96 GROUP BY ALL
  HAVING bool_and(a > b OR (a = b AND 9 * d_lat + 3 * d_lon + d_t >= 0)))
{top_k_sql(f"rank, {CELL_COLUMNS}, cnt, z", 68200, f"scored JOIN peaks USING ({CELL_COLUMNS})")}"""

LOCAL_MORAN_CLUSTERS = f"""
WITH {SCORED_CUBE}, standard AS (SELECT {CELL_COLUMNS}, cnt, (cnt - mean) / nullif(stddev, 0) AS own FROM scored),
{pairs("standard", "own")},
lags AS (SELECT {CELL_COLUMNS}, avg(b) AS spatial_lag FROM pairs WHERE steps > 0 GROUP BY ALL)
SELECT {CELL_COLUMNS}, cnt, spatial_lag, own * spatial_lag AS local_i,
       CASE WHEN own IS NOT NULL THEN if(own > 0, 'H', 'L') || if(spatial_lag > 0, 'H', 'L') END AS quadrant
FROM standard JOIN lags USING ({CELL_COLUMNS})"""

GLOBAL_AUTOCORRELATION = f"""
WITH {SCORED_CUBE}, {pairs("dense", reach=5)},
tally AS (
  SELECT 0 AS g, greatest(abs(d_lat), abs(d_lon), abs(d_t))::INT AS distance, a, b, count(*) AS k
  FROM pairs GROUP BY ALL),
whole AS (SELECT g, count(*) * var_pop(cnt) AS v, sum(cnt) ^ 2 - sum(cnt * cnt) AS products FROM dense GROUP BY g)
SELECT distance, sum(k)::BIGINT AS n_pairs,
       sum(n * k * (a - mean) * (b - mean) / nullif(v, 0)) / n_pairs AS moran_i,
       sum((n - 1) * k * (a - b) ^ 2 / nullif(v, 0)) / (2 * n_pairs) AS geary_c,
       sum(k * a * b / nullif(products, 0)) AS general_g
FROM tally JOIN moments USING (g) JOIN whole USING (g) WHERE distance > 0 GROUP BY distance"""

SPACE_TIME_SCAN = f"""
WITH {pickups(layer=DAY_OF_STUDY)}, {dense(181)},
strips AS (
  SELECT radius, {CELL_COLUMNS}, sum(cnt) OVER (PARTITION BY radius, t_idx) AS day_total,
         sum(cnt) OVER (PARTITION BY radius, t_idx, lat_idx ORDER BY lon_idx
                        ROWS BETWEEN radius PRECEDING AND radius FOLLOWING) AS s
  FROM (SELECT *, unnest([0, 1, 2]) AS radius FROM dense)),
boxes AS (
  SELECT radius, {CELL_COLUMNS}, day_total::DOUBLE AS day_total,
         sum(s::DOUBLE) OVER (PARTITION BY radius, t_idx, lon_idx ORDER BY lat_idx
                              ROWS BETWEEN radius PRECEDING AND radius FOLLOWING) AS s FROM strips),
series AS (
  SELECT radius, lat_idx, lon_idx, sum(s) AS place_total, list(s ORDER BY t_idx) AS own,
         list(day_total ORDER BY t_idx) AS everywhere, sum(day_total) AS total
  FROM boxes GROUP BY ALL HAVING place_total > 0),
weeks AS (
  SELECT * EXCLUDE (own, everywhere), own[t + 1:t + 7] AS own, everywhere[t + 1:t + 7] AS everywhere
  FROM (SELECT *, unnest(range(181)) AS t FROM series)),
windows AS (
  SELECT t, n_days, lat_idx, lon_idx, radius, total,
         list_sum(own[:n_days]) AS c, place_total * list_sum(everywhere[:n_days]) / total AS e
  FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS n_days FROM weeks) WHERE t + n_days <= 181)
SELECT DISTINCT ON (t) DATE '2015-01-01' + t::INT AS first_day, n_days, lat_idx, lon_idx, radius,
       c::BIGINT AS observed, e AS expected,
       c * ln(c / e) + CASE WHEN c < total THEN (total - c) * ln((total - c) / (total - e)) ELSE 0 END AS llr
FROM windows WHERE c > e ORDER BY llr DESC, radius, n_days, lat_idx, lon_idx"""

HOTSPOT_GRID_SENSITIVITY = f"""
WITH {pickups(size=0.005, layer="0")},
quarters AS (
  SELECT g, i::INT AS i, j::INT AS j, (i + g // 2) // 2 AS lat_idx, (j + g % 2) // 2 AS lon_idx, 0 AS t_idx
  FROM (SELECT id % 4 AS g, id // 440 AS i, id // 4 % 110 AS j FROM range(80 * 110 * 4) ids(id))),
shifted AS (
  SELECT q.g, q.lat_idx, q.lon_idx, q.t_idx, sum(cnt) AS cnt
  FROM quarters q JOIN counts c ON c.lat_idx = i AND c.lon_idx = j GROUP BY ALL),
{dense(1, "SELECT g, 40 + g // 2 AS n_lat, 55 + g % 2 AS n_lon FROM range(4) shifts(g)", "shifted")}, {scored()}
SELECT i AS lat_idx, j AS lon_idx, (count(*) FILTER (z >= 1.96))::INT AS hot_alignments,
       min(z) AS min_z, max(z) AS max_z
FROM quarters JOIN scored USING (g, {CELL_COLUMNS}) GROUP BY i, j HAVING hot_alignments > 0"""

HOTSPOT_EXTENTS = f"""
WITH {pickups(size=0.002, layer="0")}, {dense(1, "SELECT 0 AS g, 200 AS n_lat, 275 AS n_lon")}, {scored()},
{pairs("dense", reach=5)},
rings AS (
  SELECT 0 AS g, lat_idx, lon_idx, greatest(abs(d_lat), abs(d_lon))::INT AS reach, sum(b) AS s, count(*) AS c
  FROM pairs GROUP BY ALL),
nested AS (
  SELECT *, (sum(s) OVER w)::BIGINT AS nbr_sum, sum(c) OVER w AS nbr_cells FROM rings
  WINDOW w AS (PARTITION BY lat_idx, lon_idx ORDER BY reach))
SELECT DISTINCT ON (lat_idx, lon_idx) lat_idx, lon_idx, reach, nbr_sum, {Z_SCORE} AS z
FROM nested JOIN moments USING (g) WHERE z >= 1.96 ORDER BY z DESC, reach"""

HOTSPOT_HIT_RATES = f"""
WITH {SCORED_WEEKS}
SELECT DATE '2015-01-05' + 7 * now.t_idx AS week_start, count(*) FILTER (past.z >= 1.96) AS hot_squares,
       sum(now.cnt)::BIGINT AS pickups, sum(if(past.z >= 1.96, now.cnt, 0)) / sum(now.cnt) AS hit_rate,
       hit_rate / nullif(hot_squares / 2200, 0) AS lift
FROM scored now JOIN scored past USING (lat_idx, lon_idx) WHERE now.t_idx = past.t_idx + 1
GROUP BY now.t_idx HAVING sum(now.cnt) > 0"""
