"""DuckDB reference queries for the `variants` analyses."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DAY_OF_MONTH,
    DAY_OF_STUDY,
    DISTINCT_TRIPS,
    ZONED_PICKUPS,
    Z_SCORE,
    dense,
    inside,
    pairs,
    pickups,
    top_k_sql,
    scored,
    square,
    zone_of,
)


def _summary_stats_sql(table: str, value_col: str = "cnt") -> str:
    return f"""(SELECT count(*) FROM {table}) AS n, (SELECT avg({value_col}) FROM {table}) AS mean,
               (SELECT stddev_pop({value_col}) FROM {table}) AS stddev"""


HOTSPOTS_CUSTOM_GRID = f"""
WITH specs AS MATERIALIZED (
  SELECT *, spec_id AS g, greatest(1, ceil((lat_max - lat_min) / cell_size - 1e-9))::BIGINT AS n_lat,
         greatest(1, ceil((lon_max - lon_min) / cell_size - 1e-9))::BIGINT AS n_lon
  FROM grid_specs WHERE isfinite(lat_min + lat_max + lon_min + lon_max + cell_size)
                    AND lat_max > lat_min AND lon_max > lon_min AND cell_size > 0 AND top_k > 0),
counts AS (
  SELECT g, least(floor((pickup_lat - lat_min) / cell_size), n_lat - 1) AS lat_idx,
         least(floor((pickup_lon - lon_min) / cell_size), n_lon - 1) AS lon_idx,
         {DAY_OF_MONTH} AS t_idx, count(*) AS cnt
  FROM trips JOIN specs ON pickup_lat BETWEEN lat_min AND lat_max AND pickup_lon BETWEEN lon_min AND lon_max
  GROUP BY ALL),
{dense(groups="SELECT g, n_lat, n_lon FROM specs")}, {scored()},
best AS ({top_k_sql(f"spec_id, rank, {CELL_COLUMNS}, cnt, z", "top_k", "scored JOIN specs USING (g)")})
SELECT * REPLACE (lat_idx::BIGINT AS lat_idx, lon_idx::BIGINT AS lon_idx) FROM best"""

HOTSPOTS_CLEANED = f"""
WITH versions AS (
  SELECT *, 'raw' AS version FROM trips UNION ALL
  SELECT *, 'clean' FROM {DISTINCT_TRIPS}
  WHERE dropoff_ts BETWEEN pickup_ts + INTERVAL 1 MINUTE AND pickup_ts + INTERVAL 6 HOUR
    AND trip_distance > 0 AND trip_distance <= 200 AND fare_cents > 0),
{pickups("versions", group="version")},
{dense(groups="SELECT unnest(['raw', 'clean']) AS g, 40 AS n_lat, 55 AS n_lon")}, {scored()},
ranks AS ({top_k_sql(f"g, rank, {CELL_COLUMNS}, z", 68200)})
SELECT a.rank, {CELL_COLUMNS}, a.z, b.rank AS raw_rank, b.z AS raw_z
FROM ranks a JOIN ranks b USING ({CELL_COLUMNS}) WHERE a.g = 'clean' AND b.g = 'raw' AND a.rank <= 50"""

HOTSPOTS_FINE_GRID = f"""
WITH dated AS (SELECT * FROM trips WHERE {DAY_OF_STUDY} BETWEEN 0 AND 180),
{pickups("dated", 0.001, f"24 * ({DAY_OF_STUDY}) + hour(pickup_ts)")},
seeds AS (SELECT {CELL_COLUMNS}, cnt FROM counts UNION ALL SELECT 0, 0, unnest(range(50)), 0),
copies AS (
  SELECT (lat_idx + step // 9 - 1)::INT AS lat_idx, (lon_idx + step // 3 % 3 - 1)::INT AS lon_idx,
         (t_idx + step % 3 - 1)::INT AS t_idx, cnt, step = 13 AS is_own
  FROM (SELECT *, unnest(range(27)) AS step FROM seeds)),
blocks AS (
  SELECT 0 AS g, {CELL_COLUMNS}, sum(cnt * is_own::INT)::BIGINT AS cnt, sum(cnt)::BIGINT AS nbr_sum,
         if(lat_idx IN (0, 399), 2, 3) * if(lon_idx IN (0, 549), 2, 3) * if(t_idx IN (0, 4343), 2, 3) AS nbr_cells
  FROM copies WHERE lat_idx BETWEEN 0 AND 399 AND lon_idx BETWEEN 0 AND 549 AND t_idx BETWEEN 0 AND 4343
  GROUP BY {CELL_COLUMNS}),
moments AS (
  SELECT 0 AS g, 400e0 * 550 * 4344 AS n, sum(cnt) / n AS mean, sqrt(sum(cnt * cnt) / n - mean * mean) AS stddev
  FROM seeds),
scored AS (SELECT *, {Z_SCORE} AS z FROM blocks JOIN moments USING (g))
{top_k_sql(f"rank, {CELL_COLUMNS}, cnt, nbr_sum, z")}"""

HOTSPOTS_DROPOFF_PASSENGERS = f"""
WITH counts AS (
  SELECT 0 AS g, {square("dropoff")}, day(dropoff_ts) - 1 AS t_idx, sum(passenger_count) AS cnt
  FROM trips WHERE {inside("dropoff")} AND passenger_count BETWEEN 1 AND 9 GROUP BY ALL),
{dense()}, {scored()} {top_k_sql(f"rank, {CELL_COLUMNS}, cnt AS passengers, z")}"""

HOTSPOTS_HOUR_OF_WEEK = f"""
WITH {pickups(layer="24 * (isodow(pickup_ts) - 1) + hour(pickup_ts)")}, {dense(168)}, {scored(wrap_at=168)}
{top_k_sql(f"rank, {CELL_COLUMNS}, cnt, z")}"""

HOTSPOTS_PER_FLEET = f"""
WITH {pickups(group="fleet_id")},
{dense(groups="SELECT DISTINCT g, 40 AS n_lat, 55 AS n_lon FROM counts WHERE g IS NOT NULL")}, {scored()}
{top_k_sql(f"g AS fleet_id, rank, {CELL_COLUMNS}, cnt, z")}"""

HOTSPOTS_DISTANCE_WEIGHTED = f"""
WITH {pickups()}, {dense()}, {pairs("dense", reach=2)},
sums AS (
  SELECT 0 AS g, {CELL_COLUMNS}, sum(0.5 ^ steps * b) AS wx, sum(0.5 ^ steps) AS w, sum(0.25 ^ steps) AS ww, {_summary_stats_sql("dense")}
  FROM pairs GROUP BY {CELL_COLUMNS}),
scored AS (SELECT *, (wx - mean * w) / nullif(stddev * sqrt((n * ww - w * w) / (n - 1)), 0) AS z FROM sums)
{top_k_sql(f"rank, {CELL_COLUMNS}, z")}"""

HOTSPOTS_LAND_MASK = f"""
WITH {pickups()}, {dense()},
centred AS (SELECT *, 40.505e0 + 0.01e0 * lat_idx AS lat, -74.245e0 + 0.01e0 * lon_idx AS lon FROM dense),
{zone_of("SELECT lat, lon FROM centred")},
kept AS (SELECT {CELL_COLUMNS}, cnt FROM centred JOIN zone_of USING (lat, lon)), {pairs("kept")},
sums AS (
  SELECT 0 AS g, {CELL_COLUMNS}, count(*) AS nbr_cells, sum(b) AS nbr_sum, {_summary_stats_sql("kept")} FROM pairs GROUP BY {CELL_COLUMNS}),
scored AS (SELECT *, {Z_SCORE} AS z FROM sums)
{top_k_sql(f"rank, {CELL_COLUMNS}, nbr_cells, n AS n_cells, z")}"""

HOTSPOTS_HEX_GRID = f"""
WITH {pickups()},
hexagons AS (
  SELECT id // 94 AS hex_row, id % 94 AS hex_col,
         500e0 * hex_col + 250 * (hex_row % 2) AS cx, 250 * sqrt(3) * hex_row AS cy FROM range(104 * 94) ids(id)),
placed AS (
  SELECT 84400 * (pickup_lon + 74.25e0) AS x, 111000 * (pickup_lat - 40.5e0) AS y, t_idx, count(*) AS cnt
  FROM pickups GROUP BY ALL),
nearest AS (
  SELECT DISTINCT ON (x, y, t_idx) * FROM placed JOIN hexagons ON cy BETWEEN y - 300 AND y + 300 AND abs(x - cx) < 300
  ORDER BY (x - cx) ^ 2 + (y - cy) ^ 2, hex_row, hex_col),
hex_counts AS (SELECT 0 AS g, hex_row AS lat_idx, hex_col AS lon_idx, t_idx, sum(cnt) AS cnt FROM nearest GROUP BY ALL),
{dense(groups="SELECT 0 AS g, 104 AS n_lat, 94 AS n_lon", counts="hex_counts")}, {pairs("dense")},
sums AS (
  SELECT 0 AS g, {CELL_COLUMNS}, max(a) AS cnt, count(*) AS nbr_cells, sum(b) AS nbr_sum, {_summary_stats_sql("dense")} FROM pairs
  WHERE (500 * d_lon + 250 * ((lat_idx + d_lat) % 2 - lat_idx % 2)) ^ 2 + 3 * (250 * d_lat) ^ 2 <= 500 ^ 2
  GROUP BY {CELL_COLUMNS}),
scored AS (SELECT *, {Z_SCORE} AS z FROM sums)
{top_k_sql("rank, lat_idx AS hex_row, lon_idx AS hex_col, t_idx, cnt, z")}"""

NET_FLOW_SPOTS = f"""
WITH ends AS (
  SELECT {square()}, hour(pickup_ts) AS t_idx, 1 AS change FROM trips WHERE {inside()} UNION ALL
  SELECT {square("dropoff")}, hour(dropoff_ts), -1 FROM trips WHERE {inside("dropoff")}),
counts AS (SELECT 0 AS g, {CELL_COLUMNS}, sum(change) AS cnt FROM ends GROUP BY ALL), {dense(24)}, {scored(wrap_at=24)}
{top_k_sql(f"'shortage' AS side, rank, {CELL_COLUMNS}, cnt AS net, z")} UNION ALL
{top_k_sql(f"'surplus', rank, {CELL_COLUMNS}, cnt, -z", source="(SELECT * REPLACE (-z AS z) FROM scored)")}"""

TIP_RATE_SPOTS = f"""
WITH {pickups(layer="0")},
rates AS (
  SELECT {CELL_COLUMNS}, count(*) AS cnt, sum(tip_cents) / sum(fare_cents) AS tip_rate FROM pickups
  WHERE lower(trim(payment_type, ' ')) = 'card' AND fare_cents BETWEEN 1 AND 100000 AND tip_cents >= 0 GROUP BY ALL),
{pairs("rates", "tip_rate")},
sums AS (
  SELECT {CELL_COLUMNS}, count(*) AS nbr_cells, sum(b) AS nbr_sum, {_summary_stats_sql("rates", "tip_rate")} FROM pairs GROUP BY {CELL_COLUMNS})
SELECT lat_idx, lon_idx, cnt, tip_rate, {Z_SCORE} AS z FROM rates JOIN sums USING ({CELL_COLUMNS})"""

ZONE_HOTSPOTS = f"""
WITH {ZONED_PICKUPS},
tally AS (SELECT zone_id, zone_name, count(trip_id) AS cnt FROM zones LEFT JOIN zoned USING (zone_id) GROUP BY ALL),
vertices AS (SELECT zone_id, unnest(ring) AS vertex FROM zones),
borders AS (SELECT DISTINCT a.zone_id, b.zone_id AS other FROM vertices a JOIN vertices b USING (vertex)),
sums AS (
  SELECT borders.zone_id, count(*) AS nbr_cells, sum(cnt) AS nbr_sum, {_summary_stats_sql("tally")}
  FROM borders JOIN tally ON tally.zone_id = other GROUP BY borders.zone_id)
SELECT zone_id, zone_name, cnt, nbr_cells AS nbr_zones, {Z_SCORE} AS z FROM tally JOIN sums USING (zone_id)"""
