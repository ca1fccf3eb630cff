"""DuckDB SQL fragments, mostly common table expressions (CTEs), shared by the reference queries.

These fragments compute neighbourhood sums with window frames over the dense cube, whereas the library scatters
sparse counts to neighbouring cells. The two implementations are independent, so matching results validate both.
"""

CELL_COLUMNS = "lat_idx, lon_idx, t_idx"
LABEL_COLUMNS = "lat_idx + 4050 AS lat_label, lon_idx - 7425 AS lon_label"
DAY_OF_MONTH = "day(pickup_ts) - 1"
DAY_OF_STUDY = "pickup_ts::DATE - DATE '2015-01-01'"
WEEK_OF_STUDY = "floor((pickup_ts::DATE - DATE '2015-01-05') / 7)"
DISTINCT_TRIPS = "(SELECT DISTINCT ON (trip_id) * FROM trips)"
Z_SCORE = "(nbr_sum - mean * nbr_cells) / nullif(stddev * sqrt((n * nbr_cells - nbr_cells ^ 2) / nullif(n - 1, 0)), 0)"

LINES_CTES = r"""
fields AS (
  SELECT file_name, line, trim(f[2], ' ') AS raw_ts, trim(f[6], ' ') AS raw_lon, trim(f[7], ' ') AS raw_lat,
         regexp_extract(raw_ts, '^(\d{4})[-/](\d\d?)[-/](\d\d?)(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?$',
                        ['y', 'm', 'd', 'h', 'i', 's', 'f']) AS t
  FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines)),
typed AS (
  SELECT *, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN' AS number,
         CASE WHEN t.y > '0000' AND lpad(t.h, 2, '0') < '24' AND t.i < '60' AND t.s < '60' THEN try_cast(
           concat(t.y, '-', t.m, '-', t.d, ' ', lpad(t.h, 2, '0'), ':', lpad(t.i, 2, '0'), ':', lpad(t.s, 2, '0'),
                  '.', rpad(t.f, 6, '0')) AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(raw_lon, number) THEN try_cast(raw_lon AS DOUBLE) END AS pickup_lon,
         CASE WHEN regexp_full_match(raw_lat, number) THEN try_cast(raw_lat AS DOUBLE) END AS pickup_lat
  FROM fields),
valid_lines AS (
  SELECT * FROM typed WHERE pickup_ts IS NOT NULL AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL)"""


def inside(endpoint: str = "pickup") -> str:
    """Build a predicate that checks whether a trip endpoint is inside the study area."""
    return f"({endpoint}_lat BETWEEN 40.5e0 AND 40.9e0 AND {endpoint}_lon BETWEEN -74.25e0 AND -73.7e0)"


def square(endpoint: str = "pickup", size: float = 0.01, prefix: str = "") -> str:
    """Build the `lat_idx` and `lon_idx` column expressions for a trip endpoint."""
    return f"""floor(({endpoint}_lat - 40.5e0) / {size}e0)::INT AS {prefix}lat_idx,
               floor(({endpoint}_lon + 74.25e0) / {size}e0)::INT AS {prefix}lon_idx"""


def metres(d_lat: str, d_lon: str) -> str:
    """Build an expression that converts latitude and longitude offsets in degrees to a distance in metres."""
    return f"sqrt((111000 * ({d_lat})) ^ 2 + (84400 * ({d_lon})) ^ 2)"


def pickups(
    source: str = "trips",
    size: float = 0.01,
    layer: str = DAY_OF_MONTH,
    group: str = "0",
) -> str:
    """Build the `pickups` CTE, with cell indices and group key `g`, and the per-cell `counts` CTE."""
    return f"""
pickups AS (
  SELECT *, {square(size=size)}, ({layer})::INT AS t_idx, {group} AS g
  FROM {source} WHERE pickup_ts IS NOT NULL AND {inside()}),
counts AS (SELECT g, {CELL_COLUMNS}, count(*) AS cnt FROM pickups GROUP BY ALL)"""


def dense(
    n_layers: int = 31,
    groups: str = "SELECT 0 AS g, 40 AS n_lat, 55 AS n_lon",
    counts: str = "counts",
) -> str:
    """Build the `dense` CTE: zero-filled counts for each group's full cube. Counts outside the time axis are dropped."""
    return f"""
dense AS (
  SELECT g, lat_idx::INT AS lat_idx, lon_idx::INT AS lon_idx, t_idx::INT AS t_idx, coalesce(cnt, 0)::BIGINT AS cnt
  FROM (SELECT *, unnest(range({n_layers})) AS t_idx FROM (
        SELECT *, unnest(range(n_lon)) AS lon_idx FROM (SELECT *, unnest(range(n_lat)) AS lat_idx FROM ({groups}))))
  LEFT JOIN {counts} USING (g, {CELL_COLUMNS}))"""


def scored(by_layer: bool = False, wrap_at: int | None = None) -> str:
    """Build the `scored` CTE: Gi* z-scores of `dense` per group, or per group and time layer if `by_layer` is set."""
    window_frame = "RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    group_keys = "g, t_idx" if by_layer else "g"
    wrap_offsets = f"[-{wrap_at}, 0, {wrap_at}]" if wrap_at else "[0]"
    return f"""
over_time AS (
  SELECT g, {CELL_COLUMNS}, cnt, sum(cnt) OVER w AS s, count(*) OVER w AS c
  FROM (SELECT *, unnest({wrap_offsets}) AS lap FROM dense)
  WINDOW w AS (PARTITION BY {group_keys}, lat_idx, lon_idx ORDER BY t_idx + lap {window_frame}) QUALIFY lap = 0),
over_lon AS (
  SELECT g, {CELL_COLUMNS}, cnt, sum(s) OVER w AS s, sum(c) OVER w AS c FROM over_time
  WINDOW w AS (PARTITION BY g, lat_idx, t_idx ORDER BY lon_idx {window_frame})),
blocks AS (
  SELECT g, {CELL_COLUMNS}, cnt, (sum(s) OVER w)::BIGINT AS nbr_sum, (sum(c) OVER w)::BIGINT AS nbr_cells FROM over_lon
  WINDOW w AS (PARTITION BY g, lon_idx, t_idx ORDER BY lat_idx {window_frame})),
moments AS (
  SELECT {group_keys}, count(*)::DOUBLE AS n, sum(cnt)::BIGINT AS total, total / n AS mean,
         sqrt(sum(cnt * cnt) / n - mean * mean) AS stddev FROM dense GROUP BY {group_keys}),
scored AS (SELECT *, {Z_SCORE} AS z FROM blocks JOIN moments USING ({group_keys}))"""


def pairs(table: str, value_col: str = "cnt", reach: int = 1) -> str:
    """Build the `pairs` CTE: a self-join of each cell of `table` (value `a`) to all cells within `reach` (value `b`)."""
    width = 2 * reach + 1
    return f"""
pairs AS (
  SELECT x.lat_idx, x.lon_idx, x.t_idx, x.{value_col} AS a, y.{value_col} AS b, d_lat, d_lon, d_t,
         abs(d_lat) + abs(d_lon) + abs(d_t) AS steps
  FROM (SELECT *, k // {width**2} - {reach} AS d_lat, k // {width} % {width} - {reach} AS d_lon,
               k % {width} - {reach} AS d_t FROM (SELECT *, unnest(range({width**3})) AS k FROM {table})) x
  JOIN {table} y ON y.lat_idx = x.lat_idx + d_lat AND y.lon_idx = x.lon_idx + d_lon AND y.t_idx = x.t_idx + d_t)"""


def top_k_sql(columns: str, k: int | str = 50, source: str = "scored") -> str:
    """Build the final SELECT of each group's top `k` cells by z-score. `columns` may include `rank`."""
    window_spec = f"PARTITION BY g ORDER BY z DESC NULLS LAST, {CELL_COLUMNS}"
    ranked_sql = (
        f"SELECT *, (row_number() OVER ({window_spec}))::INT AS rank FROM {source}"
    )
    return f"SELECT {columns} FROM ({ranked_sql}) WHERE rank <= {k}"


def zone_of(points_sql: str) -> str:
    """Build the `zone_of` CTE: the lowest ID of the zones containing each (`lat`, `lon`) point, found by ray casting."""
    return f"""
edges AS (
  SELECT zone_id, if(p.lat <= q.lat, p, q) AS a, if(p.lat <= q.lat, q, p) AS b
  FROM (SELECT zone_id, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM zones)),
rays AS (
  SELECT *, (b.lon - a.lon) * (lat - a.lat) - (b.lat - a.lat) * (lon - a.lon) AS side
  FROM (SELECT DISTINCT * FROM ({points_sql})) JOIN edges ON lat >= a.lat AND lat <= b.lat),
zone_of AS (
  SELECT lat, lon, min(zone_id) AS zone_id FROM (
    SELECT lat, lon, zone_id FROM rays GROUP BY ALL
    HAVING count(*) FILTER (side > 0 AND lat < b.lat) % 2 = 1
        OR bool_or(side = 0 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)))
  GROUP BY ALL)"""


SCORED_CUBE = f"{pickups()}, {dense()}, {scored()}"
SCORED_DAYS = f"{pickups(layer=DAY_OF_STUDY)}, {dense(181)}, {scored(by_layer=True)}"
SCORED_WEEKS = f"{pickups(layer=WEEK_OF_STUDY)}, {dense(25)}, {scored(by_layer=True)}"
SCORED_LINES = f"{LINES_CTES}, {pickups('valid_lines')}, {dense()}, {scored()}"
ZONED_PICKUPS = f"""{pickups()}, {zone_of("SELECT pickup_lat AS lat, pickup_lon AS lon FROM pickups")},
zoned AS (SELECT * FROM pickups JOIN zone_of ON lat = pickup_lat AND lon = pickup_lon)"""
