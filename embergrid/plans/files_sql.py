"""DuckDB reference queries for the `files` plans."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    LABEL_COLUMNS,
    LINES_CTES,
    SCORED_CUBE,
    SCORED_LINES,
    dense,
    inside,
    pickups,
    top_k_sql,
    scored,
)

_LINE_STATUS_CTES = f"""{LINES_CTES},
fates AS (
  SELECT *, CASE WHEN trim(line, ' ') = '' THEN 1 WHEN raw_lat IS NULL THEN 2 WHEN pickup_ts IS NULL THEN 3
                 WHEN pickup_lon + pickup_lat IS NULL THEN 4 WHEN {inside()} THEN 5 ELSE 6 END AS fate
  FROM typed)"""

HOTSPOTS_TOP50 = f"WITH {SCORED_LINES} {top_k_sql(f'{LABEL_COLUMNS}, t_idx, z')}"

HOTSPOTS_MONTHLY_BACKFILL = f"""
WITH {LINES_CTES}, {pickups("valid_lines", group="date_trunc('month', pickup_ts)::DATE")},
{dense(groups="SELECT DISTINCT g, 40 AS n_lat, 55 AS n_lon FROM counts")}, {scored()}
{top_k_sql(f"g AS pickup_month, rank, {LABEL_COLUMNS}, t_idx, z")}"""

HOTSPOTS_TIME_STEP = f"""
WITH {LINES_CTES}, dated AS (SELECT * FROM valid_lines WHERE pickup_ts::DATE BETWEEN '2009-01-01' AND '2015-06-30'),
{pickups("dated", layer="(pickup_ts::DATE - DATE '2009-01-01') // 7")}, {dense(339)}, {scored()}
{top_k_sql(f"rank, {CELL_COLUMNS}, z")}"""

INGEST_TRIP_FILES = f"WITH {LINES_CTES} SELECT file_name, pickup_ts, pickup_lon, pickup_lat FROM valid_lines"

VALIDATE_TRIP_FILES = f"""
WITH {_LINE_STATUS_CTES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fate = 1) AS n_blank, count(*) FILTER (fate = 2) AS n_short,
       count(*) FILTER (fate = 3) AS n_bad_time, count(*) FILTER (fate = 4) AS n_bad_position,
       count(*) FILTER (fate = 5) AS n_kept, count(*) FILTER (fate = 6) AS n_clipped, min(fate) > 4 AS accepted
FROM fates GROUP BY file_name"""

MALFORMED_LINES = f"""
WITH {_LINE_STATUS_CTES}
SELECT file_name, ['blank', 'short', 'bad_time', 'bad_position'][fate] AS reason, line FROM fates WHERE fate <= 4"""

SCAN_TRIPS_CSV = f"WITH {LINES_CTES} SELECT raw_ts, raw_lon, raw_lat FROM fields"

PARSE_TRIPS = (
    f"WITH {LINES_CTES} SELECT pickup_ts, pickup_lon, pickup_lat FROM valid_lines"
)

WRITE_HOTSPOTS_CSV = f"WITH {SCORED_CUBE} {top_k_sql(f'{LABEL_COLUMNS}, t_idx, z')}"
