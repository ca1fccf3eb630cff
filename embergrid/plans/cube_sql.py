"""DuckDB reference queries for the `cube` plans."""

from embergrid.plans.study_sql import (
    CELL_COLUMNS,
    DAY_OF_MONTH,
    LABEL_COLUMNS,
    SCORED_CUBE,
    dense,
    inside,
    pickups,
    top_k_sql,
    scored,
)

_NUMERATOR = "nbr_sum - mean * nbr_cells AS numerator"
_DENOMINATOR = "stddev * sqrt((n * nbr_cells - nbr_cells ^ 2) / (n - 1)) AS denominator"


def _layer_pivot_sql(value_expr: str, layer: int) -> str:
    pivot_columns = ", ".join(
        f"max({value_expr}) FILTER (lon_idx = {index}) AS lon_{index}"
        for index in range(55)
    )
    return f"WITH {SCORED_CUBE} SELECT lat_idx, {pivot_columns} FROM scored WHERE t_idx = {layer} GROUP BY lat_idx"


CLIP_ENVELOPE = f"WITH {pickups()} SELECT trip_id, pickup_lon, pickup_lat FROM pickups"

ASSIGN_SPATIAL_CELL = f"WITH {pickups()} SELECT trip_id, lat_idx, lon_idx FROM pickups"

ASSIGN_DAY_STEP = f"SELECT trip_id, ({DAY_OF_MONTH})::INT AS t_idx FROM trips"

ASSIGN_TRIP_CELLS = f"""
SELECT trip_id, coalesce({inside()}, false) AS inside,
       CASE WHEN inside THEN floor((pickup_lat - 40.5e0) / 0.01e0) END::INT AS lat_idx,
       CASE WHEN inside THEN floor((pickup_lon + 74.25e0) / 0.01e0) END::INT AS lon_idx,
       ({DAY_OF_MONTH})::INT AS t_idx
FROM trips"""

CELL_COUNTS = (
    f"WITH {pickups()} SELECT {CELL_COLUMNS}, {LABEL_COLUMNS}, cnt FROM counts"
)

LABEL_CELLS = f"WITH {pickups()} SELECT {LABEL_COLUMNS}, t_idx, cnt FROM counts"

DENSE_CUBE = f"WITH {SCORED_CUBE} SELECT {CELL_COLUMNS}, cnt FROM dense"

GLOBAL_MEAN = f"WITH {SCORED_CUBE} SELECT count(*) AS n_cells, sum(cnt)::BIGINT AS total, avg(cnt) AS mean FROM dense"

GLOBAL_STDDEV = f"WITH {SCORED_CUBE} SELECT stddev_pop(cnt) AS stddev FROM dense"

NEIGHBOR_SUM = f"WITH {SCORED_CUBE} SELECT {CELL_COLUMNS}, nbr_sum FROM blocks"

NEIGHBOR_COUNT = f"""
WITH {pickups()}, {dense(counts="(SELECT * REPLACE (1 AS cnt) FROM counts)")}, {scored()}
SELECT {CELL_COLUMNS}, nbr_cells, nbr_sum AS occupied_cells FROM blocks"""

GI_STAR = f"WITH {SCORED_CUBE} SELECT {CELL_COLUMNS}, cnt, nbr_cells, nbr_sum, {_NUMERATOR}, {_DENOMINATOR}, z FROM scored"

GI_NUMERATOR = f"WITH {SCORED_CUBE} SELECT {CELL_COLUMNS}, {_NUMERATOR} FROM scored"

GI_DENOMINATOR = f"WITH {SCORED_CUBE} SELECT {CELL_COLUMNS}, {_DENOMINATOR} FROM scored"

TOP_K_HOTSPOTS = f"WITH {SCORED_CUBE} {top_k_sql(f'{CELL_COLUMNS}, z')}"

HOTSPOT_REPORT = f"WITH {SCORED_CUBE} {top_k_sql(f'rank, {LABEL_COLUMNS}, t_idx, z, cnt, total, mean, stddev')}"

COUNT_SLICE = _layer_pivot_sql("cnt", 0)

ZSCORE_SLICE = _layer_pivot_sql("round(z, 2) + 0e0", 14)

COUNT_PYRAMID = f"""
WITH {pickups(size=0.001, layer="0")}
SELECT zoom_level::INT AS zoom_level, floor(lat_idx / 2 ^ zoom_level)::INT AS lat_idx,
       floor(lon_idx / 2 ^ zoom_level)::INT AS lon_idx, sum(cnt)::BIGINT AS cnt, max(cnt) AS peak_cnt
FROM (SELECT *, unnest(range(10)) AS zoom_level FROM counts) GROUP BY 1, 2, 3"""
