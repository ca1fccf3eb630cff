"""Travel times between zones and congestion in the squares along each ride."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from embergrid.functions.clock import MICROS_PER_SECOND, to_micros
from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.operators.rides import ENDS
from embergrid.operators.zones import ZoneIndex

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_ROUNDING_SECONDS = 1e-9


def travel_matrix(rides: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the ride `cnt`, `p50_seconds` and `p90_seconds` per `from_zone_id`, `to_zone_id` and `hour_of_day`.

    `rides` must have `duration_micros`. The percentiles are exact (nearest rank) and come from a histogram of whole
    seconds, so even the busiest route needs at most one row per possible duration. Rides that start or end outside
    every zone are excluded.
    """
    route_keys = ["from_zone_id", "to_zone_id", "hour_of_day"]
    for end, zone_col in zip(ENDS, route_keys):
        with_zone = zones.assign(
            rides.withColumns({"lat": col(f"{end}_lat"), "lon": col(f"{end}_lon")})
        )
        rides = with_zone.withColumnRenamed("zone_id", zone_col)
    route_window = f"PARTITION BY {', '.join(route_keys)}"
    histogram = (
        rides.selectExpr(
            "*",
            "hour(pickup_ts) AS hour_of_day",
            f"duration_micros div {MICROS_PER_SECOND} AS seconds",
        )
        .groupBy(*route_keys, "seconds")
        .agg(expr("count(1) AS n_rides"))
        .selectExpr(
            "*",
            f"sum(n_rides) OVER ({route_window} ORDER BY seconds) AS n_up_to",
            f"sum(n_rides) OVER ({route_window}) AS cnt",
        )
    )
    percentiles = (
        f"min(seconds) FILTER (WHERE 100 * n_up_to >= {p} * cnt) AS p{p}_seconds"
        for p in (50, 90)
    )
    return histogram.groupBy(*route_keys, "cnt").agg(*map(expr, percentiles))


def compute_congestion(
    rides: DataFrame, grid: Grid, min_seconds: float = 0.5
) -> DataFrame:
    """Return the `cab_seconds`, `miles` and `mph` of the rides that cross each square, per `hour_of_day`.

    `rides` must have `duration_micros`. Each ride is modelled as a straight line at constant speed through rows,
    columns and hours. The line is split exactly at cell boundaries, so no sampling is involved. Cells with less than
    `min_seconds` in total are excluded.
    """
    envelope = grid.envelope
    cell_size = double(grid.cell_size)
    since_midnight = f"{to_micros('pickup_ts')} % {24 * _MICROS_PER_HOUR}"
    lines = rides.selectExpr(
        *(
            f"({end}_lat - {double(envelope.lat_min)}) / {cell_size} AS row{n}"
            for n, end in enumerate(ENDS)
        ),
        *(
            f"({end}_lon - {double(envelope.lon_min)}) / {cell_size} AS col{n}"
            for n, end in enumerate(ENDS)
        ),
        f"({since_midnight}) / {_MICROS_PER_HOUR} AS hour0",
        f"({since_midnight} + duration_micros) / {_MICROS_PER_HOUR} AS hour1",
        f"duration_micros / {MICROS_PER_SECOND} AS seconds",
        "trip_distance",
    )
    crossings = ", ".join(map(_grid_crossings_sql, ("row", "col", "hour")))
    legs = (
        lines.selectExpr("*", f"sort_array(concat({crossings})) AS cuts")
        .selectExpr(
            "*",
            "inline(arrays_zip(concat(array(0D), cuts), concat(cuts, array(1D)))) AS (enters, leaves)",
        )
        .filter("leaves > enters")
    )
    cells = legs.groupBy(
        expr(f"int(least({_leg_bin_sql('row')}, {grid.n_lat - 1})) AS lat_idx"),
        expr(f"int(least({_leg_bin_sql('col')}, {grid.n_lon - 1})) AS lon_idx"),
        expr(f"int({_leg_bin_sql('hour')} % 24) AS hour_of_day"),
    ).agg(
        expr("sum((leaves - enters) * seconds) AS cab_seconds"),
        expr("sum((leaves - enters) * trip_distance) AS miles"),
    )
    visited = cells.filter(
        f"cab_seconds > 0 AND cab_seconds >= {double(min_seconds - _ROUNDING_SECONDS)}"
    )
    return visited.selectExpr("*", "3600 * miles / cab_seconds AS mph")


def _grid_crossings_sql(axis: str) -> str:
    """Build SQL for the fractions of a ride at which it crosses a grid line (an integer coordinate) on `axis`."""
    low, high = (f"floor({func}({axis}0, {axis}1))" for func in ("least", "greatest"))
    fractions = f"transform(sequence({low} + 1, {high}), line -> (line - {axis}0) / ({axis}1 - {axis}0))"
    return f"if({low} < {high}, {fractions}, array())"


def _leg_bin_sql(axis: str) -> str:
    return f"floor({axis}0 + ({axis}1 - {axis}0) * (enters + leaves) / 2)"
