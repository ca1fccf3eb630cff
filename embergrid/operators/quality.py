"""Data quality checks: the parse status of every raw line, and detection of invalid trips and positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_date
from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.joins import Lookup
from embergrid.operators.points import clip_to_envelope, assign_cells, deduplicate_trips
from embergrid.sources.trip_files import PARSE_ERROR_TYPES, parse_lines

IS_PLAUSIBLE_TRIP = """
    dropoff_ts - pickup_ts BETWEEN INTERVAL '1' MINUTE AND INTERVAL '6' HOUR
    AND trip_distance > 0 AND trip_distance <= 200 AND fare_cents > 0"""


def summarize_line_quality(
    lines: DataFrame, envelope: Envelope = NEW_YORK
) -> DataFrame:
    """Count each file's lines by status and flag whether it is `accepted` in strict mode, which allows no parse errors."""
    valid_status = f"if({envelope.contains()}, 'kept', 'clipped')"
    statuses = parse_lines(lines).selectExpr(
        "file_name", f"coalesce(fault, {valid_status}) AS fate"
    )
    status_counts = (
        expr(f"count_if(fate = '{status}') AS n_{status}")
        for status in (*PARSE_ERROR_TYPES, "kept", "clipped")
    )
    file_stats = statuses.groupBy("file_name").agg(
        expr("count(1) AS n_lines"), *status_counts
    )
    return file_stats.selectExpr("*", "n_kept + n_clipped = n_lines AS accepted")


def count_raw_and_clean(points: DataFrame, grid: Grid) -> DataFrame:
    """Count all rows (`raw`) and distinct plausible trips (`clean`) per occupied cell in a single scan."""
    cell_keys = grid.lattice.names
    by_trip = assign_cells(points, grid).groupBy(
        "trip_id", *cell_keys, expr(f"({IS_PLAUSIBLE_TRIP}) AS is_plausible")
    )
    by_cell = by_trip.agg(expr("count(1) AS copies")).groupBy(*cell_keys)
    return by_cell.agg(
        expr("sum(copies) AS raw"), expr("count_if(is_plausible) AS clean")
    )


def find_stuck_positions(
    points: DataFrame, grid: Grid, min_count: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Find exact positions with at least `min_count` distinct trips (`cnt`) and `min_share` of their square's trips.

    The expensive distinct counts, `active_days` and `fleets`, are computed only for the few positions that qualify.
    """
    position_keys = ["lat", "lon"]
    trips = deduplicate_trips(
        assign_cells(points, grid).select("trip_id", *position_keys, *SQUARE_KEYS)
    )
    position_counts = trips.groupBy(*SQUARE_KEYS, *position_keys).agg(
        expr("count(1) AS cnt")
    )
    square_counts = position_counts.groupBy(*SQUARE_KEYS).agg(
        expr("sum(cnt) AS square_cnt")
    )
    stuck = position_counts.join(square_counts, SQUARE_KEYS).filter(
        f"cnt >= {min_count} AND cnt >= {double(min_share)} * square_cnt"
    )
    visits = clip_to_envelope(points, grid.envelope).selectExpr(
        *position_keys, f"{to_date('ts')} AS day", "fleet_id"
    )
    return (
        Lookup.of(stuck.drop(*SQUARE_KEYS))
        .join_to(visits, position_keys)
        .groupBy(*position_keys, "cnt", "square_cnt")
        .agg(
            expr("count(DISTINCT day) AS active_days"),
            expr("count(DISTINCT fleet_id) AS fleets"),
        )
    )
