"""Schemas and builders for small test tables. All data here is synthetic."""

import itertools
import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

TIME = pa.timestamp("us")
DOUBLE = pa.float64()
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
PICKUP_COLUMNS = {"pickup_ts": TIME, "pickup_lon": DOUBLE, "pickup_lat": DOUBLE}
DROPOFF_COLUMNS = {"dropoff_ts": TIME, "dropoff_lon": DOUBLE, "dropoff_lat": DOUBLE}
FARE_COLUMNS = {
    "passenger_count": INT,
    "trip_distance": DOUBLE,
    "payment_type": TEXT,
    "fare_cents": INT,
    "tip_cents": INT,
}
BOUNDS_COLUMNS = dict.fromkeys(["lat_min", "lat_max", "lon_min", "lon_max"], DOUBLE)
TABLE_SCHEMAS = {
    "trips": {
        "trip_id": LONG,
        "fleet_id": LONG,
        **PICKUP_COLUMNS,
        **DROPOFF_COLUMNS,
        **FARE_COLUMNS,
        "meter_note": TEXT,
        "uploaded_ts": TIME,
    },
    "trip_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "trip_amendments": {
        "amendment_id": LONG,
        "trip_id": LONG,
        "amended_ts": TIME,
        "is_void": pa.bool_(),
        **PICKUP_COLUMNS,
    },
    "zones": {
        "zone_id": LONG,
        "zone_name": TEXT,
        "ring": pa.list_(pa.struct({"lon": DOUBLE, "lat": DOUBLE})),
    },
    "taxi_stands": {"stand_id": LONG, "lat": DOUBLE, "lon": DOUBLE},
    "grid_specs": {
        "spec_id": LONG,
        **BOUNDS_COLUMNS,
        "cell_size": DOUBLE,
        "top_k": INT,
    },
}

_ids = itertools.count(1)


def at(time):
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def centre(lat_idx, lon_idx, cell_size=0.01):
    """Return the latitude and longitude of the centre of a grid square."""
    return 40.5 + (lat_idx + 0.5) * cell_size, -74.25 + (lon_idx + 0.5) * cell_size


def make_trip(time, position, **overrides):
    """Build a plausible ten-minute trip with a unique id; `overrides` can set any column."""
    start = at(time)
    end = start and start + timedelta(minutes=10)
    row = {
        "trip_id": next(_ids),
        "fleet_id": 1,
        **dict(zip(PICKUP_COLUMNS, (start, position[1], position[0]))),
        **dict(zip(DROPOFF_COLUMNS, (end, -73.955, 40.775))),
        **dict(zip(FARE_COLUMNS, (1, 2.0, "card", 1000, 150))),
        "uploaded_ts": end or at("2015-01-01"),
    }
    return row | {
        name: at(value) if name.endswith("_ts") else value
        for name, value in overrides.items()
    }


def make_trip_between(
    start, seconds=600, origin=centre(10, 10), destination=centre(10, 12), **overrides
):
    end = at(start) + timedelta(seconds=seconds)
    return make_trip(
        start,
        origin,
        dropoff_ts=end,
        dropoff_lat=destination[0],
        dropoff_lon=destination[1],
        **overrides,
    )


def make_amendment(
    amendment_id,
    trip_id,
    amended_ts,
    pickup_ts=None,
    position=(None, None),
    is_void=False,
):
    values = (
        amendment_id,
        trip_id,
        at(amended_ts),
        is_void,
        at(pickup_ts),
        position[1],
        position[0],
    )
    return dict(zip(TABLE_SCHEMAS["trip_amendments"], values))


def line(time="2015-01-15 19:05:39", lon="-73.985", lat="40.755", tail=""):
    return f"2,{time},x,1,1.5,{lon},{lat}{tail}"


def make_zone(zone_id, *vertices, name=None):
    """Build a zone row with a closed polygon ring from (lat, lon) vertices."""
    return (
        zone_id,
        name,
        [{"lat": lat, "lon": lon} for lat, lon in (*vertices, vertices[0])],
    )


def make_arrow_table(name, rows):
    """Build an Arrow table from dictionaries, or from tuples in `TABLE_SCHEMAS` column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))


def make_table_df(spark, name, rows):
    table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(output_dir, base_dir=None, **rows_by_table):
    """Write every table as Parquet, appending the given rows to those from `base_dir`, if provided."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, rows_by_table.get(name, []))
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_sparse_tables(output_dir):
    """Write a minimal dataset in which most time layers, periods, zones and grid specs have no data."""
    trips = [
        make_trip("2015-05-20 08:00", centre(0, 54)),
        make_trip("2015-06-28 23:00", centre(27, 29), fleet_id=2),
    ]
    return write_tables(
        output_dir,
        trips=[*trips, trips[1]],
        trip_lines=[(1, "only.csv", line())],
        trip_amendments=[
            make_amendment(n, row["trip_id"], "2015-07-01", is_void=True)
            for n, row in enumerate(trips)
        ],
        zones=[make_zone(1, (40.76, -73.97), (40.76, -73.94), (40.79, -73.95))],
        taxi_stands=[(1, 0.0, 0.0)],
        grid_specs=[(1, 40.5, 40.9, -74.25, -73.7, 0.1, 90)],
    )


def write_edge_case_tables(output_dir, base_dir):
    trips = make_edge_case_trips()
    return write_tables(
        output_dir,
        base_dir,
        trips=trips,
        trip_lines=[
            (n, EDGE_CASE_FILE_NAMES[n % len(EDGE_CASE_FILE_NAMES)], text)
            for n, text in enumerate(EDGE_CASE_LINES)
        ],
        trip_amendments=make_edge_case_amendments([row["trip_id"] for row in trips]),
        zones=[
            make_zone(
                -2,
                (40.6, -74.0),
                (40.6, -73.95),
                (40.65, -73.95),
                (40.65, -74.0),
                name="Box",
            ),
            make_zone(
                -1,
                (40.85, -73.75),
                (40.85, -73.0),
                (41.5, -73.0),
                (40.9, -73.75),
                name="Box",
            ),
            make_zone(9001, (10.0, 10.0), (10.0, 11.0), (11.0, 10.0)),
            make_zone(9002, (39.0, -75.0), (39.0, -74.2), (40.5, -74.2), (40.5, -75.0)),
        ],
        taxi_stands=[
            (-1, *centre(25, 26)),
            (-2, *centre(25, 26)),
            (-3, math.inf, -74.0),
            (-4, 40.7, math.nan),
        ],
        grid_specs=[
            (101, -90.0, 90.0, -180.0, 180.0, 45.0, 7),
            (102, 40.75, 40.76, -73.99, -73.98, 1.0, 2000),
            (103, 40.5, 40.5, -74.25, -74.25, 0.01, 5),
            (104, 40.5, math.inf, -74.25, -73.7, 0.01, 5),
            (105, 40.5, 40.9, -74.25, -73.7, 0.2, None),
            (106, 40.5, 40.9, -74.25, -73.7, 0.2, 1500),
        ],
    )


def make_edge_case_trips():
    """Build trips at the envelope, time and threshold boundaries, plus a hot key from a stuck GPS receiver."""
    noon = at("2015-02-10 12:00")
    hour = timedelta(hours=1)
    positions = [
        (40.5, -74.25),
        (40.9, -73.7),
        (40.51, -74.23),
        (40.52, -74.24),
        (40.900001, -73.9),
        (None, -74.0),
    ]
    positions += [
        (math.nan, -74.0),
        (40.7, math.inf),
        (-math.inf, 0.0),
        (-0.0, 0.0),
        (1e300, -1e300),
    ]
    positions += [
        (40.6, -74.0),
        (40.6, -73.97),
        (40.65, -73.97),
        (40.62, -73.95),
        (40.9, -73.75),
        (40.5, -74.22),
    ]
    times = [
        "2015-03-08 01:58",
        "2015-03-08 02:01",
        "2015-03-08 02:05",
        "2015-03-08 02:30",
        "2015-03-08 03:01",
        None,
    ]
    times += [
        "2014-11-02 01:30",
        "1969-12-31 23:59:59.5",
        "1969-12-31 23:55",
        "1970-01-01",
        "2015-01-01",
    ]
    times += ["2014-12-31 23:59:59.999999", "2015-06-30 23:59:59.999999", "2015-07-01"]
    times += ["2015-06-28 23:59", "2099-01-31"]
    rows = [make_trip(noon, position) for position in positions]
    rows += [
        make_trip(time, centre(20, 20), uploaded_ts="2015-03-09") for time in times
    ]

    # A burst spanning midnight, with gaps of exactly and just over ten minutes. The middle trip arrives months late.
    burst_times = [
        "2015-01-31 23:45",
        "2015-01-31 23:55",
        "2015-02-01 00:05",
        "2015-02-01 00:15",
    ]
    burst_times += ["2015-02-01 00:25:00.000001"]
    upload_times = [
        "2015-02-01 02:00",
        "2015-02-01 02:00:00.5",
        "2015-06-30",
        "2015-01-01",
        "2015-02-01",
    ]
    rows += [
        make_trip(time, centre(2, 50), uploaded_ts=upload)
        for time, upload in zip(burst_times, upload_times)
    ]

    # Surges at hours 0, 6, 7, 13 and 14. In the second square, late-arriving data invalidates the first surge.
    for square in (centre(3, 52), centre(3, 53)):
        for offset, n_trips in ((0, 5), (6, 6), (7, 12), (13, 29), (14, 58)):
            rows += [
                make_trip(noon + offset * hour, square, fleet_id=n % 3 or None)
                for n in range(n_trips)
            ]
    rows += [
        make_trip(noon - 20 * hour, centre(3, 53), uploaded_ts="2015-07-02")
        for _ in range(5)
    ]

    # Drop-offs before their own pickup, at the same time as another pickup, and exactly 30 minutes before one.
    lat, lon = centre(1, 45)
    intervals = [
        (600, 0),
        (900, 600),
        (5000, 4000),
        (5000, 4999),
        (9000, 8000),
        (20000, 21000),
        (22800, 0),
        (23100, 0),
    ]
    for start, end in intervals:
        dropoff = {
            "dropoff_ts": noon + timedelta(seconds=end),
            "dropoff_lat": lat,
            "dropoff_lon": lon,
        }
        rows.append(make_trip(noon + timedelta(seconds=start), (lat, lon), **dropoff))
    rows[-2]["uploaded_ts"] = at("2015-05-05")

    anomalies = [
        {"payment_type": " CaRd "},
        {"fare_cents": 2**31 - 1},
        {"tip_cents": 2**31 - 1},
    ]
    anomalies += [
        {"trip_distance": math.nan},
        {"trip_distance": 200.0},
        {"dropoff_ts": noon + 6 * hour},
    ]
    anomalies += [{"passenger_count": 10}, {"fleet_id": -7}]
    rows += [make_trip(noon, centre(25, 26), **overrides) for overrides in anomalies]
    rows += [
        make_trip("2015-04-04 04:04:04", (40.7011, -73.9011), meter_note="é" * n)
        for n in range(1000)
    ]
    return rows + rows[:40] + [rows[-1]] * 100


def make_edge_case_amendments(trip_ids):
    first_ts = "2015-02-11 03:00"
    second_ts = "2015-02-12 03:00"
    new_pickup = ("2015-02-10 08:00", centre(30, 30))
    return [
        make_amendment(1, trip_ids[0], second_ts, is_void=True),
        make_amendment(2 * 10**10, trip_ids[0], first_ts, *new_pickup),
        make_amendment(2, trip_ids[1], first_ts, is_void=True),
        make_amendment(2 * 10**10 + 1, trip_ids[1], second_ts, *new_pickup),
        make_amendment(3, trip_ids[2], first_ts, *new_pickup),
        make_amendment(4, trip_ids[2], first_ts),
        make_amendment(4, trip_ids[2], first_ts),
        make_amendment(5, trip_ids[4], first_ts, *new_pickup),
        make_amendment(6, -1, first_ts, is_void=True),
        make_amendment(7, -2, first_ts, is_void=True),
        make_amendment(2 * 10**10 + 2, -2, first_ts, *new_pickup),
        make_amendment(8, trip_ids[3], first_ts, *new_pickup, is_void=True),
    ]


EDGE_CASE_FILE_NAMES = ["plain.csv", "with space+plus%20.csv", "_hidden=ü/x.csv", "007"]

# Synthetic lines, many deliberately malformed, mapped to their expected parse error (None if valid).
EXPECTED_LINE_ERRORS = {
    line(): None,
    line(tail=",9,9,,"): None,
    line(tail=',"unclosed' + "x" * 20_000): None,
    line("2015/1/15 9:05"): None,
    line("2015-01-15T19:05:39.1234567891"): None,
    line("2015-03-08 02:30:00"): None,
    line("2012-2-29"): None,
    line(" 2015-01-15 ", " -7.3985E+1 ", "+40.755 "): None,
    line(lon="NaN"): None,
    line(lon="0.", lat=".5"): None,
    "": "blank",
    "   ": "blank",
    "\t": "short",
    ",,,,,": "short",
    line().replace(",", ";"): "short",
    ",,,,,,": "bad_time",
    "vendor,pickup_time,a,b,c,pickup_lon,pickup_lat": "bad_time",
    line("2015"): "bad_time",
    line("1/15/2015 19:05"): "bad_time",
    line("2015-02-31 00:00:00"): "bad_time",
    line("2015-02-29"): "bad_time",
    line("2015-01-15 24:00:00"): "bad_time",
    line("2015-01-15 23:59:60"): "bad_time",
    line("2015-01-15t19:05"): "bad_time",
    line("2015-01-15 19"): "bad_time",
    line("2015-01-15 19:5"): "bad_time",
    line("2015-01-15 19:05:39Z"): "bad_time",
    line("２０１５-01-15"): "bad_time",
    line("", ""): "bad_time",
    line(lon=""): "bad_position",
    line(lon='"-73.985"'): "bad_position",
    line(lat="40.755°"): "bad_position",
    line(lat="40.755d"): "bad_position",
    line(lat="40.755\t"): "bad_position",
    line(lat="40.755\u0085"): "bad_position",
    line(lat="nan"): "bad_position",
    line(lat="Infinity"): "bad_position",
    line(lat="0x1p3"): "bad_position",
    line(lat="."): "bad_position",
}
EDGE_CASE_LINES = [*EXPECTED_LINE_ERRORS, *EXPECTED_LINE_ERRORS]
