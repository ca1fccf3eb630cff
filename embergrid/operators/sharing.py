"""The rule for when two rides can share a cab, and the overlapping tiles used to co-locate candidate pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData

from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope
from embergrid.operators.rides import POSITION_COLUMNS
from embergrid.runtime import task_count

ROWS_PER_GROUP = 100_000
# On each axis, a cell spans the maximum gap between partners. A tile is this many cells wide, plus a halo on its upper sides.
CELLS_PER_TILE = 8
HALO_CELLS = 3

PAIR_COLUMNS = ["trip_id", "partner_id", "gap", "pickup_m", "dropoff_m"]
PAIR_SCHEMA = (
    "trip_id BIGINT, partner_id BIGINT, gap BIGINT, pickup_m DOUBLE, dropoff_m DOUBLE"
)


@dataclass(frozen=True)
class SharingRule:
    """Limits within which two rides can share a cab.

    The rides must start within `seconds` of each other, their pickups and their dropoffs must each lie within
    `metres`, and all passengers must fit in `seats`.
    """

    seconds: int = 600
    metres: float = 1000.0
    seats: int = 4
    envelope: Envelope = NEW_YORK

    def __post_init__(self) -> None:
        if self.seconds < 1 or self.metres <= 0:
            raise ValueError("seconds and metres must be positive")

    @property
    def reach(self) -> float:
        """The maximum distance between partners along one axis. The extra metre allows for rounding error."""
        return self.metres + 1

    def bins(
        self, reach_multiple: int = 1, offset_metres: float = 0, ride: str = ""
    ) -> list[str]:
        """Return SQL expressions for the bin indices of a ride's four pickup and dropoff coordinates.

        Bins are `reach_multiple * reach` wide, and positions are first shifted north and east by `offset_metres`.
        `ride` is a prefix for the column names.
        """
        envelope = self.envelope
        width = double(reach_multiple * self.reach)
        offset = double(offset_metres)
        coordinates = [
            (
                envelope.north(ride + name)
                if name.endswith("lat")
                else envelope.east(ride + name)
            )
            for name in POSITION_COLUMNS
        ]
        return [
            f"floor(({coordinate} + {offset}) / {width})" for coordinate in coordinates
        ]


def replicate_to_tiles(
    df: DataFrame, points: Sequence[str], widths: Sequence[int], attempt: int
) -> DataFrame:
    """Replicate each row to every `tile` that contains one of its `points`, which are array columns of cell indices.

    Adds a `<point>_depth` column per point: its distance in cells from the tile boundary, negative if it is outside.
    Any two neighbouring cells are both in the interior of some tile. Each attempt shifts the tiles by half their `widths`.
    """
    corners = [f"corner_{axis}" for axis in range(len(widths))]
    for axis, (corner, width) in enumerate(zip(corners, widths)):
        cells, shift = (
            f"array({', '.join(f'{point}[{axis}]' for point in points)})",
            attempt * (width // 2),
        )
        bounds = (f"array_min({cells}) - {HALO_CELLS}", f"array_max({cells})")
        first_corner, last_corner = (
            f"{bound} - pmod({bound} + {shift}, {width})" for bound in bounds
        )
        df = df.selectExpr(
            "*",
            f"explode(sequence({first_corner}, {last_corner}, {width}L)) AS {corner}",
        )
    for point in points:
        tile_offsets = [
            (f"{point}[{axis}] - corner_{axis}", width + HALO_CELLS - 1)
            for axis, width in enumerate(widths)
        ]
        margins = ", ".join(
            f"{offset}, {max_offset} - ({offset})"
            for offset, max_offset in tile_offsets
        )
        df = df.selectExpr("*", f"least({margins}) AS {point}_depth")
    in_tile_df = df.filter(" OR ".join(f"{point}_depth >= 0" for point in points))
    return in_tile_df.selectExpr("*", f"xxhash64({', '.join(corners)}) AS tile").drop(
        *corners
    )


def by_tile(df: DataFrame, n_rows: int) -> GroupedData:
    """Bucket whole tiles into groups large enough to amortize the overhead of a Python UDF call."""
    n_groups = max(task_count(df.sparkSession), math.ceil(n_rows / ROWS_PER_GROUP))
    bucketed_df = df.selectExpr("*", f"INT(pmod(tile, {n_groups})) AS tiles")
    return bucketed_df.repartitionById(n_groups, "tiles").groupBy("tiles")


def exclude_paired_rides(
    df: DataFrame, selected_pairs: DataFrame, *id_columns: str
) -> DataFrame:
    """Drop rows in which any of the `id_columns` references a ride in `selected_pairs`."""
    for id_column in id_columns:
        df = df.join(
            selected_pairs.selectExpr(
                f"explode(array(trip_id, partner_id)) AS {id_column}"
            ),
            id_column,
            "left_anti",
        )
    return df
