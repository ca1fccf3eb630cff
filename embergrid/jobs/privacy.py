"""K-anonymize rides for publication by generalizing locations and times until each group is large enough."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.clock import to_time_slot
from embergrid.grid import Grid
from embergrid.operators.joins import Lookup
from embergrid.operators.rides import square_indices_sql
from embergrid.runtime import materialize, materialize_with_metric
from embergrid.sources.result_files import publish_table

LOCATION_COLUMNS = ["lat_idx", "lon_idx", "to_lat_idx", "to_lon_idx"]
INDEX_COLUMNS = [*LOCATION_COLUMNS, "t_idx"]


@dataclass(frozen=True)
class AnonymizedRelease:
    """Publishable `groups` of at least `min_rides` rides and the `withheld` trip ids, covering `n_rides` in total."""

    groups: DataFrame
    withheld: DataFrame
    n_rides: int
    min_rides: int

    def check(self) -> None:
        """Raise unless every group is large enough and every ride is accounted for."""
        n_undersized, n_released = self.groups.selectExpr(
            f"count_if(cnt < {self.min_rides})", "nvl(sum(cnt), 0)"
        ).first()
        if n_undersized:
            raise ValueError(
                f"{n_undersized} groups have fewer than {self.min_rides} rides"
            )
        if (n_accounted := n_released + self.withheld.count()) != self.n_rides:
            raise ValueError(
                f"{n_accounted} rides are released or withheld, but there are {self.n_rides}"
            )

    def publish(self, release_folder: str, withheld_folder: str) -> DataFrame:
        """Validate the release, overwrite both tables and return the stored groups. A failed check writes nothing."""
        if f"{withheld_folder}/".startswith(f"{release_folder.rstrip('/')}/"):
            raise ValueError("the withheld ids must be stored outside the release")
        self.check()
        publish_table(self.withheld, withheld_folder)
        return publish_table(self.groups, release_folder)


def anonymize_rides(
    rides: DataFrame,
    grid: Grid,
    origin: datetime,
    min_rides: int = 5,
    last_level: int = 5,
) -> AnonymizedRelease:
    """Group rides by pickup square, dropoff square and hour since `origin`, and release groups of `min_rides` or more.

    Each subsequent `level` regroups the remaining rides with squares twice as wide and time bins four times as long.
    Only the first level can have heavily skewed groups, so it only counts rows. A later group merges at most 64
    undersized groups, so its trip ids can safely be collected into an array.
    """
    origin_hour = to_time_slot(f"TIMESTAMP_NTZ '{origin.isoformat()}'", 60)
    hour_expr = f"{to_time_slot('pickup_ts', 60)} - {origin_hour} AS t_idx"
    binned = rides.selectExpr(
        "trip_id",
        *square_indices_sql("pickup", grid),
        *square_indices_sql("dropoff", grid, "to_"),
        hour_expr,
    )
    binned, n_rides = materialize_with_metric(binned, as_table=True)
    base_groups = Lookup.of(
        binned.groupBy(*INDEX_COLUMNS)
        .agg(expr("count(1) AS cnt"))
        .filter(f"cnt >= {min_rides}")
    )
    released = base_groups.table.selectExpr("0 AS level", *INDEX_COLUMNS, "cnt")
    remaining = base_groups.join_to(binned, INDEX_COLUMNS, "left_anti").selectExpr(
        *INDEX_COLUMNS, "array(trip_id) AS trip_ids"
    )
    coarser_keys = [
        *(f"shiftright({name}, 1) AS {name}" for name in LOCATION_COLUMNS),
        "shiftright(t_idx, 2) AS t_idx",
    ]
    for level in range(1, last_level + 1):
        merged = remaining.groupBy(*map(expr, coarser_keys)).agg(
            expr("flatten(collect_list(trip_ids)) AS trip_ids")
        )
        merged = materialize(
            merged.selectExpr("*", "bigint(size(trip_ids)) AS cnt"), as_table=True
        )
        released = released.unionAll(
            merged.filter(f"cnt >= {min_rides}").selectExpr(
                str(level), *INDEX_COLUMNS, "cnt"
            )
        )
        remaining = merged.filter(f"cnt < {min_rides}")
    return AnonymizedRelease(
        released,
        remaining.selectExpr("explode(trip_ids) AS trip_id"),
        n_rides,
        min_rides,
    )
