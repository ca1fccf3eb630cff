"""Origin-destination flow analyses: top destinations, centrality and community detection."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.flows import (
    centrality,
    communities,
    count_flows,
    rank_hotspot_destinations,
)
from embergrid.plans.study import MAP_GRID, read_pickups
from embergrid.sources.tables import read_table


def hotspot_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations of trips from each hot spot square."""
    return rank_hotspot_destinations(read_pickups(spark, data_dir), MAP_GRID)


def flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each square's centrality as its long-run share of visits in a random walk over trip flows."""
    scores_df = centrality(count_flows(read_table(spark, data_dir, "trips"), MAP_GRID))
    return scores_df.selectExpr(*MAP_GRID.lattice.indices_of("node"), "score")


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group squares into communities (service areas) so that most trips start and end in the same one."""
    communities_df = communities(
        count_flows(read_table(spark, data_dir, "trips"), MAP_GRID)
    )
    return communities_df.selectExpr(
        *MAP_GRID.lattice.indices_of("node"),
        "degree",
        "int(community) AS community",
        "modularity"
    )
