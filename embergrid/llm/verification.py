"""Split groups of near-duplicate candidates into exact clusters without comparing all pairs.

Shingle bags are compared in *tiles* of bounded size, each of which returns a spanning forest rather than all similar
pairs. Most groups fit in one tile. Larger groups are resolved in stages, none of which can miss a link:

1. A *probe* randomly partitions the group into tiles twice. This clusters a billion near-duplicates in linear work.
2. The *outer* nodes, those outside the largest cluster, are compared with all other nodes, block by block.
3. If there are too many outer nodes, as when unrelated pages share a template, `prefix_filter` first splits the group
   into smaller ones containing only nodes that can still reach the threshold. These go through stages 1 and 2.

The cost is quadratic in the group size only if most pairs pass the prefix filter but are not similar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array
from embergrid.llm.frames import join_summary, summarize_groups
from embergrid.llm.prefix_filter import split_groups_by_prefix
from embergrid.llm.shingles import Bags
from embergrid.operators.components import (
    connected_components,
    local_connected_components,
)
from embergrid.runtime import materialize, materialize_with_metric, task_count

SHINGLES_PER_BLOCK = 2**18
NODES_PER_BLOCK = 512
NODES_PER_PROBE = 128
MAX_OUTER_BLOCKS = 2

# There are four block kinds: outer guests, outer hosts, inner hosts and inner guests (a guest has `is_host` false).
# Inner nodes are already linked and no two guests are similar, so each kind is compared only with this range of kinds.
_FIRST_KIND_MET = (1, 0, 0, 1)
_LAST_KIND_MET = (2, 3, 1, 1)


@dataclass(frozen=True)
class JaccardVerifier:
    """Links nodes whose shingle bags have a weighted Jaccard similarity of at least `threshold`.

    `bags` maps each `address` to a `bag`, and `addresses` maps each `node` to an `address`.
    """

    bags: DataFrame
    addresses: DataFrame
    threshold: float

    def classes(self, members: DataFrame) -> DataFrame:
        """Return the `component` of each `node` linked within its group. `members` has `hub`, `node` and `size`."""
        links, large_groups = self._probe(
            members.selectExpr("*", "node AS class", "true AS is_host")
        )
        classes = _compute_components(links)
        if large_groups is None:
            return classes
        blocks, max_outer = _assign_blocks(with_cluster_id(large_groups, classes))
        if max_outer > MAX_OUTER_BLOCKS:
            oversized = self._with_bags(blocks.filter(f"n_outer > {MAX_OUTER_BLOCKS}"))
            blocks = blocks.filter(f"n_outer <= {MAX_OUTER_BLOCKS}")
            links, large_groups = self._probe(
                materialize(
                    split_groups_by_prefix(oversized, self.threshold), as_table=True
                )
            )
            classes = _compute_components(links.unionAll(classes))
            if large_groups is not None:
                blocks = blocks.unionAll(
                    _assign_blocks(with_cluster_id(large_groups, classes))[0]
                )
        return (
            _compute_components(
                self._compare(_assign_block_pairs(blocks)).unionAll(classes)
            )
            if max_outer
            else classes
        )

    def _probe(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the links found in random tiles, and the members of groups too large for one tile, if any."""
        n_tiles = f"ceil(sum({_load(NODES_PER_PROBE // 2)}) / {2 * SHINGLES_PER_BLOCK}) AS n_tiles"
        groups = summarize_groups(
            members, ["hub"], n_tiles, "min(class) < max(class) AS is_open"
        ).filter("is_open")
        members = join_summary(members, groups, ["hub"], spread_by="node").drop(
            "class", "n_rows", "is_open"
        )
        members, n_large = materialize_with_metric(
            members, "count_if(n_tiles > 1)", as_table=True
        )
        tiles = "if(n_tiles = 1, array(0L), transform(array(0, 1), n -> 2 * pmod(xxhash64(node, n), n_tiles) + n))"
        links = self._compare(members.selectExpr("hub", "node", f"{tiles} AS tiles"))
        return links, members.filter("n_tiles > 1").drop("n_tiles") if n_large else None

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Replicate each `node` to its `tiles` within its `hub`, and return the links found in each tile."""
        threshold = self.threshold
        replicated = self._with_bags(assignments).selectExpr(
            "hub", "explode(tiles) AS tile", "node", "bag"
        )
        tiles = replicated.repartition(
            task_count(assignments.sparkSession), "hub", "tile"
        ).groupBy("hub", "tile")
        return tiles.applyInArrow(
            lambda tile: _spanning_links(tile, threshold), "src BIGINT, dst BIGINT"
        )

    def _with_bags(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(self.addresses, "node").join(self.bags, "address")


def with_cluster_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the cluster id of each row's `node` as `class`: its component, or the node itself if it has no links."""
    return df.join(classes, "node", "left").selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS class"
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links, min_parts=1).select("node", "component"),
        as_table=True,
    )


def _load(nodes_per_block: int) -> str:
    """Return SQL for a node's share of `SHINGLES_PER_BLOCK`, clamped so a block fits 1 to `nodes_per_block` nodes."""
    return f"least(greatest(size, {SHINGLES_PER_BLOCK // nodes_per_block}), {SHINGLES_PER_BLOCK})"


def _assign_blocks(members: DataFrame) -> tuple[DataFrame, int]:
    """Partition groups that span several clusters into blocks. Also return the maximum outer block count of any group.

    A group's blocks are numbered in `kind` order, and `firsts` holds the first block number of each kind.
    """
    members = materialize(members, as_table=True)
    load = _load(NODES_PER_BLOCK)
    load_aggs = (
        f"sum(if(is_host, {load}, 0)) AS hosts",
        f"sum(if(is_host, 0, {load})) AS guests",
    )
    largest = "max(struct(hosts + guests, class, hosts, guests))"
    outer_loads = [f"sum({role}) - {largest}.{role}" for role in ("guests", "hosts")]
    block_counts = [
        f"ceil(({kind_load}) / {SHINGLES_PER_BLOCK})"
        for kind_load in (*outer_loads, f"{largest}.hosts", f"{largest}.guests")
    ]
    kind_offsets = array(" + ".join(["0L", *block_counts[:kind]]) for kind in range(5))
    groups = (
        summarize_groups(members, ["hub", "class"], *load_aggs)
        .groupBy("hub")
        .agg(
            *map(
                expr,
                (
                    "sum(n_rows) AS n_rows",
                    f"{largest}.class AS largest",
                    f"{kind_offsets} AS firsts",
                ),
            )
        )
    )
    blocks = (
        join_summary(members, groups.filter("firsts[2] > 0"), ["hub"], spread_by="node")
        .selectExpr("*", "class = largest AS is_inner", "firsts[2] AS n_outer")
        .selectExpr("*", "if(is_inner, 3 - INT(is_host), INT(is_host)) AS kind")
        .selectExpr(
            "*",
            "firsts[kind] + pmod(xxhash64(node), firsts[kind + 1] - firsts[kind]) AS block",
        )
        .select(
            "hub",
            "node",
            "size",
            "class",
            "is_inner",
            "n_outer",
            "firsts",
            "kind",
            "block",
        )
    )
    return materialize_with_metric(blocks, "coalesce(max(n_outer), 0)", as_table=True)


def _assign_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return each node's `tiles`, one for every other block that its block must be compared with."""
    start = f"firsts[{array(_FIRST_KIND_MET)}[kind]]"
    end = f"firsts[{array(_LAST_KIND_MET)}[kind] + 1]"
    other_blocks = f"array_remove(sequence({start}, {end} - 1), block)"
    tiles = f"transform({other_blocks}, other -> least(block, other) * firsts[4] + greatest(block, other))"
    return blocks.selectExpr(
        "hub", "node", f"if({start} < {end}, {tiles}, array()) AS tiles"
    )


def _spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute exact similarities within one tile, and link each node to the lowest node in its connected component."""
    tile = tile.sort_by("node")
    is_similar = Bags.unpacked(tile["bag"]).similarities() >= threshold
    nodes = tile["node"].to_numpy()
    roots = nodes[
        local_connected_components(len(nodes), *np.nonzero(np.triu(is_similar, 1)))
    ]
    return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})
