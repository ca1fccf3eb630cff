"""Exact prefix, length and positional filters (Xiao et al., WWW 2008) for large groups of near-duplicate candidates.

Shingles are ordered by ascending frequency. If two bags first match at some shingle, their overlap cannot exceed the
number of shingles remaining in either bag from that position. This gives each bag, at each shingle, a `reach`: the
size of the largest bag that could still meet the similarity threshold. Shingles outside the prefix are not indexed,
and a posting is kept only if its node and some node of another class can be within each other's reach.

This prunes pages that only share a template, because their unique shingles sort first and exhaust their reach. In a
similar pair, the smaller bag always has a reach of at least its own size. Such nodes are flagged `is_host`, and pairs
of two non-host nodes do not need to be compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.llm.frames import join_summary, summarize_groups
from embergrid.llm.shingles import Bags
from embergrid.llm.words import expand_runs, mix64
from embergrid.runtime import materialize, task_count

_BLOCK_KEYS = ["hub", "block"]
_COUNTS_SCHEMA = "hub BIGINT, block BIGINT, shingle BIGINT, n_nodes BIGINT"
_POSTINGS_SCHEMA = """
    shingle BIGINT, is_inner BOOLEAN, entries ARRAY<STRUCT<node: BIGINT, class: BIGINT, size: BIGINT, reach: BIGINT>>"""
# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


def split_groups_by_prefix(candidates: DataFrame, threshold: float) -> DataFrame:
    """Split candidate groups into smaller ones that still contain every similar pair of nodes from different classes.

    Each row of `candidates` has a `node`, its `class` and `bag`, a group id `hub`, and a size-bounded `block` within
    the group. `is_inner` flags the blocks of the group's largest class. Returns `hub`, `node`, `class`, `size` and
    `is_host`. Each block emits one row per distinct shingle, so a shared template adds only one node's rows per block.
    """
    candidates = materialize(
        candidates.select(*_BLOCK_KEYS, "is_inner", "node", "class", "bag"),
        as_table=True,
    )
    blocks = candidates.repartition(
        task_count(candidates.sparkSession), *_BLOCK_KEYS
    ).groupBy(*_BLOCK_KEYS)
    counts = materialize(
        blocks.applyInArrow(_count_shingles, _COUNTS_SCHEMA), as_table=True
    )
    shared = summarize_groups(counts, ["shingle"], "sum(n_nodes) AS frequency").filter(
        "frequency > 1"
    )
    frequencies = join_summary(counts, shared, ["shingle"], spread_by="block").select(
        *_BLOCK_KEYS, "shingle", "frequency"
    )
    cogrouped = blocks.cogroup(frequencies.groupBy(*_BLOCK_KEYS))
    postings = cogrouped.applyInArrow(
        lambda block, freqs: _build_prefix_postings(block, freqs, threshold),
        _POSTINGS_SCHEMA,
    )
    return _prune_and_group_postings(materialize(postings, as_table=True))


def _prune_and_group_postings(postings: DataFrame) -> DataFrame:
    """Drop postings that cannot match, and merge shingles with the same minimum node id into one group."""
    min_size = "min(array_min(entries.size))"
    max_reach = "max(array_max(entries.reach))"
    is_outer = "NOT is_inner"
    bounds = summarize_groups(
        postings,
        ["shingle"],
        "min(array_min(entries.node)) AS hub",
        "min(array_min(entries.class)) < max(array_max(entries.class)) AS is_open",
        f"array({min_size}, {max_reach}) AS of_all",
        f"array({min_size} FILTER (WHERE {is_outer}), {max_reach} FILTER (WHERE {is_outer})) AS of_outer",
    ).filter("is_open")
    return (
        join_summary(postings, bounds, ["shingle"], spread_by="entries[0].node")
        .selectExpr("hub", "entries", "if(is_inner, of_outer, of_all) AS others")
        .selectExpr(
            "hub",
            "inline(filter(entries, entry -> others[0] <= entry.reach AND entry.size <= others[1]))",
        )
        .groupBy("hub", "node", "class", "size")
        .agg(expr("max(reach) >= size AS is_host"))
    )


def _flatten_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of a block's bags, salted with the group id, and the size of each bag."""
    bags = Bags.unpacked(block["bag"])
    return (
        bags.elements() ^ mix64(block["hub"].to_numpy()[:1].view(np.uint64)),
        bags.totals(),
    )


def _count_shingles(block: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        _flatten_shingles(block)[0].view(np.int64), return_counts=True
    )
    keys = {name: pa.repeat(block[name][0], len(shingles)) for name in _BLOCK_KEYS}
    return pa.table({**keys, "shingle": shingles, "n_nodes": counts})


def _build_prefix_postings(
    block: pa.Table, frequencies: pa.Table, threshold: float
) -> pa.Table:
    """Build a block's inverted index from each shared shingle to the nodes whose prefix contains it."""
    shingles, sizes = _flatten_shingles(block)
    distinct, shingle_idx = np.unique(shingles.view(np.int64), return_inverse=True)
    frequency = np.ones(len(distinct), np.int64)
    frequency[np.searchsorted(distinct, frequencies["shingle"].to_numpy())] = (
        frequencies["frequency"].to_numpy()
    )
    bag_idx, position = expand_runs(sizes)
    shingle_idx = shingle_idx[
        np.lexsort((shingle_idx, frequency[shingle_idx], bag_idx))
    ]
    remaining = (sizes[bag_idx] - position) * _TOLERANCE_FACTOR
    prefix_idx = np.flatnonzero(
        (remaining >= threshold * sizes[bag_idx]) & (frequency[shingle_idx] > 1)
    )
    prefix_idx = prefix_idx[np.argsort(shingle_idx[prefix_idx], kind="stable")]
    bag_idx = bag_idx[prefix_idx]
    entries = {name: block[name].to_numpy()[bag_idx] for name in ("node", "class")}
    entries |= {
        "size": sizes[bag_idx],
        "reach": (remaining[prefix_idx] * (1 + 1 / threshold)).astype(np.int64)
        - sizes[bag_idx],
    }
    indexed, offsets = np.unique(shingle_idx[prefix_idx], return_index=True)
    postings = pa.ListArray.from_arrays(
        np.append(offsets, len(prefix_idx)), pa.record_batch(entries).to_struct_array()
    )
    is_inner = pa.repeat(block["is_inner"][0], len(indexed))
    return pa.table(
        {"shingle": distinct[indexed], "is_inner": is_inner, "entries": postings}
    )
