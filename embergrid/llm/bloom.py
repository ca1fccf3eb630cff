"""A split-block Bloom filter in Spark SQL, used to prefilter the large side of a join before the shuffle.

Each key maps to one block of eight 64-bit lanes and sets one bit per lane. Blocks are stored as rows, built with
`bit_or` and probed with a broadcast semi-join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

KEYS_PER_BLOCK = 16
MAX_FILTER_BYTES = 128 * 2**20

_LANES = 8


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Return the rows of `probe_df` whose `key`, a 64-bit hash, may be present in `build_df`.

    The false positive rate is about 1 in 40,000. The filter is capped at `MAX_FILTER_BYTES` (33 million keys); with
    twice as many keys the rate rises to 1 in 800. There are no false negatives.
    """
    return probe_df.join(*_build_bloom_filter(build_df, key, n_keys), "left_semi")


def split(
    probe_df: DataFrame, build_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows that pass `bloom_prefilter` and definite non-matches, which can skip the join."""
    blocks, may_match = _build_bloom_filter(build_df, key, n_keys)
    return probe_df.join(blocks, may_match, "left_semi"), probe_df.join(
        blocks, may_match, "left_anti"
    )


def _build_bloom_filter(
    build_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, Column]:
    n_blocks = (
        min(math.ceil(n_keys / KEYS_PER_BLOCK), MAX_FILTER_BYTES // (8 * _LANES) - 1)
        | 1
    )
    block_expr = f"pmod({key}, {n_blocks})"
    lane_bits = {
        f"lane_{n}": f"shiftleft(1L, INT(shiftright({key}, {6 * n}) & 63))"
        for n in range(_LANES)
    }
    lane_aggs = (expr(f"bit_or({bit}) AS {lane}") for lane, bit in lane_bits.items())
    blocks = build_df.groupBy(expr(f"{block_expr} AS filter_block")).agg(*lane_aggs)
    has_all_bits = " AND ".join(
        f"{lane} & {bit} != 0" for lane, bit in lane_bits.items()
    )
    return broadcast(blocks), expr(f"{block_expr} = filter_block AND {has_all_bits}")
