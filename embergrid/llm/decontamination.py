"""Detect benchmark passages in training documents using spaced seeds, in pure Spark SQL.

A seed is the hash of the words at a mask's `#` positions. Words at `-` positions are ignored, so substituting them
does not change the seed. A single scan hashes the seeds of all documents and probes a Bloom filter of benchmark seeds.
Candidates are joined to the benchmark along with their context words, which are then compared word by word.
"""

import warnings
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from embergrid.llm.addresses import row_address, ensure_addressable, exclude_by_address
from embergrid.llm.bloom import bloom_prefilter
from embergrid.llm.frames import select_keyed_texts, salt_hot_keys, text_or_empty
from embergrid.runtime import materialize_with_metric, repartition_if_small

_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words, of which at most `substitutions` differ or are missing.

    The `masks` must be lossless: for any placement of the substitutions, at least one mask must avoid them all. An
    item too short for an overlap must match exactly and in full. An item with fewer than `min_words` words, such as
    "yes", would match clean texts by chance, so it is skipped with a warning and reported by `find_skipped_items`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")
    min_words: int = 4

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"#", "-"} or mask[:1] + mask[-1:] != "##"
            for mask in self.masks
        ):
            raise ValueError("masks consist of '#' and '-', and begin and end with '#'")
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "a window has at most 31 words, and fewer substitutions than words"
            )
        if not 1 <= self.min_words <= self.shortest:
            raise ValueError(
                "min_words must lie between 1 and the length of the shortest mask"
            )
        placements = [
            {start + k for k in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per pair of document and benchmark item (`item_id`, `text`) that overlap according to `rule`.

    Words are runs of letters and digits, compared in lower case. Returns `doc_key`, `item_id`, the `matched_words`
    of the best window, and `first_hit` and `last_hit`, the word positions of the verified seeds in the document.

    Documents are read once and never shuffled, regardless of benchmark size. Seeds shared by many documents are
    salted to avoid skew.
    """
    return _compute_overlaps(select_keyed_texts(docs), "doc_key", benchmark, rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, overlap count `n_items` and highest `matched_words`.

    Null and empty texts on either side never overlap, so an empty benchmark leaves all documents clean. Long texts
    are searched in full. Rows with a null or non-unique id are evaluated on their own text, duplicate rows get the
    same result, and items with the same id count once. Every overlap counts, so no tie-breaking is needed. Other
    columns are ignored regardless of name, and empty input produces empty output.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    overlap_stats = overlaps.groupBy("doc_key").agg(
        expr("count(1) AS n_items"), expr("max(matched_words) AS best")
    )
    joined_df = (
        select_keyed_texts(docs)
        .select("doc_key")
        .join(overlap_stats, "doc_key", "left")
    )
    return joined_df.selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best, 0) AS matched_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, preserving all columns regardless of name."""
    docs = ensure_addressable(docs)
    return exclude_by_address(
        docs,
        _compute_overlaps(
            docs.select(row_address(docs), text_or_empty()), "address", benchmark, rule
        ),
    )


def find_skipped_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the `item_id`, `text` and `n_words` of items shorter than `rule.min_words`, including empty ones."""
    word_counts = _select_benchmark_items(benchmark).selectExpr(
        "*", f"size({_WORDS_EXPR}) AS n_words"
    )
    return word_counts.filter(f"n_words < {rule.min_words}")


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").cast("long"), text_or_empty())


def _compute_overlaps(
    texts: DataFrame, row_key: str, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document seeds to benchmark seeds and verify the hits.

    An item shorter than every mask gets one fallback seed from its first words. Fallback seeds are generated for
    documents only if such an item exists.
    """
    if n_skipped := find_skipped_items(benchmark, rule).filter("n_words > 0").count():
        warnings.warn(
            f"{n_skipped} items have fewer than {rule.min_words} words and are not searched",
            stacklevel=3,
        )
    context_expr = f"slice(words, position + 1, {rule.reach + rule.window})"
    all_masks = (*rule.masks, "#" * rule.min_words)
    mask_fits = [f"position + {len(mask)} <= n_words" for mask in rule.masks]
    is_short = (
        f"position = 0 AND n_words BETWEEN {rule.min_words} AND {rule.shortest - 1}"
    )
    item_seeds = _generate_seeds(
        _select_benchmark_items(benchmark), rule, all_masks, padding=1
    ).filter(f"array({', '.join(mask_fits)}, {is_short})[mask]")
    min_matches = f"least(n_words, {rule.window - rule.substitutions})"
    item_seeds = item_seeds.selectExpr(
        "seed",
        "item_id",
        f"{min_matches} AS needed",
        f"{context_expr} AS expected",
        "mask",
    ).distinct()
    item_seeds, (n_seeds, max_mask_index) = materialize_with_metric(
        item_seeds, "struct(count(1), coalesce(max(mask), 0))", as_table=True
    )

    doc_seeds = _generate_seeds(
        repartition_if_small(texts), rule, all_masks[: max_mask_index + 1], padding=0
    )
    # The explode acts as a codegen boundary, so hits do not carry a copy of the whole document downstream.
    hits = bloom_prefilter(doc_seeds, item_seeds, "seed", n_seeds).selectExpr(
        row_key, "position", "seed", f"explode(array({context_expr})) AS seen"
    )
    hits, item_seeds = salt_hot_keys(
        hits, item_seeds, ["seed"], spread_by=f"{row_key}, position"
    )
    return _verify_seed_hits(hits.join(item_seeds, ["seed", "salt"]), row_key, rule)


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, masks: tuple[str, ...], padding: int
) -> DataFrame:
    """Return one row per word `position` and `mask`. Each join side uses a different `padding`, so it never matches."""
    pad_exprs = [
        f"array_repeat({padding}L, {size})" for size in (rule.reach, rule.window)
    ]
    padded_words = f"concat({pad_exprs[0]}, transform({_WORDS_EXPR}, word -> xxhash64(word)), {pad_exprs[1]})"
    seed_exprs = (
        f"xxhash64({mask_index}, {', '.join(f'words[position + {rule.reach + k}]' for k in _mask_positions(mask))})"
        for mask_index, mask in enumerate(masks)
    )
    return (
        texts.selectExpr("* EXCEPT (text)", f"{padded_words} AS words")
        .selectExpr("*", f"size(words) - {rule.reach + rule.window} AS n_words")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(n_words - {min(map(len, masks))}, 0))) AS position",
        )
        .selectExpr("*", f"posexplode(array({', '.join(seed_exprs)})) AS (mask, seed)")
    )


def _verify_seed_hits(hits: DataFrame, row_key: str, rule: OverlapRule) -> DataFrame:
    """Encode matching context words as a bitmask and count the matches in each window that contains the seed."""
    match_bits = "aggregate(zip_with(seen, expected, (a, b) -> a = b), 0L, (bits, same) -> 2 * bits + BIGINT(same))"
    window_counts = (
        f"bit_count(shiftright(equal, {shift}) & {2**rule.window - 1})"
        for shift in range(rule.reach + 1)
    )
    scored_hits = hits.selectExpr("*", f"{match_bits} AS equal").selectExpr(
        "*", f"greatest(0, {', '.join(window_counts)}) AS matched"
    )
    overlaps = scored_hits.groupBy(row_key, "item_id").agg(
        expr("max(matched) AS matched_words"),
        expr("min(position) FILTER (WHERE matched >= needed) AS first_hit"),
        expr("max(position) FILTER (WHERE matched >= needed) AS last_hit"),
    )
    return overlaps.filter("first_hit IS NOT NULL")
