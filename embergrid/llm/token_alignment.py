"""Align the outputs of two tokenizers on the same text, for cross-vocabulary distillation.

Each tokenizer yields a sorted list of token end offsets in bytes. For each text, the offsets of the shorter list are
located in the longer one by galloping search. Shared offsets split the tokens into *groups* that cover the same bytes,
and the pair of tokens ending a group is a *link*. The ranks of adjacent offsets give each token's overlap range.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.llm.galloping import galloping_search
from embergrid.llm.tokens import ChunkEncoder, with_leading_space
from embergrid.llm.words import (
    counts_to_offsets,
    to_binary_array,
    expand_runs,
    slice_batches,
    texts_to_bytes,
)
from embergrid.runtime import materialize, repartition_if_small

_ID_BITS = 22
_LINKS_SCHEMA = "links ARRAY<STRUCT<id_a: INT, id_b: INT, n: INT>>"
_decimal_string_cache: dict[int, pa.Array] = {}


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: flattened token `ids`, their `sizes` in bytes, and per-text offsets (`bounds`)."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def only_of(self, text_mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by `text_mask`. The other texts become empty."""
        if text_mask.all():
            return self
        token_mask = np.repeat(text_mask, self.counts)
        return Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            counts_to_offsets(self.counts * text_mask),
        )


class Alignment:
    """Alignment of tokenizations `a` and `b` of a batch. Group `i` ends at tokens `last_a[i]` and `last_b[i]`."""

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self.a, self.b = a, b
        # Store both sides' offsets in one array so that either side can supply the search keys.
        ends = np.concatenate([np.cumsum(a.sizes), np.cumsum(b.sizes)])
        sides = np.array(
            [[a.bounds[:-1], a.counts], [len(a.ids) + b.bounds[:-1], b.counts]]
        )
        (short_starts, n_short), (long_starts, n_long) = np.where(
            a.counts <= b.counts, sides, sides[::-1]
        )
        text_idx, position = expand_runs(n_short)
        self._drivers = short_starts[text_idx] + position
        search_keys = ends[self._drivers]
        self._ranks = galloping_search(
            search_keys, n_short, ends, long_starts, long_starts + n_long
        )
        is_common = ends[self._ranks] == search_keys
        self._first_overlapped = np.where(
            position == 0, long_starts[text_idx], np.roll(self._ranks + is_common, 1)
        )
        self.last_a, self.last_b = self._by_side(
            self._drivers[is_common], self._ranks[is_common]
        )
        self.group_bounds = np.searchsorted(self.last_a, a.bounds)

    @classmethod
    def of(
        cls, texts: pa.Array, encoder_a: ChunkEncoder, encoder_b: ChunkEncoder
    ) -> "Alignment":
        """Encode each text with a leading space and align it. A text gets no tokens unless both sides round-trip."""
        prefixed, sides, is_exact = (
            with_leading_space(texts),
            [],
            np.ones(len(texts), bool),
        )
        for encoder in (encoder_a, encoder_b):
            ids, bounds = encoder.encode(texts if encoder.adds_space else prefixed)
            data, offsets = texts_to_bytes(encoder.spellings().take(ids))
            is_exact &= np.asarray(
                pc.equal(
                    to_binary_array(data, offsets[bounds]),
                    prefixed.cast(pa.large_binary()),
                )
            )
            sides.append(Tokens(ids.astype(np.int64), np.diff(offsets), bounds))
        return cls(*(tokens.only_of(is_exact) for tokens in sides))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each token of `a`, the start and exclusive end of the range of `b` tokens that it overlaps."""
        key_idx, step = expand_runs(self._ranks - self._first_overlapped + 1)
        idx_a, idx_b = self._by_side(
            self._drivers[key_idx], self._first_overlapped[key_idx] + step
        )
        starts = np.searchsorted(idx_a, np.arange(len(self.a.ids) + 1))
        return idx_b[starts[:-1]], idx_b[starts[1:] - 1] + 1

    def links(self) -> pa.ListArray:
        """Return each text's distinct pairs of linked ids with their counts."""
        text_idx = np.repeat(
            np.arange(len(self.group_bounds) - 1), np.diff(self.group_bounds)
        )
        links = _pack_ids(
            _pack_ids(text_idx, self.a.ids[self.last_a]), self.b.ids[self.last_b]
        )
        links, counts = np.unique(links, return_counts=True)
        bounds = np.searchsorted(
            links >> 2 * _ID_BITS, np.arange(len(self.group_bounds))
        )
        return _to_struct_lists(
            bounds,
            id_a=(links >> _ID_BITS) & (2**_ID_BITS - 1),
            id_b=links & (2**_ID_BITS - 1),
            n=counts,
        )

    def _by_side(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(left, right), np.maximum(left, right) - len(self.a.ids)


@dataclass(frozen=True)
class AlignmentView:
    """A projection of an alignment: a function that builds output `columns` inside the task, and their `schema`."""

    schema: str
    columns: Callable[[Alignment], dict[str, pa.Array]]


def _token_columns(found: Alignment) -> dict[str, pa.Array]:
    a = found.a
    b = found.b
    n_groups = np.diff(found.group_bounds)
    end_a = found.last_a + 1 - np.repeat(a.bounds[:-1], n_groups)
    end_b = found.last_b + 1 - np.repeat(b.bounds[:-1], n_groups)
    start, end = (
        indices - np.repeat(b.bounds[:-1], a.counts) for indices in found.overlaps()
    )
    return {
        "ids_a": pa.ListArray.from_arrays(a.bounds, a.ids.astype(np.int32)),
        "ids_b": pa.ListArray.from_arrays(b.bounds, b.ids.astype(np.int32)),
        "groups": _to_struct_lists(found.group_bounds, end_a=end_a, end_b=end_b),
        "overlaps": _to_struct_lists(a.bounds, first_b=start, end_b=end),
    }


def _digest_column(found: Alignment) -> dict[str, pa.Array]:
    group_sizes = np.diff(
        np.column_stack([found.last_a, found.last_b]), axis=0, prepend=-1
    )
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    entries = np.empty(len(is_a), np.int64)
    for separator, side_mask, tokens, last in (
        (1, is_a, found.a, found.last_a),
        (2, ~is_a, found.b, found.last_b),
    ):
        lookup_idx = 3 * tokens.ids
        lookup_idx[last] += separator
        entries[side_mask] = lookup_idx
    data, offsets = texts_to_bytes(
        _get_decimal_strings(int(entries.max(initial=0) // 3).bit_length()).take(
            entries
        )
    )
    spans = pairwise(offsets[found.a.bounds + found.b.bounds].tolist())
    digests = [
        sha256(data[start : end - 1]).hexdigest() if start < end else ""
        for start, end in spans
    ]
    return {"groups_sha256": pa.array(digests)}


# Both sides' ids, each group's end indices, and the range of B tokens that each A token overlaps.
TOKENS_VIEW = AlignmentView(
    """ids_a ARRAY<INT>, ids_b ARRAY<INT>, groups ARRAY<STRUCT<end_a: INT, end_b: INT>>,
    overlaps ARRAY<STRUCT<first_b: INT, end_b: INT>>""",
    _token_columns,
)
# The SHA-256 of the groups' ids serialized as `a1,a2|b1;a3|b2,b3`, or an empty string if there are no groups.
GROUP_DIGEST_VIEW = AlignmentView("groups_sha256 STRING", _digest_column)


def align_tokens(
    docs: DataFrame,
    encoder_a: ChunkEncoder,
    encoder_b: ChunkEncoder,
    view: AlignmentView = TOKENS_VIEW,
) -> DataFrame:
    """Return per row `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `links` with counts, and the `view` columns.

    The alignment needs no shuffle. A text that is null, empty, or does not round-trip through both tokenizers has no
    tokens. Long texts are not truncated. `doc_id` is passed through and may be null, and duplicate rows produce
    duplicate results. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    if max(encoder_a.n_ids, encoder_b.n_ids) > 2**_ID_BITS:
        raise ValueError(f"a vocabulary may have at most {2**_ID_BITS} ids")

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            alignment = Alignment.of(batch["text"], encoder_a, encoder_b)
            counts = {
                "n_a": alignment.a.counts,
                "n_b": alignment.b.counts,
                "n_groups": np.diff(alignment.group_bounds),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **counts,
                    "links": alignment.links(),
                    **view.columns(alignment),
                }
            )

    texts = repartition_if_small(
        docs.selectExpr("BIGINT(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )
    return texts.mapInArrow(
        align_batches,
        f"doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, {_LINKS_SCHEMA}, {view.schema}",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary map: `n_links` per `id_a` and `id_b`, with `is_best` marking each `id_b`'s highest count.

    When two tokens end at the same offset, one is a suffix of the other. The table size is therefore bounded by the
    vocabularies, at about one row per token byte. Each task pre-aggregates its links before the shuffle.
    """
    counts = (
        aligned.selectExpr("inline(links)")
        .groupBy("id_a", "id_b")
        .agg(expr("sum(n) AS n_links"))
    )
    return counts.selectExpr(
        "*", "n_links = max(n_links) OVER (PARTITION BY id_b) AS is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Materialize the output of `align_tokens` and replace each row's `links` with corpus-wide frequency scores.

    Of a row's `n_links`, `n_best` are the most frequent for their B id according to `count_links`, including ties.
    `count_sum` is the sum of each link's corpus-wide count. Rows without links get zeros.
    """
    aligned = materialize(aligned, as_table=True)
    counts = (
        count_links(aligned)
        .toArrow()
        .sort_by([("id_a", "ascending"), ("id_b", "ascending")])
    )
    id_a, id_b, n_links, is_best = (
        column.to_numpy().astype(np.int64) for column in counts.columns
    )
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        (_pack_ids(id_a, id_b), is_best, n_links)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_keys, best_flags, totals = broadcast_counts.value
        for batch in batches:
            batch_id_a, batch_id_b, occurrences = (
                column.to_numpy() for column in batch["links"].flatten().flatten()
            )
            pair_idx = np.searchsorted(
                pair_keys, _pack_ids(batch_id_a.astype(np.int64), batch_id_b)
            )
            bounds = counts_to_offsets(batch["links"].value_lengths().to_numpy())
            scored = batch.drop_columns("links")
            for name, value in (
                ("n_links", 1),
                ("n_best", best_flags[pair_idx]),
                ("count_sum", totals[pair_idx]),
            ):
                scored = scored.append_column(
                    name,
                    pa.array(np.diff(counts_to_offsets(occurrences * value)[bounds])),
                )
            yield scored

    schema = f"{aligned.drop('links').schema.toDDL()}, n_links BIGINT, n_best BIGINT, count_sum BIGINT"
    return aligned.mapInArrow(score_batches, schema)


def _pack_ids(high: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return high << _ID_BITS | ids


def _to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(bounds, entries)


def _get_decimal_strings(n_bits: int) -> pa.Array:
    """Return a cached lookup table of every `n_bits`-bit number in decimal, once with each of the three separators."""
    if n_bits not in _decimal_string_cache:
        strings = [
            f"{number}{separator}" for number in range(2**n_bits) for separator in ",|;"
        ]
        _decimal_string_cache[n_bits] = pa.array(strings, pa.large_binary())
    return _decimal_string_cache[n_bits]
