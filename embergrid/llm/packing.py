"""Order-preserving packing of documents into token sequences, with cut points chosen by dynamic programming."""

import re
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from embergrid.llm.shards import ROW_SIZE, partition_into_shards
from embergrid.llm.tokens import Encoder
from embergrid.llm.words import counts_to_offsets, slice_batches

RUN_BYTES = 4 * 2**20

# A shard is always smaller than 2 ** 33 bytes, even if it contains the longest string Spark supports.
_SHARD_SHIFT = 33
_SEQUENCES = """
    sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY,
    pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"""
_FULL_STOP = re.compile(r"""[.!?…]["'”’)\]]*$""")
_LINE_END = re.compile(r"[\n。！？]")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, measured in padding tokens. Cuts at document boundaries have no penalty.

    A sentence longer than `inside_penalty` may also be cut mid-sentence, at every `inside_stride`-th token.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 16
    inside_penalty: int = 64
    inside_stride: int = 16

    def __post_init__(self) -> None:
        if (
            not 1 <= self.inside_stride <= self.capacity
            or min(self.sentence_penalty, self.inside_penalty) < 0
        ):
            raise ValueError(
                "the stride must lie between 1 and the capacity, and no penalty may be negative"
            )

    def possible_cuts(
        self, doc_offsets: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token positions where a sequence may end, in ascending order, and their penalties."""
        penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
        penalties[sentence_ends] = self.sentence_penalty
        penalties[doc_offsets] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        stride_positions = np.arange(0, doc_offsets[-1], self.inside_stride)
        sentence_lengths = np.diff(boundaries)[
            np.searchsorted(boundaries, stride_positions, "right") - 1
        ]
        in_long_sentence = (
            sentence_lengths > min(self.inside_penalty, self.capacity)
        ) & (penalties[stride_positions] < 0)
        penalties[stride_positions[in_long_sentence]] = self.inside_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cuts from first position to last, at most `capacity` apart, that minimize padding plus penalties.

    Ending a sequence at j when the previous one ended at i costs `cost[i] + capacity - (j - i) + penalty[j]`, so the
    best i minimizes `cost[i] + i` within the window. A monotonic queue tracks this sliding-window minimum, giving
    linear time. Ties go to the later cut.
    """
    queue = deque([(positions[0], positions[0])])
    previous = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_key, previous[position] = queue[0]
        key = min_key + capacity + penalty
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position))
    cuts = [positions[-1]]
    while cuts[-1] in previous:
        cuts.append(previous[cuts[-1]])
    return cuts[::-1]


def pack(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate the documents' tokens in `doc_id` order, each followed by `end_id`, and split them into sequences.

    Texts are shuffled once, into ranges of equal byte size, and cuts are optimal within each run of `RUN_BYTES` of
    text. The result is independent of the input partitioning, unless duplicates of one row span several shards.

    Returns one row per sequence: `sequence_id`, which increases in document order but is not consecutive; `n_tokens`;
    `token_ids` as little-endian 32-bit integers, padded to capacity unless the count is a power of two; and `pieces`.
    A null or empty text becomes just `end_id`, and a long text spans multiple sequences. Null ids sort first, rows
    with the same id are ordered by text hash, and duplicate rows are each packed. Other columns are ignored regardless
    of name, and empty input gives empty output.
    """
    window_spec = "PARTITION BY shard ORDER BY sort_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    runs = (
        partition_into_shards(docs, RUN_BYTES)
        .selectExpr(
            "*", f"coalesce(sum({ROW_SIZE}) OVER ({window_spec}), 0) AS bytes_before"
        )
        .selectExpr("* EXCEPT (sort_key)", f"bytes_before div {RUN_BYTES} AS run")
    )
    packer = _RunPacker(encoder, config)
    return runs.groupBy("shard", "run").applyInArrow(
        lambda run: packer.sequences(run), _SEQUENCES
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its document and sequence offsets, token ids and their CRC-32."""
    ids_expr = "substring(token_ids, INT(4 * piece.offset + 1), INT(4 * piece.length))"
    exploded = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr} AS ids)))",
    )
    return exploded.toDF("sequence_id", "piece", "token_ids").selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(token_ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "token_ids",
    )


class _RunPacker:
    def __init__(self, encoder: Encoder, config: PackingConfig) -> None:
        self._encoder, self._rule = encoder, config

    def sequences(self, run: pa.Table) -> pa.Table:
        run = run.sort_by("bytes_before")
        ids, doc_offsets = self._tokens(run)
        positions, penalties = self._rule.possible_cuts(
            doc_offsets, self._sentence_ends(ids)
        )
        cuts = np.array(
            find_optimal_cuts(
                positions.tolist(), penalties.tolist(), self._rule.capacity
            )
        )
        piece_offsets = np.union1d(cuts, doc_offsets)
        doc_idx, seq_idx = (
            np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
            for offsets in (doc_offsets, cuts)
        )
        pieces = {
            "doc_id": run["doc_id"].combine_chunks().take(doc_idx),
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "offset": piece_offsets[:-1] - cuts[seq_idx],
        }
        # A run has fewer sequences than bytes, so ids starting at its byte offset cannot collide with the next run's.
        first_id = (run["shard"][0].as_py() << _SHARD_SHIFT) + run["bytes_before"][
            0
        ].as_py()
        return pa.table(
            {
                "sequence_id": first_id + np.arange(len(cuts) - 1),
                "n_tokens": np.diff(cuts),
                "token_ids": [
                    self._padded(seq_tokens) for seq_tokens in np.split(ids, cuts[1:-1])
                ],
                "pieces": pa.ListArray.from_arrays(
                    piece_offsets.searchsorted(cuts),
                    pa.record_batch(pieces).to_struct_array(),
                ),
            }
        )

    def _tokens(self, run: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._encoder.encode(batch["text"])
            for batch in slice_batches(run.to_batches())
        ]
        ids = np.concatenate(
            [np.insert(ids, offsets[1:], self._rule.end_id) for ids, offsets in encoded]
        )
        return ids, counts_to_offsets(
            np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])
        )

    def _sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        is_stop, is_break, has_leading_space = self._encoder.once(
            f"punctuation up to {self._rule.end_id}", self._punctuation
        )
        return 1 + np.flatnonzero(
            is_break[ids[:-1]] | (is_stop[ids[:-1]] & has_leading_space[ids[1:]])
        )

    def _punctuation(self) -> list[np.ndarray]:
        """Return masks by token id: ends with sentence punctuation, contains a line break, and starts with a space."""
        decode = self._encoder.tokenizer.decode
        n_ids = max(self._encoder.n_ids, self._rule.end_id + 1)
        token_texts = [decode([token_id]) for token_id in range(n_ids)]
        predicates = (
            _FULL_STOP.search,
            _LINE_END.search,
            lambda text: text.startswith(" "),
        )
        return [
            np.array([bool(predicate(text)) for text in token_texts])
            for predicate in predicates
        ]

    def _padded(self, ids: np.ndarray) -> bytes:
        n_padding = 0 if len(ids).bit_count() == 1 else self._rule.capacity - len(ids)
        return ids.tobytes() + self._rule.pad_id.to_bytes(4, "little") * n_padding
