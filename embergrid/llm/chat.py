"""Format conversations as token ids with a loss mask, assembling them at the token level.

A turn is `<|im_start|>role\\ntext<|im_end|>\\n`. Its header, text and trailing newline are encoded separately, so no
token crosses a mask boundary. The two markers use reserved ids that no input text can produce.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.llm.tokens import Encoder
from embergrid.llm.words import counts_to_offsets, slice_batch
from embergrid.runtime import task_count

TURNS_PER_PART = 1024

_PART = ("conv_id", "section", "part")
_FORMATTED = "conv_id BIGINT, section BIGINT, part BIGINT, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
_OPENING = re.compile(r"<(\\*\|)")
_ESCAPED_OPENING = re.compile(r"<\\(\\*\|)")


def escape(text: str) -> str:
    """Insert a backslash into every `<|`. Already escaped sequences get one more, so that escaping is reversible."""
    return _OPENING.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPED_OPENING.sub(r"<\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Encodes and decodes chat turns. The markers use the first two ids after the encoder's vocabulary.

    The loss mask covers the text of `learned_roles` turns and, if `learn_end` is set, their end markers.
    """

    encoder: Encoder
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = True

    def __post_init__(self) -> None:
        if not self.encoder.is_lossless or any(
            "<|" not in special for special in self.encoder.special_strings
        ):
            raise ValueError(
                "the template needs a byte-level tokenizer whose special tokens all hold '<|'"
            )

    @property
    def marker_ids(self) -> tuple[int, int]:
        """The ids of `<|im_start|>` and `<|im_end|>`."""
        return self.encoder.n_ids, self.encoder.n_ids + 1

    def assemble(
        self, roles: list[str], texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the loss mask and the turn offsets for a batch of turns."""
        segments = [
            part
            for role, text in zip(roles, texts)
            for part in (quote(role) + "\n", escape(text), "\n")
        ]
        ids, offsets = self.encoder.encode(pa.array(segments, pa.large_string()))
        header_starts, body_starts, body_ends = offsets[:-1].reshape(-1, 3).T
        marker_positions = np.column_stack([header_starts, body_ends]).ravel()
        ids = np.insert(
            ids.astype(np.int32), marker_positions, np.tile(self.marker_ids, len(roles))
        )
        markers_before = 2 * np.arange(len(roles)) + 1
        has_loss = np.array([role in self.learned_roles for role in roles])
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[(body_starts + markers_before)[has_loss]] += 1
        mask_deltas[(body_ends + markers_before + self.learn_end)[has_loss]] -= 1
        return (
            ids,
            np.cumsum(mask_deltas) > 0,
            offsets[::3] + 2 * np.arange(len(roles) + 1),
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode formatted token ids to text, including the markers."""
        marker_strings = dict(zip(self.marker_ids, ("<|im_start|>", "<|im_end|>")))
        segments = np.split(ids, np.flatnonzero(ids >= self.encoder.n_ids))[1:]
        return "".join(
            marker_strings[segment[0]] + self.encoder.decode(segment[1:])
            for segment in segments
        )

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text covered by the loss mask."""
        boundaries = np.flatnonzero(
            np.diff(mask & (ids < self.encoder.n_ids), prepend=False, append=False)
        )
        return "".join(
            unescape(self.encoder.decode(span))
            for span in np.split(ids, boundaries)[1::2]
        )

    @staticmethod
    def parse(rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        turns = (
            turn.removesuffix("<|im_end|>\n").partition("\n")
            for turn in rendered.split("<|im_start|>")[1:]
        )
        return [(unquote(role), unescape(text)) for role, _, text in turns]


def turn_section_expr() -> str:
    """Return SQL that buckets turn numbers into sections. Null turn numbers go to the first section."""
    return f"greatest(BIGINT(turn), 0) div {TURNS_PER_PART}"


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into `input_ids` and a `loss_mask` of the same length.

    A typical conversation produces one row. One with more than `TURNS_PER_PART` turns is split, also across tasks,
    into rows ordered by `section` and `part`. The rows of a section are emitted by one task, contiguously and in order.

    Null texts and roles are treated as empty, and long texts are not truncated. Null turn numbers sort first, ties
    are broken by role and then text, and duplicate rows are kept. Null ids form one conversation. Other columns are
    ignored regardless of name, and empty input produces empty output.
    """
    keyed_turns = turns.selectExpr(
        "BIGINT(conv_id) AS conv_id",
        f"{turn_section_expr()} AS section",
        "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY conv_id, section ORDER BY said) - 1"
    )
    parts = (
        keyed_turns.repartition(task_count(turns.sparkSession), "conv_id", "section")
        .selectExpr("*", f"({row_index_expr}) div {TURNS_PER_PART} AS part")
        .groupBy(*_PART)
        .agg(
            expr("sort_array(collect_list(said)) AS said"),
            expr("sum(octet_length(said.text)) AS n_bytes"),
        )
        .sortWithinPartitions(*_PART)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, batch["n_bytes"].to_numpy()):
                _, roles, texts = chunk["said"].flatten().flatten()
                ids, mask, turn_offsets = template.assemble(
                    roles.to_pylist(), texts.to_pylist()
                )
                part_offsets = turn_offsets[
                    counts_to_offsets(chunk["said"].value_lengths().to_numpy())
                ]
                list_arrays = [
                    pa.ListArray.from_arrays(part_offsets, values)
                    for values in (ids, mask)
                ]
                yield pa.record_batch(
                    [*chunk.select(_PART).columns, *list_arrays],
                    [*_PART, "input_ids", "loss_mask"],
                )

    return parts.mapInArrow(tokenize_batches, _FORMATTED)
