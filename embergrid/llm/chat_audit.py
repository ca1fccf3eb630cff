"""Digests of formatted conversations, read back from their token ids, to prove that formatting lost nothing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid.llm.chat import ChatTemplate, format_conversations, turn_section_expr
from embergrid.llm.frames import prepare_join_side

_AUDIT_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_tokens BIGINT"""
_ROWS_PER_BATCH = 4096

ConversationPart = tuple[int | None, np.ndarray, np.ndarray]


def audit_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format `turns` as `format_conversations` does, and describe each conversation from its ids and mask alone.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role and text of each turn, a line break after either), the
    `loss_chars` and `loss_sha256` of the text under the mask, `formatted_chars` and `n_tokens`. A digest has to run
    in order, so the parts of a split conversation, and only those, are streamed through one task afterwards.
    """
    fields = StructType.fromDDL(_AUDIT_SCHEMA)
    schema = to_arrow_schema(fields)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_parts(batches), key=lambda part: part[0])
        rows = (
            (conv_id, *_summarize_conversation(template, parts))
            for conv_id, parts in conversations
        )
        while some := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), schema=schema)

    split = prepare_join_side(
        turns.where(f"{turn_section_expr()} > 0")
        .selectExpr("conv_id AS split_id")
        .distinct()
    )
    turns, is_split = turns.select("conv_id", "turn", "role", "text"), expr(
        "conv_id <=> split_id"
    )
    ordinary, long = (
        format_conversations(turns.join(split, is_split, how), template)
        for how in ("anti", "semi")
    )
    in_order = long.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return ordinary.mapInArrow(digest, fields).unionAll(
        in_order.mapInArrow(digest, fields)
    )


def _iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[ConversationPart]:
    for batch in batches:
        for conv_id, ids, mask in zip(
            batch["conv_id"].to_pylist(), batch["input_ids"], batch["loss_mask"]
        ):
            yield conv_id, ids.values.to_numpy(), mask.values.to_numpy(
                zero_copy_only=False
            )


def _summarize_conversation(
    template: ChatTemplate, parts: Iterable[ConversationPart]
) -> tuple[int, str, int, str, int, int]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, ids, mask in parts:
        rendered = template.render(ids)
        learned = template.learned_text(ids, mask)
        for role, text in template.parse(rendered):
            turns.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss.update(learned.encode())
        loss_chars += len(learned)
        formatted_chars += len(rendered)
        n_tokens += len(ids)
    return (
        n_turns,
        turns.hexdigest(),
        loss_chars,
        loss.hexdigest(),
        formatted_chars,
        n_tokens,
    )
