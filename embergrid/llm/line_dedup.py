"""Deduplicate lines that occur in many documents by probing a `LineIndex`.

Lines are never joined. An index of up to `MAX_BROADCAST_BYTES` is broadcast, and documents are probed and cleaned in a
single pass. A larger index stays distributed: line hashes are shuffled to their shards for probing, and only the
documents with lines to drop are shuffled to join with the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from embergrid.llm.addresses import (
    row_address,
    ensure_addressable,
    select_by_address,
    exclude_by_address,
)
from embergrid.llm.frames import salt_hot_keys, text_or_empty
from embergrid.llm.line_index import (
    NULL_ID,
    LineIndex,
    Lines,
    Shard,
    hashes_to_columns,
    columns_to_hashes,
    split_lines,
)
from embergrid.llm.words import slice_batches
from embergrid.runtime import broadcast_object, materialize, repartition_if_small

MAX_BROADCAST_BYTES = 64 * 2**20
PROBES_PER_GROUP = 2**21

_CLEANED = "doc_id BIGINT, text STRING, n_lines BIGINT, dropped ARRAY<BIGINT>"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for a common line: at least `min_chars` code points once normalized, in at least `min_docs` documents."""

    min_chars: int = 40
    min_docs: int = 5

    def __post_init__(self) -> None:
        if self.min_chars < 0 or self.min_docs < 2:
            raise ValueError(
                "min_chars may not be negative, and it takes two documents to share a line"
            )

    def drops(
        self, shard: Shard, hashes: np.ndarray, doc_ids: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        """Return a mask of the lines to drop: those that are common and also occur in a document with a larger id."""
        counts, largest_ids = shard.probe(hashes)
        return (counts >= self.min_docs) & (
            largest_ids != doc_ids.fill_null(NULL_ID).to_numpy()
        )


def remove_common_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Drop each common line from all documents except the one with the largest id, which keeps every occurrence.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Retained lines are
    unchanged. Returns one row per input row with `doc_id`, the remaining `text`, the original `n_lines`, the
    zero-based line numbers in `dropped`, and `n_dropped`.

    A null or empty text counts as one empty line, and long texts are not truncated. Every row counts as a document,
    including duplicates, and all rows tied for the largest id keep the line. Null ids sort lowest. Other columns are
    ignored regardless of name, and empty input gives empty output.
    """
    docs = ensure_addressable(docs.select("doc_id", "text"))
    texts = repartition_if_small(docs.select(*_id_and_text_columns()))
    index = LineIndex.build(texts, config.min_chars)
    can_broadcast = index.n_bytes <= MAX_BROADCAST_BYTES
    cleaned_df = (
        _dedup_with_local_index(texts, index, config)
        if can_broadcast
        else _dedup_with_sharded_index(docs, index, config)
    )
    return cleaned_df.selectExpr("*", "BIGINT(size(dropped)) AS n_dropped")


def _dedup_with_local_index(
    texts: DataFrame, index: LineIndex, config: LineDedupConfig
) -> DataFrame:
    shards_by_id = {
        row["shard"]: Shard.from_row(row) for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = broadcast_object(texts.sparkSession, shards_by_id)
    n_shards = index.n_shards

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = Lines.of(batch["text"], config.min_chars)
            shard_ids = hashes_to_columns(lines.hashes)["high"] % n_shards
            drop_mask = np.zeros(len(lines.hashes), bool)
            for shard_id, shard in broadcast_shards.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                drop_mask[indices] = config.drops(
                    shard,
                    lines.hashes[indices],
                    batch["doc_id"].take(lines.text[indices]),
                )
            offsets = np.searchsorted(lines.text[drop_mask], np.arange(len(batch) + 1))
            yield _build_cleaned_batch(
                batch["doc_id"],
                lines.lines,
                pa.ListArray.from_arrays(offsets, lines.number[drop_mask]),
            )

    return texts.mapInArrow(clean_batches, _CLEANED)


def _dedup_with_sharded_index(
    docs: DataFrame, index: LineIndex, config: LineDedupConfig
) -> DataFrame:
    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = Lines.of(batch["text"], config.min_chars)
            doc_columns = {
                name: batch[name].take(lines.text) for name in ("address", "doc_id")
            }
            yield pa.record_batch(
                {
                    "number": lines.number,
                    **doc_columns,
                    **hashes_to_columns(lines.hashes),
                }
            )

    def probe_shard(probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        if len(shard_rows):
            drop_mask = config.drops(
                Shard.from_row(shard_rows.to_pylist()[0]),
                columns_to_hashes(probes),
                probes["doc_id"],
            )
        return probes.filter(drop_mask).select(["number", "address"])

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _build_cleaned_batch(
                batch["doc_id"], split_lines(batch["text"]), batch["dropped"]
            )

    texts = docs.select(row_address(docs), *_id_and_text_columns())
    probe_schema = (
        f"number BIGINT, {texts.drop('text').schema.toDDL()}, high BIGINT, low BIGINT"
    )
    probes_df = texts.mapInArrow(build_probes, probe_schema).selectExpr(
        "*", f"INT(pmod(high, {index.n_shards})) AS shard"
    )
    probes_df, shards_df = salt_hot_keys(
        probes_df, index.shards, ["shard"], "address, number", PROBES_PER_GROUP
    )
    cogrouped = probes_df.groupBy("shard", "salt").cogroup(
        shards_df.groupBy("shard", "salt")
    )
    dropped_df = cogrouped.applyInArrow(
        probe_shard, probes_df.select("number", "address").schema
    )
    dropped_df = materialize(
        dropped_df.groupBy("address").agg(
            expr("sort_array(collect_list(number)) dropped")
        ),
        as_table=True,
    )
    changed_df = (
        select_by_address(docs, dropped_df, row_address(docs), *_id_and_text_columns())
        .join(dropped_df, "address")
        .mapInArrow(clean_batches, _CLEANED)
    )
    unchanged_df = exclude_by_address(docs, dropped_df, *_id_and_text_columns())
    return changed_df.unionAll(
        unchanged_df.selectExpr("*", r"regexp_count(text, '\n') + 1", "array()")
    )


def _id_and_text_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), text_or_empty()


def _build_cleaned_batch(
    doc_ids: pa.Array, lines: list[list[bytes]], dropped: pa.ListArray
) -> pa.RecordBatch:
    cleaned_texts = [
        b"\n".join(
            [line for i, line in enumerate(doc_lines) if i not in drop_indices]
            if drop_indices
            else doc_lines
        )
        for doc_lines, drop_indices in zip(lines, map(set, dropped.to_pylist()))
    ]
    texts = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    n_lines = [len(doc_lines) for doc_lines in lines]
    return pa.record_batch(
        {"doc_id": doc_ids, "text": texts, "n_lines": n_lines, "dropped": dropped}
    )
