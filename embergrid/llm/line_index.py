"""Document frequency index for lines, stored as compact arrays addressed by a sharded minimal perfect hash.

Each normalized line is hashed to 128 bits. The `high` half selects a shard, whose perfect hash maps the line to a slot
in three arrays: fingerprint, document count and largest document id. The fingerprint is the `low` half, and
distinguishes the indexed line from others that map to the same slot. Lines that occur in only one document therefore
need no slot, and the index uses about 18 bytes per repeated line.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_128_digest

from embergrid.llm.perfect_hash import PerfectHash
from embergrid.llm.words import expand_runs, slice_batches
from embergrid.runtime import materialize_with_metric

KEYS_PER_SHARD = 2**17
NULL_ID = -(2**63)

_SHARDS = "shard INT, words BINARY, levels ARRAY<BIGINT>, fingerprints BINARY, counts BINARY, largest_ids BINARY"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Lines:
    """The `lines` of a batch of texts, plus a `text` index, line `number` and hash for each that is long enough."""

    lines: list[list[bytes]]
    text: np.ndarray
    number: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> "Lines":
        """Split `texts` into lines and hash those of at least `min_chars`, trimming ASCII whitespace and lowercasing A-Z."""
        lines = split_lines(texts)
        keys = [line.strip() for doc_lines in lines for line in doc_lines]
        eligible_idx = [
            i
            for i, key in enumerate(keys)
            if len(key) >= 4 * min_chars
            or len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars
        ]
        hashes = np.frombuffer(
            b"".join([xxh3_128_digest(keys[i].lower()) for i in eligible_idx]), "<u8"
        )
        text_idx, line_numbers = expand_runs(
            np.array([len(doc_lines) for doc_lines in lines], np.int64)
        )
        return cls(
            lines,
            text_idx[eligible_idx],
            line_numbers[eligible_idx],
            hashes.reshape(-1, 2),
        )


def split_lines(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into UTF-8 encoded lines, without the line feeds."""
    return [text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]


def hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Split 128-bit hashes into `high` and `low` int64 columns."""
    return dict(zip(("high", "low"), hashes.view(np.int64).T))


def columns_to_hashes(table: pa.Table) -> np.ndarray:
    """Combine the `high` and `low` columns into 128-bit hashes. Inverse of `hashes_to_columns`."""
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


@dataclass(frozen=True)
class Shard:
    """An in-memory index shard. `counts` uses the smallest unsigned dtype that fits the shard's maximum count."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    largest_ids: np.ndarray

    @classmethod
    def build(cls, entries: pa.Table) -> "Shard":
        """Build a shard from distinct hashes with their `n_docs` and `largest_id`."""
        hashes = columns_to_hashes(entries)
        counts = entries["n_docs"].to_numpy()
        perfect_hash = PerfectHash.of(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        largest_ids = entries["largest_id"].fill_null(NULL_ID).to_numpy()[order]
        return cls(
            perfect_hash,
            hashes[order, 1],
            counts[order].astype(np.min_scalar_type(counts.max())),
            largest_ids,
        )

    @classmethod
    def from_row(cls, row: dict) -> "Shard":
        """Deserialize a shard from a row produced by `to_row`."""
        fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(fingerprints)}"
        )
        perfect_hash = PerfectHash(
            np.frombuffer(row["words"], "<u8"), np.array(row["levels"])
        )
        return cls(
            perfect_hash, fingerprints, counts, np.frombuffer(row["largest_ids"], "<i8")
        )

    def to_row(self) -> dict:
        """Serialize the shard to a row for storage."""
        arrays = {
            name: getattr(self, name).tobytes()
            for name in ("fingerprints", "counts", "largest_ids")
        }
        return {
            "words": self.perfect_hash.words.tobytes(),
            "levels": self.perfect_hash.bounds.tolist(),
            **arrays,
        }

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the document count (0 if not indexed) and the largest document id for each hash."""
        slots = self.perfect_hash.slots(hashes)
        is_match = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return self.counts[slots].astype(np.int64) * is_match, self.largest_ids[slots]


@dataclass(frozen=True)
class LineIndex:
    """A line index with one materialized row in `shards` per non-empty shard. The shard key is `pmod(high, n_shards)`."""

    shards: DataFrame
    n_shards: int
    n_bytes: int

    @classmethod
    def build(cls, texts: DataFrame, min_chars: int) -> "LineIndex":
        """Index the normalized lines of at least `min_chars` code points found in two or more (`doc_id`, `text`) rows.

        Only hashes are shuffled, and each task pre-aggregates its own, so a line in every document causes no skew.
        """

        def extract_line_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                lines = Lines.of(batch["text"], min_chars)
                line_hashes = pa.table(
                    {"text": lines.text, **hashes_to_columns(lines.hashes)}
                )
                deduped = line_hashes.group_by(
                    line_hashes.column_names, use_threads=False
                ).aggregate([])
                yield from deduped.append_column(
                    "doc_id", batch["doc_id"].take(deduped["text"].to_numpy())
                ).to_batches()

        hashes_df = texts.mapInArrow(
            extract_line_hashes, "text BIGINT, high BIGINT, low BIGINT, doc_id BIGINT"
        )
        counts_df = hashes_df.groupBy("high", "low").agg(
            expr("count(1) AS n_docs"), expr("max(doc_id) AS largest_id")
        )
        entries, n_entries = materialize_with_metric(
            counts_df.filter("n_docs > 1"), as_table=True
        )
        n_shards = max(1, math.ceil(n_entries / KEYS_PER_SHARD))
        partitioned_df = entries.selectExpr(
            "*", f"INT(pmod(high, {n_shards})) AS shard"
        ).repartitionById(n_shards, "shard")
        shards = partitioned_df.groupBy("shard").applyInArrow(_build_shard, _SHARDS)
        size_sql = "coalesce(sum(length(words) + length(fingerprints) + length(counts) + length(largest_ids)), 0)"
        shards, n_bytes = materialize_with_metric(shards, size_sql, as_table=True)
        return cls(shards, n_shards, n_bytes)


def _build_shard(entries: pa.Table) -> pa.Table:
    return pa.Table.from_pylist([Shard.build(entries).to_row()]).add_column(
        0, "shard", entries["shard"][:1]
    )
