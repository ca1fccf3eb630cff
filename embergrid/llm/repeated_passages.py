"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if both of its halves do. All short windows are counted first, then the repeated ones
are extended to twice their length and counted again, until no candidates remain.

The texts are written once, as blocks of a bucketed table, and are not shuffled again. At each level, a block sends its
distinct candidate hashes through a `hash_exchange` and receives one bit per hash, so a passage costs one entry per
block however often it occurs. A single scan of a block consumes one level's responses and builds the next level's
requests, rehashing only the words covered by the remaining candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from embergrid.llm.frames import bucketed_table
from embergrid.llm.hash_exchange import (
    MESSAGES,
    Exchange,
    build_note_message,
    decode_responses,
    tally,
)
from embergrid.llm.words import (
    Words,
    counts_to_offsets,
    slice_batches,
    mix64,
    window_hashes,
)
from embergrid.runtime import (
    materialize_with_metric,
    repartition_if_small,
    create_scratch_dir,
    task_count,
)

BLOCK_BYTES = 4 * 2**20
BUCKET_BYTES = 256 * 2**20

_BLOCKS = "block BIGINT, row INT, doc_id BIGINT, text STRING"
_CLEANED = """
    doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including the
    first. Doubling starts at `first_length` and stops at `window`, since longer repeats cover no additional words.
    Windows whose halves both repeat are treated as equal if their 128-bit hashes match.

    Returns one row per input row with `doc_id`, the remaining `text` joined by single spaces, `n_words`, `n_removed`
    and the `removed` spans as end-exclusive word indices. Ids do not affect matching, so no tie-breaking is needed:
    they may be null, and duplicate rows count as repeats of each other. Null texts are treated as empty, and long texts
    are not truncated. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    blocks, n_bytes = _materialize_blocks(docs)
    *_, (level, answers) = _levels(blocks, n_bytes, min(first_length, window), window)
    return _apply_per_block(
        blocks, answers, partial(_remove_repeated_words, level), _CLEANED
    )


def find_longest_repeats(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Return each row's `doc_id` and `repeat_length`, the largest doubled window length with a repeat, or 0 if none.

    The row's longest repeated passage is at least that long and less than twice as long. Input is handled as in
    `remove_repeated_passages`.
    """
    blocks, n_bytes = _materialize_blocks(docs)
    levels = dict(_levels(blocks, n_bytes, first_length))
    answers = reduce(
        DataFrame.unionAll,
        (df.withColumn("length", lit(level.length)) for level, df in levels.items()),
    )
    return _apply_per_block(
        blocks,
        answers,
        partial(_longest_repeat_lengths, list(levels)),
        "doc_id BIGINT, repeat_length BIGINT",
    )


def _materialize_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Write the texts to a table bucketed by block, and return it with the total text size in bytes.

    Each bucket, and therefore each task, targets `BUCKET_BYTES` of text, subject to the session's bucket limit.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "coalesce(text, '') AS text")
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    target_buckets = max(task_count(spark), math.ceil(n_bytes / BUCKET_BYTES))
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with bucketed_table(
        spark,
        f"{create_scratch_dir(spark, 'blocks')}/rows",
        _BLOCKS,
        "block",
        n_buckets,
    ) as table_name:
        repartition_if_small(texts).mapInArrow(
            partial(_assign_block_ids, BLOCK_BYTES), _BLOCKS
        ).write.insertInto(table_name)
        return spark.table(table_name), n_bytes


def _assign_block_ids(
    n_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        slice_batches(batches, n_bytes), TaskContext.get().partitionId() << 32
    ):
        id_columns = [
            np.full(len(batch), block_id, np.int64),
            np.arange(len(batch), dtype=np.int32),
        ]
        yield pa.record_batch(
            [*id_columns, *batch.columns], ["block", "row", *batch.column_names]
        )


def _levels(
    blocks: DataFrame, n_bytes: int, length: int, max_length: int | None = None
) -> Iterator[tuple["_Level", DataFrame]]:
    """Yield each level with the materialized responses that identify every block's repeated windows of that length."""
    if length < 1:
        raise ValueError("a window has at least one word")
    prev_level = None
    answers = None
    n_candidates = n_bytes // 4
    while True:
        level = _Level(
            length,
            prev_level,
            Exchange.sized(
                blocks.sparkSession, n_candidates, max_length in (None, length)
            ),
        )
        answers = level.exchange.answer(_build_hash_requests(blocks, level, answers))
        answers, n_candidates = materialize_with_metric(
            answers, "coalesce(sum(n_shared), 0)", as_table=True
        )
        yield level, answers
        if not n_candidates or length == max_length:
            return
        prev_level = level
        length = min(2 * length, max_length or 2 * length)


def _build_hash_requests(
    blocks: DataFrame, level: "_Level", prev_answers: DataFrame | None
) -> DataFrame:
    if prev_answers is None:
        return blocks.groupBy("block").applyInArrow(
            lambda texts: level.ask(texts, None), MESSAGES
        )
    return _apply_per_block(blocks, prev_answers, level.ask, MESSAGES)


def _apply_per_block(
    blocks: DataFrame, messages: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda texts, block_messages: func(texts, block_messages), schema
    )


@dataclass(frozen=True)
class _Level:
    """Finds the repeated windows of one `length` among those that begin and end with a repeated `shorter` window.

    A level that only generates candidates does not need an exact exchange, as the next level removes false positives.
    """

    length: int
    shorter: "_Level | None"
    exchange: Exchange

    def ask(self, texts: pa.Table, prev_answers: pa.Table | None) -> pa.Table:
        """Build the requests for a block's distinct candidate hashes, plus a note with the bitmap of their starts."""
        words = _split_words(texts)
        block_id = texts["block"][0].as_py()
        candidates = words.remaining() >= self.length
        if self.shorter:
            prev_repeats = self.shorter.repeated(words, prev_answers)
            candidates &= prev_repeats & np.roll(
                prev_repeats, self.shorter.length - self.length
            )
        distinct, inverse, _ = tally(self._hashes(words, candidates))
        starts = build_note_message(
            block_id,
            np.packbits(candidates).tobytes(),
            n_shared=len(inverse) - len(distinct),
        )
        return pa.concat_tables([self.exchange.questions(block_id, distinct), starts])

    def repeated(self, words: Words, answers: pa.Table) -> np.ndarray:
        """Return a mask of the candidate starts that repeat within the block or, per `answers`, in another block."""
        starts, is_remote_repeat = decode_responses(answers)
        mask = np.unpackbits(np.frombuffer(starts, np.uint8), count=len(words)).view(
            bool
        )
        _, inverse, is_local_repeat = tally(self._hashes(words, mask))
        mask[np.flatnonzero(mask)] = (is_local_repeat | is_remote_repeat)[inverse]
        return mask

    def _hashes(self, words: Words, candidates: np.ndarray) -> np.ndarray:
        covered = (
            _window_coverage_mask(candidates, self.length)
            if self.shorter
            else slice(None)
        )
        hashes = replace(
            words, starts=words.starts[covered], ends=words.ends[covered]
        ).hashes()
        lanes = [hashes, mix64(~hashes)] if self.exchange.is_exact else [hashes]
        starts = candidates[covered]
        return np.column_stack(
            [window_hashes(lane, self.length)[np.flatnonzero(starts)] for lane in lanes]
        )


def _remove_repeated_words(
    level: _Level, texts: pa.Table, answers: pa.Table
) -> pa.Table:
    words = _split_words(texts)
    covered = _window_coverage_mask(level.repeated(words, answers), level.length)
    texts = texts.sort_by("row")
    cleaned_texts = []
    removed_spans = []
    for text, doc_start, doc_end in zip(
        texts["text"].cast(pa.large_binary()), words.bounds, words.bounds[1:]
    ):
        edges = np.flatnonzero(
            np.diff(covered[doc_start:doc_end], prepend=False, append=False)
        ).tolist()
        tokens = text.as_py().split()
        segments = (
            tokens[start:stop]
            for start, stop in zip([0, *edges[1::2]], [*edges[::2], len(tokens)])
        )
        cleaned_texts.append(
            b" ".join(b" ".join(segment) for segment in segments if segment)
        )
        removed_spans.append(list(zip(edges[::2], edges[1::2])))
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(covered)[words.bounds]),
            "removed": pa.array(removed_spans, pa.list_(span_type)),
        }
    )


def _longest_repeat_lengths(
    levels: list[_Level], texts: pa.Table, answers: pa.Table
) -> pa.Table:
    words = _split_words(texts)
    max_lengths = np.zeros(len(texts), np.int64)
    for level in levels:
        repeated = level.repeated(
            words, answers.filter(pc.equal(answers["length"], level.length))
        )
        max_lengths[np.diff(counts_to_offsets(repeated)[words.bounds]) > 0] = (
            level.length
        )
    return pa.table(
        {"doc_id": texts.sort_by("row")["doc_id"], "repeat_length": max_lengths}
    )


def _split_words(texts: pa.Table) -> Words:
    return Words.between_spaces(texts.sort_by("row")["text"])


def _window_coverage_mask(starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words covered by a window of `length` words beginning at any position set in `starts`."""
    covered, span = starts.copy(), 1
    while span < length:
        step = min(span, length - span)
        covered[step:] = covered[step:] | covered[:-step]
        span += step
    return covered
