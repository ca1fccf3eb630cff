"""Test sequence packing: cut points against a naive dynamic programme, and sequences with a round trip."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import packing, shards
from embergrid.llm.packing import PackingConfig, find_optimal_cuts, pack, explode_pieces
from tests.llm.support import make_docs_df, random_words, random_sentences
from tests.support.compare import assert_same_rows


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=30)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    penalty = {0: 0} | dict(
        zip(np.cumsum([gap for gap, _ in steps]).tolist(), (cost for _, cost in steps))
    )
    min_cost = {0: 0}
    for end in list(penalty)[1:]:
        min_cost[end] = penalty[end] + min(
            min_cost[start] + 10 - (end - start)
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(list(penalty), list(penalty.values()), 10)
    assert cuts[0] == 0 and cuts[-1] == max(penalty) and max(np.diff(cuts)) <= 10
    assert (
        sum(penalty[end] + 10 - (end - start) for start, end in zip(cuts, cuts[1:]))
        == min_cost[cuts[-1]]
    )


def test_sequences_preserve_all_token_ids_in_order(spark, encoder, monkeypatch):
    monkeypatch.setattr(shards, "MIN_SHARDS", 4)
    monkeypatch.setattr(packing, "RUN_BYTES", 60_000)
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-2, " ".join(random_words(0, 50_000))),
    ]
    rows += [(n * 10**15, random_sentences(n, 5 * n)) for n in range(100)]
    docs_df = make_docs_df(spark, rows[::-1])
    config = PackingConfig(capacity=512)
    sequences = sorted(pack(docs_df, encoder, config).collect())
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    padded = [np.frombuffer(row.token_ids, "<u4") for row in sequences]
    assert np.concatenate(
        [ids[: row.n_tokens] for ids, row in zip(padded, sequences)]
    ).tolist() == sum(expected, [])
    assert sum(map(len, expected)) > 0.95 * sum(map(len, padded))

    pieces_df = explode_pieces(pack(docs_df, encoder, config))
    tokens_by_doc = dict(zip((doc_id for doc_id, _ in rows), expected))
    sequence_lengths = Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        ).tobytes()
        assert (piece.ids_crc32, piece.token_ids, piece.doc_tokens) == (
            zlib.crc32(ids),
            ids,
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths == {row.sequence_id: row.n_tokens for row in sequences}
        and max(sequence_lengths.values()) <= 512
    )
    assert_same_rows(
        explode_pieces(pack(docs_df.repartition(7), encoder, config)), pieces_df
    )


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [("7", "repeat('a', id % 400) || id"), ("NULL", "'the same row'")],
)
def test_shard_sizes_are_balanced_with_skewed_doc_ids(spark, monkeypatch, doc_id, text):
    monkeypatch.setattr(shards, "SHARD_BYTES", 50_000)
    column_exprs = (
        f"if(id % 3 = 0, {doc_id}, id - 500) AS doc_id",
        f"if(id % 3 = 0, {text}, repeat('b', id div 20)) AS text",
    )
    sharded_df = shards.partition_into_shards(
        spark.range(9000).selectExpr(*column_exprs), 50_000
    )
    sizes = sharded_df.selectExpr(
        "spark_partition_id() AS task", "*", f"{shards.ROW_SIZE} AS size"
    ).toPandas()
    partition_bytes = sizes.groupby("task")["size"].sum()
    assert (
        len(sizes) == 9000
        and len(partition_bytes) == np.ceil(partition_bytes.sum() / 50_000)
        and partition_bytes.max() < 60_000
    )
    assert sizes.sort_values(["sort_key", "shard"]).shard.is_monotonic_increasing


def test_cuts_prefer_document_then_sentence_boundaries(spark, encoder):
    rows = [
        (1, "One two three four."),
        (2, "Five six. Seven eight nine ten."),
        (3, "A b c d e. F g h i j. K l."),
    ]
    sequences = sorted(
        pack(
            make_docs_df(spark, rows),
            encoder,
            PackingConfig(10, 50256, inside_stride=1),
        ).collect()
    )
    texts = [
        encoder.decode(np.frombuffer(row.token_ids, "<u4")[: row.n_tokens])
        for row in sequences
    ]
    eos_token = "<|endoftext|>"
    assert texts == [
        rows[0][1] + eos_token,
        rows[1][1] + eos_token,
        "A b c d e.",
        " F g h i j. K l." + eos_token,
    ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    for text, n_stored in (("a b c", 4), ("a b c d", 2048)):
        assert (
            len(pack(make_docs_df(spark, [(1, text)]), encoder).first().token_ids)
            == 4 * n_stored
        )


def test_empty_input(spark, encoder):
    assert explode_pieces(pack(make_docs_df(spark, []), encoder)).count() == 0
