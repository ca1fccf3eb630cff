"""Test galloping search against binary search, and token alignments against whole-text tokenization."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import plans
from embergrid.llm.galloping import galloping_search
from embergrid.llm.pieces import SentencePieceEncoder
from embergrid.llm.token_alignment import (
    GROUP_DIGEST_VIEW,
    align_tokens,
    count_links,
    score_links,
)
from embergrid.llm.tokens import Encoder
from embergrid.llm.words import counts_to_offsets
from tests.llm.support import make_docs_df, random_sentences
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x01\xa0▁aZé1.,'中😀ꙮ",
    "  ",
    "<|endoftext|>",
    "<s>",
    "<0x0A>",
    "word",
    "ing",
]
SCORE_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]
# A byte-level vocabulary maps these bytes to their own code points, and all other bytes to code points from 256 up.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CODEPOINT_TO_BYTE = dict(zip(PRINTABLE_BYTES, PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256)
)


@pytest.fixture(scope="module")
def encoders(spark):
    return Encoder(spark, plain_specials=True), SentencePieceEncoder(spark)


def tokenize_whole_text(encoders, text):
    """Return the token IDs from each tokenizer, followed by the tokens' end offsets in bytes."""
    if not text:
        return [], [], [], []
    encoding_a = encoders[0].tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = encoders[1].model.encode(text)
    bytes_a = [
        bytes(CODEPOINT_TO_BYTE[ord(char)] for char in token)
        for token in encoding_a.tokens
    ]
    pieces = [
        encoders[1].model.id_to_piece(token_id).replace("▁", " ") for token_id in ids_b
    ]
    bytes_b = [
        bytes([int(piece[1:-1], 16)]) if piece.startswith("<0x") else piece.encode()
        for piece in pieces
    ]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], [], []
    return (
        encoding_a.ids,
        ids_b,
        list(accumulate(map(len, bytes_a))),
        list(accumulate(map(len, bytes_b))),
    )


def find_shared_boundaries(ends_a, ends_b):
    positions_b = {end: position for position, end in enumerate(ends_b, 1)}
    return [
        (position, positions_b[end])
        for position, end in enumerate(ends_a, 1)
        if end in positions_b
    ]


def brute_force_scores(encoders, rows):
    groups = []
    for _, text in rows:
        ids_a, ids_b, *ends = tokenize_whole_text(encoders, text)
        spans = pairwise([(0, 0), *find_shared_boundaries(*ends)])
        groups.append(
            [
                (ids_a[start_a:end_a], ids_b[start_b:end_b])
                for (start_a, start_b), (end_a, end_b) in spans
            ]
        )
    counts = Counter((a[-1], b[-1]) for doc_groups in groups for a, b in doc_groups)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for (doc_id, _), doc_groups in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in doc_groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        n_a, n_b = (sum(len(group[side]) for group in doc_groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        digest = serialized and sha256(serialized.encode()).hexdigest()
        yield doc_id, n_a, n_b, len(doc_groups), len(links), n_best, count_sum, digest


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 400), max_size=150), st.sets(st.integers(0, 400))
        ),
        min_size=1,
    )
)
def test_galloping_search_matches_binary_search(pairs):
    short_lists = [sorted(short) for short, _ in pairs]
    long_lists = [sorted(long | {400}) for _, long in pairs]
    targets, values = (
        np.array(sum(lists, []), np.int64) for lists in (short_lists, long_lists)
    )
    offsets = counts_to_offsets([len(long) for long in long_lists])
    ranks = galloping_search(
        targets,
        np.array([len(short) for short in short_lists]),
        values,
        offsets[:-1],
        offsets[1:],
    )
    expected = [
        start + np.searchsorted(long, short)
        for start, short, long in zip(offsets, short_lists, long_lists)
    ]
    assert np.array_equal(ranks, np.concatenate(expected))


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_cached_chunk_encoding_matches_whole_text_encoding(encoders, texts):
    ids, offsets = encoders[1].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encoders[1].model.encode, texts)
    )


def test_ids_groups_and_overlaps_match_reference_whichever_side_is_shorter(
    spark, encoders
):
    texts = [
        "2024 was 366 days",
        "привет, мир 中文",
        None,
        "a▁b",
        " ",
        "".join(EDGE_CASE_FRAGMENTS).replace("▁", ""),
    ]
    texts = [*texts, random_sentences(1, 200)]
    expected = []
    for doc_id, text in enumerate(texts):
        ids_a, ids_b, ends_a, ends_b = tokenize_whole_text(encoders, text)
        spans_a, spans_b = (list(pairwise([0, *ends])) for ends in (ends_a, ends_b))
        overlaps = [
            [
                n
                for n, (start_b, end_b) in enumerate(spans_b)
                if start_b < end_a and start_a < end_b
            ]
            for start_a, end_a in spans_a
        ]
        expected.append(
            (
                doc_id,
                ids_a,
                ids_b,
                find_shared_boundaries(ends_a, ends_b),
                [(indices[0], indices[-1] + 1) for indices in overlaps],
            )
        )
    assert {np.sign(len(row[1]) - len(row[2])) for row in expected} == {-1, 0, 1}
    aligned_df = align_tokens(make_docs_df(spark, list(enumerate(texts))), *encoders)
    assert_same_rows(
        aligned_df.select("doc_id", "ids_a", "ids_b", "groups", "overlaps").collect(),
        expected,
    )


def test_plan_matches_brute_force(spark, encoders, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result_df = plans.token_alignments(spark, str(data_root / "sf0.001"))
    assert result_df.dtypes == [
        (name, "string" if name.endswith("256") else "bigint") for name in SCORE_COLUMNS
    ]
    assert_same_rows(result_df, brute_force_scores(encoders, rows))


def test_edge_case_rows(spark, encoders):
    rows = [
        (1, None),
        (2, ""),
        (3, "a ▁ b"),
        (None, "no id"),
        (4, "<|endoftext|> </s>"),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [
        (6, random_sentences(2, 60_000)),
        (7, "x" * 5000),
        (8, "\n"),
        (9, "  lead and trail  "),
    ]
    scored_df = score_links(
        align_tokens(make_docs_df(spark, rows), *encoders, GROUP_DIGEST_VIEW)
    )
    assert_same_rows(
        scored_df.select(SCORE_COLUMNS), brute_force_scores(encoders, rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens(spark, encoders, rows):
    scored_df = score_links(
        align_tokens(make_docs_df(spark, rows), *encoders, GROUP_DIGEST_VIEW)
    )
    assert_same_rows(
        scored_df.select(SCORE_COLUMNS), [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
    )


def test_tied_pairs_are_both_marked_best(spark):
    rows = [(1, [(10, 5, 2), (12, 5, 1)]), (2, [(10, 5, 1), (11, 5, 3)])]
    aligned_df = spark.createDataFrame(
        rows, "doc_id BIGINT, links ARRAY<STRUCT<id_a: INT, id_b: INT, n: INT>>"
    )
    assert_same_rows(
        count_links(aligned_df), [(10, 5, 3, True), (11, 5, 3, True), (12, 5, 1, False)]
    )
    assert_same_rows(score_links(aligned_df), [(1, 3, 2, 7), (2, 4, 4, 12)])
