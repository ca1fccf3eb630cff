"""Tests for the minimal perfect hash, and for line deduplication against a brute-force reference."""

import random
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import line_dedup, line_index
from embergrid.llm.line_dedup import LineDedupConfig, remove_common_lines
from embergrid.llm.line_index import LineIndex, Shard, hashes_to_columns
from embergrid.llm.perfect_hash import PerfectHash
from tests.llm.support import make_docs_df
from tests.support.compare import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NOTICE = "All rights in this made-up notice are reserved."


@pytest.fixture(params=["in place", "at the shards"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(line_index, "KEYS_PER_SHARD", 16)
    if request.param == "at the shards":
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 20_000)


def brute_force_line_dedup(rows, config):
    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    keys_per_doc = [
        [line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE) for line in lines]
        for _, lines in split_docs
    ]
    doc_ids_by_key = defaultdict(list)
    for (doc_id, _), line_keys in zip(split_docs, keys_per_doc):
        for key in set(line_keys):
            doc_ids_by_key[key].append(doc_id)
    common_lines = {
        key: ids
        for key, ids in doc_ids_by_key.items()
        if len(key) >= config.min_chars and len(ids) >= config.min_docs
    }
    keep_ids = {
        key: max(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        for key, ids in common_lines.items()
    }
    for (doc_id, lines), line_keys in zip(split_docs, keys_per_doc):
        dropped_indices = [
            i for i, key in enumerate(line_keys) if keep_ids.get(key, doc_id) != doc_id
        ]
        cleaned_text = "\n".join(
            line
            for line, key in zip(lines, line_keys)
            if keep_ids.get(key, doc_id) == doc_id
        )
        yield doc_id, cleaned_text, len(lines), dropped_indices, len(dropped_indices)


def random_keys(n_keys, seed=0):
    return np.random.default_rng(seed).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 33, 100_000])
def test_hash_is_perfect_minimal_and_compact(n_keys):
    keys = random_keys(n_keys)
    keys[1::2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(n_keys))
    assert 64 * len(perfect_hash.words) <= 3.4 * n_keys + 512
    assert perfect_hash.slots(random_keys(1000, seed=1)).max() < max(n_keys, 0)


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


def test_deserialized_shard_matches_only_indexed_keys():
    keys = random_keys(5000)
    counts = np.arange(5000) + 2
    entries = pa.table(
        {**hashes_to_columns(keys), "n_docs": counts, "largest_id": -counts}
    )
    shard = Shard.from_row(Shard.build(entries).to_row())
    assert (
        np.array_equal(shard.probe(keys), [counts, -counts])
        and shard.counts.itemsize == 2
    )
    assert not shard.probe(random_keys(200_000, seed=1))[0].any()


def test_index_is_sharded_and_contains_only_duplicate_lines(spark, monkeypatch):
    monkeypatch.setattr(line_index, "KEYS_PER_SHARD", 250)
    rows = [(n, f"shared {n // 2}\nown {n}") for n in range(2000)]
    index = LineIndex.build(
        make_docs_df(spark, rows).select("doc_id", "text"), min_chars=1
    )
    assert (
        index.n_shards == index.shards.count() == 4 and 17_000 < index.n_bytes < 18_000
    )


def test_random_texts_match_brute_force(spark, either_way):
    rng = random.Random(0)
    config = LineDedupConfig(min_chars=3, min_docs=4)
    rows = [
        (n, "".join(rng.choices("aAbÉé \t\xa0\n\n", k=rng.randrange(80))))
        for n in range(600)
    ]
    expected = list(brute_force_line_dedup(rows, config))
    assert sum(row[-1] for row in expected) > 50
    assert_same_rows(remove_common_lines(make_docs_df(spark, rows), config), expected)


def test_threshold_boundaries_and_edge_case_rows(spark, either_way):
    min_length_line = "😀" * 40
    short_line = "é" * 39
    infrequent_line = "f" * 50
    null_id_line = "n" * 50
    rows = [
        (n, f"{min_length_line}\n{short_line}\n {NOTICE.upper()}\r\n") for n in range(5)
    ] + [(None, null_id_line)] * 5
    rows += [(10 + n, f"{infrequent_line}\n{infrequent_line}") for n in range(4)] + [
        (99, f"{NOTICE}\n{NOTICE}")
    ] * 2
    rows += [
        (20, None),
        (21, ""),
        (None, NOTICE),
        (22, f"{NOTICE}\nx\n" * 100_000),
        (23, "y" * 3_000_000),
    ]
    cleaned_df = remove_common_lines(make_docs_df(spark, rows))
    assert_same_rows(cleaned_df, brute_force_line_dedup(rows, LineDedupConfig()))
    expected = [
        (3, f"{short_line}\n", [0, 2]),
        (4, f"{min_length_line}\n{short_line}\n", [2]),
    ]
    assert_same_rows(
        cleaned_df.filter("doc_id IN (3, 4)").select("doc_id", "text", "dropped"),
        expected,
    )


def test_empty_input_and_no_common_lines(spark, either_way):
    assert remove_common_lines(make_docs_df(spark, [])).count() == 0
    assert_same_rows(
        remove_common_lines(make_docs_df(spark, [(1, NOTICE)])), [(1, NOTICE, 1, [], 0)]
    )
