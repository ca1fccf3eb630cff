"""Tests for exact deduplication and the digest index."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from embergrid.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import make_docs_df, collect_doc_ids
from tests.support.compare import assert_same_rows

LONG_TEXT = "x" * 2_000_000
ROWS = [
    (1, "Été A"),
    (9, "Été a"),
    (4, "été a"),
    (2, None),
    (3, ""),
    (5, LONG_TEXT + "a"),
    (6, LONG_TEXT + "b"),
]
ROWS += [(7, "twice"), (7, "twice"), (None, "TWICE"), (None, "alone")]
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("loads", [1, 3])
def test_keeps_largest_id_per_duplicate_group(spark, no_broadcast, loads):
    result_df = find_exact_duplicates(
        make_docs_df(spark, ROWS), DigestIndex.temporary(spark), loads
    )
    expected = [
        (1, 9, 2, False),
        (9, 9, 2, True),
        (4, 4, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (5, 5, 1, True),
    ]
    expected += [
        (6, 6, 1, True),
        (7, 7, 3, True),
        (7, 7, 3, True),
        (None, 7, 3, False),
        (None, None, 1, True),
    ]
    assert_same_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == sha256("Été a".encode()).hexdigest()
    )


def test_random_texts_match_brute_force(spark):
    rng = random.Random(0)
    ids_by_digest = defaultdict(list)
    rows = [
        (n, "".join(rng.choices("aAéÉİıK ", k=rng.randrange(4))))
        for n in rng.sample(range(-999, 999), 900)
    ]
    for doc_id, text in rows:
        ids_by_digest[sha256(text.encode().lower()).hexdigest()].append(doc_id)
    expected = [
        (member_id, max(ids), len(ids), member_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for member_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(
            make_docs_df(spark, rows), DigestIndex.temporary(spark), 2
        ).drop("doc_key"),
        expected,
    )


def test_index_persists_across_loads_and_reloading_is_idempotent(spark, tmp_path):
    find_exact_duplicates(
        make_docs_df(spark, [(1, "old"), (2, "older")]),
        DigestIndex(spark, f"{tmp_path}/it's", 5),
    )
    index = DigestIndex(spark, f"{tmp_path}/it's")
    for _ in range(2):
        result_df = find_exact_duplicates(
            make_docs_df(spark, [(8, "OLD"), (9, "new")]), index
        )
        assert_same_rows(
            result_df.select(*RESULT_COLUMNS), [(8, 1, 1, False), (9, 9, 1, True)]
        )
    assert index.n_buckets == 5
    assert_same_rows(
        index.compacted(f"{tmp_path}/copy", 2).entries().select("keep_id"),
        [(1,), (2,), (9,)],
    )


def test_anti_join_shuffles_only_incoming_entries(spark):
    index = DigestIndex.temporary(spark)
    entries = spark.range(50).selectExpr(
        "unhex(sha2(STRING(id), 256)) AS digest", "id AS keep_id"
    )
    index.add(entries.filter("keep_id < 20"))
    plan = index.unseen(entries)._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert index.unseen(entries).count() == 30


def test_drop_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = make_docs_df(spark, [*ROWS, (7, "Twice")])
    deduplicated_df = drop_exact_duplicates(docs, DigestIndex.temporary(spark))
    assert deduplicated_df.columns == docs.columns and collect_doc_ids(
        deduplicated_df
    ) == [3, 4, 5, 6, 7, 9, None]


def test_empty_input(spark):
    assert (
        find_exact_duplicates(
            make_docs_df(spark, []), DigestIndex.temporary(spark), loads=2
        ).count()
        == 0
    )
