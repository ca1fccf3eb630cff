"""Tests for spaced-seed decontamination against brute-force alignment. All benchmark items are synthetic."""

import random
from itertools import combinations

import pytest

from embergrid.llm import bloom
from embergrid.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    find_skipped_items,
)
from embergrid.llm.tables import read_table
from tests.llm.support import make_docs_df, collect_doc_ids, random_words
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def make_text_rows(word_lists):
    return list(enumerate(map(" ".join, word_lists)))


def max_window_matches(doc, item):
    alignments = (
        [
            0 <= offset + i < len(doc) and doc[offset + i] == word
            for i, word in enumerate(item)
        ]
        for offset in range(-len(item), len(doc))
    )
    return max(
        sum(matches[start : start + 13])
        for matches in alignments
        for start in range(len(item))
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = random_words(0, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["x" if i in positions else word for i, word in enumerate(item)]
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        make_docs_df(spark, make_text_rows(texts)),
        make_docs_df(spark, make_text_rows([item]), ITEMS_SCHEMA),
    )
    assert collect_doc_ids(flagged_df.filter("contaminated")) == list(range(78))


def test_random_texts_match_brute_force_with_saturated_bloom_filter(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 64)
    rng = random.Random(1)
    texts, items = (
        [rng.choices("abc", k=rng.randrange(min_words, 40)) for _ in range(n)]
        for min_words, n in ((0, 200), (11, 5))
    )
    overlaps_df = find_overlaps(
        make_docs_df(spark, make_text_rows(texts)),
        make_docs_df(spark, make_text_rows(items), ITEMS_SCHEMA),
    )
    pairs = [
        (doc_id, item_id, max_window_matches(doc, item))
        for doc_id, doc in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [pair for pair in pairs if pair[2] >= 11]
    assert len(expected) > 10
    assert_same_rows(
        overlaps_df.select("doc_key.doc_id", "item_id", "matched_words"), expected
    )


@pytest.mark.filterwarnings("ignore:2 items have fewer")
def test_edge_case_rows_and_short_items(spark):
    item = random_words(1, 20)
    short_item = random_words(2, 8)
    items = make_docs_df(
        spark,
        [
            (None, " ".join(item)),
            (1, " ".join(short_item)),
            (2, "yes"),
            (3, None),
            (4, ""),
        ]
        * 2,
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, ",\n".join(item).upper()),
        (5, " ".join(random_words(3, 200_000) + item)),
    ]
    rows += [
        (6, " ".join(short_item)),
        (7, " ".join(short_item[:7])),
        (None, " ".join(item)),
        (None, "clean"),
        (3, "yes"),
    ]
    docs = make_docs_df(spark, rows)
    assert collect_doc_ids(
        flag_contaminated(docs, items).filter("contaminated AND n_items = 1")
    ) == [4, 5, 6, None]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_doc_ids(clean_df) == [
        1,
        2,
        3,
        3,
        7,
        None,
    ]


def test_short_items_require_full_match_and_skipped_items_are_reported(spark):
    items = [random_words(n, n) for n in range(12)]
    texts = [
        text
        for item in items
        for text in (item, ["x", *item, "y"], [*item[:-1], "x"], ["x", *item[1:]])
    ]
    docs = make_docs_df(spark, make_text_rows(texts))
    benchmark = make_docs_df(spark, make_text_rows(items), ITEMS_SCHEMA)
    with pytest.warns(UserWarning, match="3 items have fewer than 4 words"):
        overlaps_df = find_overlaps(docs, benchmark).select(
            "doc_key.doc_id", "item_id", "matched_words"
        )
    assert_same_rows(
        overlaps_df,
        [(4 * n + variant, n, n) for n in range(4, 12) for variant in (0, 1)],
    )
    assert_same_rows(
        find_skipped_items(benchmark).select("item_id", "n_words"),
        [(n, n) for n in range(4)],
    )
    all_overlaps_df = find_overlaps(docs, benchmark, OverlapRule(min_words=1))
    assert collect_doc_ids(
        all_overlaps_df.filter("item_id = 2").select("doc_key.*")
    ) == [8, 9]


def test_scans_corpus_once_with_large_benchmark_and_skewed_passage(
    spark, tmp_path, no_broadcast, stored_frames
):
    items = spark.range(5000).selectExpr(
        "id AS item_id", "array_join(sequence(40 * id, 40 * id + 39), ' ') AS text"
    )
    passage_expr = "array_join(sequence(if(id % 3 = 0, 0, 80 * id), if(id % 3 = 0, 0, 80 * id) + 12), ' ') AS text"
    spark.range(4000).selectExpr("id AS doc_id", passage_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    overlaps_df = find_overlaps(read_table(spark, str(tmp_path), "documents"), items)
    expected = [
        (n, 2 * n if n % 3 else 0) for n in range(4000) if n < 2500 or n % 3 == 0
    ]
    assert_same_rows(overlaps_df.select("doc_key.doc_id", "item_id"), expected)
    corpus_scans = [
        df
        for df in (*stored_frames, overlaps_df)
        if any("documents" in path for path in df.inputFiles())
    ]
    assert (
        len(corpus_scans) == 1
        and "SortMergeJoin"
        in overlaps_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_tables(spark):
    rows = make_text_rows([random_words(1, 20)])
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_docs_df(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert_same_rows(
        flag_contaminated(
            make_docs_df(spark, rows), make_docs_df(spark, [], ITEMS_SCHEMA)
        ),
        [(0, False, 0, 0)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("######",))
