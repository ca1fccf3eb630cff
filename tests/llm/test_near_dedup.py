"""Test BagMinHash against exact similarities, and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from embergrid.llm import verification
from embergrid.llm.bag_minhash import compute_signatures
from embergrid.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from embergrid.llm.plans import near_duplicate_clusters
from embergrid.llm.prefix_filter import split_groups_by_prefix
from embergrid.llm.shingles import Bags
from embergrid.llm.words import mix64
from tests.llm.support import make_docs_df, collect_doc_ids, random_words
from tests.support.brute_force import find_connected_components
from tests.support.compare import assert_same_rows


def similarities(texts):
    tokenized = [text.lower().split() for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        for words in tokenized
    ]
    return np.array(
        [
            [(left & right).total() / (left | right).total() for right in bags]
            for left in bags
        ]
    )


def brute_force_near_dedup(texts):
    is_similar = similarities(texts) >= 0.8
    clusters = find_connected_components(
        range(len(texts)), lambda node: np.flatnonzero(is_similar[node]).tolist()
    )
    return [
        (node, min(cluster), len(cluster), node == min(cluster))
        for cluster in clusters
        for node in cluster
    ]


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(verification, "NODES_PER_BLOCK", 6)
    monkeypatch.setattr(verification, "NODES_PER_PROBE", 4)


@pytest.mark.parametrize(
    "weights",
    [([3], [5]), ([1, 1000], [7, 600]), ([1] * 40, [1, 2, 3, 6] * 10), ([9], [10**6])],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(weights):
    n_trials, n_elements = 200, len(weights[0])
    elements = np.repeat(
        mix64(np.arange(n_trials * n_elements, dtype=np.uint64)).reshape(n_trials, -1),
        2,
        axis=0,
    )
    offsets = np.arange(2 * n_trials + 1) * n_elements
    signatures = compute_signatures(
        elements.ravel(), np.tile(np.ravel(weights), n_trials), offsets, 128
    )
    exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    expected_std = np.sqrt(exact * (1 - exact) / 128)
    assert estimates.mean() == pytest.approx(
        exact, abs=4 * expected_std / np.sqrt(n_trials) + 1e-4
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.2, abs=1e-3)


def test_exact_similarity_counts_repeated_shingles():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aB", k=rng.randrange(80))) for _ in range(30)]
    assert np.array_equal(
        Bags.of(pa.array(texts), 5).similarities(), similarities(texts)
    )


def test_handles_transitive_matches_threshold_ties_and_shingle_weights(spark):
    chain = [random_words(1, 400)[10 * step : 10 * step + 120] for step in range(12)]
    at_threshold = [random_words(2, 104), random_words(2, 84)]
    below_threshold = [random_words(3, 104), random_words(3, 83)]
    texts = list(
        map(
            " ".join,
            [
                *chain,
                *at_threshold,
                *below_threshold,
                random_words(4, 6) * 20,
                random_words(4, 6) * 10,
            ],
        )
    )
    clusters_df = find_near_duplicates(
        make_docs_df(spark, list(enumerate(texts)))
    ).drop("doc_key")
    assert_same_rows(clusters_df, brute_force_near_dedup(texts))
    assert collect_doc_ids(clusters_df.filter("kept")) == [0, 12, 14, 15, 16, 17]


def test_multi_block_groups_match_brute_force(spark, small_blocks, no_broadcast):
    variants = [
        replace_random_words(random_words(1, 150), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    boilerplate = [
        random_words(2, 100) + random_words(100 + seed // 2, 8 + seed)
        for seed in range(50)
    ]
    texts = list(map(" ".join, variants + boilerplate + [random_words(3, 50)] * 100))
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, list(enumerate(texts)))).drop(
            "doc_key"
        ),
        brute_force_near_dedup(texts),
    )


def test_prefix_filter_groups_every_similar_pair_with_one_as_host(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijkl", range(1, 13), k=rng.randint(4, 12)))
        for _ in range(300)
    ]
    bags = Bags.of(pa.array(texts), 1)
    cluster_ids = np.where(np.arange(300) < 100, 0, np.arange(300))
    candidates = {
        "hub": [0] * 300,
        "block": np.arange(300) // 50,
        "is_inner": cluster_ids == 0,
        "class": cluster_ids,
    }
    candidates = spark.createDataFrame(
        pa.table({**candidates, "node": np.arange(300), "bag": bags.packed()})
    )
    host_flags = defaultdict(dict)
    for member in split_groups_by_prefix(candidates, 0.8).collect():
        host_flags[member.node][member.hub] = member.is_host
    pairs = np.argwhere(
        (bags.similarities() >= 0.8) & (cluster_ids[:, None] < cluster_ids)
    )
    assert len(pairs) > 30 and not all(
        is_host for node_flags in host_flags.values() for is_host in node_flags.values()
    )
    for left, right in pairs:
        assert any(
            host_flags[left][hub] or host_flags[right][hub]
            for hub in host_flags[left].keys() & host_flags[right].keys()
        )


def test_pages_similar_only_to_their_template_cluster_transitively(spark, small_blocks):
    pages = [
        random_words(1, 104) + [f"own{page}x{word}" for word in range(14 + page % 16)]
        for page in range(150)
    ]
    texts = list(map(" ".join, [*pages, random_words(1, 104)]))
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, list(enumerate(texts)))).drop(
            "doc_key"
        ),
        brute_force_near_dedup(texts),
    )


def test_shuffled_bag_count_scales_linearly_with_templated_pages(spark, monkeypatch):
    original_compare = verification.JaccardVerifier._compare
    shuffled_bag_counts = Counter()

    def compare_spy(verifier, tiled_df):
        shuffled_bag_counts[n_pages] += tiled_df.selectExpr(
            "coalesce(sum(size(tiles)), 0)"
        ).first()[0]
        return original_compare(verifier, tiled_df)

    monkeypatch.setattr(verification.JaccardVerifier, "_compare", compare_spy)
    for n_pages in (3000, 6000):
        unique_words_expr = (
            "transform(sequence(0, 13 + id % 12), word -> concat('own', id, 'x', word))"
        )
        text_expr = f"concat_ws(' ', '{' '.join(random_words(1, 104))}', {unique_words_expr}) AS text"
        assert (
            find_near_duplicates(
                spark.range(n_pages).selectExpr("id AS doc_id", text_expr)
            )
            .filter("kept")
            .count()
            == n_pages
        )
    assert (
        3000 <= shuffled_bag_counts[3000] <= 6000
        and shuffled_bag_counts[6000] <= 2.05 * shuffled_bag_counts[3000]
    )


def test_corpus_clusters_match_all_pairs_comparison(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    ids = table["doc_id"].to_numpy()
    is_similar = Bags.of(table["text"].fill_null(""), 5).similarities() >= 0.8
    clusters = find_connected_components(
        range(len(ids)), lambda node: np.flatnonzero(is_similar[node]).tolist()
    )
    expected = [
        (ids[node], ids[list(cluster)].min())
        for cluster in clusters
        for node in cluster
    ]
    assert_same_rows(
        near_duplicate_clusters(spark, corpus_dir).select("doc_id", "class_id"),
        expected,
    )


def test_edge_case_rows(spark):
    long_doc = random_words(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, "two  WORDS"),
        (5, "two others"),
        (6, "same"),
        (6, "same"),
    ]
    rows += [
        (None, "same"),
        (None, "no id"),
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[20_000:])),
        (5, "reused id"),
    ]
    docs_df = make_docs_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_doc_ids(deduped_df) == [
        1,
        3,
        5,
        5,
        6,
        7,
        None,
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0
