"""Test substring deduplication against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import hash_exchange, repeated_passages
from embergrid.llm.hash_exchange import Exchange, decode_responses, tally
from embergrid.llm.repeated_passages import (
    find_longest_repeats,
    remove_repeated_passages,
)
from tests.llm.support import make_docs_df, random_words
from tests.support.compare import assert_same_rows


def brute_force_passage_dedup(rows, window):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        covered = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in covered
        ), len(words), len(covered)


def test_window_length_boundary_and_edge_case_rows(spark):
    long = random_words(1, 35)
    short = random_words(2, 34)
    duplicate_text = " ".join(random_words(3, 40))
    texts = [
        random_words(4, 5) + long + random_words(5, 5),
        long,
        short + ["x"],
        ["y"] + short,
        ["la"] * 36,
        ["do"] * 35,
    ]
    texts += [
        long[:20],
        long[20:],
        [word.upper() for word in long],
        random_words(6, 60_000) + long,
    ]
    rows = [(n, " \t\n"[n % 3].join(words)) for n, words in enumerate(texts)]
    rows += [
        (20, None),
        (21, ""),
        (22, " \n"),
        (None, "a\xa0b  c"),
        (23, duplicate_text),
        (23, duplicate_text),
    ]
    cleaned_df = remove_repeated_passages(make_docs_df(spark, rows))
    assert_same_rows(cleaned_df.drop("removed"), brute_force_passage_dedup(rows, 35))
    assert cleaned_df.filter("doc_id = 0").first().removed == [(5, 40)]


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (1, 9)])
def test_matches_brute_force_across_many_blocks(
    spark, monkeypatch, window, first_length
):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60)) + [str(n)]))
        for n in range(60)
    ]
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, rows), window, first_length
    )
    assert_same_rows(
        cleaned_df.drop("removed"), brute_force_passage_dedup(rows, window)
    )


def test_matches_brute_force_with_multi_hop_exchange(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(hash_exchange, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(hash_exchange, "HASHES_PER_RANGE", 150)
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    assert_same_rows(
        remove_repeated_passages(make_docs_df(spark, rows), 14, 7).drop("removed"),
        brute_force_passage_dedup(rows, 14),
    )


@pytest.mark.parametrize("n_hashes", [10**3, 10**9, 10**11, 25 * 10**12])
def test_message_count_and_range_size_are_bounded_at_any_scale(spark, n_hashes):
    exchange = Exchange.sized(spark, n_hashes, is_exact=False)
    block_hashes = tally(
        np.random.default_rng(0).integers(2**64, size=(600_000, 1), dtype=np.uint64)
    )[0]
    assert len(exchange.questions(0, block_hashes)) <= hash_exchange.MAX_FAN_OUT
    assert (
        n_hashes / exchange.fan_out**exchange.n_hops <= hash_exchange.HASHES_PER_RANGE
    )


def test_three_hop_exchange_distinguishes_hashes_differing_only_in_second_half(spark):
    rng = np.random.default_rng(1)
    exchange = Exchange(fan_out=2, n_hops=3, is_exact=True)
    hash_pool = rng.integers(2**64, size=(900, 2), dtype=np.uint64)
    hash_pool[1::3, 0] = hash_pool[2::3, 0] = hash_pool[::3, 0]
    hashes_by_sender = [tally(rng.choice(hash_pool, 30))[0] for _ in range(25)]
    sender_counts = Counter(
        tuple(hash_value) for hashes in hashes_by_sender for hash_value in hashes
    )
    requests = pa.concat_tables(
        [
            exchange.questions(sender, hashes)
            for sender, hashes in enumerate(hashes_by_sender)
        ]
    )
    responses_df = exchange.answer(
        spark.createDataFrame(requests).mapInArrow(
            lambda batches: batches, hash_exchange.MESSAGES
        )
    )
    responses = responses_df.toArrow()
    assert (
        responses_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        >= 2
    )
    for sender, hashes in enumerate(hashes_by_sender):
        _, is_shared = decode_responses(
            responses.filter(responses["sender"].to_numpy() == sender)
        )
        assert is_shared.tolist() == [
            sender_counts[tuple(hash_value)] > 1 for hash_value in hashes
        ]


def test_bucket_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 1000)
    blocks_df, _ = repeated_passages._materialize_blocks(
        make_docs_df(spark, [(n, "x" * 1000) for n in range(17)])
    )
    assert (
        "17 out of 17"
        in blocks_df.groupBy("block")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_window_doubles_until_no_candidates_remain(spark):
    texts = [
        random_words(1, 20),
        random_words(1, 17) + random_words(2, 9),
        random_words(2, 9) + random_words(3, 30),
        random_words(4, 50),
    ]
    repeats_df = find_longest_repeats(
        make_docs_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert_same_rows(repeats_df, [(0, 16), (1, 16), (2, 8), (3, 0)])


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0
