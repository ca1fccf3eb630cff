"""Test quality scoring: holdout accuracy and hierarchical shrinkage of site priors."""

import math
import random

import pytest

from embergrid.llm.plans import quality_scores
from embergrid.llm.quality import combine_with_site_priors, score_quality
from embergrid.llm.tables import HOLDOUT_PREDICATE, read_table
from tests.llm.support import make_docs_df, collect_doc_ids, random_sentences
from tests.support.compare import assert_same_rows

DOCS = "doc_id BIGINT, url STRING, text STRING"
LABELS = "doc_id BIGINT, quality INT"


def test_holdout_accuracy(spark, corpus_dir):
    holdout_df = (
        quality_scores(spark, corpus_dir)
        .filter(HOLDOUT_PREDICATE)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    assert holdout_df.selectExpr("avg(INT(kept = (quality = 1)))").first()[0] > 0.95


def test_site_priors_decide_ambiguous_texts_and_sparse_sites_shrink_to_parent(
    spark, no_broadcast
):
    sites = {
        ("good", "a"): (95, 5),
        ("good", "b"): (90, 10),
        ("good", "spam"): (2, 38),
        ("bad", "a"): (10, 140),
    }
    sites |= {("tiny", "a"): (0, 1), ("good", "new"): (0, 0), ("new", None): (0, 0)}
    rows = [
        (1, *site, evidence)
        for site, (n_good, n_bad) in sites.items()
        for evidence in [9.0] * n_good + [-9.0] * n_bad
    ]
    rows += [(0, *site, 0.0) for site in sites]
    scored_df = combine_with_site_priors(
        make_docs_df(
            spark, rows, "doc_id BIGINT, host STRING, path STRING, evidence DOUBLE"
        ),
        0,
    )
    ambiguous = {
        (row.host, row.path): row for row in scored_df.filter("doc_id = 0").collect()
    }
    corpus_prior = (sum(1 / (1 + math.exp(-row[3])) for row in rows) + 1) / (
        len(rows) + 2
    )
    assert ambiguous["new", None].score == pytest.approx(corpus_prior)
    assert ambiguous["good", "new"].score == pytest.approx(187 / 240, abs=0.02)
    assert ambiguous["good", "a"].score > 0.9 and ambiguous["good", "spam"].score < 0.15
    assert (
        ambiguous["bad", "a"].score
        < 0.1
        < 0.2
        < ambiguous["tiny", "a"].score
        < corpus_prior
    )
    assert scored_df.filter("doc_id = 1 AND kept != (text_score > 0.5)").count() == 0


def test_posteriors_match_leave_one_out_reference(spark):
    rng = random.Random(0)
    sites = {
        (f"h{n}", f"p{path}"): n / 3 - 1 + rng.gauss(0, 1)
        for n in range(8)
        for path in range(1 + n % 3)
    }
    rows = [
        (n, *site, rng.gauss(sites[site], 2))
        for n, site in enumerate(rng.choices(list(sites), k=400))
    ]
    text_scores = [1 / (1 + math.exp(-row[3] - 0.5)) for row in rows]
    corpus_prior = (sum(text_scores) + 1) / (len(rows) + 2)

    def get_doc_ids(*site):
        return {row[0] for row in rows if row[1 : 1 + len(site)] == site}

    def shrink_mean(doc_ids, prior_mean, strength):
        return (sum(text_scores[n] for n in doc_ids) + strength * prior_mean) / (
            len(doc_ids) + strength
        )

    def estimate_prior_strength(groups):
        excess_variance = sum(
            len(doc_ids) * (shrink_mean(doc_ids, p, 0) - p) ** 2 - p * (1 - p)
            for doc_ids, p in groups
        )
        return (
            sum((len(doc_ids) - 1) * p * (1 - p) for doc_ids, p in groups)
            / excess_variance
            - 1
        )

    host_strength = estimate_prior_strength(
        [(get_doc_ids(host), corpus_prior) for host in {host for host, _ in sites}]
    )
    sibling_docs = {site: get_doc_ids(site[0]) - get_doc_ids(*site) for site in sites}
    path_strength = estimate_prior_strength(
        [
            (get_doc_ids(*site), shrink_mean(ids, corpus_prior, host_strength))
            for site, ids in sibling_docs.items()
            if ids
        ]
    )
    expected = []
    for n, host, path, evidence in rows:
        host_prior = shrink_mean(get_doc_ids(host) - {n}, corpus_prior, host_strength)
        path_prior = shrink_mean(
            get_doc_ids(host, path) - {n}, host_prior, path_strength
        )
        expected.append(
            (
                n,
                host_prior,
                path_prior,
                path_prior / (path_prior + (1 - path_prior) * math.exp(-evidence)),
            )
        )
    evidence_df = make_docs_df(
        spark, rows, "doc_id BIGINT, host STRING, path STRING, evidence DOUBLE"
    )
    scored_df = combine_with_site_priors(evidence_df, 0.5)
    assert_same_rows(
        scored_df.select("doc_id", "host_prior", "path_prior", "score"), expected
    )


def test_edge_case_rows(spark):
    rows = [
        (
            n,
            f"http://{n % 3}.test/p",
            random_sentences(n, 80) if n % 2 else "$$$ " * (20 + n),
        )
        for n in range(40)
    ]
    rows += [
        (41, None, random_sentences(0, 200_000)),
        (None, "", random_sentences(1, 80)),
        rows[1],
        (50, "x", None),
        (51, "x", ""),
    ]
    labels = [(n, n % 2) for n in range(40)] + [(None, 1), (2, None), (4, 1), (4, 0)]
    scored_df = score_quality(
        make_docs_df(spark, rows, DOCS), make_docs_df(spark, labels, LABELS)
    )
    assert collect_doc_ids(scored_df.filter("kept AND host != 'x'")) == [
        1,
        *range(1, 42, 2),
        None,
    ]
    assert scored_df.filter("host = 'x'").select("score").distinct().count() == 1


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, "a.test", "text")], DOCS)
    labels_df = make_docs_df(spark, [], LABELS)
    assert score_quality(docs_df, labels_df).first().score == 0.5
    assert score_quality(docs_df.limit(0), labels_df).count() == 0
