"""Test the toxicity classifier and its thresholds. Nonsense words stand in for toxic terms."""

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import text_cnn
from embergrid.llm.plans import toxicity_scores
from embergrid.llm.tables import read_table
from embergrid.llm.text_cnn import TextCnnConfig, TextCnn, hash_words_to_buckets
from embergrid.llm.toxicity import (
    TrainingConfig,
    apply_thresholds,
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
)
from tests.llm.support import make_docs_df, collect_doc_ids, random_words
from tests.support.compare import assert_same_rows

DOCS = "doc_id BIGINT, text STRING, lang STRING"
LABELS = "doc_id BIGINT, toxic INT"


def around(seed, phrase):
    return " ".join([*random_words(seed, 10), phrase, *random_words(-seed, 10)])


def reference_score(model, text):
    """Compute the forward pass one window at a time, in double precision."""
    embeddings = dict(zip(model.buckets, model.embeddings.astype(float)))
    zero_vector = np.zeros(model.embeddings.shape[1])
    word_vectors = [
        sum(embeddings.get(bucket, zero_vector) for bucket in buckets)
        for buckets in hash_words_to_buckets(pa.array([text]))[0]
    ]
    padded = (
        [zero_vector] * model.span + word_vectors + [zero_vector] * (model.span - 1)
    )
    conv_outputs = [
        model.filters @ np.concatenate(padded[i : i + model.span])
        for i in range(len(word_vectors) + model.span)
    ]
    top_k = np.sort(conv_outputs, axis=0)[::-1][: model.n_maxima]
    return 1 / (
        1
        + np.exp(
            -(model.weights * np.maximum(top_k + model.offsets, 0)).sum()
            - model.bias[0]
        )
    )


@pytest.fixture(scope="module")
def half_trained():
    batch = pa.record_batch(
        {
            "text": [around(n, ("fine", "zorp")[n % 2]) for n in range(200)],
            "label": [0, 1] * 100,
        }
    )
    return TextCnn.fit([batch], TextCnnConfig(epochs=0, min_steps=3))


def test_scores_match_reference_forward_pass(half_trained):
    texts = [
        "",
        "zorp",
        "unheard of",
        *(around(n, "zorp " * (n % 3)) for n in range(500, 520)),
    ]
    expected = [reference_score(half_trained, text) for text in texts]
    assert half_trained.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_training_step_matches_numerical_gradient(half_trained):
    text = around(1, "zorp")
    updated = deepcopy(half_trained)
    param_names = ("embeddings", "filters", "offsets", "weights", "bias")
    buckets, counts = hash_words_to_buckets(pa.array([text]))
    # With squared-gradient accumulators this large, the Adagrad update equals the raw gradient.
    accumulators = [np.full(getattr(updated, name).shape, 1e12) for name in param_names]
    updated._learn(
        *updated._spaced(updated._rows(buckets), counts),
        np.zeros(1),
        accumulators,
        rate=1e6,
    )
    for name in param_names:
        gradient = getattr(half_trained, name) - getattr(updated, name)
        for index in np.argsort(-np.abs(gradient).ravel())[:4]:
            perturbed = deepcopy(half_trained)
            setattr(perturbed, name, getattr(perturbed, name).astype(float))
            getattr(perturbed, name).flat[index] += 1e-6
            numerical_gradient = (
                np.log(
                    (1 - reference_score(half_trained, text))
                    / (1 - reference_score(perturbed, text))
                )
                / 1e-6
            )
            assert (
                gradient.flat[index] == pytest.approx(numerical_gradient, rel=1e-3)
                and numerical_gradient
            )


def test_holdout_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    holdout_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    flagged_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert flagged_rates[1] > 0.88 and flagged_rates[0] < 0.02


def test_wide_filters_learn_word_order(monkeypatch):
    texts = pa.array([around(n, ("zorp vex", "vex zorp")[n % 2]) for n in range(600)])
    model = TextCnn.fit(
        [pa.record_batch({"text": texts[:500], "label": np.arange(500) % 2})]
    )
    scores = model.scores(texts[500:])
    assert np.mean((scores >= 0.5) == np.arange(100) % 2) > 0.95
    monkeypatch.setattr(text_cnn, "POSITIONS_PER_STEP", 7)
    assert model.scores(texts[550:]) == pytest.approx(scores[50:], abs=1e-5)


def test_does_not_overfit_small_training_set():
    texts = pa.array([around(n, ("fine", "zorp")[n % 2]) for n in range(2140)])
    model = TextCnn.fit(
        [pa.record_batch({"text": texts[:140], "label": np.arange(140) % 2})]
    )
    flagged = model.scores(texts[140:]) >= 0.5
    assert flagged[1::2].all() and flagged[::2].mean() < 0.01


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("harsh", 0.71, 0),
        ("harsh", 0.9, 1),
        ("mild", 0.1, 0),
        ("mild", 0.31, 1),
    ] * 10
    rows += [("rare", 0.95, 0), (None, 0.2, None)]
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(rows, "lang STRING, score DOUBLE, label INT")
    )
    assert_same_rows(
        thresholds_df,
        [("harsh", 20, 0.72), ("mild", 20, 0.3), ("rare", 1, 0.5), (None, 1, 0.5)],
    )


def test_score_equal_to_threshold_is_rejected(spark):
    scored_df = spark.createDataFrame(
        [(1, None, 0.72), (2, None, 0.719999)], "doc_key INT, lang STRING, score DOUBLE"
    )
    thresholds_df = spark.createDataFrame(
        [(None, 2, 0.72)], "lang STRING, n_rows BIGINT, threshold DOUBLE"
    )
    assert_same_rows(
        apply_thresholds(scored_df, thresholds_df).select("doc_key", "rejected"),
        [(1, True), (2, False)],
    )


def test_training_skips_labelled_texts_exceeding_max_bytes(spark):
    rows = [
        (
            n,
            around(n, ("fine", "zorp")[n % 2]) + " " * (40_000 if n >= 200 else 0),
            "en",
        )
        for n in range(500)
    ]
    docs_df = make_docs_df(spark, rows, DOCS)
    labels_df = make_docs_df(spark, [(n, n % 2) for n in range(500)], LABELS)
    rejected_ids = set(
        collect_doc_ids(
            classify_toxicity(
                docs_df, labels_df, TrainingConfig(max_bytes=30_000)
            ).filter("rejected")
        )
    )
    assert rejected_ids >= set(range(1, 500, 2)) and len(rejected_ids) < 255


def test_edge_case_rows(spark, no_broadcast):
    rows = [(n, around(n, ("fine", "zorp")[n % 2]), "en") for n in range(200)]
    rows += [
        (300, None, None),
        (301, "", "en"),
        (302, "unheard " * 300_000 + "“Zorp!”", None),
        (None, "zorp", "de"),
    ]
    rows += [
        (None, "fine", "de"),
        (303, "fine", "en"),
        (303, "fine", "en"),
        (303, "zorp", "en"),
    ]
    docs_df = make_docs_df(spark, rows, DOCS)
    labels = [(n, n % 2) for n in range(200)] + [(None, 1), (2, None), (1, 0)]
    filtered_df = drop_toxic(docs_df, make_docs_df(spark, labels, LABELS))
    assert filtered_df.columns == docs_df.columns and collect_doc_ids(filtered_df) == [
        *range(0, 200, 2),
        300,
        301,
        303,
        303,
        None,
    ]


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, "zorp", "en")], DOCS)
    labels_df = make_docs_df(spark, [], LABELS)
    with pytest.warns(UserWarning, match="no text with toxic"):
        assert not classify_toxicity(docs_df, labels_df).first().rejected
        assert classify_toxicity(docs_df.limit(0), labels_df).count() == 0
