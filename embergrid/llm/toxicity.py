"""Toxicity scoring with a convolutional network, and rejection thresholds calibrated per language."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from embergrid.llm.addresses import row_address, ensure_addressable, exclude_by_address
from embergrid.llm.frames import (
    join_summary,
    select_keyed_texts,
    small_batches,
    summarize_groups,
)
from embergrid.llm.text_cnn import TextCnnConfig, TextCnn
from embergrid.llm.words import slice_batches
from embergrid.runtime import materialize, repartition_if_small

THRESHOLD_STEPS = 50
THRESHOLD_REGULARIZATION = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model trains on at most `max_texts` whole texts per label, totalling up to `max_bytes`.

    Texts are deduplicated and sampled by hash, skipping any that exceed the remaining byte budget. One in every
    `reserve` labelled texts is always held out for calibration.
    """

    max_texts: int = 8000
    max_bytes: int = 12 * 2**20
    reserve: int = 10
    architecture: TextCnnConfig = TextCnnConfig()


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `toxic` 0 or 1), then score every document and apply the threshold for its `lang`.

    Returns `doc_id`, `score`, `threshold`, `rejected` and `doc_key` for each row. The score depends only on the full
    text. A score equal to its threshold is rejected, and ties between candidate thresholds go to the highest.
    Null texts are scored as empty, and a null `lang` is treated as a separate language. Null labels are ignored, and
    conflicting labels for an id resolve to toxic. Duplicate rows get the same result, and other columns are ignored
    regardless of name. If either label has no examples, warns and rejects nothing. Empty input produces empty output.
    """
    classified = _train_and_classify(select_keyed_texts(docs, "lang"), labels, training)
    return classified.select(
        "doc_key.doc_id", "score", "threshold", "rejected", "doc_key"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows of `docs` that `classify_toxicity` does not reject, preserving all columns regardless of name."""
    docs = ensure_addressable(docs)
    return exclude_by_address(
        docs,
        _train_and_classify(
            select_keyed_texts(docs, "lang", row_address(docs)), labels, training
        ).filter("rejected"),
    )


def score_texts(texts: DataFrame, model: TextCnn) -> DataFrame:
    """Replace the `text` column with its `score`, rounded to the six decimal places that single precision supports."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.scores(batch["text"]).round(6))
            )

    texts = texts.drop("score")
    return repartition_if_small(texts).mapInArrow(
        score_batches, texts.selectExpr("*", "0D AS score").drop("text").schema
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return, for each `lang`, its `n_rows` and the `threshold` on `score` that minimizes errors against `label`.

    A distance d from 0.5 is penalized as `THRESHOLD_REGULARIZATION * d ** 2` errors, so languages with few labels
    stay near 0.5. Only a histogram of each language's scores is shuffled.
    """
    binned = scored.selectExpr(
        "lang", "label", f"floor(score * {THRESHOLD_STEPS}) AS bin"
    )
    histogram = summarize_groups(
        binned,
        ["lang", "bin"],
        "count_if(label = 0) AS n_clean",
        "count_if(label = 1) AS n_toxic",
    )
    candidates = (
        histogram.selectExpr(
            "*", f"explode(sequence(1, {THRESHOLD_STEPS - 1})) AS step"
        )
        .groupBy("lang", expr(f"step / {THRESHOLD_STEPS} AS threshold"))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(bin >= step, n_clean, n_toxic)) AS n_errors"),
        )
    )
    cost = f"struct(n_errors + {THRESHOLD_REGULARIZATION} * pow(threshold - 0.5D, 2), -threshold)"
    return candidates.groupBy("lang").agg(
        expr("max(n_rows) AS n_rows"), expr(f"min_by(threshold, {cost}) AS threshold")
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each row to the `threshold` for its `lang`, from `calibrate_thresholds`, and add a `rejected` flag."""
    joined = join_summary(scored, thresholds, ["lang"], spread_by="doc_key")
    return joined.selectExpr("* EXCEPT (n_rows)", "score >= threshold AS rejected")


def _train_and_classify(
    texts: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("INT(max(toxic)) AS label"))
    )
    sizes = texts.selectExpr(
        "doc_key", "doc_key.doc_id", "octet_length(text) AS n_bytes"
    )
    labelled = materialize(sizes.join(valid_labels, "doc_id").distinct(), as_table=True)
    train_keys = broadcast(_sample_training_set(labelled, training))
    examples = (
        texts.join(train_keys, "doc_key")
        .select("doc_key.text_hash", "text", "label")
        .distinct()
    )
    with small_batches(texts.sparkSession):
        scored = materialize(
            score_texts(texts, _fit_text_cnn(examples, training.architecture)),
            as_table=True,
        )
    holdout = labelled.join(
        train_keys.select("doc_key.text_hash"),
        expr("text_hash = doc_key.text_hash"),
        "left_anti",
    )
    return apply_thresholds(
        scored,
        calibrate_thresholds(
            scored.join(holdout.select("doc_key", "label"), "doc_key", "left")
        ),
    )


def _fit_text_cnn(examples: DataFrame, architecture: TextCnnConfig) -> TextCnn:
    """Train on the size-limited sample in a single task, so that only the weights are collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "model": [
                    cloudpickle.dumps(TextCnn.fit(slice_batches(batches), architecture))
                ]
            }
        )

    sorted_examples = examples.repartition(1).sortWithinPartitions("text_hash")
    model_rows = sorted_examples.mapInArrow(fit_partition, "model BINARY").collect()
    return (
        cloudpickle.loads(model_rows[0].model)
        if model_rows
        else TextCnn.fit([], architecture)
    )


def _sample_training_set(labelled: DataFrame, training: TrainingConfig) -> DataFrame:
    """Return the `doc_key` and `label` of the training texts, at most `2 * max_texts` rows."""
    deduplicated = labelled.groupBy("doc_key.text_hash").agg(
        expr("max(struct(label, doc_key, n_bytes)) AS one")
    )
    is_eligible = f"pmod(text_hash, {training.reserve}) != 0 AND one.n_bytes <= {training.max_bytes}"
    eligible = deduplicated.filter(is_eligible).select("one.*")
    samples = []
    for label in (0, 1):
        candidates = (
            eligible.filter(f"label = {label}")
            .orderBy("doc_key.text_hash")
            .limit(training.max_texts)
            .toArrow()
        )
        if not len(candidates):
            warnings.warn(
                f"there is no text with toxic = {label} to learn from, so none is rejected",
                stacklevel=4,
            )
        samples.append(
            candidates.filter(
                _fits_budget_mask(candidates["n_bytes"].to_pylist(), training.max_bytes)
            )
        )
    return labelled.sparkSession.createDataFrame(
        pa.concat_tables(samples).combine_chunks(), eligible.schema
    )


def _fits_budget_mask(sizes: list[int], budget: int) -> np.ndarray:
    fits = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes):
        if size <= budget:
            fits[index], budget = True, budget - size
    return fits
