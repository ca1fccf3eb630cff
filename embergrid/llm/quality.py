"""Document quality scoring with hierarchical empirical Bayes.

The rate of good documents is estimated for the corpus, for each host, and for each path within a host. Each estimate
is the mean of a beta posterior whose prior is centred on the parent level, so sites with few documents shrink towards
their parent. A document's score combines its path-level prior with the log likelihood ratio of its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, xxhash64

from embergrid.functions.literals import double
from embergrid.llm.frames import join_summary, summarize_groups
from embergrid.llm.quality_model import N_STATISTICS, QualityModel, text_statistics
from embergrid.llm.urls import site_levels
from embergrid.llm.words import slice_batches
from embergrid.runtime import materialize, materialize_with_metric, repartition_if_small

PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: tuple[str, str] = site_levels("url"),
    max_examples: int = 20_000,
) -> DataFrame:
    """Score every document. `levels` holds SQL expressions for the host and path, derived from `url` by default.

    The text classifier is trained on at most `max_examples` of the `labels` (`doc_id`, `quality` 0 or 1), sampled by
    hash. The priors are leave-one-out aggregates over all documents.

    Returns one row per input row with `doc_id`, the posterior `score`, `kept` (score of 0.5 or more), the text-only
    `text_score`, `host`, `path`, `host_prior` and `path_prior`. Null texts are scored as empty, and long texts are not
    truncated. A null host or path forms its own group. Null labels are ignored and conflicting labels are averaged;
    without labels, every document scores 0.5. Duplicate rows are all counted and get the same score. Extra columns not
    referenced by `levels` are ignored regardless of name, and empty input produces empty output.
    """
    host, path = levels
    texts = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        f"STRING({host}) AS host",
        f"STRING({path}) AS path",
        "text",
    )
    key_schema = "doc_id BIGINT, host STRING, path STRING"
    features = repartition_if_small(texts).mapInArrow(
        _extract_features, f"{key_schema}, statistics ARRAY<FLOAT>"
    )
    features = materialize(features, as_table=True)
    model = _fit_quality_model(features, labels, max_examples)

    def add_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("statistics").append_column(
                "evidence", pa.array(model.evidence(_to_feature_matrix(batch)))
            )

    return combine_with_site_priors(
        features.mapInArrow(add_evidence, f"{key_schema}, evidence DOUBLE"),
        model.base_log_odds,
    )


def combine_with_site_priors(evidence_df: DataFrame, base_log_odds: float) -> DataFrame:
    """Combine any classifier's log likelihood ratios with host and path priors.

    Expects `doc_id`, `host`, `path` and `evidence`, and returns the same columns as `score_quality`.
    """
    text_score = _logistic(f"evidence + {double(base_log_odds)}")
    docs = evidence_df.selectExpr(
        "doc_id", "host", "path", "evidence", f"{text_score} AS text_score"
    )
    docs, corpus_rate = materialize_with_metric(
        docs, "(coalesce(sum(text_score), 0) + 1) / (count(1) + 2)", as_table=True
    )
    corpus_prior = double(corpus_rate)
    paths = summarize_groups(
        docs, ["host", "path"], "sum(text_score) AS path_good"
    ).withColumnRenamed("n_rows", "path_n")
    paths = materialize(paths, as_table=True)
    hosts = summarize_groups(
        paths, ["host"], "sum(path_good) AS host_good", "sum(path_n) AS host_n"
    )
    host_strength = _estimate_prior_strength(hosts, "host_good", "host_n", corpus_prior)
    sites = join_summary(paths, hosts, ["host"], spread_by="path").withColumn(
        "n_rows", col("path_n")
    )
    other_paths_rate = _smoothed_rate(
        "host_good - path_good", "host_n - path_n", corpus_prior, host_strength
    )
    path_strength = _estimate_prior_strength(
        sites.filter("host_n > path_n"), "path_good", "path_n", other_paths_rate
    )
    return (
        join_summary(docs, sites, ["host", "path"], spread_by="doc_id")
        .withColumn(
            "host_prior",
            expr(
                _smoothed_rate(
                    "host_good - text_score", "host_n - 1", corpus_prior, host_strength
                )
            ),
        )
        .withColumn(
            "path_prior",
            expr(
                _smoothed_rate(
                    "path_good - text_score", "path_n - 1", "host_prior", path_strength
                )
            ),
        )
        .withColumn(
            "odds",
            expr("greatest(path_prior, 1e-12) / greatest(1 - path_prior, 1e-12)"),
        )
        .withColumn("score", F.round(expr(_logistic("evidence + ln(odds)")), 9))
        .selectExpr(
            "doc_id",
            "score",
            "score >= 0.5 AS kept",
            "text_score",
            "host",
            "path",
            "host_prior",
            "path_prior",
        )
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        values = text_statistics(batch["text"]).ravel()
        statistics = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, N_STATISTICS), values
        )
        yield batch.drop_columns("text").append_column("statistics", statistics)


def _fit_quality_model(
    features: DataFrame, labels: DataFrame, max_examples: int
) -> QualityModel:
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = (
        features.join(doc_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "statistics")
        .limit(max_examples)
    )
    examples = sample.select("statistics", "label").toArrow()
    return QualityModel.fit(_to_feature_matrix(examples), examples["label"].to_numpy())


def _to_feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(batch["statistics"]).to_numpy().reshape(-1, N_STATISTICS)


def _estimate_prior_strength(
    groups: DataFrame, successes: str, n: str, prior_mean: str
) -> float:
    """Estimate a level's prior strength, as a document pseudo-count, by the beta-binomial method of moments.

    With `prior_mean` p, a group's count has variance n p (1 - p) (1 + (n - 1) r), and the strength is 1 / r - 1.
    """
    bernoulli_var = f"({prior_mean}) * (1 - ({prior_mean}))"
    excess_var = (
        f"sum(pow({successes} - {n} * ({prior_mean}), 2) / {n} - {bernoulli_var})"
    )
    correlation = (
        groups.filter(f"{n} > 1")
        .selectExpr(f"try_divide({excess_var}, sum(({n} - 1) * {bernoulli_var}))")
        .first()[0]
    )
    return float(np.clip(1 / max(correlation or 0, 1e-12) - 1, *PRIOR_STRENGTH_BOUNDS))


def _smoothed_rate(successes: str, n: str, prior_mean: str, strength: float) -> str:
    return f"({successes} + {double(strength)} * ({prior_mean})) / ({n} + {double(strength)})"


def _logistic(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"
