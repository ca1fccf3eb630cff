"""One-day-ahead forecasts of pickup counts and hot spot probability for each grid square.

To prevent data leakage, features are window aggregates over strictly earlier days, and coefficients are fitted
only on days before `first_test`.
"""

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.literals import array, double
from embergrid.functions.statistics import middle
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.gi_star import HOT_Z, score_layers
from embergrid.runtime import materialize, task_count

DAYS_PER_WEEK = 7
_DAILY_WINDOW = "PARTITION BY lat_idx, lon_idx ORDER BY t_idx"
_WEEKLY_WINDOW = (
    f"PARTITION BY lat_idx, lon_idx, t_idx % {DAYS_PER_WEEK} ORDER BY t_idx"
)


def forecast_counts(
    counts: DataFrame, grid: Grid, first_test: int, warm_up: int = 2 * DAYS_PER_WEEK
) -> DataFrame:
    """Return daily `cnt`, `predicted` and `week_ago` from layer `first_test` onward, for squares seen before it.

    Fits a linear regression on long-run means, which smooth the noise in low-volume squares, and recent medians,
    which track level shifts such as a venue opening or closing but ignore one-off events. The first `warm_up` days
    have too little history to train on, but contribute to the features of later days.
    """
    counts = materialize(counts)
    daily_df = (
        counts.filter(f"t_idx < {first_test}")
        .select(*SQUARE_KEYS)
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, {grid.layers.size - 1})) AS t_idx", "0L AS cnt"
        )
        .unionByName(counts)
        .repartition(task_count(counts.sparkSession), *SQUARE_KEYS)
        .groupBy(*grid.lattice.names)
        .agg(F.expr("sum(cnt) AS cnt"), F.expr("min(cnt) = 0 AS was_seen"))
        .filter("was_seen")
    )
    windowed_df = daily_df.selectExpr(
        *grid.lattice.names,
        "cnt",
        f"lag(cnt, {DAYS_PER_WEEK}, 0) OVER ({_DAILY_WINDOW}) AS week_ago",
        f"{_trailing_mean('cnt', _DAILY_WINDOW)} AS long_run",
        f"{_trailing_mean('cnt', _WEEKLY_WINDOW)} AS weekday_long_run",
        f"{_sorted_lags(range(1, DAYS_PER_WEEK + 1))} AS last_days",
        f"{_sorted_lags(range(DAYS_PER_WEEK, 6 * DAYS_PER_WEEK, DAYS_PER_WEEK))} AS last_weekdays",
    )
    median_exprs = (
        f"coalesce({middle(name)}, 0) AS {name}"
        for name in ("last_days", "last_weekdays")
    )
    features_df = materialize(
        windowed_df.selectExpr("* EXCEPT (last_days, last_weekdays)", *median_exprs)
    )

    feature_cols = ["long_run", "weekday_long_run", "last_days", "last_weekdays"]
    train_df = _filter_time_range(features_df, warm_up, first_test).withColumnRenamed(
        "cnt", "label"
    )
    linear_expr = _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-6), train_df, feature_cols
    )
    prediction_expr = f"greatest({linear_expr or 'long_run'}, 0) AS predicted"
    return features_df.filter(f"t_idx >= {first_test}").selectExpr(
        *grid.lattice.names, "cnt", prediction_expr, "week_ago"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean squared error of `forecast_counts` and of the always-zero and weekly seasonal naive baselines."""
    prediction_exprs = {
        "model": "predicted",
        "always_zero": "0",
        "week_ago": "week_ago",
    }
    return forecasts.selectExpr(
        *(
            f"avg(pow(cnt - {expr}, 2)) AS {name}"
            for name, expr in prediction_exprs.items()
        )
    )


def predict_hot(
    counts: DataFrame,
    grid: Grid,
    first_test: int,
    threshold: float = HOT_Z,
    warm_up: int = 2 * DAYS_PER_WEEK,
    steps: int = 100,
) -> DataFrame:
    """Return `is_hot` and its one-day-ahead `probability` for every square and day from layer `first_test` onward.

    Fits a logistic regression on each square's trailing z-scores and hot spot rates, overall and by weekday. The first
    `warm_up` days contribute to features but are excluded from training. Rates are quantized to `1 / steps` and
    z-scores to `10 / steps`, so that the many low-activity days collapse into a few weighted training examples.
    """
    scores_df = score_layers(counts, grid).selectExpr(
        *grid.lattice.names,
        f"int(coalesce(z >= {double(threshold)}, false)) AS label",
        f"least(coalesce(z, 0), {double(2 * threshold)}) AS level",
    )
    lookbacks = {
        "yesterday": (_DAILY_WINDOW, 1),
        "past_week": (_DAILY_WINDOW, DAYS_PER_WEEK),
        "long_run": (_DAILY_WINDOW, None),
        "weekday": (_WEEKLY_WINDOW, None),
    }
    mean_exprs = {
        f"{prefix}_{name}": f"rint({_trailing_mean(column, *lookback)} * {double(scale)}) / {double(scale)}"
        for prefix, column, scale in (
            ("hot", "label", steps),
            ("level", "level", steps / 10),
        )
        for name, lookback in lookbacks.items()
    }
    features_df = scores_df.repartition(
        task_count(counts.sparkSession), *SQUARE_KEYS
    ).selectExpr(
        *grid.lattice.names,
        "label",
        *(f"{expr} AS {name}" for name, expr in mean_exprs.items()),
    )
    features_df = materialize(features_df).selectExpr(
        "*", "ln((hot_long_run + 0.005D) / (1.005D - hot_long_run)) AS hot_odds"
    )

    feature_cols = [*mean_exprs, "hot_odds"]
    grouped_examples = _filter_time_range(features_df, warm_up, first_test).groupBy(
        *feature_cols, "label"
    )
    train_df = materialize(grouped_examples.agg(F.expr("count(1) AS weight")))
    log_odds_expr = _fit_linear_predictor(
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5),
        train_df,
        feature_cols,
    )
    probability_expr = (
        f"1 / (1 + exp(-({log_odds_expr})))" if log_odds_expr else "hot_long_run"
    )
    test_df = features_df.filter(f"t_idx >= {first_test}")
    return test_df.selectExpr(
        *grid.lattice.names, "label = 1 AS is_hot", f"{probability_expr} AS probability"
    )


def _trailing_mean(column: str, window: str, n_rows: int | None = None) -> str:
    """Build SQL for the mean over the preceding `n_rows` rows (all by default), or 0 if there are none."""
    frame = f"ROWS BETWEEN {n_rows or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING"
    return f"coalesce(avg({column}) OVER ({window} {frame}), 0)"


def _sorted_lags(lag_days: range) -> str:
    return f"sort_array(array_compact({array(f'lag(cnt, {offset}) OVER ({_DAILY_WINDOW})' for offset in lag_days)}))"


def _filter_time_range(df: DataFrame, start: int, end: int) -> DataFrame:
    return df.filter(f"t_idx >= {start} AND t_idx < {end}")


def _fit_linear_predictor(
    estimator: Predictor, train_df: DataFrame, feature_cols: list[str]
) -> str | None:
    """Fit `estimator` and return its linear predictor as SQL, or None if `label` has fewer than two distinct values."""
    if not train_df.selectExpr("max(label) > min(label)").first()[0]:
        return None
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    # Round the coefficients so that reruns agree regardless of summation order across tasks.
    terms = (
        f"{double(round(coef, 4))} * {feature}"
        for coef, feature in zip(model.coefficients, feature_cols)
    )
    return " + ".join([double(round(model.intercept, 4)), *terms])
