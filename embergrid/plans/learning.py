"""Demand models: forecasts evaluated on a held-out month, clustering and matrix factorization."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from embergrid.layers import HourOfDay, HourOfWeek
from embergrid.models.centres import cluster_by_temporal_profile, find_waiting_points
from embergrid.models.durations import DurationModel, duration_errors
from embergrid.models.forecasts import forecast_counts, forecast_errors, predict_hot
from embergrid.models.mixture import fit_mixture
from embergrid.models.patterns import factorise
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.plans.study import (
    CUBE_GRID,
    DAILY_GRID,
    FIRST_DAY,
    LAST_DAY,
    count_pickups,
    read_pickups,
    read_timed_rides,
)
from embergrid.runtime import materialize, create_scratch_dir
from embergrid.sources.result_files import publish_table

log = logging.getLogger(__name__)

# June is held out from training as the test set.
FIRST_TEST_DAY = date(2015, 6, 1)
FIRST_TEST_LAYER = (FIRST_TEST_DAY - FIRST_DAY).days
_PICKUP_DATE = f"{DAILY_GRID.layers.start('t_idx')} AS pickup_date"


def demand_forecast(
    spark: SparkSession, data_dir: str, errors_folder: str | None = None
) -> DataFrame:
    """Forecast each square's pickups in June, one day ahead.

    The mean squared errors of the model and two baselines are logged and written as a table to `errors_folder`.
    """
    forecasts_df = forecast_counts(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID, FIRST_TEST_LAYER
    )
    _report_errors(forecast_errors(forecasts_df), "mean squared errors", errors_folder)
    return forecasts_df.selectExpr(
        *SQUARE_KEYS, _PICKUP_DATE, "cnt AS actual", "predicted"
    )


def hotspot_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead hot spot probability and the actual outcome for each square and day in June."""
    predictions_df = predict_hot(
        count_pickups(spark, data_dir, DAILY_GRID), DAILY_GRID, FIRST_TEST_LAYER
    )
    return predictions_df.selectExpr(
        *SQUARE_KEYS, _PICKUP_DATE, "is_hot", "probability"
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, errors_folder: str | None = None
) -> DataFrame:
    """Return the actual and predicted duration of each June ride, using a model trained on the preceding months.

    The mean absolute errors of the model and a linear baseline are logged and written as a table to `errors_folder`.
    """

    def read_rides_between(start_date: date, end_date: date) -> DataFrame:
        date_filter = f"pickup_ts >= TIMESTAMP_NTZ '{start_date}' AND pickup_ts < TIMESTAMP_NTZ '{end_date}'"
        return read_timed_rides(spark, data_dir, date_filter)

    model = DurationModel.fit(
        read_rides_between(FIRST_DAY, FIRST_TEST_DAY), CUBE_GRID.envelope
    )
    predictions_df = materialize(
        model.predict(read_rides_between(FIRST_TEST_DAY, LAST_DAY + timedelta(1))),
        as_table=True,
    )
    _report_errors(
        duration_errors(predictions_df), "mean absolute errors", errors_folder
    )
    return predictions_df.drop("baseline_seconds")


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 50 cab waiting points by clustering pickup locations."""
    return find_waiting_points(read_pickups(spark, data_dir)).withColumnRenamed(
        "cnt", "pickups"
    )


def pickup_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-component mixture model that describes demand as weighted, overlapping elliptical hot spots."""
    return fit_mixture(read_pickups(spark, data_dir))


def rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group busy squares into five clusters by hour-of-day profile, such as commuter, office and nightlife areas."""
    grid = CUBE_GRID.with_layers(HourOfDay())
    return cluster_by_temporal_profile(count_pickups(spark, data_dir, grid), grid)


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize demand into four additive components, each with spatial weights and an hour-of-week profile."""
    grid = CUBE_GRID.with_layers(HourOfWeek())
    return factorise(count_pickups(spark, data_dir, grid), grid).replace(
        "layer", "hour", "axis"
    )


def _report_errors(
    errors_df: DataFrame, metric_name: str, output_dir: str | None
) -> None:
    """Write one row of error metrics, by default to a scratch directory, and log it.

    Logs at WARNING so that the metrics are visible without any logging configuration.
    """
    output_dir = output_dir or create_scratch_dir(errors_df.sparkSession, "errors")
    log.warning(
        "%s on the held-out month: %s (in %s)",
        metric_name,
        publish_table(errors_df, output_dir).first().asDict(),
        output_dir,
    )
