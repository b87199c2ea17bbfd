"""A linear autoregressive model that forecasts each topic's comment count for the next hour."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.times import SECONDS_PER_HOUR, period_start
from threadpulse.operators.ordering import add_rolling_aggregates
from threadpulse.operators.time_series import build_hourly_grid
from threadpulse.session import materialize

# Lags, in hours, of the comment counts used as features.
LAGS = (1, 2, 24)
TERMS = ("intercept", *[f"lag_{lag}" for lag in LAGS])


class BacktestResult(NamedTuple):
    """``predictions`` for the last day, and a one-row ``report`` of coefficients and errors."""

    predictions: DataFrame
    report: DataFrame


def run_backtest(comments: DataFrame, topics: DataFrame) -> BacktestResult:
    """Fit one model across all listed topics, holding out the last day as the test set."""
    examples = materialize(_build_lag_features(build_hourly_grid(comments, topics)))
    day = F.floor(F.col("hour") / 24)
    is_last_day = day == F.lit(examples.agg(F.max(day)).first()[0])
    coefficients = _fit_least_squares(examples.filter(~is_last_day))
    predictions = examples.filter(is_last_day).select(
        "subreddit",
        period_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
        "n_comments",
        sum(F.col(term) * value for term, value in coefficients.items()).alias(
            "predicted"
        ),
    )
    error = F.col("predicted") - F.col("n_comments")
    report = predictions.agg(
        *[F.lit(value).alias(term) for term, value in coefficients.items()],
        F.count("*").alias("n_tested"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
    )
    return BacktestResult(predictions, report)


def _build_lag_features(hourly_grid: DataFrame) -> DataFrame:
    max_lag = max(LAGS)
    aggregates = {"history": F.collect_list("n_comments")}
    return (
        add_rolling_aggregates(
            hourly_grid,
            ["subreddit"],
            "hour",
            max_lag,
            aggregates,
            include_current=False,
        )
        .filter(F.size("history") == max_lag)
        .select(
            "subreddit",
            "hour",
            "n_comments",
            F.lit(1).alias("intercept"),
            *[F.element_at("history", -lag).alias(f"lag_{lag}") for lag in LAGS],
        )
    )


def _fit_least_squares(examples: DataFrame) -> dict[str, float]:
    """Build the normal equations in one aggregation and return their minimum-norm solution."""
    terms = [F.col(name).cast("double") for name in TERMS]
    products = [F.sum(a * b) for a in terms for b in (*terms, F.col("n_comments"))]
    system = np.array([value or 0.0 for value in examples.agg(*products).first()])
    system = system.reshape(len(TERMS), -1)
    solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]
    return dict(zip(TERMS, solution.tolist(), strict=True))
