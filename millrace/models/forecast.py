"""Forecast the next window's message count from current and past counts.

The model is linear in a few recent counts and minimizes absolute error. Least squares would be dominated by rare,
unpredictable bursts and perform worse on every other window.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.time import WINDOW_SECONDS, seconds_to_micros
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import bitmaps
from millrace.operators.ranks import values_at_ranks
from millrace.operators.windows import assign_windows
from millrace.runtime import materialize

Weights = dict[str, float]

_HISTORY_WINDOWS = 12
_FEATURES = {
    "constant": "1",
    "current": "message_count",
    "median_of_three": "sort_array(array(message_count, one_back, two_back))[1]",
    "lower_of_two": "least(message_count, one_back)",
    "capped_mean": f"least(recent_sum / {_HISTORY_WINDOWS}, 2 * message_count)",
}
_NAIVE_WEIGHTS: Weights = {name: float(name == "current") for name in _FEATURES}
_PRIOR_STRENGTH = 20.0
_ITERATIONS = 4


def build_examples(
    messages: DataFrame, window_seconds: float = WINDOW_SECONDS, train_percent: int = 70
) -> DataFrame:
    """Build features and next_count for each topic's non-empty windows except the last; is_test flags the later ones."""
    window_micros = seconds_to_micros(window_seconds)
    blocks = bitmaps(
        assign_windows(messages, window_seconds),
        f"unix_micros(window_start) DIV {window_micros} AS window_no",
    )
    counts = materialize(
        summarize(blocks, ["topic", "window_no"], size="sum(bit_count(offset_bits))")
    )
    # Explode each count to the windows that use it. This avoids a global sort and treats empty windows as 0.
    exploded = counts.selectExpr(
        "*", f"explode(sequence(-1, {_HISTORY_WINDOWS - 1})) AS age"
    )
    lags = {"next_count": -1, "message_count": 0, "one_back": 1, "two_back": 2}
    windows = summarize(
        exploded.selectExpr("topic", "window_no + age AS window_no", "age", "size"),
        ["topic", "window_no"],
        recent_sum="sum(IF(age >= 0, size, 0))",
        **{name: f"sum(IF(age = {lag}, size, 0))" for name, lag in lags.items()},
    )
    split_bounds = values_at_ranks(
        counts,
        ["topic"],
        "window_no",
        14,
        first_test=f"{train_percent} * (n - 1) DIV 100 + 1",
        last_window="n",
    )
    return materialize(
        lookup_join(windows.filter("message_count > 0"), split_bounds, ["topic"])
        .filter("window_no < last_window")
        .selectExpr(
            "topic",
            f"timestamp_micros(window_no * {window_micros}) AS window_start",
            "message_count",
            "next_count",
            "window_no >= first_test AS is_test",
            *(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in _FEATURES.items()),
        )
    )


def fit(train_df: DataFrame) -> Weights:
    """Fit by iteratively reweighted least squares, regularized towards the naive forecast when examples are few.

    Each iteration runs one aggregation that returns the thirty sums of the normal equations.
    """
    prior = np.array(list(_NAIVE_WEIGHTS.values()))
    sum_exprs = [
        f"coalesce(sum(weight * {a} * {b}), 0)"
        for a in _FEATURES
        for b in (*_FEATURES, "next_count")
    ]
    weights = _NAIVE_WEIGHTS
    for _ in range(_ITERATIONS):
        weighted = train_df.selectExpr(
            "*",
            f"1 / greatest(abs(next_count - ({_linear_combination(weights)})), 1D) AS weight",
        )
        equations = np.array(weighted.selectExpr(*sum_exprs).first()).reshape(
            len(prior), -1
        )
        solution = np.linalg.solve(
            equations[:, :-1] + _PRIOR_STRENGTH * np.eye(len(prior)),
            equations[:, -1] + _PRIOR_STRENGTH * prior,
        )
        # Round away floating-point noise in the sums, which depends on task completion order.
        weights = dict(zip(_FEATURES, solution.round(5).tolist()))
    return weights


def predict(windows: DataFrame, weights: Weights) -> DataFrame:
    """Replace the feature columns with a non-negative predicted_count."""
    return windows.selectExpr(
        "*", f"greatest({_linear_combination(weights)}, 0D) AS predicted_count"
    ).drop(*_FEATURES)


def save(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write the weights to a new directory as a single line of JSON."""
    columns = [f"{weight}D AS {name}" for name, weight in weights.items()]
    spark.range(1, numPartitions=1).selectExpr(*columns).write.json(path)


def load(spark: SparkSession, path: str) -> Weights:
    """Read the weights written by `save`."""
    return (
        spark.read.schema(", ".join(f"{name} DOUBLE" for name in _FEATURES))
        .json(path)
        .first()
        .asDict()
    )


def _linear_combination(weights: Weights) -> str:
    return " + ".join(f"{weight}D * {name}" for name, weight in weights.items())
