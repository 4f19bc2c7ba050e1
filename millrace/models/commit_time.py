"""Model a loader's transaction duration as a function of rows written."""

from pyspark.sql import DataFrame

from millrace.functions.time import COMMIT_SECONDS, micros_between
from millrace.operators.batches import attempts
from millrace.operators.grouping import summarize

_MIN_MS_PER_ROW = 0.001


def fit_commit_times(
    txn_events: DataFrame, interval_seconds: float = COMMIT_SECONDS
) -> DataFrame:
    """Fit a linear regression of duration (ms) on rows written per loader, and estimate the rows per commit interval."""
    samples = attempts(txn_events).selectExpr(
        "query_id",
        "rows_written",
        f"{micros_between('begin_time', 'commit_time')} / 1000D AS ms",
    )
    has_variance = "min(rows_written) < max(rows_written)"
    coefficients = summarize(
        samples.filter("ms IS NOT NULL"),
        ["query_id"],
        sample_count="count(*)",
        base_ms=f"IF({has_variance}, regr_intercept(ms, rows_written), NULL)",
        ms_per_row=f"IF({has_variance}, regr_slope(ms, rows_written), NULL)",
    )
    capacity = f"({interval_seconds * 1000}D - base_ms) / ms_per_row"
    return coefficients.selectExpr(
        "*",
        f"IF(ms_per_row > {_MIN_MS_PER_ROW}D, {capacity}, NULL) AS rows_per_interval",
    )
