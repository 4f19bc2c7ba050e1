"""Incremental sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.time import floor_time, seconds_to_micros, micros_between
from millrace.operators.grouping import summarize
from millrace.operators.ordered import OrderSpec, add_running_totals


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap_seconds: float, /, **aggregates: str
) -> DataFrame:
    """Merge each key's spans (session_start, session_end) that are at most `gap_seconds` apart.

    A span is a single message or a previously merged session, so batches can be merged in any order. The aggregates
    are applied twice and must be safe to reapply to their own output, like `total="sum(total)"`.

    Spans that start in the same time bucket of `gap_seconds` always belong to the same session. They are pre-aggregated
    first, so even a hot key has only one row per bucket when the running totals are computed.
    """
    aggregates = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
        **aggregates,
    }
    buckets = summarize(
        spans,
        [f"{floor_time('session_start', gap_seconds)} AS stretch", *keys],
        **aggregates,
    )
    order = OrderSpec(keys, ["stretch"])
    new_session_flag = f"IF({micros_between('reached', 'session_start')} <= {seconds_to_micros(gap_seconds)}, 0, 1)"
    with_max_end = add_running_totals(buckets, order, reached=("max", "session_end"))
    with_session_no = add_running_totals(
        with_max_end, order, inclusive=True, session_no=("sum", new_session_flag)
    )
    return summarize(with_session_no, [*keys, "session_no"], **aggregates).drop(
        "session_no"
    )
