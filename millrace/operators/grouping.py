"""Aggregation helpers that take SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.sql import identifier, struct_of


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by keys, which are columns or `expression AS name`, and compute the named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by keys and sum all remaining columns."""
    return summarize(
        rows,
        keys,
        **{column: f"sum({column})" for column in rows.columns if column not in keys},
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the latest row per key by `order_by`. Map-side partial aggregation keeps hot keys from causing skew."""
    row_struct = struct_of(
        *(identifier(column) for column in rows.columns if column not in keys)
    )
    latest = summarize(
        rows,
        keys,
        latest_row=f"max_by({row_struct}, {struct_of(*order_by)})",
        **aggregates,
    )
    return latest.selectExpr(*keys, "latest_row.*", *aggregates)
