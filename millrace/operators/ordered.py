"""Running totals, lag/lead values and as-of joins over series too large for one task.

A window function sends all rows of a key to one task. This module splits each series into consecutive slices instead.
Each slice is reduced with a regular aggregate, the few slice totals are accumulated per key, and the result is
prepended to the next slice as a carry-in row. A window over one slice then gives the result for the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.functions.time import floor_time
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.runtime import materialize

AggregateSpec = tuple[str, str]
"""An aggregate function (sum, min, max or last) and its input SQL expression. All four ignore nulls."""


@dataclass(frozen=True)
class OrderSpec:
    """Partitioning and sort order: one series per value of `keys`, sorted on `by`.

    `slice` is an SQL expression that is non-decreasing within a series. Without it, each series runs in one task.
    """

    keys: Sequence[str]
    by: Sequence[str]
    slice: str | None = None
    descending: bool = False

    @classmethod
    def by_number(
        cls, keys: Sequence[str], column: str, slice_bits: int = 14
    ) -> OrderSpec:
        """Order by distinct integers, such as offsets, in slices of at most 2 ** slice_bits rows."""
        return cls(keys, [column], f"shiftright({column}, {slice_bits})")

    @classmethod
    def by_time(cls, keys: Sequence[str], column: str, slice_seconds: int) -> OrderSpec:
        """Order by distinct timestamps, in slices of a fixed duration."""
        return cls(keys, [column], floor_time(column, slice_seconds))

    @property
    def group(self) -> list[str]:
        """The partitioning expressions: the keys, plus the slice if there is one."""
        return [*self.keys, self.slice] if self.slice else list(self.keys)

    def reversed(self) -> OrderSpec:
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def of_runs(self) -> OrderSpec:
        """Return the ordering of the runs that `number_runs` finds in these series."""
        return (
            OrderSpec.by_number(self.keys, "run_no")
            if self.slice
            else OrderSpec(self.keys, ["run_no"])
        )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if the order is sliced, since `add_running_totals` then reads it twice."""
        return materialize(rows) if self.slice else rows


def add_running_totals(
    rows: DataFrame,
    order: OrderSpec,
    /,
    inclusive: bool = False,
    **totals: AggregateSpec,
) -> DataFrame:
    """Add running totals over the preceding rows of each series, null where there are none.

    With `inclusive`, the window frame also includes the current row.
    """
    direction = "DESC" if order.descending else "ASC"
    keys_sql = ", ".join(order.keys)
    sort_sql = ", ".join(f"{column} {direction}" for column in order.by)

    def build_window_exprs(
        partition_by: str, order_by: str, inclusive: bool
    ) -> list[str]:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
        window_exprs = [
            f"{_aggregate_expr(function, name)} {window} AS {name}"
            for name, (function, _) in totals.items()
        ]
        return [f"* EXCEPT ({', '.join(totals)})", *window_exprs]

    inputs = rows.selectExpr(
        "*", *(f"{value} AS {name}" for name, (_, value) in totals.items())
    )
    if not order.slice:
        return inputs.selectExpr(*build_window_exprs(keys_sql, sort_sql, inclusive))

    inputs = inputs.selectExpr("*", f"{order.slice} AS slice_key")
    slice_aggregates = {
        name: _slice_total_expr(function, name, order)
        for name, (function, _) in totals.items()
    }
    carry_in_rows = summarize(
        inputs, ["slice_key", *order.keys], **slice_aggregates
    ).selectExpr(
        *build_window_exprs(keys_sql, f"slice_key {direction}", inclusive=False),
        "true AS carried",
    )
    return (
        inputs.unionByName(carry_in_rows, allowMissingColumns=True)
        .selectExpr(
            *build_window_exprs(
                f"slice_key, {keys_sql}", f"carried NULLS LAST, {sort_sql}", inclusive
            )
        )
        .filter("carried IS NULL")
        .drop("slice_key", "carried")
    )


def number_runs(rows: DataFrame, order: OrderSpec, value: str) -> DataFrame:
    """Add a one-based run_no that increments whenever `value` differs from the previous row's (null-safe)."""
    value_struct = f"named_struct('value', {value})"
    flagged = add_running_totals(
        rows, order, previous=("last", value_struct)
    ).selectExpr(
        "* EXCEPT (previous)", f"IF(previous <=> {value_struct}, 0, 1) AS starts_run"
    )
    return add_running_totals(
        order.settled(flagged), order, inclusive=True, run_no=("sum", "starts_run")
    ).drop("starts_run")


def join_totals_as_of(
    probes: DataFrame,
    as_of: str,
    facts: DataFrame,
    order: OrderSpec,
    /,
    **totals: AggregateSpec,
) -> DataFrame:
    """As-of join: add to each probe row the totals of its series' facts up to and including the point `as_of`.

    Facts and probes are pre-aggregated to one row per point, so many rows at the same point do not cause skew.
    For `last`, all facts at the same point must have the same value.
    """
    (order_column,) = order.by
    probes = probes.selectExpr("*", f"{as_of} AS asked_at")
    # Marking the probe points with an extra aggregate lets both passes of `add_running_totals` share one shuffle.
    totals = {**totals, "asked_at": ("min" if order.descending else "max", "NULL")}
    fact_points = facts.selectExpr(
        *order.keys,
        order_column,
        *(f"{value} AS {name}" for name, (_, value) in totals.items()),
    )
    probe_points = probes.selectExpr(
        *order.keys, f"asked_at AS {order_column}", "asked_at"
    )
    points = summarize(
        fact_points.unionByName(probe_points, allowMissingColumns=True),
        [order_column, *order.keys],
        **{
            f"{name}_here": _aggregate_expr(function, name)
            for name, (function, _) in totals.items()
        },
    )
    point_aggregates = {
        name: (function, f"{name}_here") for name, (function, _) in totals.items()
    }
    probe_totals = add_running_totals(
        points, order, inclusive=True, **point_aggregates
    ).filter(f"asked_at = {order_column}")
    return lookup_join(
        probes, probe_totals.select(*order.keys, *totals), [*order.keys, "asked_at"]
    ).drop("asked_at")


def _aggregate_expr(function: str, column: str) -> str:
    return (
        f"last({column}) IGNORE NULLS"
        if function == "last"
        else f"{function}({column})"
    )


def _slice_total_expr(function: str, column: str, order: OrderSpec) -> str:
    """Return SQL that aggregates a whole slice without depending on input row order."""
    if function != "last":
        return _aggregate_expr(function, column)
    sort_key = order.by[0] if len(order.by) == 1 else struct_of(*order.by)
    return f"{'min_by' if order.descending else 'max_by'}({column}, {sort_key}) FILTER (WHERE {column} IS NOT NULL)"
