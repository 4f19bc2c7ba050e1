"""Employee version history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.operators.grouping import summarize
from millrace.operators.hot_keys import apply_ordered_by_key
from millrace.operators.ordered import OrderSpec, number_runs, add_running_totals
from millrace.schemas import EMPLOYEE_FIELDS, LOG_ORDER
from millrace.sinks.store import WriteMode, Table

HISTORY = Table(
    "history",
    "id BIGINT, version_no BIGINT, name STRING, password STRING, age INT, salary INT, department STRING, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, message_count BIGINT",
    WriteMode.REPLACE,
)


def build_version_history(records: DataFrame) -> DataFrame:
    """Collapse consecutive identical records per id, in log order, into versions valid until the next one starts."""
    state_expr = struct_of(*EMPLOYEE_FIELDS[1:])
    keyed_records = records.filter("id IS NOT NULL").selectExpr(
        "id", *LOG_ORDER, f"{state_expr} AS state"
    )
    return apply_ordered_by_key(keyed_records, ["id"], LOG_ORDER, _build_versions)


def _build_versions(records: DataFrame, order: OrderSpec) -> DataFrame:
    numbered = number_runs(records, order, "state")
    runs = summarize(
        numbered,
        ["id", "run_no", "state"],
        valid_from="min(log_time)",
        message_count="count(*)",
    )
    versions = add_running_totals(
        order.settled(runs), order.of_runs().reversed(), valid_to=("last", "valid_from")
    )
    return versions.selectExpr(
        "id",
        "run_no AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "message_count",
    )
