"""Maintenance jobs for the unkeyed employee table: feed upserts, change detection and preparing for a primary key."""

import string

from pyspark.sql import DataFrame

from millrace.operators.codec import decode, to_json_bytes
from millrace.operators.components import connected_components
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join, salted_lookup_join
from millrace.runtime import materialize
from millrace.schemas import EMPLOYEE_SCHEMA, EMPLOYEE_FIELDS
from millrace.sinks.store import MAIN_TABLE, WriteMode, Store, Table

MERGED = Table(MAIN_TABLE, f"{EMPLOYEE_SCHEMA}, merge_action STRING", WriteMode.REPLACE)
CONFLICTS = Table("conflicts", EMPLOYEE_SCHEMA, WriteMode.REPLACE)
DEDUPLICATED = Table(
    MAIN_TABLE,
    f"{EMPLOYEE_SCHEMA}, copy_count BIGINT, id_variants BIGINT",
    WriteMode.REPLACE,
)


def deduplicate(df: DataFrame) -> DataFrame:
    """Return each distinct record with its copy_count and id_variants (the number of distinct records with its id)."""
    records = materialize(summarize(df, EMPLOYEE_FIELDS, copy_count="count(*)"))
    return salted_lookup_join(
        records,
        summarize(records.filter("id IS NOT NULL"), ["id"], id_variants="count(*)"),
        ["id"],
    )


def merge_feed(store: Store, existing: DataFrame, feed: DataFrame) -> None:
    """Upsert the feed into the table. Each feed record replaces all existing rows with the same id.

    Feed records with a null id, or with differing values for one id, go to `conflicts` instead, in the same commit.
    """
    records = materialize(deduplicate(feed))
    valid_records = records.filter("id_variants = 1")
    existing_ids = (
        existing.select("id").distinct().selectExpr("id", "'replaced' AS merge_action")
    )
    upserts = lookup_join(valid_records, existing_ids, ["id"]).selectExpr(
        *EMPLOYEE_FIELDS, "coalesce(merge_action, 'inserted')"
    )
    unmatched_rows = salted_lookup_join(
        existing, valid_records.select("id"), ["id"], "left_anti"
    )
    unchanged_rows = unmatched_rows.selectExpr(
        *EMPLOYEE_FIELDS, "'kept' AS merge_action"
    )
    store.commit(
        {
            MERGED: unchanged_rows.union(upserts),
            CONFLICTS: records.filter("id_variants IS DISTINCT FROM 1"),
        }
    )


def build_change_messages(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Build messages keyed by id: upserts for feed records not in the table, and tombstones for ids not in the feed."""
    key_expr = f"{to_json_bytes(['id'])} AS msg_key"
    upserts = _subtract_rows(feed, existing, EMPLOYEE_FIELDS).selectExpr(
        key_expr, f"{to_json_bytes(EMPLOYEE_FIELDS)} AS msg_value"
    )
    return upserts.union(
        _subtract_rows(existing.filter("id IS NOT NULL"), feed, ("id",)).selectExpr(
            key_expr, "NULL"
        )
    )


def read_changes(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Decode change messages into records with a change_kind (insert, update or delete) relative to the table."""
    keyed_messages = decode(messages, "id BIGINT", "msg_key").selectExpr(
        "record.id", "msg_value"
    )
    existing_ids = existing.select("id").distinct().selectExpr("id", "true AS known")
    changes = materialize(
        decode(keyed_messages, EMPLOYEE_SCHEMA).selectExpr(
            "id", "record", "msg_value IS NULL AS deleted"
        )
    )
    return salted_lookup_join(changes, existing_ids, ["id"]).selectExpr(
        "CASE WHEN deleted THEN 'delete' WHEN known THEN 'update' ELSE 'insert' END AS change_kind",
        "id",
        *(f"record.{field}" for field in EMPLOYEE_FIELDS[1:]),
    )


def link_accounts(df: DataFrame) -> DataFrame:
    """Group ids connected by shared login names, ignoring leading and trailing spaces and ASCII case.

    Each id gets account_id (the minimum id in its connected component) and account_size. Ids that share a login are
    linked to their minimum id rather than pairwise, so even a very common login adds only one edge per id.
    """
    login_expr = f"nullif(translate(trim(name), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '') AS login"
    logins = materialize(
        df.filter("id IS NOT NULL").selectExpr("id", login_expr).distinct()
    )
    non_null_logins = logins.filter("login IS NOT NULL")
    shared_logins = summarize(
        non_null_logins, ["login"], a="min(id)", ids="count(*)"
    ).filter("ids > 1")
    components = connected_components(
        salted_lookup_join(
            non_null_logins, shared_logins, ["login"], "inner"
        ).selectExpr("a", "id AS b")
    )
    accounts = summarize(
        components, ["component"], account_id="min(node)", account_size="count(*)"
    )
    members = salted_lookup_join(components, accounts, ["component"]).selectExpr(
        "node AS id", "account_id", "account_size"
    )
    all_members = members.union(logins.selectExpr("id", "id", "1L"))
    return summarize(
        all_members,
        ["id"],
        account_id="min(account_id)",
        account_size="max(account_size)",
    )


def _subtract_rows(
    left: DataFrame, right: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Compute `subtract` as a single aggregation, which deduplicates both sides before the shuffle."""
    tagged_rows = left.selectExpr(*columns, "false AS in_others").union(
        right.selectExpr(*columns, "true")
    )
    return (
        summarize(tagged_rows, columns, in_others="bool_or(in_others)")
        .filter("NOT in_others")
        .drop("in_others")
    )
