"""Helpers for building small test inputs and comparing results."""

import json
import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import EMPLOYEE_FIELDS, MESSAGE_SCHEMA, as_struct
from millrace.sources.log import ParquetLog

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
INTEGER_BITS = {"id": 64, "age": 32, "salary": 32}


def at(seconds):
    return START + timedelta(seconds=seconds)


def message(offset, value, partition=0, seconds=0, key=None, topic="employees"):
    """Build a message log row. Values other than bytes or None are serialized as JSON."""
    if not (value is None or isinstance(value, bytes)):
        value = json.dumps(value, ensure_ascii=False).encode()
    return key, value, topic, partition, offset, at(seconds), 0


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(as_struct(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), as_struct(schema))


def bag(result):
    """Return DataFrame, Arrow table or list rows as a multiset, rounding floats to nine significant digits."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return Counter(
        map(
            _to_comparable,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        )
    )


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}") if math.isfinite(value) else str(value)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert bag(result) == bag(expected)


def get_size_estimate(df):
    """Return the optimizer's size estimate in bytes. For a join, this is the product of both input sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class GrowingLog:
    """A directory-backed message log that appends one Parquet file per `deliver` call."""

    def __init__(self, spark, log_dir):
        log_dir.mkdir()
        self.folder = log_dir
        self.source = ParquetLog(spark, str(log_dir))

    def deliver(self, *rows):
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.source


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_strict_json(value):
    """Parse bytes as strict RFC 8259 JSON with the standard library. Raise ValueError on invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        value.decode(), parse_constant=reject_constant, parse_float=RawJsonNumber
    )


def reference_decode(value):
    """Return the expected decoding of a message value: (reason, field_name, the six employee fields or None)."""
    if value is None:
        return "null_value", None, None
    try:
        content = parse_strict_json(value)
    except UnicodeDecodeError:
        return "bad_encoding", None, None
    except ValueError:
        return "bad_json", None, None
    return reference_parse_record(content)


def reference_parse_record(content):
    if not isinstance(content, dict):
        return "not_object", None, None
    fields = []
    for name in EMPLOYEE_FIELDS:
        raw_value = content.get(name)
        value = (
            raw_value
            if raw_value is None or isinstance(raw_value, str)
            else _to_json_text(raw_value)
        )
        if value is not None and name in INTEGER_BITS:
            bound = 2 ** (INTEGER_BITS[name] - 1)
            if not (re.fullmatch("-?[0-9]+", value) and -bound <= int(value) < bound):
                return "bad_field", name, None
            value = int(value)
        fields.append(value)
    return None, None, tuple(fields)


def _to_json_text(content):
    if isinstance(content, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(name)}:{_to_json_text(value)}"
                for name, value in content.items()
            )
            + "}"
        )
    if isinstance(content, list):
        return "[" + ",".join(map(_to_json_text, content)) + "]"
    return (
        content
        if isinstance(content, RawJsonNumber)
        else json.dumps(content, ensure_ascii=False)
    )
