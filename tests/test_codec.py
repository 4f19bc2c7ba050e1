"""Tests for encoding and strict decoding. All payloads, including corrupted values and passwords, are synthetic."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import json_text
from millrace.operators.codec import decode, encode
from millrace.operators.envelopes import unwrap, add_envelopes
from millrace.reports.payloads import check_column_compatibility, detect_schema_drift
from millrace.schemas import EMPLOYEE_SCHEMA, EMPLOYEE_FIELDS, MESSAGE_SCHEMA
from millrace.sources.tables import SCHEMAS
from tests.awkward_tables import BAD_VALUES, UNUSUAL_VALUES
from tests.support import at, bag, reference_decode, make_df, message, parse_strict_json

EDGE_CASE_VALUES = [
    b'{"id":9223372036854775807,"age":-2147483648,"salary":"-0"}',
    b'{"id":9223372036854775808}',
    b'{"age":"00000000000000000000000031"}',
    b'{"age":"31\\n"}',
    b'{"age":"+31"}',
    b'{"age":" 31"}',
    '{"age":"٣١"}'.encode(),
    b'{"age":31.0}',
    b'{"age":3e1}',
    b'{"age":031}',
    b'{"age":[31]}',
    b'{"password":12345678.90,"name":"1.5","department":1e400}',
    b'{"name":{ "a" : [1.10, -2E+3, "3.30"] }}',
    b'{"name":"}"}\r\n',
    b'{"name":"}',
    b'{"a":{"b":1}',
    b'{"id":1},"x":2',
    b'{"id":1}],"x":[{"id":2}',
    b'{"id":1}]{}',
    b'{"id":1}//',
    b'{"id":tru,"age":1}',
    b'{"x":"raw\ttab"}',
    b'{"x":"\\q"}',
    b"{,}",
    b"{}{}",
    b"}",
    b"\x0c{}",
    b"\xef\xbb\xbf{}",
    b'{"x":"\xed\xa0\x80"}',
    b'{"x":"\xc0\xaf"}',
    b'{"broken":"x","members":1}',
    b'""',
    b"1,2",
    b"[{}]",
]


def generate_mutated_payloads(count):
    rng = random.Random(7)
    for _ in range(count):
        value = bytearray(
            b'{"id":12,"name":"a\\"b","age":"30","x":[1,{"y":null}],"salary":-5}'
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(value) + 1)
            value[start : start + rng.randint(0, 2)] = rng.choices(
                b'{}[]":,\\ 01.e-\n', k=rng.randint(0, 2)
            )
        yield bytes(value)


@pytest.fixture(scope="module")
def values():
    return [
        *BAD_VALUES,
        *UNUSUAL_VALUES,
        *EDGE_CASE_VALUES,
        *generate_mutated_payloads(5000),
    ]


def test_decode_matches_strict_reference_parser(spark, values):
    for row in decode(
        make_df(spark, [(value,) for value in values], "msg_value BINARY"),
        EMPLOYEE_SCHEMA,
    ).collect():
        assert row.valid == (row.reason is None)
        actual = row.reason, row.field_name, tuple(row.record) if row.valid else None
        assert actual == reference_decode(row.msg_value), row.msg_value


def test_envelopes_contain_parsed_key_and_value(spark, values):
    rows = [
        message(offset, value, key=b'{"id":7}' if offset % 2 else None)
        for offset, value in enumerate(values)
    ]
    for row in add_envelopes(make_df(spark, rows, MESSAGE_SCHEMA)).collect():
        payloads = {"key": row.msg_key, "value": row.msg_value}
        try:
            expected = {
                name: parse_strict_json(payload)
                for name, payload in payloads.items()
                if payload is not None
            }
        except ValueError:
            assert (row.value_kind, row.envelope) == ("invalid", None)
        else:
            metadata = {"offset": row.log_offset, "topic": "employees", "partition": 0}
            assert parse_strict_json(row.envelope.encode()) == {
                **expected,
                "metadata": metadata,
            }


def test_unwrapped_envelope_matches_decoded_message(spark, values):
    envelopes_df = add_envelopes(
        make_df(spark, [message(0, value) for value in values], MESSAGE_SCHEMA)
    )
    for row in unwrap(
        envelopes_df.select("msg_value", "envelope"), EMPLOYEE_SCHEMA
    ).collect():
        assert (row.record and tuple(row.record)) == reference_decode(row.msg_value)[
            2
        ], row.msg_value


def test_long_values_are_not_truncated(spark):
    name = '\\"1.5' * 100_000
    value = json.dumps(
        {"note": [0.5] * 50_000, "name": name, "password": 0.25}
    ).encode()
    messages_df = make_df(spark, [(value,)], "msg_value BINARY")
    assert tuple(
        decode(messages_df, "name STRING, password STRING").first().record
    ) == (name, "0.25")
    (skeleton,) = messages_df.selectExpr(
        json_text.skeleton("CAST(msg_value AS STRING)")
    ).first()
    assert json.loads(skeleton) == {"note": [0] * 50_000, "name": "", "password": 0}


def test_payload_size_and_depth_do_not_affect_validity(spark):
    nested = '{"a\\"":[' * 1001 + "1.50" + "]}" * 1001
    long_name = "n" * 50_001
    long_text = "t" * 21_000_000
    cases = [
        (f'{{"x":{"9" * 1001},"id":1}}', None, (1, None)),
        (f'{{"x":{nested},"id":1}}', None, (1, None)),
        (f'{{"name": {nested}, "id": 1, "x": [ ]}}', None, (1, nested)),
        (f'{{"x":"{long_name}","{long_name}" :[],"id":1}}', None, (1, None)),
        (f'{{"name":{{"{long_name}":0.10}}}}', None, (None, f'{{"{long_name}":0.10}}')),
        (f'{{"name":{"9" * 1001}}}', None, (None, "9" * 1001)),
        (f'{{"name":"{long_text}"}}', None, (None, long_text)),
        (f'{{"id":{"9" * 5000}}}', "bad_field", None),
        (f'{{"id":{nested}}}', "bad_field", None),
        (f"[{nested}]", "not_object", None),
        (f'[{{"{long_name}":1}}]', "not_object", None),
        (f'["{long_name}":1]', "bad_json", None),
        (f'{{"{long_name}\\q":1}}', "bad_json", None),
        (f'{{"name":{nested[:-1]}}}', "bad_json", None),
        ("[" * 100_000, "bad_json", None),
    ]
    messages_df = make_df(
        spark,
        [message(offset, case[0].encode()) for offset, case in enumerate(cases)],
        MESSAGE_SCHEMA,
    )
    decoded_df = decode(messages_df, "id BIGINT, name STRING").selectExpr(
        "log_offset", "reason", "IF(valid, record, NULL)"
    )
    assert [
        offset
        for offset, *actual in decoded_df.collect()
        if tuple(actual) != cases[offset][1:]
    ] == []


def test_payload_reports_read_oversized_messages(spark):
    value = (
        f'{{"id":null,"{"n" * 50_001}":{"9" * 1001},"deep":{"[" * 1200}{"]" * 1200}}}'
    )
    messages_df = make_df(spark, [message(0, value.encode())], MESSAGE_SCHEMA)
    columns_df = make_df(
        spark,
        [("employees", name, 1, "BIGINT", None) for name in ("id", "age")],
        SCHEMAS["sink_columns"],
    )
    report_df = check_column_compatibility(messages_df, columns_df).select(
        "field_name", "absent_count", "null_count"
    )
    assert bag(report_df) == bag([("id", 0, 1), ("age", 1, 0)])
    assert bag(detect_schema_drift(messages_df, columns_df).select("json_type")) == {
        ("null",): 1,
        ("number",): 1,
        ("array",): 1200,
    }


def test_encode_writes_compact_json_with_sorted_keys_and_no_nulls(spark):
    record = (1, 'a"\\/\b\f\n\r\t\x1f\x7f😀', "", 31, None, "技术部")
    key, value = encode(make_df(spark, [record], EMPLOYEE_SCHEMA), ["id"]).first()
    assert key == b'{"id":1}'
    name = '"a\\"\\\\/\\b\\f\\n\\r\\t\\u001F\x7f😀"'
    assert (
        value.decode()
        == f'{{"age":31,"department":"技术部","id":1,"name":{name},"password":""}}'
    )


_TEXT = st.none() | st.text()
_INT = st.none() | st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), _TEXT, _TEXT, _INT, _INT, _TEXT),
        min_size=20,
    )
)
def test_employee_records_round_trip(spark, records):
    decoded_df = decode(
        encode(make_df(spark, records, EMPLOYEE_SCHEMA)), EMPLOYEE_SCHEMA
    )
    assert bag(
        decoded_df.selectExpr(*(f"record.{name}" for name in EMPLOYEE_FIELDS))
    ) == bag(records)


def test_other_data_types_round_trip(spark):
    schema = (
        "flag BOOLEAN, tiny TINYINT, ratio DOUBLE, price DECIMAL(30, 4), day DATE, instant TIMESTAMP, "
        "wall TIMESTAMP_NTZ, raw BINARY, tags ARRAY<STRING>, `a.b` STRUCT<`c d`: DECIMAL(25, 2), at: TIMESTAMP>"
    )
    nested = {"c d": Decimal("12345678901234567890.10"), "at": at(0.000001)}
    price = Decimal("12345678901234567890.1234")
    timestamp_ntz = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (
            True,
            -128,
            ratio,
            price,
            date(1999, 12, 31),
            at(0.000001),
            timestamp_ntz,
            b"\xff",
            ["", None],
            nested,
        )
        for ratio in (0.1 + 0.2, -0.0, 5e-324, math.inf, -math.inf, math.nan)
    ]
    records_df = make_df(spark, [*rows, (None,) * 10], schema)
    assert repr(
        decode(encode(records_df), schema).select("record.*").collect()
    ) == repr(records_df.collect())


@pytest.mark.parametrize(
    "sql_type, member",
    [
        ("BOOLEAN", '"yes"'),
        ("DATE", '"soon"'),
        ("DOUBLE", "[]"),
        ("ARRAY<INT>", '["a"]'),
        ("ARRAY<INT>", '"a"'),
    ],
)
def test_type_mismatch_is_reported_as_bad_field(spark, sql_type, member):
    row = decode(
        make_df(spark, [(f'{{"x":{member}}}'.encode(),)], "msg_value BINARY"),
        f"x {sql_type}",
    ).first()
    assert (row.reason, row.field_name) == ("bad_field", "x")
