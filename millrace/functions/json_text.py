"""Strict JSON (RFC 8259) parsing built on `from_json`, running entirely in the JVM.

This module works around three `from_json` behaviors that are too permissive for ingestion:

* It ignores trailing content after the first value. To detect this, a sentinel with a random name that producers
  cannot predict is appended as the last member of the object, or of a wrapper object for other values. The parser
  only reaches the sentinel at the expected depth if the input is exactly one value.
* It serializes decimals through a double, so 12345678.90 becomes 1.23456789E7. The few affected values are reparsed
  with their decimals quoted.
* It returns the same result for the string `"{}"` and the object `{}`. Where needed, `skeleton` distinguishes them.

`from_json` also enforces size limits. Options lift those on number length, string length and parsing depth. Member
name length and serialization depth are not configurable, so the rare inputs that exceed them are rewritten first.
"""

import json
import secrets
from collections.abc import Sequence

from millrace.functions.sql import identifier, literal

_SENTINEL = "g" + secrets.token_hex(5)
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_broken"
_NAME_MARKER = "n" + secrets.token_hex(5)
_BEFORE_NAME = f'"{_NAME_MARKER}a":'
_AFTER_NAME = f',"{_NAME_MARKER}b"'
_PARSER_MAX_NAME_BYTES = 50_000
_SERIALIZER_MAX_DEPTH = 1000
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), 2**31 - 1
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE = r"' \t\r\n'"

# Possessive quantifiers keep matching linear and non-recursive regardless of input length.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"[-\d][-+.\deE]*+"
_NAME_OR_STRING = rf'({_STRING})\s*+(:)|("){_STRING_BODY}(")|\s++'
_UP_TO_NUMBER = rf'\G((?:{_STRING}|[^-"\d]++)*+){_NUMBER}'
_UP_TO_FRACTION = rf'\G((?:{_STRING}|[^-"\d]++|-?\d++(?![.eE]))*+)({_NUMBER})'
_LONG_NAME = rf'"(?:[^"\\]|\\.){{{_PARSER_MAX_NAME_BYTES // 4}}}+{_STRING_BODY}"\s*+:'
_UP_TO_LONG_NAME = rf'\G((?:[^"]++|(?!{_LONG_NAME}){_STRING})*+)({_STRING})'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}\s]++)++'
_EMPTY_OBJECT = r"^[ \t\r\n]*+\{[ \t\r\n]*+}[ \t\r\n]*+\z"
_RESERIALIZED_FRACTION = r'^(?=[-\d\[{"])(?s:.*)(?:\d\.\d|Infinity)'


def decode_utf8(value: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({value} AS STRING))"


def parse(text: str, schema: str, source: str | None = None, **options: str) -> str:
    """Apply `from_json` without size limits. `source` is a cheaper expression of similar length for the size check.

    A member with an oversized name is split into two marker members, one holding the name and the other the value.
    """
    rewritten = f"regexp_replace({text}, {literal(_UP_TO_LONG_NAME)}, '$1{_BEFORE_NAME}$2{_AFTER_NAME}')"
    parser_input = f"IF(octet_length({source or text}) > {_PARSER_MAX_NAME_BYTES}, {rewritten}, {text})"
    options_sql = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (_UNLIMITED_SIZE_OPTIONS | options).items()
    )
    return f"from_json({parser_input}, {literal(schema)}, map({options_sql}))"


def parse_top_level(text: str, schema: str, source: str | None = None) -> str:
    """Parse a valid JSON array or object into an array or map of strings, regardless of nesting depth."""
    source = source or text
    reparsed = f"transform(array({_quote_containers(text)}), flat -> {parse('flat', schema)})[0]"
    return f"coalesce({parse(text, schema, source)}, IF(octet_length({source}) > {2 * _SERIALIZER_MAX_DEPTH}, {reparsed}, NULL))"


def is_json(text: str) -> str:
    """Check that `text` is exactly one JSON value. Nothing else parses both as a member value and inside an array."""

    def parses_when_wrapped(prefix: str, suffix: str) -> str:
        with_sentinel = (
            f"""concat('{{"":{prefix}', {text}, '{suffix},"{_SENTINEL}":""}}')"""
        )
        parsed = parse(
            with_sentinel,
            f"{_SENTINEL} STRING, {_CORRUPT_RECORD_COLUMN} STRING",
            text,
            **_STRICT_OPTIONS,
        )
        return f"exists(array({parsed}), parsed -> parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND parsed.{_SENTINEL} IS NOT NULL)"

    return f"({parses_when_wrapped('', '')} AND {parses_when_wrapped('[', ']')})"


def is_object(value: str) -> str:
    """Check that a binary or string value is exactly one JSON object."""
    return f"{_parse_object(value, ())}[0] IS NOT NULL"


def json_kind(value: str) -> str:
    """Return the JSON type of a binary value, 'absent' if it is SQL NULL, or 'invalid' if it is malformed."""
    return f"""CASE WHEN {value} IS NULL THEN 'absent' WHEN {is_object(value)} THEN 'object'
        WHEN NOT {is_json(decode_utf8(value))} THEN 'invalid'
        ELSE CASE left(trim(LEADING {_WHITESPACE} FROM CAST({value} AS STRING)), 1)
            WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN 'n' THEN 'null' ELSE 'number' END END"""


def parse_object_members(value: str, names: Sequence[str]) -> str:
    """Parse the named members into one struct per row, with string fields m0, m1, ...; null for non-objects.

    Returns a generator expression because Catalyst inlines ordinary expressions into every filter that references
    them, which would parse each message several times.
    """
    too_deep = f"found IS NULL AND octet_length({value}) > {2 * _SERIALIZER_MAX_DEPTH} AND {is_object(value)}"
    flattened = _quote_containers(f"CAST({value} AS STRING)")
    reparsed = (
        f"transform(array({flattened}), flat -> {_parse_object('flat', names)}[0])[0]"
    )
    return f"explode(transform({_parse_object(value, names)}, found -> IF({too_deep}, {reparsed}, found)))"


def is_null_member(text: str, name: str) -> str:
    """Check whether a member is explicitly null rather than missing: only the former overrides a prepended default."""
    with_default = f"""concat({literal("{" + json.dumps(name) + ":0,")}, substr({text}, instr({text}, '{{') + 1))"""
    return f"(NOT {text} RLIKE {literal(_EMPTY_OBJECT)} AND {_extract_member(with_default, name, text)} IS NULL)"


def member_text(member: str, text: str, name: str) -> str:
    """Return a `parse_object_members` field as an unquoted string or compact JSON, preserving number formatting."""
    reparsed = _unquote_fractions(_extract_member(_quote_fractions(text), name, text))
    return _restore_names(
        f"coalesce(IF({member} RLIKE {literal(_RESERIALIZED_FRACTION)}, {reparsed}, NULL), {member})"
    )


def member_holds_quoted_object(member: str, text: str, name: str) -> str:
    """Check whether a `parse_object_members` field that looks like an object is actually a JSON string."""
    maybe_quoted = rf"""contains({text}, '"{{') OR contains({text}, '" ') OR contains({text}, '"\\')"""
    is_string = f"{_extract_member(skeleton(text), name, text)} <=> ''"
    return f"IF({member} IS NOT NULL AND ({maybe_quoted}), {is_string}, false)"


def skeleton(text: str) -> str:
    """Reduce valid JSON to its structure: empty strings, zero numbers and strip whitespace, keeping member names."""
    without_strings = f"regexp_replace({text}, {literal(_NAME_OR_STRING)}, '$1$2$3$4')"
    return rf"regexp_replace({without_strings}, {literal(_UP_TO_NUMBER)}, '$1\\0')"


def array_elements(text: str) -> str:
    """Return each element of a valid JSON array as JSON text."""
    elements, skeletons = (
        parse_top_level(fn(text), "ARRAY<STRING>", text)
        for fn in (_quote_fractions, skeleton)
    )
    return f"""zip_with({elements}, {skeletons},
        (element, shape) -> CASE WHEN element IS NULL THEN 'null'
                                 WHEN shape = '' THEN trim(BOTH '[]' FROM to_json(array(element)))
                                 ELSE {_restore_names(_unquote_fractions("element"))} END)"""


def string_content(text: str) -> str:
    """Decode a valid JSON string literal."""
    return parse(f"concat('[', {text}, ']')", "ARRAY<STRING>", text) + "[0]"


def _parse_object(value: str, names: Sequence[str]) -> str:
    """Parse into a one-struct array. Inserting the sentinel before the last brace leaves `{}` the only special case."""
    raw = f"CAST({value} AS BINARY)"
    text = f"CAST({value} AS STRING)"
    trimmed = f"trim(TRAILING {_WHITESPACE} FROM {decode_utf8(value)})"
    brace_pos = f"IF(endswith({text}, '}}'), length({raw}), octet_length({trimmed}))"
    with_sentinel = decode_utf8(
        f"""overlay({raw} PLACING CAST(',"{_SENTINEL}":""' AS BINARY) FROM {brace_pos} FOR 0)"""
    )
    fields = [*names, _SENTINEL, _CORRUPT_RECORD_COLUMN]
    named_schema = ", ".join(f"{identifier(name)} STRING" for name in fields)
    positional_schema = ", ".join(f"m{index}: STRING" for index in range(len(fields)))
    is_valid = f"parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND parsed.{_SENTINEL} IS NOT NULL OR {text} RLIKE {literal(_EMPTY_OBJECT)}"
    return f"""transform(array({parse(with_sentinel, named_schema, value, **_STRICT_OPTIONS)}),
        parsed -> IF({is_valid}, CAST(parsed AS STRUCT<{positional_schema}>), NULL))"""


def _extract_member(text: str, name: str, source: str) -> str:
    return f"{parse(text, f'{identifier(name)} STRING', source)}.{identifier(name)}"


def _restore_names(text: str) -> str:
    return f"replace(replace({text}, '{_BEFORE_NAME}'), '{_AFTER_NAME}')"


def _quote_containers(text: str) -> str:
    """Convert the nested objects and arrays of a valid JSON object or array to compact JSON strings."""
    is_opening = "piece IN ('[', '{')"
    is_closing = "piece IN (']', '}')"
    quoted = rf"""CASE WHEN done.depth = 1 AND {is_opening} THEN concat('"', piece)
        WHEN done.depth = 2 AND {is_closing} THEN concat(piece, '"')
        WHEN done.depth > 1 THEN replace(replace(piece, '\\', '\\\\'), '"', '\\"') ELSE piece END"""
    merge_expr = f"named_struct('depth', done.depth + int({is_opening}) - int({is_closing}), 'text', concat(done.text, {quoted}))"
    tokens = f"regexp_extract_all({text}, {literal(_BRACKET_OR_CONTENT)}, 0)"
    return f"aggregate({tokens}, named_struct('depth', 0, 'text', ''), (done, piece) -> {merge_expr}).text"


def _quote_fractions(text: str) -> str:
    return (
        f"""regexp_replace({text}, {literal(_UP_TO_FRACTION)}, '$1"{_SENTINEL}$2"')"""
    )


def _unquote_fractions(text: str) -> str:
    return f"""regexp_replace({text}, '"?{_SENTINEL}([^"]*)"?', '$1')"""
