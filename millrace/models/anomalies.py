"""Unsupervised, schema-free anomaly scoring of messages within each topic.

This uses the histogram-based outlier score (Goldstein and Dengel, 2012). Each message has a few coarse features: its
JSON member names, its size, and the type and magnitude of each top-level value. The model counts feature buckets per
topic. A bucket's surprise, in bits, is log2 of the most frequent bucket's count divided by its own.
"""

from pyspark.sql import DataFrame

from millrace.functions import json_text
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join, salted_lookup_join
from millrace.operators.messages import deduplicate_messages
from millrace.schemas import POSITION_KEYS
from millrace.sinks.store import WriteMode, Table

MODEL = Table(
    "trait_model",
    "topic STRING, aspect STRING, member STRING, bucket STRING, surprise DOUBLE",
    WriteMode.REPLACE,
)

_ASPECTS = ("shape", "size", "value")
_FEATURE_KEYS = ["topic", "aspect", "member"]
_NUMBER_PATTERN = "^-?[0-9]{1,40}([.][0-9]+)?(E-?[0-9]{1,2})?$"


def extract_features(messages: DataFrame) -> DataFrame:
    """Return each message's position and `traits`, an array of (aspect, member, bucket) features."""
    members = json_text.parse_top_level(
        "CAST(msg_value AS STRING)", "MAP<STRING, STRING>"
    )
    entries = f"coalesce(IF(kind = 'object', map_entries({members}), NULL), array())"
    value_bucket = f"""CASE WHEN entry.value IS NULL THEN 'null'
        WHEN entry.value RLIKE '{_NUMBER_PATTERN}' THEN concat(
            IF(startswith(entry.value, '-'), 'negative ', 'number '), {_magnitude_bucket("abs(double(entry.value))", 4)})
        ELSE concat('length ', {_magnitude_bucket("char_length(entry.value)", 2)}) END"""
    shape = _feature_struct(
        "shape", "''", "concat(kind, ' ', hex(xxhash64(entries.key)))"
    )
    size = _feature_struct(
        "size", "''", _magnitude_bucket("octet_length(msg_value)", 2)
    )
    features = f"concat(array({shape}, {size}), transform(entries, entry -> {_feature_struct('value', 'entry.key', value_bucket)}))"
    return (
        deduplicate_messages(messages.select(*POSITION_KEYS, "msg_value"))
        .selectExpr("*", f"{json_text.json_kind('msg_value')} AS kind")
        .selectExpr("*", f"{entries} AS entries")
        .selectExpr(*POSITION_KEYS, f"{features} AS traits")
    )


def fit(features: DataFrame) -> DataFrame:
    """Compute the surprise of each feature bucket observed in each topic."""
    counts = summarize(
        features.selectExpr("topic", "inline(traits)"),
        [*_FEATURE_KEYS, "bucket"],
        occurrences="count(*)",
    )
    max_counts = summarize(counts, _FEATURE_KEYS, commonest="max(occurrences)")
    surprise = "log2(commonest / occurrences) AS surprise"
    return lookup_join(counts, max_counts, _FEATURE_KEYS).selectExpr(
        *_FEATURE_KEYS, "bucket", surprise
    )


def score(
    features: DataFrame, model: DataFrame, unseen_surprise: float = 32.0
) -> DataFrame:
    """Return each message's maximum surprise per aspect, their sum as anomaly_score, and its most anomalous feature."""
    joined = salted_lookup_join(
        features.selectExpr(*POSITION_KEYS, "inline(traits)"),
        model,
        [*_FEATURE_KEYS, "bucket"],
    )
    scores = {
        f"{aspect}_score": f"round(max(IF(aspect = '{aspect}', surprise, 0D)), 4)"
        for aspect in _ASPECTS
    }
    label = "concat_ws(' of ', aspect, nullif(member, ''))"
    top_feature = (
        f"max(IF(surprise > 0, struct(surprise, {label} AS label), NULL)).label"
    )
    messages = summarize(
        joined.fillna({"surprise": unseen_surprise}),
        POSITION_KEYS[::-1],
        **scores,
        most_unusual=top_feature,
    )
    return messages.selectExpr(
        *POSITION_KEYS,
        f"round({' + '.join(scores)}, 4) AS anomaly_score",
        *scores,
        "most_unusual",
    )


def _feature_struct(aspect: str, member: str, bucket: str) -> str:
    return f"named_struct('aspect', '{aspect}', 'member', {member}, 'bucket', {bucket})"


def _magnitude_bucket(value_expr: str, base: int) -> str:
    return (
        f"concat('below {base}^', floor(log({base}, greatest({value_expr}, 0.5D))) + 1)"
    )
