"""Read and write a tokenized corpus as frequency-ranked, variable-byte encoded token ids.

    vocabulary/   rank, token_id, uses: the most frequent id has rank 0, so most tokens take one data byte
    tokens/       one file per shard, sorted by doc_id: doc_id, n_tokens, control, data, shard, shard_start
    shards/       shard, first_token: the shard's global token offset. Written last to mark the corpus as complete

The byte streams are stored in Parquet, so Spark commits each file exactly once on any file system, even when tasks are
retried, and readers can skip to a doc_id.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.llm import varbyte
from millrace.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from millrace.llm.frames import (
    slice_batches,
    select_texts,
    write_compact,
    materialize_parquet,
)
from millrace.llm.tokens import TOKEN, Encoder, Tokenization
from millrace.operators.grouping import add_up
from millrace.runtime import get_shuffle_partitions

_ENCODED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, control BINARY, data BINARY"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard INT, shard_start BIGINT"
_MIN_SHARD_TOKENS = 1 << 16


def write_tokens(
    docs: DataFrame,
    tokenizer_config: Tokenization,
    corpus_dir: str,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document in full, append the end-of-document id and write the result to a new directory.

    Null text is treated as empty. All rows are written, including duplicates, and null doc_ids sort first. Other
    columns are ignored. Frequency ties are broken by token id. Each shard holds up to about `shard_tokens` tokens.
    """
    spark = docs.sparkSession
    id_count = tokenizer_config.id_count
    get_encoder = tokenizer_config.per_worker(spark)
    id_type = np.min_scalar_type(id_count - 1)
    tokenized = select_texts(docs).mapInArrow(
        lambda batches: _tokenize_batches(batches, get_encoder(), id_type),
        "doc_id BIGINT, ids BINARY",
    )
    staged = materialize_parquet(
        tokenized.selectExpr("*", "monotonically_increasing_id() AS row_no"), "tokens"
    )

    partial_counts = staged.select("ids").mapInArrow(
        lambda batches: _count_token_ids(batches, id_type, id_count),
        "id INT, uses BIGINT",
    )
    frequencies = (
        add_up(partial_counts, ["id"])
        .toArrow()
        .sort_by([("uses", "descending"), ("id", "ascending")])
    )
    ranks = np.zeros(id_count, TOKEN)
    ranks[frequencies["id"].to_numpy()] = np.arange(len(frequencies))
    _write_index(
        spark,
        f"{corpus_dir}/vocabulary",
        rank=np.arange(len(frequencies)),
        token_id=frequencies["id"],
        uses=frequencies["uses"],
    )

    total_tokens = max(int(frequencies["uses"].to_numpy().sum()), 1)
    shard_count = max(
        ceil(total_tokens / shard_tokens),
        min(get_shuffle_partitions(spark), ceil(total_tokens / _MIN_SHARD_TOKENS)),
    )
    encoded = staged.mapInArrow(
        lambda batches: _encode_batches(batches, id_type, ranks),
        f"{_ENCODED_SCHEMA}, row_no BIGINT",
    )
    ordered = encoded.repartitionByRange(
        shard_count, "doc_id", "row_no"
    ).sortWithinPartitions("doc_id", "row_no")
    sharded = ordered.selectExpr("* EXCEPT (row_no)", "spark_partition_id() AS shard")
    write_compact(
        sharded.mapInArrow(_add_shard_offsets, _STORED_SCHEMA), f"{corpus_dir}/tokens"
    )

    shard_sizes = (
        add_up(
            _read_encoded_tokens(spark, corpus_dir).select("shard", "n_tokens"),
            ["shard"],
        )
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = lengths_to_offsets(shard_sizes["n_tokens"].to_numpy())[:-1]
    _write_index(
        spark,
        f"{corpus_dir}/shards",
        shard=shard_sizes["shard"],
        first_token=shard_offsets,
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and token ids (little-endian 32-bit)."""
    shards = spark.read.parquet(f"{corpus_dir}/shards").toArrow().sort_by("shard")
    shard_ids = shards["shard"].to_numpy()
    shard_offsets = shards["first_token"].to_numpy()
    vocabulary = (
        spark.read.parquet(f"{corpus_dir}/vocabulary").toArrow().sort_by("rank")
    )
    token_ids = vocabulary["token_id"].to_numpy().astype(TOKEN)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            counts = batch["n_tokens"].to_numpy()
            ids = token_ids.take(
                varbyte.decode(batch["control"], batch["data"], counts)
            )
            starts = (
                shard_offsets[np.searchsorted(shard_ids, batch["shard"].to_numpy())]
                + batch["shard_start"].to_numpy()
            )
            columns = [
                batch["doc_id"],
                starts,
                counts,
                to_binary_array(ids, lengths_to_offsets(counts)),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return _read_encoded_tokens(spark, corpus_dir).mapInArrow(
        decode_batches, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _read_encoded_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{corpus_dir}/tokens")


def _write_index(spark: SparkSession, path: str, **columns: object) -> None:
    """Write an index table (one row per token id or shard) as a single Parquet file."""
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids.astype(id_type), offsets),
            }
        )


def _count_token_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, id_count: int
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(id_count, np.int64)
    for batch in slice_batches(batches, "ids"):
        frequencies += np.bincount(
            get_bytes_and_offsets(batch["ids"])[0].view(id_type), minlength=id_count
        )
    seen_ids = np.flatnonzero(frequencies)
    yield pa.record_batch(
        {"id": seen_ids.astype(np.int32), "uses": frequencies[seen_ids]}
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        id_bytes, offsets = get_bytes_and_offsets(batch["ids"])
        counts = np.diff(offsets) // id_type.itemsize
        columns = [
            batch["doc_id"],
            counts,
            *varbyte.encode(ranks.take(id_bytes.view(id_type)), counts),
            batch["row_no"],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_tokens", "control", "data", "row_no"]
        )


def _add_shard_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["n_tokens"].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("shard_start", pa.array(offsets[:-1]))
