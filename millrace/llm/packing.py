"""Pack tokenized documents into fixed-length training sequences."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    cumcount,
)
from millrace.llm.frames import slice_batches, select_texts, materialize_parquet
from millrace.llm.pack_plan import Pattern, plan_sequences
from millrace.llm.tokens import TOKEN, Encoder, Tokenization
from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small
from millrace.runtime import materialize

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, part INT, rank_in_part BIGINT"
_SLOT_COLUMNS = (
    "length",
    "from_rank",
    "until_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def pack_documents(
    docs: DataFrame, tokenizer_config: Tokenization, window: int = 1024, depth: int = 3
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most `window` tokens.

    Returns one row per piece with doc_id, start, length, ids (little-endian 32-bit), doc_tokens, sequence_id and
    offset. Sequence ids and offsets are zero-based and contiguous. Documents are split only at multiples of `window`,
    so a document that fits is never split. Null text is treated as empty and yields only the end-of-document id. All
    rows are packed, including duplicates and rows with a null doc_id; other columns are ignored. Pieces of equal
    length are assigned in input order, so shuffling the corpus also randomizes which pieces share a sequence.

    Only the length histogram is collected for the planner. Each piece is assigned a slot by its rank among pieces of
    the same length: the count in preceding partitions plus its rank within its own partition. This avoids moving all
    pieces of one length to a single task.
    """
    if window < 1 or depth < 1:
        raise ValueError(
            "A sequence must have room for a token, and a combination for a length."
        )
    spark = docs.sparkSession
    get_encoder = tokenizer_config.per_worker(spark)
    texts = select_texts(docs).selectExpr("*", "spark_partition_id() AS part")
    pieces = materialize_parquet(
        texts.mapInArrow(
            lambda batches: _split_into_pieces(batches, get_encoder(), window),
            _PIECE_SCHEMA,
        ),
        "pieces",
    )

    counts = summarize(pieces, ["length", "part"], pieces="count(*)")
    preceding_count_expr = "sum(pieces) OVER (PARTITION BY length ORDER BY part) - pieces AS in_earlier_parts"
    counts = materialize(counts.selectExpr("*", preceding_count_expr))
    histogram = dict(summarize(counts, ["length"], pieces="sum(pieces)").collect())
    slots = _build_slot_table(plan_sequences(histogram, window, depth))

    ranked = pieces.join(broadcast_if_small(counts), ["length", "part"]).selectExpr(
        "*", "in_earlier_parts + rank_in_part AS rank"
    )
    # Safe to broadcast: the plan has only a few patterns per length, so its size is bounded by the window.
    with_slots = ranked.join(broadcast(spark.createDataFrame(slots)), "length")
    return with_slots.filter("rank >= from_rank AND rank < until_rank").selectExpr(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "first_sequence + (rank - from_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - from_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Concatenate packed pieces into rows of sequence_id, ids, and per-piece doc_ids and lengths for attention masks.

    Each sequence is padded to `window` tokens unless its length is a power of two.
    """
    grouped = summarize(
        pieces,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
        tokens="sum(length)",
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    size_expr = f"int({TOKEN.itemsize} * IF(bit_count(tokens) = 1, tokens, {window}))"
    padded_expr = f"rpad({concat_expr}, {size_expr}, X'{np.array(pad_id, TOKEN).tobytes().hex()}') AS ids"
    return grouped.selectExpr(
        "sequence_id",
        padded_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, window: int
) -> Iterator[pa.RecordBatch]:
    length_counts = np.zeros(window + 1, np.int64)
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // window)
        doc_indices = lengths_to_parent_indices(piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                "doc_tokens": doc_tokens[doc_indices],
                "part": batch["part"].take(doc_indices),
                "rank_in_part": length_counts[lengths] + cumcount(lengths),
            }
        )
        length_counts += np.bincount(lengths, minlength=len(length_counts))


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table that assigns a range of piece ranks to each length in each pattern."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * repeats,
                    next_sequence_id,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        next_sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
