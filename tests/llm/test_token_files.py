from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from millrace.llm import varbyte
from millrace.llm.token_files import read_tokens, write_tokens
from millrace.llm.tokens import Tokenization, tokenizer_path
from tests.llm.corpus import (
    documents,
    parse_token_ids,
    reference_token_ids,
    generate_words,
    with_edge_case_rows,
)

TOKENIZER = "word_bpe_49k.json"
VALUES = st.integers(0, 2**32 - 1) | st.sampled_from(
    [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24]
)


@given(st.lists(st.lists(VALUES, max_size=9), max_size=5))
@settings(deadline=None)
def test_varbyte_round_trips_batches_and_single_sequences(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)), np.int64)
    control, data = varbyte.encode(values, counts)
    assert varbyte.decode(control, data, counts).tolist() == values.tolist()
    assert varbyte.decode(control[1:2], data[1:2], counts[1:2]).tolist() == sum(
        sequences[1:2], []
    )


def test_varbyte_encodes_expected_layout_and_rejects_truncated_data():
    counts = np.array([5])
    control, data = varbyte.encode(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 0x0B0C]), counts
    )
    assert control.to_pylist() == [bytes([0b11100100, 0b00000001])]
    assert data.to_pylist() == [bytes.fromhex("01 0302 060504 0a090807 0c0b 00 00 00")]
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, pa.array([data[0].as_py()[:-1]]), counts)


def test_writes_all_tokens_in_document_order_with_frequency_ranked_vocabulary(
    spark, tmp_path
):
    rows = with_edge_case_rows(
        " ".join(generate_words(seed, 5 * seed)) for seed in range(120)
    )
    tokenizer_config = Tokenization.from_file(tokenizer_path(TOKENIZER), 1)
    write_tokens(
        documents(spark, rows), tokenizer_config, str(tmp_path), shard_tokens=20_000
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = reference_token_ids(TOKENIZER, [text for _, text in rows], 1)
    expected = zip(
        accumulate(map(len, ids), initial=0),
        (doc_id for doc_id, _ in rows),
        map(len, ids),
        ids,
    )
    actual = read_tokens(spark, str(tmp_path)).collect()
    assert sorted(
        (row.start, row.doc_id, row.n_tokens, parse_token_ids(row.ids))
        for row in actual
    ) == list(expected)

    shards = [
        pq.read_table(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(shards) > 3 and pa.concat_tables(shards)["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    token_counts = Counter(token for doc_tokens in ids for token in doc_tokens)
    vocabulary = pq.read_table(tmp_path / "vocabulary").sort_by("rank")
    assert vocabulary["token_id"].to_pylist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(len(data) for shard in shards for data in shard["data"].to_pylist())
        < 1.3 * token_counts.total()
    )

    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, rows[:1]), tokenizer_config, str(tmp_path))
