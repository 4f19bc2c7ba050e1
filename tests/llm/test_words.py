import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm import tokens
from millrace.llm.arrays import splitmix64, rolling_hashes
from millrace.llm.frames import SLICE_BYTES, slice_batches
from millrace.llm.tokens import Encoder, Tokenization, tokenizer_path
from millrace.llm.words import TokenizedTexts
from tests.llm.corpus import generate_words, reference_split_words

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85  　aZ1.,!'é́Σİ中😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


def to_word_lists(tokenized):
    words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    return [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_on_sliced_array(texts):
    column = pa.array(["not this", *texts, "nor this"])[1:-1]
    assert to_word_lists(TokenizedTexts.of(column)) == [
        reference_split_words(text) for text in texts
    ]
    expected_counts = [
        len(regex.findall(r"\p{L}[\p{L}\p{M}]*", text or "")) for text in texts
    ]
    assert TokenizedTexts.of_letters(column).counts.tolist() == expected_counts


def test_letter_tokenization_splits_on_invalid_utf8():
    # Synthetic, deliberately corrupted text.
    assert to_word_lists(TokenizedTexts.of_letters(pa.array([b"Ab\xffCd"]))) == [
        ["ab", "cd"]
    ]


@pytest.mark.parametrize("width", [1, 2, 5, 13])
def test_rolling_hashes_are_equal_iff_windows_are_equal(width):
    values = np.random.default_rng(width).integers(0, 2, 30_000).astype(np.uint64)
    windows = list(map(bytes, np.lib.stride_tricks.sliding_window_view(values, width)))
    hashes = rolling_hashes(splitmix64(values), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slice_batches_does_not_split_texts():
    texts = ["a" * (2 * SLICE_BYTES), None, *["b" * 5000] * 1000]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert len(slices[0]) == 1 and all(
        batch.nbytes < 1.01 * SLICE_BYTES for batch in slices[1:]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 200)
    encoder = Encoder(Tokenization.from_file(tokenizer_path(name), end_id=7))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder._cuts.any()

    @given(TEXTS | st.lists(st.text(), max_size=3))
    @settings(max_examples=400, deadline=None)
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert encode_to_lists(encoder, texts) == expected

    assert_matches_tokenizer()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = ",\n".join(generate_words(1, 30))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_to_lists(Encoder(Tokenization(tokenizer.to_str(), 0)), [text]) == [
        [*expected, 0]
    ]
