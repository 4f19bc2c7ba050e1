"""Vectorized tokenization of text batches, with no Python work per word occurrence."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a lookup table marking which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings, repeat(seed)), np.uint64, len(values)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts: text i has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of `word_bytes`. Null texts produce no words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_word_byte = word_bytes.take(data)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = text_offsets[text_offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_byte_idx = np.flatnonzero(is_word_byte)
        word_starts = np.flatnonzero(is_word_start.take(word_byte_idx))
        return cls.cut(
            data.take(word_byte_idx),
            word_starts,
            np.searchsorted(word_byte_idx, text_offsets),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array, letters: str = r"\pL") -> TokenizedTexts:
        """Tokenize texts into lowercased runs of Unicode `letters`, including their combining marks."""
        coarse = cls.of(texts, ALPHANUMERIC)
        separator = rf"^[^{letters}]+|[^{letters}\pM][^{letters}]*"
        fine = cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(_decode_utf8_lossy(coarse.vocabulary)), separator, " "
            )
        )
        counts = fine.counts.take(coarse.codes)
        codes = fine.codes.take(concat_ranges(fine.offsets.take(coarse.codes), counts))
        return cls(fine.vocabulary, codes, lengths_to_offsets(counts)[coarse.offsets])

    @classmethod
    def cut(
        cls, data: np.ndarray, word_starts: np.ndarray, text_offsets: np.ndarray
    ) -> TokenizedTexts:
        """Split a byte buffer into words at `word_starts`; `text_offsets` marks the text boundaries."""
        encoded = to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed).take(self.codes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every sliding window of `width` words within a text."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_parent_indices(
            counts
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, a matrix with one row per vocabulary entry, over the words of each text."""
        text_idx = self.owners
        num_texts = len(self.offsets) - 1
        sums = np.zeros((num_texts, values.shape[1]))
        for i, column in enumerate(values.T):
            sums[:, i] = np.bincount(text_idx, column[self.codes], num_texts)
        return sums


def _decode_utf8_lossy(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8. Spark strings can contain invalid bytes, which become the replacement character."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )
