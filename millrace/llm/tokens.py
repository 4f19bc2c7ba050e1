"""Encode text with a `tokenizers` file, caching results so that each distinct word is tokenized once per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.arrays import get_bytes_and_offsets, lengths_to_offsets, concat_ranges
from millrace.llm.words import TokenizedTexts

TOKEN = np.dtype("<u4")
"""The dtype of token ids stored in a binary column."""

FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_SLICE_BYTES = 2 << 20

_CACHED_WORDS = 1_200_000
_CACHED_TOKENS = 8_000_000
_WORDS_PER_CALL = 256
# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_ENDS_WIDE_SPACE = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(chr(c).encode()[-2:], "big") for c in _WIDE_SPACES],
)
_PROBE = "It's one of the  best.\nNew York, 12 345 (a) b:\n\n c \u00a0 d\u0301 \u0301 ΟΔΟΣ 中文 's\t \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ[FOLDER_VARIABLE], name)


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer definition and end-of-document id. Serialized with the job, so executors need no local file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Tokenization:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def id_count(self) -> int:
        """The highest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def per_worker(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter for the worker-local encoder, whose cache is reused across the tasks of a stage."""
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    Tokenization(broadcast.value["definition"], end_id)
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """A caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that appends the end-of-document id.

    Texts are split where whitespace begins and where punctuation follows a letter, and each segment's ids are cached.
    This is exact for tokenizers that split at the same boundaries, such as byte-level and word-end BPE. If splitting
    changes the encoding of a probe text, the encoder falls back to whole texts. The cache is cleared when full, which
    affects performance but not results.
    """

    def __init__(self, tokenizer_config: Tokenization) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_config.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = tokenizer_config.end_id
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_split_table("".join(added_tokens))
        self._forget()
        probe = " ".join(
            [_PROBE, *added_tokens, *(f"a{char}b" for char in string.punctuation)]
        )
        segmented_ids, _ = self.encode(pa.array([probe]))
        if (
            segmented_ids[:-1].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._cuts[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null text is treated as empty."""
        segments = self._split(texts)
        entries = np.insert(
            self._entries_of(segments.vocabulary).take(segments.codes),
            segments.offsets[1:],
            0,
        )
        lengths = np.diff(self._offsets).take(entries)
        ids = self._ids.take(concat_ranges(self._offsets.take(entries), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[
                segments.offsets + np.arange(len(segments.offsets))
            ],
        )

    def _split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into segments that can be tokenized independently without changing the result."""
        data, text_offsets = get_bytes_and_offsets(texts)
        positions = np.flatnonzero(data[2:] < ord("A")) + 2
        prev_byte = data.take(positions - 1).astype(np.uint16)
        prev_two_bytes = data.take(positions - 2).astype(np.uint16) << 8 | prev_byte
        is_start = np.zeros(len(data) + 1, bool)
        is_start[positions] = self._cuts.take(
            prev_byte << 8 | data.take(positions)
        ) & ~_ENDS_WIDE_SPACE.take(prev_two_bytes)
        is_start[text_offsets] = True
        return TokenizedTexts.cut(data, np.flatnonzero(is_start[:-1]), text_offsets)

    def _forget(self) -> None:
        """Reset the cache to contain only entry 0, the end-of-document id."""
        self._entries: dict[bytes, int] = {}
        self._ids = np.array([self._end_id], TOKEN)
        self._offsets = np.array([0, 1])

    def _entries_of(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self._entries) > _CACHED_WORDS or len(self._ids) > _CACHED_TOKENS:
            self._forget()
        segments = vocabulary.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, segments, repeat(0)), np.int32, len(segments)
        )
        cache_misses = np.flatnonzero(entries == 0)
        entries[cache_misses] = len(self._entries) + 1 + np.arange(len(cache_misses))
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            words = [
                segment.decode(errors="replace")
                for segment in segments[cache_misses[start : start + _WORDS_PER_CALL]]
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        self._entries.update(
            zip(segments[cache_misses], entries[cache_misses].tolist())
        )
        return entries


def _build_split_table(reserved_chars: str) -> np.ndarray:
    """Build a byte-pair lookup table of valid split points. Never split before a character used in an added token."""
    can_split = np.zeros((256, 256), bool)
    can_split[0x21:, list(b" \n")] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(b'!"#$%&()*+,-./:;=?@'))
    ] = True
    can_split[:, list(reserved_chars.encode())] = False
    return can_split
