"""Task-local word shingle sets, with similarity sketches and exact intersection sizes.

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width yields a single shingle
containing all its words, and a text with no words yields no shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import (
    assign_buckets,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    starts_run,
    rolling_hashes,
)
from millrace.llm.words import TokenizedTexts

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingles of each text in a batch, stored as a flat array with per-text set sizes."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = _tokenize_and_pad(texts, width)
        starts, text_indices = words.windows(width)
        return cls._distinct(
            rolling_hashes(words.hashes(), width).take(starts), text_indices, len(texts)
        )

    @classmethod
    def numbered(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Encode shingles as collision-free integer ids that are comparable only within this batch."""
        words = _tokenize_and_pad(texts, width)
        starts, text_indices = words.windows(width)
        shingle_ids = np.zeros(len(starts), np.int64)
        base = len(words.vocabulary)
        for offset in range(width):
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 2**63:
                shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
            shingle_ids = shingle_ids * base + words.codes.take(starts + offset)
        return cls._distinct(shingle_ids, text_indices, len(texts))

    @classmethod
    def _distinct(
        cls, shingles: np.ndarray, text_indices: np.ndarray, text_count: int
    ) -> ShingleSets:
        for text_shingles in np.split(
            shingles, np.flatnonzero(starts_run(text_indices))
        ):
            text_shingles.sort()
        is_first = starts_run(shingles, text_indices)
        return cls(
            shingles[is_first],
            np.bincount(text_indices[is_first], minlength=text_count),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        return [
            xxhash.xxh3_128_digest(text_shingles)
            for text_shingles in np.split(self.shingles, np.cumsum(self.sizes)[:-1])
        ]

    def sketches(self, bins: int) -> np.ndarray:
        """Compute a fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, FOCS 2017).

        Each of the first `bins` rounds hashes every shingle to a bin and a value. The next `bins` rounds assign all
        shingles to each bin in turn, so no bin stays empty. Each bin keeps the minimum value from its earliest round.
        A set is finished once all its bins are filled, after about bins * log(bins) assignments or one per shingle.
        Two sets match in a bin with probability equal to their Jaccard similarity, and the number of matching bins is
        concentrated at least as tightly as for independent MinHash functions.
        """
        sketches = np.full((len(self.sizes), bins), _EMPTY_BIN)
        unfilled = np.flatnonzero(self.sizes)
        offsets = lengths_to_offsets(self.sizes)
        next_round = 0
        seeds = splitmix64(np.arange(2 * bins, dtype=np.uint64))
        while len(unfilled):
            # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
            rounds = np.arange(
                next_round, min(next_round + 1 + next_round // 3, 2 * bins)
            )[:, None]
            hashes = splitmix64(
                self.shingles.take(
                    concat_ranges(offsets[unfilled], self.sizes[unfilled])
                )
                ^ seeds[rounds]
            )
            bin_indices = np.where(
                rounds < bins, assign_buckets(hashes, bins), rounds - bins
            )
            bin_indices += np.repeat(unfilled * bins, self.sizes[unfilled])
            values = rounds.astype(np.uint64) << np.uint64(48) | hashes & np.uint64(
                2**48 - 1
            )
            np.minimum.at(sketches.ravel(), bin_indices.ravel(), values.ravel())
            unfilled = unfilled[(sketches[unfilled] == _EMPTY_BIN).any(axis=1)]
            next_round = next_round + len(rounds)
        return sketches

    def overlaps(self) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
        order = np.argsort(self.shingles)
        is_first = starts_run(self.shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = lengths_to_parent_indices(self.sizes)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        set_count = len(self.sizes)
        column_count = int(columns.max(initial=-1)) + 1
        overlaps = np.zeros((set_count, set_count), np.int64)
        chunk_size = max(_MATRIX_CELLS // set_count, 1)
        for start in range(0, column_count, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (set_count, min(chunk_size, column_count - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps


def _tokenize_and_pad(texts: pa.Array | pa.ChunkedArray, width: int) -> TokenizedTexts:
    """Split texts into lowercase words, padding those with 1 to `width` - 1 words to `width` with empty strings."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    if not pad_counts.any():
        return words
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], pad_counts), len(words.vocabulary)
    )
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([b""])]),
        codes,
        lengths_to_offsets(words.counts + pad_counts),
    )
