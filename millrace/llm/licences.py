"""Licence detection using a positional inverted index.

The index maps each template term to its positions in the templates and weights it by its inverse document frequency
(IDF) in the corpus. Only the highest-IDF terms of each key phrase are looked up. Where their postings imply the same
start position, the phrase is verified word by word. A template matches only if all its key phrases are in position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.frames import slice_batches, map_texts
from millrace.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from millrace.llm.words import ALPHANUMERIC, TokenizedTexts
from millrace.operators.grouping import add_up

_ANCHORS_PER_PHRASE = 2
_SCAN_SCHEMA = "n_words BIGINT, matches ARRAY<STRUCT<template INT, label STRING, start BIGINT, score DOUBLE>>"


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_coverage: float = 0.5,
    slop: int = 3,
) -> DataFrame:
    """Return doc_id, n_words and matches (template index, label, start position and score) for each row.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased and positions counted
    from 0. A match starts at its first key phrase. Other words may be up to `slop` positions from where they are
    expected, and the matched words must account for at least `min_coverage` of the template's weight. A null text has
    no words. Duplicate rows and rows with a null doc_id are scanned normally, and other columns are ignored. The corpus
    is read twice and never shuffled.
    """
    index = _TemplateIndex.build(docs, templates)
    scan = map_texts(lambda texts: index.scan(texts, min_coverage, slop), _SCAN_SCHEMA)
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


def summarize_licences(
    docs: DataFrame,
    names: Sequence[Template] = NAME_TEMPLATES,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Summarize the output of `find_licences` as one flat row per document.

    n_base, first_word, last_word and base_labels describe matches of the `names` templates; first_word and last_word
    are null if there are none. labels also includes matches of `notices`. score is the highest match score, or 0.
    """

    def labels_expr(matches_column: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_column}.label)), ',')"

    matches_df = find_licences(docs, [*names, *notices])
    return matches_df.selectExpr(
        "*", f"filter(matches, found -> found.template < {len(names)}) AS named"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        f"{labels_expr('named')} AS base_labels",
        f"{labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


class _Postings:
    """Posting lists of the indexed terms for a batch of texts. Positions are relative to the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        self.words = _tokenize(texts)
        self.terms = (
            pc.index_in(self.words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .take(self.words.codes)
        )
        positions = np.flatnonzero(self.terms >= 0)
        self._places = positions[np.argsort(self.terms[positions], kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(self.terms[positions], minlength=len(vocabulary))
        )

    def of(self, term: int) -> np.ndarray:
        return self._places[self._offsets[term] : self._offsets[term + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    def phrase(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the start positions of exact phrase matches that do not cross a text boundary."""
        anchors = np.argsort(-weights[terms], kind="stable")[:_ANCHORS_PER_PHRASE]
        starts = reduce(
            np.intersect1d, (self.of(terms[anchor]) - anchor for anchor in anchors)
        )
        starts = starts[self.text_at(starts) == self.text_at(starts + len(terms) - 1)]
        return starts[
            (self.terms[starts[:, None] + np.arange(len(terms))] == terms).all(axis=1)
        ]

    def any_near(
        self,
        positions: np.ndarray,
        expected: np.ndarray,
        text_indices: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """For each expected position, check whether any of the sorted `positions` is within `slop` in the same text."""
        window_starts = np.maximum(expected - slop, self.words.offsets[text_indices])
        window_ends = np.minimum(
            expected + slop + 1, self.words.offsets[text_indices + 1]
        )
        return np.searchsorted(positions, window_starts) < np.searchsorted(
            positions, window_ends
        )


@dataclass(frozen=True)
class _TemplateIndex:
    """Templates encoded as `vocabulary` indices, with their key phrase spans and the IDF weight of each term."""

    templates: Sequence[Template]
    vocabulary: pa.Array
    terms: list[np.ndarray]
    key_phrases: list[list[slice]]
    weights: np.ndarray

    @classmethod
    def build(cls, docs: DataFrame, templates: Sequence[Template]) -> _TemplateIndex:
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        key_phrases = [_extract_key_phrases(template) for template in templates]
        terms = np.split(words.codes, words.offsets[1:-1])
        return cls(
            templates,
            words.vocabulary,
            terms,
            key_phrases,
            _compute_idf(docs, words.vocabulary),
        )

    def scan(
        self, texts: pa.Array, min_coverage: float, slop: int
    ) -> dict[str, object]:
        postings = _Postings(texts, self.vocabulary)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for template_idx, template in enumerate(self.templates):
            starts, coverage = self._occurrences(postings, template_idx, slop)
            starts = starts[coverage >= min_coverage]
            scores = coverage[coverage >= min_coverage] * template.certainty
            text_indices = postings.text_at(starts)
            for text_idx, start, score in zip(
                text_indices, starts - postings.words.offsets[text_indices], scores
            ):
                matches[text_idx].append((template_idx, template.label, start, score))
        return {"n_words": postings.words.counts, "matches": matches}

    def _occurrences(
        self, postings: _Postings, template_idx: int, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions where all of a template's key phrases match, and the weighted coverage of each."""
        terms, (first_phrase, *other_phrases) = (
            self.terms[template_idx],
            self.key_phrases[template_idx],
        )
        starts = postings.phrase(terms[first_phrase], self.weights)
        for phrase in other_phrases:
            positions = postings.phrase(terms[phrase], self.weights)
            expected = starts + phrase.start - first_phrase.start
            starts = starts[
                postings.any_near(positions, expected, postings.text_at(starts), slop)
            ]
        missing_weight = np.zeros(len(starts))
        text_indices = postings.text_at(starts)
        for position, term in enumerate(terms if len(starts) else ()):
            found = postings.any_near(
                postings.of(term),
                starts + position - first_phrase.start,
                text_indices,
                slop,
            )
            missing_weight += self.weights[term] * ~found
        return starts, 1 - missing_weight / self.weights[terms].sum()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_key_phrases(template: Template) -> list[slice]:
    bounds = _tokenize(pa.array(re.split(r"[\[\]]", template.text))).offsets.tolist()
    phrases = [
        slice(start, end)
        for start, end in zip(bounds[1::2], bounds[2::2])
        if end > start
    ]
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no key phrase in square brackets."
        )
    return phrases


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary term over the corpus."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            postings = _Postings(batch["text"], vocabulary)
            doc_counts[:-1] += [
                len(np.unique(postings.text_at(postings.of(term))))
                for term in range(len(vocabulary))
            ]
            doc_counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.arange(len(doc_counts)), "documents": doc_counts}
        )

    partial_counts = docs.selectExpr("string(text) AS text").mapInArrow(
        count_doc_frequencies, "term BIGINT, documents BIGINT"
    )
    totals = add_up(partial_counts, ["term"]).toArrow()
    doc_counts = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))
