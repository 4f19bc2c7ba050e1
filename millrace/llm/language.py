"""Language identification by word-first backoff (HeLI: Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest character n-grams found in at least one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from millrace.llm.arrays import (
    get_bytes_and_offsets,
    find_sorted,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rolling_hashes,
)
from millrace.llm.frames import slice_batches, map_texts
from millrace.llm.words import TokenizedTexts, hash_strings
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import broadcast_if_small
from millrace.runtime import materialize

UNDETERMINED = "und"

_WHOLE_WORD_LEVEL = 0
"""The feature level for whole words. Level n > 0 holds character n-grams."""
_UNSEEN_PENALTY = np.log(10)


@dataclass(frozen=True)
class _FeatureTable:
    """Log frequencies in CSR layout: entries for feature `keys[i]` start at `offsets[i]`, one per language that has it.

    A gain is the log frequency relative to the floor for unseen features, a tenth of the level's lowest frequency.
    """

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, features: pa.Table, languages: list[str]) -> _FeatureTable:
        hashes = features["key"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        keys, entry_counts = np.unique(hashes, return_counts=True)
        language_indices = pc.index_in(
            features["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        log_frequencies = features["log_frequency"].to_numpy()
        gains = (
            log_frequencies - log_frequencies.min(initial=0) + _UNSEEN_PENALTY
        ).astype(np.float32)
        return cls(
            keys,
            lengths_to_offsets(entry_counts).astype(np.int32),
            language_indices[order],
            gains[order],
        )

    def mean_gains(
        self, hashes: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if the word has none."""
        key_indices = find_sorted(self.keys, hashes)
        key_indices, word_indices = key_indices[key_indices >= 0], word_indices[
            key_indices >= 0
        ].astype(np.int64)
        entry_counts = self.offsets[key_indices + 1] - self.offsets[key_indices]
        entry_indices = concat_ranges(self.offsets[key_indices], entry_counts)
        flat_indices = (
            np.repeat(word_indices, entry_counts) * shape[1]
            + self.languages[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gains[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        return (
            sums / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    levels: list[_FeatureTable]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_ngram_length: int = 5, max_features: int = 1_200_000
    ) -> LanguageModel:
        """Fit the model on word and n-gram counts from the full text of every document with a non-null lang.

        The model keeps at most `max_features` of the most frequent features, split evenly across languages and levels.
        This bounds the data that is collected and broadcast; rarer words back off to their n-grams.
        """
        labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        )
        word_counts = add_up(
            labelled_docs.mapInArrow(
                _count_words, "lang STRING, word STRING, uses BIGINT"
            ),
            ["lang", "word"],
        )
        partial_counts = word_counts.mapInArrow(
            lambda batches: _count_features(batches, max_ngram_length),
            "lang STRING, level INT, key BIGINT, uses BIGINT",
        )
        feature_counts = materialize(add_up(partial_counts, ["lang", "level", "key"]))
        count_histogram = materialize(
            summarize(feature_counts, ["lang", "level", "uses"], features="count(*)")
        )
        num_groups = count_histogram.select("lang", "level").distinct().count()
        if num_groups > max_features:
            raise ValueError(
                f"{max_features} features are too few for this many languages."
            )
        cumulative_histogram = count_histogram.selectExpr(
            "*",
            "sum(features) OVER (PARTITION BY lang, level ORDER BY uses DESC) AS at_least_as_common",
        )
        cutoffs = summarize(
            cumulative_histogram,
            ["lang", "level"],
            all_uses="sum(uses * features)",
            fewest_uses=f"min(uses) FILTER (WHERE at_least_as_common <= {max_features // max(num_groups, 1)})",
        )
        top_features = (
            feature_counts.join(
                broadcast_if_small(cutoffs, num_groups), ["lang", "level"]
            )
            .filter("uses >= fewest_uses")
            .selectExpr("lang", "level", "key", "ln(uses / all_uses) AS log_frequency")
            .toArrow()
        )
        languages = sorted(top_features["lang"].unique().to_pylist())
        levels = [
            _FeatureTable.of(top_features.filter(pc.field("level") == level), languages)
            for level in range(max_ngram_length + 1)
        ]
        return cls(languages, levels)

    def prediction(self) -> Column:
        """Return a struct of lang_pred and score (its softmax probability), computed from the text column only.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model is empty. Texts
        with only unseen letters get score 0. Ties go to the first language in alphabetical order.
        """
        return map_texts(self._predict, "lang_pred STRING, score DOUBLE")

    def _predict(self, texts: pa.Array) -> dict[str, object]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = TokenizedTexts.of_letters(texts)
        # Words within a text are strongly correlated, so scale the summed gains by 1 / sqrt(word count).
        logits = (
            words.totals(self._word_gains(words.vocabulary))
            / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        max_logits = logits.max(axis=1)
        return {
            "lang_pred": np.where(
                words.counts > 0,
                np.array(self.languages, object)[logits.argmax(1)],
                UNDETERMINED,
            ),
            "score": np.where(
                max_logits > 0,
                1 / np.exp(logits - max_logits[:, None]).sum(axis=1),
                0.0,
            ),
        }

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored_indices = np.arange(len(words))
        for level in (_WHOLE_WORD_LEVEL, *range(len(self.levels) - 1, 0, -1)):
            hashes, word_indices = _extract_features(
                words.take(unscored_indices), level
            )
            level_gains = self.levels[level].mean_gains(
                hashes, word_indices, (len(unscored_indices), len(self.languages))
            )
            gains[unscored_indices] = level_gains
            unscored_indices = unscored_indices[~level_gains.any(axis=1)]
        return gains


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for every row, including duplicates and rows with a null doc_id."""
    return docs.select("doc_id", model.prediction().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least `min_score`. `und` scores 0."""
    return docs.filter(model.prediction()["score"] >= min_score)


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes at a level and their word indices. For n-grams, words are space-padded on each side."""
    if level == _WHOLE_WORD_LEVEL:
        return hash_strings(words), np.arange(len(words))
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ngram_counts = np.maximum(lengths - (level - 1), 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    return rolling_hashes(splitmix64(code_points.astype(np.uint64)), level)[
        starts
    ], lengths_to_parent_indices(ngram_counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of_letters(batch["text"])
        langs = batch["lang"].dictionary_encode()
        lang_word_keys = (
            langs.indices.to_numpy().astype(np.int64)[words.owners] << 32 | words.codes
        )
        lang_word_keys, counts = np.unique(lang_word_keys, return_counts=True)
        word_column = words.vocabulary.take(lang_word_keys & 0xFFFFFFFF).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(lang_word_keys >> 32),
                "word": word_column,
                "uses": counts,
            }
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        langs = batch["lang"].dictionary_encode()
        for level in range(max_ngram_length + 1):
            hashes, word_indices = _extract_features(batch["word"], level)
            counts = pa.table(
                {
                    "lang": langs.indices.take(word_indices),
                    "key": hashes.view(np.int64),
                    "uses": batch["uses"].take(word_indices),
                }
            )
            sums = counts.group_by(["lang", "key"], use_threads=False).aggregate(
                [("uses", "sum")]
            )
            columns = [
                langs.dictionary.take(sums["lang"]),
                np.full(len(sums), level, np.int32),
                *sums.columns[1:],
            ]
            yield from pa.table(columns, ["lang", "level", "key", "uses"]).to_batches()
