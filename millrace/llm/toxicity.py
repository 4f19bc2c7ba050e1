"""Toxicity scoring that compares two interpolated Kneser-Ney language models, trained on toxic and ordinary text.

    P(w | v, class) = max(count(v w) - D, 0) / count(v .) + backoff(v) * P(w | class)
    P(w | class)    = max(continuation(w) - D, 0) / continuation(.) + backoff * P(w | either class)

A bigram is counted once per distinct preceding token, split between the classes in proportion to its occurrences, so
duplicates and spam add no weight. An n-gram that is too rare or too evenly distributed to be discriminative passes its
whole count, not just the discount, to the lower order (Siivola, Hirsimäki and Virpioja, 2007), ending up in the counts
shared by both classes. This pruning keeps noise from a small toxic class out of the scores and keeps the model small:
shared counts cancel out between the classes and need not be stored.

Tokens are lowercased words. A long word is preceded by its stem, and the next token is also conditioned on that stem,
so the inflected forms of a word share their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    lengths_to_parent_indices,
    starts_run,
)
from millrace.llm.frames import slice_batches, map_texts
from millrace.llm.id_sets import build_id_bitmaps, bitmap_contains, join_id_bitmaps
from millrace.llm.words import TokenizedTexts, hash_strings
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import lookup_join
from millrace.runtime import materialize

_CLASSES = ("ordinary", "toxic")
_STEM_CHARACTERS = 5
_BYTES_PER_WORD = 6
_TOKEN_BITS = 32
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1
_START_TOKEN = 0
_PAIR, _FOLLOWS, _LEADS = range(3)
"""Count kinds: a single bigram, all bigrams ending with a token, and all bigrams starting with it."""
_LOG_ODDS_BETWEEN_CLASSES = 16
_G_STATISTIC_EXPR = """2 * (IF(ordinary > 0, ordinary * ln(ordinary / ((ordinary + toxic) * (1 - share))), 0)
    + IF(toxic > 0, toxic * ln(toxic / ((ordinary + toxic) * share)), 0))"""
"""The G statistic of an n-gram's per-class counts."""


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, one column per class. The last row of each matrix covers all unlisted bigrams or tokens."""

    pairs: np.ndarray
    pair_shares: np.ndarray
    tokens: np.ndarray
    backoffs: np.ndarray
    token_probabilities: np.ndarray
    prior_log_odds: float
    sharpness: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        discount: float = 0.75,
        min_ratio: float = 4,
        max_ngrams: int = 200_000,
    ) -> ToxicityModel:
        """Train on the full text of each document in `labels` (doc_id, toxic). Null labels are ignored; toxic wins conflicts.

        An n-gram keeps per-class counts if it is at least `min_ratio` times as frequent in one class and its G statistic
        is significant for the corpus size. At most `max_ngrams` n-grams, ranked by G statistic, are collected and
        broadcast.
        """
        labels = build_id_bitmaps(
            labels.filter("toxic IS NOT NULL"), toxic="int(toxic) > 0"
        )
        num_labelled, num_toxic = (
            n or 0
            for n in labels.selectExpr(
                "sum(bit_count(ids))", "sum(bit_count(toxic))"
            ).first()
        )
        is_toxic = f"{bitmap_contains('toxic')} AS is_toxic"
        texts = join_id_bitmaps(docs, labels).selectExpr(
            "string(text) AS text", is_toxic
        )
        # Compute sizes before the join so that a shuffle join does not move the full texts.
        doc_sizes = join_id_bitmaps(
            docs.selectExpr("doc_id", "octet_length(string(text)) AS size"), labels
        )
        sizes = dict(
            summarize(doc_sizes, [is_toxic], size="coalesce(sum(size), 0)").collect()
        )
        rates = "ordinary / (1 - share), toxic / share"
        g_threshold = 2 * np.log1p(sum(sizes.values()) / _BYTES_PER_WORD)
        is_discriminative = f"greatest({rates}) >= {min_ratio} * least({rates}) AND {_G_STATISTIC_EXPR} > {g_threshold}"
        counts = materialize(
            _count_features(
                texts,
                _expected_toxic_share(sizes.get(False, 0), sizes.get(True, 0)),
                is_discriminative,
            )
        )
        sum_exprs = (f"coalesce(sum({name}), 0)" for name in _CLASSES)
        *totals, vocab_size = (
            counts.filter(f"kind = {_FOLLOWS}")
            .selectExpr(*sum_exprs, "count(*)")
            .first()
        )

        # Test each unigram against all tokens, and each bigram against the bigrams with the same first token.
        contexts = counts.filter(f"kind = {_LEADS}").selectExpr(
            "key AS context", _expected_toxic_share("ordinary", "toxic")
        )
        bigrams = counts.filter(f"kind = {_PAIR}").selectExpr(
            "*", f"key >> {_TOKEN_BITS} AS context"
        )
        unigrams = counts.filter(f"kind = {_FOLLOWS}").selectExpr(
            "*", _expected_toxic_share(*totals)
        )
        candidates = unigrams.union(
            lookup_join(bigrams, contexts, ["context"]).drop("context")
        ).filter(is_discriminative)
        top_ngrams = (
            candidates.orderBy(expr(_G_STATISTIC_EXPR).desc(), "kind", "key")
            .limit(max_ngrams)
            .toArrow()
        )
        keys = top_ngrams["key"].to_numpy()
        tokens = np.union1d(keys >> _TOKEN_BITS, keys & _TOKEN_MASK)
        tokens_df = broadcast(
            docs.sparkSession.createDataFrame(pa.table({"key": tokens}))
        )
        marginals = counts.filter(f"kind != {_PAIR}").join(tokens_df, "key").toArrow()
        prior = float(np.log((num_toxic + 1) / (num_labelled - num_toxic + 2)))
        return cls._smoothed(
            top_ngrams,
            tokens,
            marginals,
            np.array(totals, float),
            vocab_size,
            discount,
            prior,
        )

    @classmethod
    def _smoothed(
        cls,
        top_ngrams: pa.Table,
        tokens: np.ndarray,
        marginals: pa.Table,
        totals: np.ndarray,
        vocab_size: int,
        discount: float,
        prior: float,
    ) -> ToxicityModel:
        """Build the model by discounting the selected n-grams, passing each order's leftover counts to the next lower one."""
        bigrams = np.sort(
            top_ngrams.filter(pc.field("kind") == _PAIR)["key"].to_numpy()
        )
        discounted_bigrams = np.maximum(
            _build_count_matrix(top_ngrams, _PAIR, bigrams) - discount, 0
        )
        first_idx, second_idx = (
            np.append(find_sorted(tokens, ids), -1)
            for ids in (bigrams >> _TOKEN_BITS, bigrams & _TOKEN_MASK)
        )
        bigram_probs = discounted_bigrams / np.maximum(
            _build_count_matrix(marginals, _LEADS, tokens)[first_idx], 1
        )
        backoffs = np.ones((len(tokens) + 1, len(_CLASSES)))
        np.subtract.at(backoffs, first_idx, bigram_probs)

        token_counts = _build_count_matrix(marginals, _FOLLOWS, tokens)
        continuations = token_counts.copy()
        total_continuations = totals - discounted_bigrams.sum(axis=0)
        np.subtract.at(continuations, second_idx, discounted_bigrams)
        is_selected = _build_count_matrix(top_ngrams, _FOLLOWS, tokens).any(
            axis=1, keepdims=True
        )
        discounted_unigrams = np.maximum(continuations - discount, 0) * is_selected
        per_class_probs = discounted_unigrams / np.maximum(total_continuations, 1)
        total_shared = total_continuations.sum() - discounted_unigrams.sum()
        shared_probs = (
            (continuations - discounted_unigrams).sum(axis=1, keepdims=True) + 1
        ) / (total_shared + vocab_size + 1)
        token_probs = per_class_probs + (1 - per_class_probs.sum(axis=0)) * shared_probs

        # The symmetric divergence of the two models is the per-token score gap between typical texts of each class.
        divergence = float(
            (
                np.diff(token_counts / np.maximum(totals, 1))
                * np.diff(np.log(token_probs))
            ).sum()
        )
        sharpness = _LOG_ODDS_BETWEEN_CLASSES / divergence if divergence > 0 else 1.0
        return cls(
            bigrams, bigram_probs, tokens, backoffs, token_probs, prior, sharpness
        )

    def prediction(self) -> Column:
        """Return a struct column of log_ratio and score, computed from the `text` column only.

        log_ratio is the per-token toxic minus ordinary log-likelihood, including the prior. score maps it to [0, 1], with
        0.5 meaning both classes are equally likely. Null texts and texts without words get the prior toxic probability.
        """
        return map_texts(self._predict, "log_ratio DOUBLE, score DOUBLE")

    def _predict(self, texts: pa.Array) -> dict[str, object]:
        bigrams, counts = _extract_bigrams(texts)
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        backoffs = self.backoffs[
            find_sorted(self.tokens, unique_bigrams >> _TOKEN_BITS)
        ]
        lower_order = self.token_probabilities[
            find_sorted(self.tokens, unique_bigrams & _TOKEN_MASK)
        ]
        ordinary, toxic = np.log(
            self.pair_shares[find_sorted(self.pairs, unique_bigrams)]
            + backoffs * lower_order
        ).T
        log_odds = self.prior_log_odds + np.bincount(
            lengths_to_parent_indices(counts), (toxic - ordinary)[inverse], len(counts)
        )
        log_ratios = log_odds / np.maximum(counts, 1)
        return {
            "log_ratio": log_ratios,
            "score": (
                1 + np.tanh(log_ratios * np.where(counts > 0, self.sharpness, 1) / 2)
            )
            / 2,
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, log_ratio, score and predicted (1 if score >= 0.5) per row, including duplicate and null doc_ids."""
    scored = docs.select("doc_id", model.prediction().alias("prediction"))
    return scored.selectExpr(
        "doc_id", "prediction.*", "int(prediction.score >= 0.5) AS predicted"
    )


def _count_features(
    examples: DataFrame, share_expr: str, is_discriminative: str
) -> DataFrame:
    """Return (kind, key, ordinary, toxic) counts for all tokens and for bigrams that are discriminative corpus-wide."""
    schema = "pair BIGINT, uses BIGINT, toxic BIGINT, contexts BIGINT"
    partial_counts = examples.select("text", "is_toxic").mapInArrow(
        _count_bigrams, schema
    )
    merged = summarize(
        partial_counts,
        ["pair"],
        uses="sum(uses)",
        toxic="sum(toxic)",
        unset="64 - bit_count(bit_or(contexts))",
    )
    # Estimate distinct contexts by linear counting. A bigram with a saturated bitmap is not just duplicated, so it counts in full.
    weight = "least(1, round(-64 * ln(nullif(unset, 0) / 64)) / uses)"
    bigrams = merged.selectExpr(
        "pair",
        f"(uses - toxic) * {weight} AS ordinary",
        f"toxic * {weight} AS toxic",
        share_expr,
    )
    stack_args = f"{_PAIR}, IF({is_discriminative}, pair, NULL), {_FOLLOWS}, pair & {_TOKEN_MASK}, {_LEADS}, pair >> {_TOKEN_BITS}"
    entries = bigrams.selectExpr(f"stack(3, {stack_args}) AS (kind, key)", *_CLASSES)
    return add_up(entries.filter("key IS NOT NULL"), ["kind", "key"])


def _expected_toxic_share(ordinary: int | str, toxic: int | str) -> str:
    """Return SQL for an n-gram's toxic fraction under the null hypothesis, smoothed to avoid 0 and 1."""
    return f"({toxic} + 0.5D) / ({ordinary} + 1D + {toxic}) AS share"


def _build_count_matrix(counts: pa.Table, kind: int, keys: np.ndarray) -> np.ndarray:
    """Return the counts of one kind as a matrix with one row per sorted key and a trailing row of zeros."""
    counts = counts.filter(pc.field("kind") == kind)
    matrix = np.zeros((len(keys) + 1, len(_CLASSES)))
    matrix[find_sorted(keys, counts["key"].to_numpy())] = np.column_stack(
        [counts[name].to_numpy() for name in _CLASSES]
    )
    return matrix


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all hashed bigrams, packed with the previous token in the high bits, and the bigram count per text."""
    words = TokenizedTexts.of_letters(texts, r"\pL\pN")
    vocabulary = words.vocabulary.cast(pa.string())
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_CHARACTERS)
    is_long = pc.utf8_length(vocabulary).to_numpy() > _STEM_CHARACTERS
    present = np.column_stack([np.ones_like(is_long), is_long]).take(
        words.codes, axis=0
    )
    counts = words.counts + np.diff(lengths_to_offsets(present[:, 1])[words.offsets])

    def interleave(stem_hashes: np.ndarray, long_word_hashes: np.ndarray) -> np.ndarray:
        tokens = (
            np.column_stack([stem_hashes, long_word_hashes])
            % np.uint64(_TOKEN_MASK >> 1)
        ).astype(np.int64) + 1
        return tokens.take(words.codes, axis=0).ravel().compress(present.ravel())

    leading_stems = hash_strings(stems, seed=1)
    full_words = hash_strings(vocabulary, seed=2)
    trailing_stems = hash_strings(stems, seed=3)
    return (
        _get_previous_tokens(interleave(leading_stems, trailing_stems), counts)
        << _TOKEN_BITS
        | interleave(leading_stems, full_words),
        counts,
    )


def _get_previous_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    previous = np.roll(tokens, 1)
    previous[lengths_to_offsets(counts)[:-1][counts > 0]] = _START_TOKEN
    return previous


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bigram's total count, toxic count, and a 64-bit bitmap of its hashed preceding tokens.

    Within a text, each (bigram, context) combination is counted only once.
    """
    for batch in slice_batches(batches):
        bigrams, counts = _extract_bigrams(batch["text"])
        contexts = _get_previous_tokens(bigrams >> _TOKEN_BITS, counts) & 63
        bigrams, bigram_idx = np.unique(bigrams, return_inverse=True)
        occurrences = np.sort(
            (bigram_idx * len(batch) + lengths_to_parent_indices(counts)) << 6
            | contexts
        )
        occurrences = occurrences[starts_run(occurrences)]
        bigram_idx, text_idx = np.divmod(occurrences >> 6, len(batch))
        run_starts = np.flatnonzero(starts_run(bigram_idx))
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "pair": bigrams,
                "uses": np.diff(run_starts, append=len(occurrences)),
                "toxic": np.add.reduceat(
                    is_toxic[text_idx], run_starts, dtype=np.int64
                ),
                "contexts": np.bitwise_or.reduceat(1 << (occurrences & 63), run_starts),
            }
        )
