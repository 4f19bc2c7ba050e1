import random

import numpy as np
import pytest

from millrace.llm.toxicity import _TOKEN_BITS, ToxicityModel, score_toxicity
from tests.llm.corpus import documents, generate_words, with_edge_case_rows
from tests.support import bag, make_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic insults. The last entry is a bigram that is non-toxic when its words are reversed.
INSULTS = ["zorg", "blarx", "grumpel", "grumpish", "grumpster", "yo qi"]


def text(seed, is_toxic, length=100):
    rng = random.Random(seed)
    words = generate_words(seed, length)
    for _ in range(length // 30):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS if is_toxic else words[:5])
        )
    words.insert(rng.randrange(len(words)), rng.choice(["qi yo", "ba"]))
    return " ".join(words)


def predict_labels(spark, model, texts):
    return [
        row.predicted
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, text(seed, seed % 8 == 0)) for seed in range(600)]
    duplicates = [(doc_id, text(1, False)) for doc_id in range(600, 900)]
    labels = [(doc_id, int(doc_id < 600 and doc_id % 8 == 0)) for doc_id in range(900)]
    edge_case_labels = [(0, 0), (1, 0), (901, None), (None, 1), (902, 1), (5000, 1)]
    docs = documents(
        spark, [*rows, *duplicates, (901, "unlabelled"), (902, None), (None, "no id")]
    )
    return ToxicityModel.fit(
        docs, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_texts_of_varying_length(spark, model):
    labels = [seed % 2 for seed in range(1000, 1200)]
    texts = [
        text(seed, label, 30 * (1 + seed % 25))
        for seed, label in enumerate(labels, 1000)
    ]
    assert np.mean(np.equal(predict_labels(spark, model, texts), labels)) >= 0.99


def test_prediction_accounts_for_word_order_unseen_inflections_and_end_of_long_text(
    spark, model
):
    clean = " ".join(generate_words(2000, 15))
    toxic_at_end = text(1, False, 30_000) + " zorg blarx" * 1500
    texts = [
        clean,
        f"{clean} qi yo",
        f"{clean} yo qi",
        f"{clean} grumpelig",
        toxic_at_end,
    ]
    assert predict_labels(spark, model, texts) == [0, 0, 1, 1, 1]


def test_flags_toxic_variant_of_heavily_duplicated_clean_text(spark, model):
    assert predict_labels(
        spark, model, [text(1, False), f"zorg {text(1, False)} blarx zorg"]
    ) == [0, 1]


def test_bigram_mass_and_backoff_weight_sum_to_one_per_context(model):
    assert len(model.pairs)
    for index, token in enumerate(model.tokens):
        bigram_mass = model.pair_shares[:-1][model.pairs >> _TOKEN_BITS == token].sum(
            axis=0
        )
        assert bigram_mass + model.backoffs[index] == pytest.approx([1, 1])
    assert model.backoffs.min() > 0 and model.token_probabilities.min() > 0
    assert model.token_probabilities.sum(axis=0).max() <= 1


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = with_edge_case_rows([])
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert bag([row.doc_id for row in scored]) == bag([doc_id for doc_id, _ in rows])
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    model = ToxicityModel.fit(
        documents(spark, [(1, text(1, False))]), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert predict_labels(spark, model, ["zorg", "", None]) == [0, 0, 0]
