import math
from collections import Counter

import pytest

from millrace.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import documents, generate_words
from tests.support import bag

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {
    "aa": "ba de fi an on".split(),
    "bb": "sch ö ung an on".split(),
    "cc": "ція ко ми ва".split(),
}


@pytest.fixture(scope="module")
def training():
    rows = [
        (seed, " ".join(generate_words(seed, 60, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    return [*rows, (None, None, "aa"), (50, "qqq", None)]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.fit(documents(spark, training, LABELLED_SCHEMA))


def features(word, level):
    return (
        [word]
        if level == 0
        else [
            f" {word} "[start : start + level] for start in range(len(word) + 3 - level)
        ]
    )


def reference_predict_language(training, text):
    counts = {(lang, level): Counter() for lang in SYLLABLES for level in range(6)}
    for _, train_text, lang in training:
        for level in range(6 if lang else 0):
            counts[lang, level].update(
                feature
                for word in (train_text or "").split()
                for feature in features(word, level)
            )
    log_probs = {
        key: {feature: math.log(n / freqs.total()) for feature, n in freqs.items()}
        for key, freqs in counts.items()
    }
    scores, words = Counter(), text.lower().split()
    for word in words:
        for level in (0, 5, 4, 3, 2, 1):
            in_vocab = [
                feature
                for feature in features(word, level)
                if any(feature in log_probs[lang, level] for lang in SYLLABLES)
            ]
            if in_vocab:
                floor = min(
                    min(log_probs[lang, level].values()) for lang in SYLLABLES
                ) - math.log(10)
                for lang in SYLLABLES:
                    scores[lang] += sum(
                        log_probs[lang, level].get(feature, floor)
                        for feature in in_vocab
                    ) / len(in_vocab)
                break
    lang, best_score = scores.most_common(1)[0]
    return lang, 1 / sum(
        math.exp((score - best_score) / math.sqrt(len(words)))
        for score in scores.values()
    )


def test_scores_match_reference_word_to_ngram_backoff(spark, model, training):
    texts = [
        "an",
        "AN on ba",
        "badebadebadefi",
        "xxöxx on",
        "ція ba de",
        "qqq schschschschsch",
    ]
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        assert (lang, pytest.approx(score, abs=1e-5)) == reference_predict_language(
            training, text
        )


@pytest.mark.parametrize("max_features", [900, 100_000])
def test_identifies_language_of_out_of_vocabulary_words(spark, training, max_features):
    model = LanguageModel.fit(
        documents(spark, training, LABELLED_SCHEMA), max_features=max_features
    )
    assert sum(len(level.gains) for level in model.levels) <= max_features
    langs = [*SYLLABLES] * 20
    rows = [
        (seed, "".join(generate_words(100 + seed, 8, SYLLABLES[lang])), "wrong")
        for seed, lang in enumerate(langs)
    ]
    predictions = identify_languages(documents(spark, rows, LABELLED_SCHEMA), model)
    assert bag(predictions.select("doc_id", "lang_pred")) == bag(list(enumerate(langs)))


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = "ba de " * 20_000 + "sch ung " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 😀️"),
        (4, "中文"),
        (5, long_text),
        (None, "ko ко"),
        (6, "ba"),
        (6, "ba"),
    ]
    docs = documents(spark, rows)
    assert bag(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score)"
        )
    ) == bag(
        [
            *((n, "und", 0) for n in (1, 2, 3)),
            (4, "aa", 0),
            (5, "bb", 1),
            (None, "cc", 1),
            (6, "aa", 1),
            (6, "aa", 1),
        ]
    )
    assert bag(filter_by_language_score(docs, model)) == bag(
        docs.filter("doc_id IS NULL OR doc_id > 4")
    )


def test_predicts_undetermined_without_valid_training_data(spark):
    model = LanguageModel.fit(
        documents(spark, [(1, "ba", None), (2, "12", "aa")], LABELLED_SCHEMA)
    )
    assert bag(identify_languages(documents(spark, [(1, "ba")]), model)) == bag(
        [(1, "und", 0.0)]
    )
