import random
import re

import pyarrow as pa
import pytest

from millrace.llm.licence_templates import NOTICE_TEMPLATES, Template
from millrace.llm.licences import _compute_idf, find_licences, summarize_licences
from tests.llm.corpus import ascii_lower, documents, generate_words, with_edge_case_rows
from tests.support import bag

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_detect_licences(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_licence_detection_matches_reference_phrase_search(spark):
    rng = random.Random(2)
    words = [
        "MIT",
        "mit",
        "License",
        "licensed",
        "Apache",
        "general",
        "PUBLIC",
        "license",
        "MİT",
        "émit",
        "mit2",
    ]
    separators = [" ", "\n", "-", "_", " ", ", (", "\x00"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n % 70))
        for n in range(400)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *["MIT", "License"] * 9,
            " ".join(generate_words(1, 200_000)) + " General Public License",
        ]
    )
    summaries = summarize_licences(documents(spark, rows)).collect()
    assert bag([row[:6] for row in summaries]) == bag(
        [reference_detect_licences(*row) for row in rows]
    )
    for row in summaries:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_each_notice_template_matches_its_own_text(spark):
    docs = documents(
        spark,
        enumerate(f"Some words first. {notice.text}" for notice in NOTICE_TEMPLATES),
    )
    for row in find_licences(docs, NOTICE_TEMPLATES).collect():
        assert (row.doc_id, NOTICE_TEMPLATES[row.doc_id].certainty) in [
            (match.template, match.score) for match in row.matches
        ]


def test_fuzzy_match_allows_small_edits_but_requires_aligned_key_phrases(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "licensed to you under the Apache License (see version 2.0)": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Licensed under the Apache License, Version unknown to us or to release 2.0": "apache",
        "2.0 Version License Apache the under Licensed": "",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "the GNU Lesser General Public License": "gpl,lgpl",
    }
    summaries = sorted(
        summarize_licences(documents(spark, enumerate(expected))).collect()
    )
    assert [row.labels for row in summaries] == list(expected.values())


def test_idf_weights_use_document_frequency(spark):
    docs = documents(
        spark, enumerate(["the rare rare rare rare", "The", "the end", None])
    )
    common_idf, rare_idf, absent_idf = _compute_idf(
        docs, pa.array([b"the", b"rare", b"absent"])
    )
    assert (common_idf, rare_idf, absent_idf) == pytest.approx(
        (1.2231, 1.9163, 2.6094), abs=1e-4
    )


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licences(documents(spark, []), [Template("own", "no brackets")])
