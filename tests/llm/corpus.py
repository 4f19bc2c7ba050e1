"""Small test corpora. All texts are synthetic, either generated from random syllables or handwritten."""

import random
import re

import numpy as np
from tokenizers import Tokenizer

from millrace.llm.tokens import TOKEN, tokenizer_path
from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "X",
    "12 345",
    "é É 中文 😀",
    "a\x00b",
    "same " * 40,
    "z" * 70_000,
]
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "salt digest row block part size copies draw place prediction scan signature kept score length ids".split()


def generate_words(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def documents(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' intermediate columns."""
    return (
        make_df(spark, list(rows), schema)
        .repartition(3)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES))
    )


def with_edge_case_rows(texts):
    """Return (doc_id, text) rows for `texts` and the edge cases, plus a duplicate first row and a null doc_id row."""
    rows = [
        (7 * index - 20, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, rows[1][1])]


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def reference_token_ids(tokenizer_name, texts, eos_token_id):
    """Compute the expected token ids directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]


def parse_token_ids(token_bytes):
    return np.frombuffer(token_bytes, TOKEN).tolist()
