"""Corpus operators configured with production settings. Each plan takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import exact_copies
from millrace.llm.frames import in_fold
from millrace.llm.language import LanguageModel, identify_languages
from millrace.llm.licences import summarize_licences
from millrace.llm.mixing import mix_sources, compute_sampling_rates
from millrace.llm.near_dedup import Similarity, find_near_duplicates
from millrace.llm.neighbours import find_nearest_neighbours
from millrace.llm.packing import pack_documents
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.token_files import read_tokens, write_tokens
from millrace.llm.tokens import Tokenization, tokenizer_path
from millrace.llm.toxicity import ToxicityModel, score_toxicity
from millrace.runtime import make_unique_path
from millrace.sources.tables import read_table


def language_id(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; held_out flags the rest."""
    docs = read_table(spark, data, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document; return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data, "documents"), width=13)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def packing(spark: SparkSession, data: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 1,024 byte-level BPE tokens."""
    return packed_pieces(read_table(spark, data, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with end-of-document id 0 and return each piece's position, checksum and token ids."""
    pieces = pack_documents(
        docs,
        Tokenization.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=0),
        window=1024,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def source_mixing(spark: SparkSession, data: str) -> DataFrame:
    """Sample one epoch in random order, weighting each source by the square root of its character count."""
    docs = read_table(spark, data, "documents")
    return mix_sources(docs, compute_sampling_rates(docs), copy_column="copy_no")


def toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels; held_out flags the test fold."""
    docs = read_table(spark, data, "documents")
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(docs, read_table(spark, data, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def exact_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return the highest doc_id and the size of each document's exact-duplicate group."""
    return exact_copies(read_table(spark, data, "documents"))


def neighbour_search(spark: SparkSession, data: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_output(spark: SparkSession, data: str) -> DataFrame:
    """Write documents as word-end BPE ids with end-of-document id 1, then read back a summary of each."""
    output_dir = make_unique_path(spark, "token-files")
    tokenizer_config = Tokenization.from_file(
        tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    write_tokens(read_table(spark, data, "documents"), tokenizer_config, output_dir)
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def licence_scan(spark: SparkSession, data: str) -> DataFrame:
    """Return the licences named or quoted in each document, with their match positions."""
    return summarize_licences(read_table(spark, data, "documents"))


def near_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data, "documents"), Similarity(shingle_words=2, threshold=0.8)
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        language_id,
        substring_dedup,
        packing,
        source_mixing,
        toxicity,
        exact_dedup,
        neighbour_search,
        token_output,
        licence_scan,
        near_dedup,
    )
}
