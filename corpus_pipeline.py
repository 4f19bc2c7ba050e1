"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the document schema. Each result is materialized as Parquet on shared storage, so losing an executor only
requires recomputing part of one stage. See the operator docstrings for how nulls, ties and duplicates are handled.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_copies
from millrace.llm.frames import materialize_parquet
from millrace.llm.language import LanguageModel, filter_by_language_score
from millrace.llm.mixing import mix_sources, compute_sampling_rates
from millrace.llm.near_dedup import Similarity, drop_near_duplicates
from millrace.llm.plans import packed_pieces
from millrace.llm.resuming import materialize_once
from millrace.runtime import build_session
from millrace.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labeled documents and drop those with no letters or a low language score."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest doc_id."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by sqrt(size). Upsampled rows keep their doc_id."""
    return mix_sources(docs, compute_sampling_rates(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into 1,024-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    If `work` is set, stage outputs are saved there and a rerun on the same input files skips completed stages. The
    directory must be accessible to all executors. Use a new one after changing a stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if work:
            docs = materialize_once(
                partial(stage, spark, sf_dir=sf_dir), docs, f"{work}/{name}"
            )
        else:
            docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    parser.add_argument(
        "--work", help="a shared folder that keeps the finished stages for a restart"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.work).write.parquet(options.output)
