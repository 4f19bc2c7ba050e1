"""Checkpoint step results across Spark applications so that an interrupted run can resume."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.files import HadoopFileSystem
from millrace.llm.frames import write_compact

_SUCCESS_MARKER = "_finished"

_logger = logging.getLogger(__name__)


def materialize_once(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Apply `transform` to a file-backed DataFrame and checkpoint the result as Parquet under `checkpoint_dir`.

    A completed checkpoint is reused if the input files have the same paths, sizes and modification times. The
    transform is not part of that key, so use a separate directory for each transform and set of parameters. Partial
    output from incomplete runs is never read or deleted.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(df.sparkSession, checkpoint_dir)
    attempts_dir = f"{checkpoint_dir}/input-{_fingerprint_input_files(df):016x}"
    if success_markers := fs.glob(f"{attempts_dir}/*/{_SUCCESS_MARKER}"):
        path = min(success_markers).removesuffix(f"/{_SUCCESS_MARKER}")
        _logger.info("Taking up %s from an earlier run.", path)
    else:
        path = f"{attempts_dir}/{uuid.uuid4().hex}"
        write_compact(transform(df), path)
        fs.create_text(f"{path}/{_SUCCESS_MARKER}", "")
    return spark.read.parquet(path)


def _fingerprint_input_files(df: DataFrame) -> int:
    """Hash the metadata of the files containing the DataFrame's rows, without reading any data columns."""
    hashes = df.select("_metadata").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    )
    return (hashes.selectExpr("bit_xor(DISTINCT file)").first()[0] or 0) % 2**64
