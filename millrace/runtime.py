"""Spark session setup and shared storage for data that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COMPACT_PARTITION_BYTES = 4 << 20
# Avoid `functools.cache`: its wrappers are pickled by name, so executors would need this package installed.
_scratch_dirs: list[str] = []
_STARTUP_SETTINGS = {
    # Every micro-batch runs the same plans, so cache the generated code and share it between streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, and keep all cores busy on small inputs because decoding is CPU-intensive.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has Parquet statistics, which enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _QUERY_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_local_scratch_dir() -> Path:
    """Return a temporary directory for local mode, which is removed at process exit."""
    if not _scratch_dirs:
        _scratch_dirs.append(tempfile.mkdtemp(prefix="millrace-"))
        atexit.register(shutil.rmtree, _scratch_dirs[0], ignore_errors=True)
    return Path(_scratch_dirs[0])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return f"file:{get_local_scratch_dir()}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder to avoid recomputation and survive executor loss."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Checkpoint a frequently read auxiliary table and coalesce its small partitions, as a file scan would.

    Unlike a plain checkpoint, this drops the plan's size estimate. A join multiplies the estimates of its inputs, so
    over repeated joins and checkpoints the number of digits grows exponentially until the planner runs out of memory.
    Adaptive query execution still chooses join strategies from the actual sizes.
    """
    spark = rows.sparkSession
    checkpoint_jdf = materialize(rows)._jdf
    checkpoint_rdd = checkpoint_jdf.logicalPlan().rdd()
    df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            checkpoint_rdd, checkpoint_jdf.schema(), False
        ),
        spark,
    )
    folder = checkpoint_rdd.getCheckpointFile().get()
    num_partitions = ceil(
        HadoopFileSystem(spark, folder).size(folder) / _COMPACT_PARTITION_BYTES
    )
    return df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism, 2))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
