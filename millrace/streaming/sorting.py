"""Split a micro-batch of any size, read from unordered files, into bounded parts in offset order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from millrace.files import HadoopFileSystem
from millrace.operators.grouping import summarize
from millrace.runtime import make_unique_path
from millrace.schemas import POSITION_KEYS


@contextmanager
def sorted_parts(rows: DataFrame, part_rows: int) -> Iterator[Iterator[DataFrame]]:
    """Yield an iterator over parts of at most `part_rows` rows, in ascending order of offset range.

    The rows are sorted once into temporary files in the shared folder, which are deleted when the context exits. Each
    part reads only its own files, and only one row per file is collected to the driver.
    """
    spark = rows.sparkSession
    temp_dir = make_unique_path(spark, "sorted")
    try:
        rows.orderBy(*POSITION_KEYS[::-1]).write.option(
            "maxRecordsPerFile", part_rows
        ).parquet(temp_dir)
        file_offsets = (
            spark.read.schema(rows.schema)
            .parquet(temp_dir)
            .select("_metadata.file_name", "log_offset")
        )
        file_stats = summarize(
            file_offsets,
            ["file_name"],
            low="min(log_offset)",
            high="max(log_offset)",
            size="count(*)",
        )
        parts: list[list[str]] = []
        remaining_capacity = 0
        for file in sorted(
            file_stats.collect(), key=lambda file: (file.low, file.high, file.file_name)
        ):
            if file.size > remaining_capacity:
                parts.append([])
                remaining_capacity = part_rows
            parts[-1].append(f"{temp_dir}/{file.file_name}")
            remaining_capacity -= file.size
        yield (spark.read.schema(rows.schema).parquet(*paths) for paths in parts)
    finally:
        HadoopFileSystem(spark, temp_dir).remove(temp_dir)
