"""The common sink interface for atomic multi-table commits."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType, VarcharType

from millrace.operators.joins import filter_by_keys
from millrace.schemas import Schema, as_struct

MAIN_TABLE = "records"


class WriteMode(Enum):
    """How a commit treats a table's existing rows.

    Partition overwrites apply across all REPLACE_PARTITIONS tables: writing a partition to one of them supersedes
    that partition's existing data in all of them.
    """

    ADD = auto()
    REPLACE = auto()
    REPLACE_PARTITIONS = auto()


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    merge         combines related rows, such as partial counts for the same window. It must be commutative and
                  associative. The rows of each write must already be merged.
    merge_key     a non-null integer or time column whose value is shared by all rows that merge together. It lets a
                  database upsert them in place.
    index         an integer or time column that reads filter on. A database indexes it, and files are sorted by it.
    partition_by  partition columns, used by file-based stores.
    """

    name: str
    schema: Schema
    mode: WriteMode = WriteMode.ADD
    merge: Callable[[DataFrame], DataFrame] | None = None
    merge_key: str | None = None
    index: str | None = None
    partition_by: tuple[str, ...] = ()

    @cached_property
    def struct(self) -> StructType:
        """The storage schema, with all columns nullable and VARCHAR widened to STRING."""
        storage_schema = StructType()
        for field in as_struct(self.schema).toNullable():
            storage_schema.add(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, VarcharType)
                    else field.dataType
                ),
            )
        return storage_schema

    def fold(self, *dfs: DataFrame) -> DataFrame:
        """Union the DataFrames and apply the table's merge function."""
        return self.merge(reduce(DataFrame.unionByName, dfs)).to(self.struct)


class Batch(NamedTuple):
    """The idempotency key of a commit. Each writer assigns batch IDs in increasing order."""

    query_id: str
    batch_id: int


Writes = Mapping[Table, DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first, so this writer's output may be based on stale reads."""


class Store(ABC):
    """Two-phase commit for Spark: executors stage rows invisibly to readers, then one atomic step publishes them.

    A store supports one writer at a time. A concurrent writer is fenced off with `ConcurrentCommitError`, and its
    changes are not merged.
    """

    next_commit: int
    """The next commit number, which equals the number of commits so far."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def commit(self, writes: Writes, batch: Batch | None = None) -> bool:
        """Apply all writes atomically. If `batch` is already committed, do nothing and return False."""
        if batch and self.has(batch):
            return False
        attempt = uuid.uuid4().hex[:12]

        @inheritable_thread_target(self.spark)
        def stage_table(table: Table) -> None:
            self._stage(attempt, table, writes[table].to(table.struct))

        try:
            with ThreadPoolExecutor() as pool:
                list(pool.map(stage_table, writes))
            self._publish(attempt, list(writes), batch)
        finally:
            self._discard(attempt)
        return True

    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it was never written."""
        return self._merged(table, self._scan(table))

    def read_matching(
        self, table: Table, keys_df: DataFrame, join_key: str | None = None
    ) -> DataFrame:
        """Return the committed rows that match `keys_df` on `join_key`: the merge key (default) or indexed column."""
        if not self.holds(table):
            return self._empty(table)
        return self._merged(
            table,
            filter_by_keys(self._scan(table), keys_df, join_key or table.merge_key),
        )

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def has(self, batch: Batch) -> bool:
        """Return whether the batch is committed."""

    @abstractmethod
    def refresh(self) -> None:
        """Reload the latest committed state so that this instance can take over as the writer."""

    @abstractmethod
    def abandoned(self) -> list[str]:
        """List the staged data of running or killed writers. It is never visible to readers."""

    @abstractmethod
    def _scan(self, table: Table) -> DataFrame:
        """Read the table's committed rows as stored, without merging."""

    @abstractmethod
    def _is_merged(self, table: Table) -> bool:
        """Return whether the stored rows are already merged."""

    @abstractmethod
    def _stage(self, attempt: str, table: Table, df: DataFrame) -> None:
        """Write rows in parallel to a staging location that is not visible to readers."""

    @abstractmethod
    def _publish(self, attempt: str, tables: list[Table], batch: Batch | None) -> None:
        """Atomically publish the staged rows and record the batch as committed."""

    @abstractmethod
    def _discard(self, attempt: str) -> None:
        """Remove any remaining staged data for this attempt."""

    def _merged(self, table: Table, df: DataFrame) -> DataFrame:
        return table.fold(df) if table.merge and not self._is_merged(table) else df

    def _empty(self, table: Table) -> DataFrame:
        null_struct = lit(None).cast(table.struct).alias("row")
        return self.spark.range(1).select(null_struct).select("row.*").limit(0)
