"""Parquet tables on shared storage, committed with a single atomic folder rename.

    <root>/_staging-<attempt>/table=<name>/    staged data of an in-progress commit
    <root>/commit=<number>/table=<name>/       published data
    <root>/commit=<number>/_commit.json        manifest of committed batches and each table's active commits

The file system must support atomic folder renames, as HDFS and hierarchical object stores do. Published files are
never modified or deleted, so a reader's snapshot stays consistent indefinitely.
"""

import json
from bisect import bisect_left
from dataclasses import replace
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession

from millrace.files import HadoopFileSystem
from millrace.sinks.store import Batch, ConcurrentCommitError, WriteMode, Store, Table

_FOLD_EVERY = 8


class FolderStore(Store):
    """A Parquet store that reads the snapshot taken when it was opened or last refreshed, plus its own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.refresh()

    def refresh(self) -> None:
        def is_unused(commit_no: int) -> bool:
            return not self._files.exists(self._commit_folder(commit_no))

        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = next(
            2**exponent for exponent in count() if is_unused(2**exponent)
        )
        self.next_commit = bisect_left(range(upper_bound), True, key=is_unused)
        self._state = (
            self._read_state(self.next_commit - 1)
            if self.next_commit
            else {"batches": {}, "tables": {}}
        )

    def has(self, batch: Batch) -> bool:
        return batch.batch_id <= self._state["batches"].get(batch.query_id, -1)

    def holds(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data folders, oldest first."""
        commit_folders = [
            self._commit_folder(commit_no) for commit_no in self._commits_of(table)
        ]
        if table.mode is not WriteMode.REPLACE_PARTITIONS:
            return [
                f"{commit_folder}/table={table.name}"
                for commit_folder in commit_folders
            ]
        latest_commits = {
            path.removeprefix(commit_folder).split("/", 2)[2]: commit_folder
            for commit_folder in commit_folders
            for path in self._files.glob(
                f"{commit_folder}/table=*{_build_overwrite_glob(table)}"
            )
        }
        folders = [
            f"{commit_folder}/table={table.name}/{partition}"
            for partition, commit_folder in latest_commits.items()
        ]
        return list(filter(self._files.exists, folders))

    def superseded(self, table: Table) -> list[str]:
        """Return the table's folders that later commits overwrote or compacted. Only older snapshots use them."""
        active_folders = set(self.folders(table))
        next_commit_folder = self._commit_folder(self.next_commit)
        all_folders = self._files.glob(
            self.pattern(table) + _build_overwrite_glob(table)
        )
        return [
            folder
            for folder in all_folders
            if folder < next_commit_folder and folder not in active_folders
        ]

    def compact(self, table: Table) -> None:
        """Compact a table built from many small appends into a single folder of well-sized files."""
        self.commit(
            {replace(table, mode=WriteMode.REPLACE): self.read(table).hint("rebalance")}
        )

    def pattern(self, table: Table) -> str:
        """Return a glob that matches all current and future commits of an append-only table."""
        return f"{self.root}/commit=*/table={table.name}"

    def abandoned(self) -> list[str]:
        return [
            folder
            for folder in self._files.glob(self._staging_folder("*"))
            if self._files.size(folder)
        ]

    def _stage(self, attempt: str, table: Table, df: DataFrame) -> None:
        if num_to_compact := self._commits_to_fold(table):
            df = table.fold(
                df, self._scan_folders(table, self.folders(table)[-num_to_compact:])
            )
        if table.partition_by:
            df = df.hint("rebalance", *table.partition_by)
        elif sort_key := table.index or table.merge_key:
            df = df.sortWithinPartitions(sort_key)
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self._staging_folder(attempt)}/table={table.name}"
        )

    def _publish(self, attempt: str, tables: list[Table], batch: Batch | None) -> None:
        state = {
            "attempt": attempt,
            "batches": self._state["batches"]
            | ({batch.query_id: batch.batch_id} if batch else {}),
            "tables": self._state["tables"]
            | {table.name: self._entry_after_write(table) for table in tables},
        }
        staging_folder = self._staging_folder(attempt)
        commit_folder = self._commit_folder(self.next_commit)
        self._files.create_text(f"{staging_folder}/_commit.json", json.dumps(state))
        if not self._files.exists(commit_folder):
            self._files.rename(staging_folder, commit_folder)
        # A rename that loses a race creates a hidden subfolder in the other writer's commit, so verify the attempt ID.
        if self._read_state(self.next_commit)["attempt"] != attempt:
            raise ConcurrentCommitError(f"Another writer has made {commit_folder}.")
        self._state = state
        self.next_commit += 1

    def _discard(self, attempt: str) -> None:
        self._files.remove(self._staging_folder(attempt))

    def _commits_to_fold(self, table: Table) -> int:
        """Return how many recent commits the next write compacts, for a table with a merge function.

        Compaction is tiered: every 8th write merges eight writes into one, every 64th merges eight of those, and so
        on. Both the folders opened per read and the rewrites per row grow logarithmically with the number of writes.
        """
        if not table.merge or table.mode is not WriteMode.ADD:
            return 0
        num_to_compact = 0
        write_no = self._entry(table)["writes"] + 1
        while write_no % _FOLD_EVERY == 0:
            num_to_compact = num_to_compact + _FOLD_EVERY - 1
            write_no = write_no // _FOLD_EVERY
        return num_to_compact

    def _entry(self, table: Table) -> dict:
        return self._state["tables"].get(table.name, {"writes": 0, "spans": []})

    def _entry_after_write(self, table: Table) -> dict:
        if table.mode is WriteMode.REPLACE:
            return {"writes": 1, "spans": _find_consecutive_ranges([self.next_commit])}
        commits = self._commits_of(table)
        retained_commits = commits[: len(commits) - self._commits_to_fold(table)]
        return {
            "writes": self._entry(table)["writes"] + 1,
            "spans": _find_consecutive_ranges([*retained_commits, self.next_commit]),
        }

    def _commits_of(self, table: Table) -> list[int]:
        return [
            commit_no
            for first, last in self._entry(table)["spans"]
            for commit_no in range(first, last + 1)
        ]

    def _is_merged(self, table: Table) -> bool:
        return len(self._commits_of(table)) <= 1

    def _scan(self, table: Table) -> DataFrame:
        return self._scan_folders(table, self.folders(table))

    def _scan_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty(table)
        options = {"basePath": self.root} if table.partition_by else {}
        return (
            self.spark.read.schema(table.struct)
            .options(**options)
            .parquet(*folders)
            .to(table.struct)
        )

    def _read_state(self, commit_no: int) -> dict:
        return json.loads(
            self._files.read_text(f"{self._commit_folder(commit_no)}/_commit.json")
        )

    def _commit_folder(self, commit_no: int) -> str:
        return f"{self.root}/commit={commit_no:09d}"

    def _staging_folder(self, attempt: str) -> str:
        return f"{self.root}/_staging-{attempt}"


def _build_overwrite_glob(table: Table) -> str:
    """Return the glob suffix for partition folders in REPLACE_PARTITIONS mode, or an empty string otherwise."""
    return (
        "".join(f"/{column}=*" for column in table.partition_by)
        if table.mode is WriteMode.REPLACE_PARTITIONS
        else ""
    )


def _find_consecutive_ranges(numbers: list[int]) -> list[tuple[int, int]]:
    """Collapse ascending integers into inclusive (first, last) ranges of consecutive values."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    )
    return [(run[0][1], run[-1][1]) for run in runs]
