"""Parquet tables with idempotent commits, safe against interrupted or retried jobs.

Each commit is a numbered directory that becomes visible once Spark writes its ``_SUCCESS`` marker.
Incomplete commits are ignored, and reusing a commit ID overwrites that commit instead of duplicating
it. Only one writer is supported at a time; superseded commits are left to the storage retention policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.sources.filesystem import exists, list_completed_folders


class CommittedTable:
    """A versioned table. Read all commits for append-only data, or the latest for full snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        dir_names = list_completed_folders(self.spark, self.path)
        return [
            int(match[1])
            for name in dir_names
            if (match := re.fullmatch(r"commit-(\d+)", name))
        ]

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def has(self, commit_id: int) -> bool:
        return exists(self.spark, f"{self.folder(commit_id)}/_SUCCESS")

    def before(self, commit_id: int) -> int | None:
        """Return the last completed commit before ``commit_id``, listing history only if there is a gap."""
        if self.has(commit_id - 1):
            return commit_id - 1
        return max(
            (commit for commit in self.commits() if commit < commit_id), default=None
        )

    def commit(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as the given commit, defaulting to the next commit ID."""
        commit_dir = self.folder(self.next_number() if commit_id is None else commit_id)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            commit_dir, "overwrite", list(partition_by)
        )

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, defaulting to all completed commits."""
        commit_ids = self.commits() if commit_ids is None else commit_ids
        if not commit_ids:
            raise InputError(f"Nothing has been committed to {self.path}")
        return self.spark.read.parquet(*map(self.folder, commit_ids))

    def latest(self) -> DataFrame:
        """Read only the latest commit."""
        return self.read(self.commits()[-1:])

    def folder(self, commit_id: int) -> str:
        return f"{self.path}/commit-{commit_id:010d}"
