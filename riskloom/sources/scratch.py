"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused across passes are materialized here as Parquet. Unlike cached data they survive
executor loss, and unlike plain checkpoints they support column pruning. Each directory has a
unique random name and is deleted when its scope or the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import RiskloomError
from riskloom.sources.filesystem import resolve_hadoop_path

_scoped_folders: ContextVar[list | None] = ContextVar("scratch_folders", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RiskloomError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder().name


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the enclosing scope or application ends."""
    path = f"{_shared_folder(spark).rstrip('/')}/riskloom-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    created_dirs = _scoped_folders.get()
    if created_dirs is not None:
        created_dirs.append((spark, path))
    return path


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Intended for long-running jobs."""
    created_dirs = []
    token = _scoped_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, path in created_dirs:
            _remove(spark, path)


def _write_and_reload(
    df: DataFrame, scratch_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(scratch_dir, mode="append", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, with partition columns last."""
    return _write_and_reload(df, scratch_folder(df.sparkSession), partition_by)


class RollingTable:
    """Iteration state stored as a scratch table. Each version is deleted once the next is written."""

    def __init__(self):
        self._folder = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize and return ``df`` as the new version. It may depend on the previous version."""
        previous_dir, self._folder = self._folder, scratch_folder(df.sparkSession)
        materialized_df = _write_and_reload(df, self._folder)
        if previous_dir:
            _remove(df.sparkSession, previous_dir)
        return materialized_df


class RollingRDD:
    """A context manager that holds iteration state as a cached RDD of large objects.

    The first version and every ``interval``-th after it are also checkpointed, so recovering from executor loss
    recomputes fewer than ``interval`` steps. Each version must be computed before the next call to ``replace``.
    """

    def __init__(self, spark: SparkSession, interval: int):
        self._spark, self._interval = spark, interval
        self._folder = None
        self._versions = 0
        self._cached = []

    def __enter__(self) -> "RollingRDD":
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)

    def replace(self, state: RDD) -> RDD:
        """Persist and return ``state`` as the new version. It may depend on the previous version."""
        if self._versions % self._interval == 0:
            previous_dir, self._folder = self._folder, scratch_folder(self._spark)
            state.saveAsPickleFile(f"{self._folder}/state", batchSize=1)
            state = state.context.pickleFile(f"{self._folder}/state", minPartitions=1)
            self._release(keep=0)
            if previous_dir:
                _remove(self._spark, previous_dir)
        self._release(keep=1)
        self._versions += 1
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return state

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
