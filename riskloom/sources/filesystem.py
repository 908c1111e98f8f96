"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def _glob(spark: SparkSession, base_dir: str, pattern: str) -> Sequence[JavaObject]:
    filesystem, glob_path = resolve_hadoop_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", base_dir) + "/" + pattern
    )
    return filesystem.globStatus(glob_path) or []


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths under ``base_dir`` matching a glob pattern. ``base_dir`` itself is matched literally."""
    return sorted(
        status.getPath().toUri().getPath() for status in _glob(spark, base_dir, pattern)
    )


def has_matches(spark: SparkSession, base_dir: str, pattern: str) -> bool:
    """Return whether any path under ``base_dir`` matches, without fetching the paths from the JVM."""
    return len(_glob(spark, base_dir, pattern)) > 0


def list_completed_folders(spark: SparkSession, base_dir: str) -> list[str]:
    """List the names of directories directly under ``base_dir`` that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, base_dir, "*/_SUCCESS")
    ]
