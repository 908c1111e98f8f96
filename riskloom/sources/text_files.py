"""Read text files as numbered lines: ``file_id``, ``line_no`` (zero-based) and ``line_text``.

A file's ID is its path relative to the input directory. Large files are read in parallel by block.
A file too large for one writer or compressed stream can also be split into parts at line boundaries:
a directory whose name ends in ``.pieces`` is read as one file, with its parts ordered by name.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.errors import InputError
from riskloom.operators.joins import join_lookup
from riskloom.sources.filesystem import has_matches, resolve_hadoop_path, glob_paths
from riskloom.sources.scratch import materialize

PART_FILE_PATTERN = r"(?<=\.pieces)/[^/]+$"
# Spark skips names matching this pattern, which include its own marker and checksum files.
_HIDDEN_FILE_GLOB = "[_.]*"
_MARKER_PATH_PATTERN = re.compile(r"/(_SUCCESS|_spark_metadata|[^/]*\.crc)$")

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to a few tasks per core instead of one per directory, unless already configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_TASKS_SETTING,
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    input_path: str,
    line_sep: str | None = None,
) -> DataFrame:
    """Recursively scan text files into ``line_text``, with each line's source ``path`` and ``block``.

    Lines are split on ``line_sep``, which defaults to LF, CR or CRLF.
    """
    try:
        text_df = reader.text(input_path, lineSep=line_sep, recursiveFileLookup=True)
    except AnalysisException as error:
        raise InputError(
            f"Can't read files at {input_path}: {error.getMessage()}"
        ) from error
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def number_lines(text_df: DataFrame, input_path: str) -> DataFrame:
    """Assign file IDs and line numbers to the output of ``scan_text`` without sorting it.

    One task reads each block sequentially, so a monotonically increasing ID gives the order within it.
    The IDs are materialized immediately because another scan might partition the files differently.
    """
    indexed_df = materialize(
        text_df.withColumn("counter", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("path", "block")
    )
    block_offsets_df = materialize(
        indexed_df.groupBy("path", "block")
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last"))
        .withColumn("file_id", _file_id(text_df.sparkSession, input_path))
        .select(
            "path",
            "block",
            "file_id",
            (cumulative_lines - 1 - F.col("last")).alias("shift"),
        )
    )
    joined_df = join_lookup(
        indexed_df, block_offsets_df, ["path", "block"], "counter", reread=True
    )
    return joined_df.selectExpr("file_id", "counter + shift AS line_no", "line_text")


def read_lines(
    spark: SparkSession, input_path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a single file, or all files under a directory, as numbered lines."""
    with few_listing_tasks(spark):
        text_df = scan_text(spark.read, input_path, line_sep)
    return number_lines(text_df, input_path)


def file_ids(paths_df: DataFrame, input_path: str) -> DataFrame:
    """Convert the URIs in the ``path`` column to distinct file IDs relative to ``input_path``."""
    return paths_df.select(
        _file_id(paths_df.sparkSession, input_path).alias("file_id")
    ).distinct()


def listed_files(text_df: DataFrame, input_path: str) -> DataFrame:
    """Return the IDs of a batch scan's input files, including zero-byte files that produce no rows."""
    return file_ids(
        _paths_to_df(text_df.sparkSession, text_df.inputFiles()), input_path
    )


def list_hidden_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the IDs of files and directories that Spark skips because their names start with ``_`` or ``.``."""
    paths = []
    for depth in count():
        if not has_matches(spark, input_path, "*/" * depth + "*"):
            break
        paths += glob_paths(spark, input_path, "*/" * depth + _HIDDEN_FILE_GLOB)
    return file_ids(
        _paths_to_df(
            spark, [quote(p) for p in paths if not _MARKER_PATH_PATTERN.search(p)]
        ),
        input_path,
    )


def _paths_to_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def _file_id(spark: SparkSession, input_path: str) -> Column:
    filesystem, hadoop_path = resolve_hadoop_path(spark, input_path)
    base_path = filesystem.makeQualified(hadoop_path)
    while not filesystem.isDirectory(base_path) or base_path.getName().endswith(
        ".pieces"
    ):
        base_path = base_path.getParent()
    prefix = base_path.toUri().getPath().rstrip("/") + "/"
    encoded_path = F.regexp_replace("path", r"^[^:/]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(
        F.substr(decoded_path, F.lit(len(prefix) + 1)), PART_FILE_PATTERN, ""
    )
