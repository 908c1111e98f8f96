"""Shared file source and ``foreachBatch`` helpers for the streaming jobs.

Each job stores its checkpoint and tables in one output directory. A restart from that directory
replays at most the in-progress batch. Writers commit under the batch ID, so replays are idempotent.
Input files must be fully written and then moved into the input directory by an atomic rename.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.filesystem import exists
from riskloom.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings. By default, a job processes all available input and stops."""

    interval: str | None = None
    max_files_per_batch: int | None = None

    @property
    def source_options(self) -> dict[str, object]:
        # By default, Spark silently skips files more than a week older than the newest file it has seen.
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return {"maxFileAge": "36500d", **rate_limit}

    @property
    def trigger(self) -> dict[str, object]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, trigger_config: Pace
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(**trigger_config.source_options)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream, calling ``write_batch(batch_df, batch_id)`` for each micro-batch."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger_config.trigger)
        .start()
    )


def list_batch_files(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every file in a micro-batch, including zero-byte files that produce no rows.

    The checkpoint offsets determine which entries of the file source log belong to each batch.
    """

    def read_log_offset(batch: int) -> int:
        if batch < 0:
            return -1
        offsets_df = spark.read.schema("logOffset bigint").json(
            f"{output_dir}/checkpoint/offsets/{batch}"
        )
        return offsets_df.dropna().first().logOffset

    start = read_log_offset(batch_id - 1) + 1
    end = read_log_offset(batch_id)
    entry_paths = [
        f"{output_dir}/checkpoint/sources/0/{offset}"
        for offset in range(start, end + 1)
    ]
    logs = [path if exists(spark, path) else f"{path}.compact" for path in entry_paths]
    return (
        spark.read.schema("path string, batchId bigint")
        .json(logs)
        .filter(F.col("batchId") >= start)
        .select("path")
    )
