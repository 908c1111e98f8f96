"""Maintain the latest decision per transaction, handling late, duplicate and corrected scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.decisions import (
    PRECEDENCE_COLUMNS,
    get_latest_scores,
    with_decisions,
)
from riskloom.schema import DELIVERY_SCHEMA
from riskloom.sources.keyed import KeyedTable, id_range
from riskloom.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch,
    read_parquet_stream,
)

ROWS_PER_RANGE = 4_000_000


def _decisions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/decisions",
        "row_id",
        PRECEDENCE_COLUMNS,
        id_range("row_id", ROWS_PER_RANGE),
    )


def start_decision_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert incoming scores into the decisions table. The streaming query itself is stateless."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = with_decisions(get_latest_scores(batch_df))
        _decisions_table(spark, output_dir).upsert(
            decisions_df.select(
                "row_id", *PRECEDENCE_COLUMNS, "log_odds_score", "status"
            ),
            batch_id,
        )

    scores_df = read_parquet_stream(spark, input_dir, DELIVERY_SCHEMA, trigger_config)
    return start_foreach_batch(scores_df, upsert_batch, output_dir, trigger_config)


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest decision for every transaction that has a valid score."""
    return _decisions_table(spark, output_dir).read()
