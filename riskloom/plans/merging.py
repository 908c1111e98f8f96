"""Tables updated incrementally by batch runs. Any run can be safely interrupted and restarted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import fraud_label
from riskloom.functions.values import is_labelled
from riskloom.operators.duplicates import deduplicate, filter_new_rows
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import segment_number
from riskloom.plans.scoring import Model, resolve_fraud_threshold, predict_batches
from riskloom.schema import CONTENT_COLUMNS
from riskloom.sources.commits import CommittedTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.scratch import materialize, scratch_scope

ARRIVAL_ORDER = ("arrived_at", "upload_id")
MIN_LIVE_ROW_RATIO = 0.5


class TrainingTable:
    """An append-only table of labelled transactions, deduplicated by content."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommittedTable(spark, path)

    def add_history(self, history: DataFrame) -> None:
        """Insert the history rows whose content is new, regardless of label."""
        self._insert(history, "history")

    def add_uploads(self, upload_rows: DataFrame) -> None:
        """Insert the uploaded rows that are labelled 0 or 1 and whose content is new."""
        self._insert(upload_rows.filter(is_labelled()), "upload")

    def read(self) -> DataFrame:
        return self.table.read()

    def _insert(self, df: DataFrame, origin: str) -> None:
        df = df.select("row_id", *CONTENT_COLUMNS)
        new_df = (
            filter_new_rows(df, self.read())
            if self.table.commits()
            else deduplicate(df)
        )
        self.table.commit(new_df.select(F.lit(origin).alias("origin"), *df.columns))


class ResultsTable:
    """The scored rows of the latest upload for each file name.

    A register maps each file name to its latest upload and the commit containing its rows. The
    register is committed after the rows, and only then are a file's results replaced. Readers scan
    only commits referenced by the register. Once most of a commit's rows are superseded, the rest are
    compacted into the newest commit, so at least ``MIN_LIVE_ROW_RATIO`` of the rows read are live.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = CommittedTable(spark, f"{path}/rows")
        self.register = KeyedTable(
            spark, f"{path}/register", "file_name", (*ARRIVAL_ORDER, "commit")
        )

    @scratch_scope()
    def apply(self, uploads: DataFrame, upload_rows: DataFrame, model: Model) -> None:
        """Score and upsert the ``uploads`` that are newer than the stored upload with the same file name."""
        commit_number = self.register.manifests.next_number()
        # Incoming uploads get commit -1, which sorts before all commits, so a tie keeps the stored upload.
        incoming_df = uploads.selectExpr(
            "file_name",
            *ARRIVAL_ORDER,
            "-1L AS commit",
            "0L AS size",
            "0L AS commit_size",
        )
        latest_df = materialize(
            self.register.winners(
                incoming_df.union(self.register.read())
                if commit_number
                else incoming_df
            )
        )

        label = fraud_label(F.col("fraud_probability"), resolve_fraud_threshold(model))
        scored_df = predict_batches(
            _filter_by_uploads(upload_rows, latest_df.filter("commit < 0")), model
        ).select(
            "row_index",
            "upload_id",
            "row_id",
            "fraud_probability",
            label.alias("fraud_label"),
        )
        commits_to_compact = _find_commits_to_compact(latest_df)
        if commits_to_compact:
            scored_df = scored_df.unionByName(
                _filter_by_uploads(
                    self.rows.read(commits_to_compact),
                    latest_df.filter(latest_df.commit.isin(commits_to_compact)),
                )
            )
        self.rows.commit(scored_df, commit_number)

        committed_df = self.rows.read([commit_number])
        updates_df = latest_df.filter(
            latest_df.commit.isin(-1, *commits_to_compact)
        ).join(committed_df.groupBy("upload_id").count(), "upload_id", "left")
        commit_exprs = (
            f"{commit_number}L AS commit",
            "coalesce(count, 0) AS size",
            f"{committed_df.count()}L AS commit_size",
        )
        self.register.upsert(
            updates_df.selectExpr("file_name", *ARRIVAL_ORDER, *commit_exprs),
            commit_number,
        )

    def catch_up(
        self, uploads: DataFrame, upload_rows: DataFrame, model: Model, num_batches: int
    ) -> None:
        """Apply a backlog in equal batches in arrival order, so an interruption loses at most one batch of work."""
        batch_index = segment_number(
            uploads,
            ARRIVAL_ORDER,
            lambda count: [n * count // num_batches for n in range(1, num_batches)],
        )
        for index in range(num_batches):
            self.apply(uploads.filter(batch_index == index), upload_rows, model)

    def read(self) -> DataFrame:
        register_df = materialize(self.register.read().filter("size > 0"))
        live_commits = [
            commit for (commit,) in register_df.select("commit").distinct().collect()
        ]
        scored_df = self.rows.read(live_commits or [0])
        joined_df = join_lookup(
            scored_df,
            register_df.select("upload_id", "file_name"),
            ["upload_id"],
            "row_id",
        )
        return joined_df.select("file_name", *scored_df.columns)


def _filter_by_uploads(df: DataFrame, uploads: DataFrame) -> DataFrame:
    return join_lookup(
        df, uploads.select("upload_id"), ["upload_id"], "row_id", reread=True
    )


def _find_commits_to_compact(register_df: DataFrame) -> list[int]:
    """Return the commits whose live row ratio is above zero but below ``MIN_LIVE_ROW_RATIO``."""
    live_ratios = (
        register_df.filter("size > 0")
        .groupBy("commit")
        .agg(F.expr("sum(size) / max(commit_size) AS share"))
    )
    return [
        row.commit
        for row in live_ratios.filter(F.col("share") < MIN_LIVE_ROW_RATIO).collect()
    ]
