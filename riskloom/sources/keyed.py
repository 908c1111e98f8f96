"""A merge-on-read Parquet table whose upsert cost scales with the update, not the table size.

Rows are bucketed by ranges of a column. An upsert adds one piece (a partition directory) to each
affected bucket, and compacts the bucket into that piece if it has too many. A manifest listing the
active pieces is committed last, so an interrupted upsert is invisible and a repeated one is a no-op.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from riskloom.functions.search import array_literal
from riskloom.sources.commits import CommittedTable
from riskloom.sources.scratch import materialize, scratch_scope

# Together these limits bound the manifest size, regardless of the table's size or age.
BUCKETS = 4096
PIECES_PER_BUCKET = 32

_MANIFEST_SCHEMA = "columns string, pieces array<array<bigint>>"


def id_range(column_name: str, range_size: int) -> Column:
    """Map each ID to a range of ``range_size`` consecutive IDs. IDs that arrive together usually share one."""
    return F.expr(f"{column_name} DIV {range_size}")


class KeyedTable:
    """A table that keeps one row per key: the one with the highest ``precedence`` column values.

    ``ranges`` computes a row's range index, which must be the same for all rows with the same key.
    Upserts are idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        precedence: Sequence[str] = (),
        ranges: Column | None = None,
    ):
        self.spark = spark
        self.pieces = CommittedTable(spark, f"{path}/pieces")
        self.manifests = CommittedTable(spark, f"{path}/manifests")
        self.key = key
        self.precedence = list(precedence)
        self.bucket = (
            F.lit(0)
            if ranges is None
            else F.pmod(F.coalesce(ranges, F.lit(0)), BUCKETS)
        )

    @scratch_scope()
    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Upsert ``df`` as commit ``commit_id``, unless that commit is already complete."""
        if self.manifests.has(commit_id):
            return
        previous_id = self.manifests.before(commit_id)
        old_pieces = [] if previous_id is None else self._manifest(previous_id)[1]
        df = materialize(self.winners(df))
        affected_buckets = self.buckets_of(df)

        piece_counts = Counter(bucket for bucket, _ in old_pieces)
        full_buckets = {
            bucket
            for bucket in affected_buckets
            if piece_counts[bucket] >= PIECES_PER_BUCKET
        }
        if full_buckets:
            df = self.winners(
                df.union(
                    self._scan(
                        df.schema, [p for p in old_pieces if p[0] in full_buckets]
                    )
                )
            )
        # Rebalance so that small buckets get one file each and large buckets are split across tasks.
        self.pieces.commit(
            df.withColumn("bucket", self.bucket).hint("rebalance", "bucket"),
            commit_id,
            ["bucket"],
        )

        pieces = [p for p in old_pieces if p[0] not in full_buckets] + [
            [b, commit_id] for b in affected_buckets
        ]
        manifest_df = self.spark.range(1, numPartitions=1).select(
            F.lit(df.schema.toDDL()).alias("columns"),
            array_literal(pieces, ArrayType(LongType())).alias("pieces"),
        )
        self.manifests.commit(manifest_df, commit_id)

    def read(
        self, buckets: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given buckets (default: all) as of commit ``as_of`` (default: latest).

        Only buckets with multiple pieces are shuffled for deduplication.
        """
        schema, pieces = self._manifest(as_of)
        pieces = [piece for piece in pieces if buckets is None or piece[0] in buckets]
        piece_counts = Counter(bucket for bucket, _ in pieces)
        compacted_df = self._scan(
            schema, [piece for piece in pieces if piece_counts[piece[0]] == 1]
        )
        to_merge = [piece for piece in pieces if piece_counts[piece[0]] > 1]
        return (
            compacted_df.union(self.winners(self._scan(schema, to_merge)))
            if to_merge
            else compacted_df
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return {bucket for (bucket,) in df.select(self.bucket).distinct().collect()}

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        value_columns = [
            name for name in df.columns if name not in (self.key, *self.precedence)
        ]
        max_row = F.max(F.struct(*self.precedence, *value_columns)).alias("winner")
        return (
            df.groupBy(self.key)
            .agg(max_row)
            .select(self.key, "winner.*")
            .select(*df.columns)
        )

    def _manifest(self, commit_id: int | None) -> tuple[StructType, list[list[int]]]:
        """Read a manifest and return the table schema and active pieces as [bucket, commit ID] pairs."""
        if commit_id is None:
            ddl, pieces = self.manifests.latest().first()
        else:
            ddl, pieces = (
                self.spark.read.schema(_MANIFEST_SCHEMA)
                .parquet(self.manifests.folder(commit_id))
                .first()
            )
        return StructType.fromDDL(ddl), pieces

    def _scan(self, schema: StructType, pieces: list[list[int]]) -> DataFrame:
        paths = [
            f"{self.pieces.folder(commit_id)}/bucket={bucket}"
            for bucket, commit_id in pieces
        ]
        return self.spark.read.schema(schema).parquet(*paths)
