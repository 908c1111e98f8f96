import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.joins import fits_broadcast, join_lookup
from riskloom.operators.ordering import (
    ROWS_PER_TASK_SETTING,
    Previous,
    RunningSum,
    Total,
    left_join_sorted,
    group_size,
    repartition_by_key_range,
    row_number,
    segment_number,
    with_ordered_columns,
)
from tests.support import INF, NAN, assert_same_rows, settings, table, to_sorted_tuples

SCHEMA = "id bigint, team string, key double, value int, note double"


def make_edge_case_df(spark, num_rows):
    rng = random.Random(num_rows)
    teams = ["hot", "hot", "hot", None, "", "é", "z", "深"]
    keys = [None, NAN, INF, -INF, 0.0, -0.0, 1.5, 1.5, 1.5, 5e-324]
    rows = [
        (
            2**62 + i,
            rng.choice(teams),
            rng.choice(keys),
            rng.randrange(9),
            rng.choice(keys),
        )
        for i in range(num_rows)
    ]
    return table(spark, rows, SCHEMA)


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize(
    "count, rows_per_task", [(0, 9), (1, 9), (300, 1000), (300, 3)]
)
def test_ordered_columns_match_native_window_functions(
    spark, within, count, rows_per_task
):
    df = make_edge_case_df(spark, count)
    columns = {
        "number": row_number(),
        "size": group_size(),
        "so_far": RunningSum(F.col("value")),
        "total": Total(F.col("value")),
        "last_key": Previous("key"),
        "last_note": Previous("note"),
        "tie_number": row_number(among_ties=True),
        "tie_size": group_size(among_ties=True),
    }
    with settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
        actual_df = with_ordered_columns(df, ["key", "id"], columns, within)

    group_window = Window.partitionBy(*within)
    tie_window = Window.partitionBy(*within, "key")
    ordered_window = group_window.orderBy("key", "id")
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.lag("key").over(ordered_window),
        F.lag("note").over(ordered_window),
        F.row_number().over(tie_window.orderBy("id")),
        F.count("*").over(tie_window),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_skewed_group_with_tied_keys_is_split_across_partitions(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id < 40000, 0, id) AS team", "0.5D AS key"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "3000"}):
        ranked_df = with_ordered_columns(
            df, ["key", "id"], {"number": row_number()}, ["team"]
        )
    assert max_partition_fraction(ranked_df.filter("number > 0")) < 0.08


@pytest.mark.usefixtures("as_if_huge")
def test_left_join_sorted_matches_left_join_with_order_by(spark):
    left_df = (
        spark.range(-300, 300).selectExpr("id", "string(id) AS text").repartition(5)
    )
    right_df = spark.range(-500, 500, 7).selectExpr(
        "id", "IF(id < 0, NULL, id / 2) AS extra"
    )
    expected_df = left_df.join(right_df, "id", "left").orderBy("id")
    assert left_join_sorted(left_df, right_df, "id").collect() == expected_df.collect()


@pytest.mark.parametrize("starts", [[0], [240], [1, 1, 150, 299], [300, 301], []])
def test_segments_start_at_exact_row_offsets(spark, starts):
    df = make_edge_case_df(spark, 300)
    segment = segment_number(df, ["key", "id"], lambda num_rows: starts)
    actual_rows = (
        df.select("*", segment.alias("segment")).orderBy("key", "id").collect()
    )
    expected = [sum(position >= start for start in starts) for position in range(300)]
    assert [row.segment for row in actual_rows] == expected


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_and_null_keys(
    spark, how
):
    df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "string(id) AS answer")
    conf_overrides = {
        ROWS_PER_TASK_SETTING: "100",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        joined_df = join_lookup(df, lookup_df, ["key"], "id", how)
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            df.join(lookup_df, "key", how)
        )
        assert max_partition_fraction(joined_df) < 0.2


def test_range_partitioning_orders_keys_and_evaluates_non_key_columns_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda row_id: udf_calls.add(1) or str(row_id))
    df = spark.range(4_000).select(
        F.expr("id % 3 AS team"),
        F.expr("nullif(id, 1) AS key"),
        counting_udf("id").alias("text"),
    )
    partitioned_df = repartition_by_key_range(df, ["team", "key"])
    actual_ids = [
        int(row.text)
        for row in partitioned_df.sortWithinPartitions("team", "key").collect()
    ]
    assert (
        actual_ids == sorted(range(4_000), key=lambda row_id: row_id % 3)
        and udf_calls.value == 4_000
    )
    assert (
        partitioned_df.columns == df.columns
        and max_partition_fraction(partitioned_df) < 0.4
    )


def test_broadcasting_depends_on_bytes_not_rows(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(
        spark.range(40).selectExpr("array(repeat('x', 1000000)) AS text")
    )
