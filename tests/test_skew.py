"""Tests for skew handling: per-key operations must not shuffle a hot key to a single task."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from skyledger.folders import materialize_by_task
from skyledger.operators.skew import (
    join_salted,
    with_row_number,
    aggregate_salted,
    with_group_totals,
)
from skyledger.session import overriding_settings
from tests.feed import fail_first_attempt, collect_sorted_rows

NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    return spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id % 7) AS key")


def test_group_totals_match_window_aggregate(spark):
    totals_df = with_group_totals(
        make_skewed_df(spark), ["key"], ["id"], F.sum("id").alias("total")
    )
    assert collect_sorted_rows(totals_df, "id", "total") == collect_sorted_rows(
        make_skewed_df(spark).selectExpr("id", "sum(id) OVER (PARTITION BY key)")
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    actual = collect_sorted_rows(
        with_row_number(make_skewed_df(spark), "key", ["id"], "n"), "key", "n", "id"
    )
    assert [n for key, n, _ in actual if key == -1] == list(range(1000))
    assert (
        collect_sorted_rows(
            with_row_number(make_skewed_df(spark).repartition(7), "key", ["id"], "n"),
            "key",
            "n",
            "id",
        )
        == actual
    )


def test_salted_join_spreads_hot_key_across_many_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", expr("INT(IF(id % 2 = 0, -1, IF(id > 9, id % 501, NULL)))")
    )
    counts_df = aggregate_salted(df, ["key"], ["id"], count("*").alias("n")).withColumn(
        "key", col("key").cast("long")
    )
    with overriding_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "600"}
    ):
        joined_df = join_salted(df, counts_df, ["key"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        actual = collect_sorted_rows(joined_df, "id", "n", "key", "task")
    assert [row[:2] for row in actual] == collect_sorted_rows(
        df.dropna().selectExpr("id", "count(*) OVER (PARTITION BY key)")
    )
    assert len({task for *_, key, task in actual if key == -1}) > 200


def test_join_does_not_shuffle_rows_materialized_by_task(spark, capsys):
    tables_before = spark.catalog.listTables()
    materialized_df = materialize_by_task(
        fail_first_attempt(spark.range(0, 1000, numPartitions=5)), "task"
    )
    with overriding_settings(spark, NO_BROADCAST_CONF):
        joined_df = materialized_df.join(
            spark.range(5).selectExpr("INT(id) AS task", "200 * id AS first"), "task"
        )
        assert collect_sorted_rows(joined_df, "id", "first") == [
            (n, n - n % 200) for n in range(1000)
        ]
        joined_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 1
        and spark.catalog.listTables() == tables_before
    )
