"""Work stays balanced across tasks when a single key holds at least a third of the rows."""

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    md5,
    nullif,
    spark_partition_id,
    when,
)

from shelfline.layouts import STAGING_HEADERS
from shelfline.operators.joins import anti_join, flag_matches, keep_matches, salted_join
from shelfline.operators.ordering import number_rows
from shelfline.plans.runs import segment_runs
from shelfline.plans.sheets import parse_sheets
from shelfline.queries import extract_steps, quality
from tests.support import to_multiset, settings

NUM_ROWS = 240_000

# Reproduce how a cluster executes large inputs, using test-sized data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def numbers(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark.range(0, NUM_ROWS, 1, 16)


def get_max_partition_share(df):
    """Return the row count of the largest output partition as a fraction of NUM_ROWS."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max() / NUM_ROWS


def make_skewed_key():
    return when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")


@pytest.mark.parametrize(
    "join",
    [
        keep_matches,
        lambda df, keys_df: anti_join(df, keys_df.where("key % 2 = 1")),
        lambda df, keys_df: flag_matches(keep_matches(df, keys_df), keys_df, "found"),
    ],
    ids=["semi", "anti", "two in a row"],
)
def test_hot_key_is_split_in_a_join_with_an_aggregate(numbers, join):
    skewed_df = numbers.select(
        make_skewed_key(), md5(col("id").cast("string")).alias("payload")
    )
    assert get_max_partition_share(join(skewed_df, numbers.toDF("key"))) < 0.1


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_balances_partitions_without_aqe_skew_handling(
    spark, numbers, hot_side
):
    skewed_df = numbers.select(make_skewed_key())
    unique_df = numbers.select(col("id").alias("key"), "id")
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        sides = (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
        assert (
            get_max_partition_share(
                salted_join(*sides, "key", "left", right_may_be_hot=True)
            )
            < 0.1
        )


def test_salted_join_salts_every_hot_key(spark, numbers):
    hot_keys_df = numbers.select((col("id") % 100).alias("key"))
    with settings(
        spark,
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "200",
        },
    ):
        joined_df = salted_join(hot_keys_df, spark.range(100).toDF("key"), "key")
        tasks_per_key = (
            joined_df.withColumn("task", spark_partition_id())
            .toPandas()
            .groupby("key")
            .task.nunique()
        )
    assert len(tasks_per_key) == 100 and tasks_per_key.min() > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, numbers, how):
    def make_skewed_df(name, hot_keys):
        key = coalesce(
            get(lit(hot_keys), (col("id") % 5).cast("int")), col("id") * len(name)
        )
        return spark.range(0, 400, 1, 7).select(
            nullif(key, lit(-9)).alias("key"), col("id").alias(name)
        )

    left_df = make_skewed_df("ab", [-1, -2, -9, 9])
    right_df = make_skewed_df("xyz", [-1, -3, -9, 8])
    salted_df = salted_join(left_df, right_df, "key", how, right_may_be_hot=True)
    assert to_multiset(salted_df.collect()) == to_multiset(
        left_df.join(right_df, "key", how).collect()
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1g"])
def test_single_run_in_single_file_is_segmented_in_parallel(
    spark, numbers, broadcast_limit
):
    constant_columns = dict.fromkeys(["source_file", *STAGING_HEADERS], lit("x"))
    staging_df = numbers.toDF("row_num").withColumns(constant_columns)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            get_max_partition_share(segment_runs(staging_df).select("run_position"))
            < 0.1
        )


def test_single_file_is_parsed_in_parallel(numbers):
    lines_df = numbers.toDF("line_no").withColumns(
        {"source_file": lit("a.csv"), "line": lit("Product,Name")}
    )
    assert (
        get_max_partition_share(parse_sheets(lines_df).select("row_num", "name")) < 0.1
    )


def test_duplicate_sort_keys_are_spread_across_partitions(numbers):
    assert (
        get_max_partition_share(
            number_rows(numbers.select(make_skewed_key()), [col("key")], "place")
        )
        < 0.1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    quality.find_duplicate_variant_options(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(store_id,1)" in plan
    assert "description" not in plan


def test_window_group_limit_prunes_header_candidates_before_shuffle(
    spark, tiny_dir, capsys
):
    extract_steps.first_ticket_per_style(spark, tiny_dir).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
