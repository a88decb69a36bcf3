"""Tests that operations on skewed data return exact results and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from tamiz.operators.joins import LookupTable, flag_duplicates, lookup_join, salted_join
from tamiz.runtime.filesystem import input_bytes
from tamiz.runtime.scratch import materialize
from tests.building import explain_plan, settings
from tests.comparing import assert_same_rows

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the keys are 0, a few are null, and `place` is unique but sparse."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 97 != 0, row_id % 700)
    return materialize(
        spark.range(ROW_COUNT, numPartitions=4).withColumns(
            {"key": key, "place": F.xxhash64("id")}
        )
    )


@pytest.fixture
def uncoalesced(spark):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, without_broadcast):
    lookup_df = spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("partner")
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key(spark, skewed, without_broadcast, uncoalesced):
    lookup_df = spark.range(700).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.2


def test_identical_rows_are_distributed_across_partitions(
    spark, without_broadcast, uncoalesced
):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=40).select(
        F.floor(F.col("id") / ROW_COUNT).alias("key")
    )
    flagged_df = flag_duplicates(duplicates_df, F.struct("key"), "repeated")
    assert flagged_df.filter("repeated").count() == ROW_COUNT
    assert largest_partition_fraction(flagged_df.filter("repeated")) < 0.3


def test_lookup_is_broadcast_based_on_measured_size(spark, skewed):
    large_input = spark.range(100_000)
    small_lookup = large_input.select((F.col("id") % 3).alias("key")).distinct()
    large_lookup = large_input.select(F.xxhash64("id").alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert "_salt" not in explain_plan(lookup_join(skewed, small_lookup, ["key"]))
        assert "_salt" in explain_plan(lookup_join(skewed, large_lookup, ["key"]))


def test_lookup_small_only_on_disk_is_not_broadcast(spark, skewed):
    nested = F.array(F.struct(F.create_map(F.lit("note"), F.repeat(F.lit("x"), 1000))))
    lookup_df = materialize(
        spark.range(200, numPartitions=1).select(
            F.col("id").alias("key"), nested.alias("nested")
        )
    )
    assert input_bytes(lookup_df) < 16_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert not LookupTable(lookup_df).can_broadcast
        assert "SortMergeJoin" in explain_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_salted_join_distributes_hot_key_with_precomputed_counts(
    spark, skewed, without_broadcast, uncoalesced
):
    key_counts = materialize(skewed.groupBy("key").count().filter("count > 1"))
    joined_df = salted_join(
        skewed, spark.range(700).toDF("key"), ["key"], key_counts=key_counts
    )
    assert joined_df.count() == skewed.filter("key IS NOT NULL").count()
    assert largest_partition_fraction(joined_df) < 0.2
