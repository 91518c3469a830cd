"""Skew-aware joins and windows match their built-in equivalents and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import expr

from branchwork.operators.ranking import (
    top_n_per_group,
    assign_range_bands,
    max_before,
    sum_before,
    with_rank,
)
from branchwork.operators.skew import lookup_join
from tests.support import assert_same_rows, physical_plan, count_rows_per_partition


@pytest.fixture
def rows(scattering_spark):
    ids = scattering_spark.range(3000, numPartitions=8)
    return ids.selectExpr(
        "id", "if(id % 3 > 0, 7, id % 500) AS key", "id % 11 AS score"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(rows, how):
    with_nulls = rows.withColumn("key", expr("nullif(key, 8)"))
    lookup_df = rows.sparkSession.range(300).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(with_nulls, lookup_df, ["key"], how),
        with_nulls.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_small_input_and_large_lookup_table(spark, how):
    df = spark.range(-3, 3).toDF("key")
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df.filter("key < 9"), "key", how),
    )


def test_lookup_join_distributes_exact_duplicates_across_partitions(rows):
    duplicates = rows.select("key")
    lookup_df = rows.sparkSession.range(500).toDF("key")
    assert max(count_rows_per_partition(duplicates.join(lookup_df, "key"))) >= 2000
    assert (
        max(count_rows_per_partition(lookup_join(duplicates, lookup_df, ["key"])))
        < 1000
    )


def test_uniformly_distributed_keys_are_not_salted(scattering_spark):
    uniform_df = scattering_spark.range(50_000).toDF("key")
    assert "lane" not in physical_plan(lookup_join(uniform_df, uniform_df, ["key"]))
    skewed_df = uniform_df.selectExpr("if(key % 200 = 0, -1, key) AS key")
    assert "lane" in physical_plan(lookup_join(skewed_df, uniform_df, ["key"]))


def test_running_aggregates_carry_across_bands(rows):
    banded = assign_range_bands(rows, ["key"], "id")
    assert banded.filter("key = 7").select("band").distinct().count() > 3
    preceding_window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_sums = rows.selectExpr("*", f"coalesce(sum(score) {preceding_window}, 0)")
    expected_maxima = rows.selectExpr("*", f"max(id) {preceding_window}")
    assert_same_rows(sum_before(banded, ["key"], "id", "score", "total"), expected_sums)
    assert_same_rows(
        max_before(banded, ["key"], "id", "id", "greatest"), expected_maxima
    )


@pytest.mark.parametrize(
    "score",
    [
        "score",
        "id",
        "1",
        "if(score < 8, 1500, id)",
        "nullif(score % 3, 1)",
        "CAST(NULL AS double)",
    ],
)
def test_with_rank_matches_builtin_rank(rows, score):
    scored = rows.withColumn("score", expr(score))
    expected = scored.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY score DESC)"
    )
    assert_same_rows(with_rank(scored, ["key"], "score", spread_by="id"), expected)


def test_with_rank_distributes_tied_scores_across_partitions(rows):
    ranked = with_rank(
        rows.selectExpr("id", "id * 0 AS key", "id * 0 AS score"),
        ["key"],
        "score",
        spread_by="id",
    )
    assert max(count_rows_per_partition(ranked)) < 2000


def test_top_n_applies_group_limit_before_shuffle(rows):
    pre_shuffle_plan = physical_plan(
        top_n_per_group(rows, ["key"], ["id"], keep=3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
