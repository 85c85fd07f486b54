"""Tests for skew-aware equi-joins, the broadcast size check, and operations on large groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairnway.operators import joins
from cairnway.operators.compare import require_same_rows, row_differences
from cairnway.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    SALT,
    balanced_join,
    fits_broadcast,
    resolve_right_names,
    salt_skewed_keys,
)
from cairnway.operators.ranking import mode_per_group, top_n_per_group
from cairnway.operators.sequence import with_lag_columns
from cairnway.session import create_local_df
from tests.support import assert_same_rows, physical_plan, to_sorted_rows, settings


def _create_skewed_df(spark, n_rows, id_col):
    """Create a DataFrame with key 0 in a third of the rows and a null key in a seventh of the rest."""
    key_expr = "case when id % 3 = 0 then 0 when id % 7 > 0 then id % 50 end"
    return spark.range(n_rows).selectExpr(f"{key_expr} as key", f"id as {id_col}")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_plain_join(spark, how):
    left_df = _create_skewed_df(spark, 600, "a")
    right_df = _create_skewed_df(spark, 150, "b").filter("key != 7")
    assert_same_rows(
        balanced_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_salts_hot_key_without_replicating_other_keys(spark):
    left_df = _create_skewed_df(spark, 3_000, "a").dropna()
    right_df = spark.range(50).toDF("key")
    left_df, right_df = salt_skewed_keys(left_df, right_df, ["key"], left_per_lane=100)
    assert left_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 150
    assert right_df.filter("key > 0").count() == 49


def test_salts_hot_keys_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_HOT_KEYS", 2)
    skewed_df = _create_skewed_df(spark, 30_000, "a")
    keys_df = spark.range(50).toDF("key")
    left_df, right_df = salt_skewed_keys(skewed_df, keys_df, ["key"], left_per_lane=100)
    assert left_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 150
    assert_same_rows(
        left_df.join(right_df, ["key", SALT]).drop(SALT), skewed_df.dropna()
    )


def test_salting_is_deterministic_across_task_retries(spark):
    skewed_df = _create_skewed_df(spark, 900, "a").repartition(3, "a")
    keys_df = spark.range(1).toDF("key")
    first_attempt_df, retry_df = (
        salt_skewed_keys(skewed_df.sortWithinPartitions(order), keys_df, ["key"], 70)[0]
        for order in (F.asc("a"), F.desc("a"))
    )
    assert_same_rows(first_attempt_df, retry_df)


def test_fits_broadcast_checks_byte_size_and_row_count(spark):
    ids_df = spark.range(100)
    with settings(spark, {BROADCAST_LIMIT_SETTING: 10_000}):
        assert fits_broadcast(ids_df)
        assert not fits_broadcast(ids_df, max_rows=99)
        assert not fits_broadcast(spark.range(10_000))
        assert not fits_broadcast(ids_df.selectExpr("repeat('x', 200)"))
        assert not fits_broadcast(ids_df.selectExpr("sequence(1, 200)"))
        assert not fits_broadcast(ids_df.selectExpr("struct(array(repeat('x', 200)))"))


def test_conflicting_column_names_get_unique_suffix(spark):
    left_df = create_local_df(spark, [], "key int, Lat int, lat_right int")
    right_df = create_local_df(spark, [], "key int, lat int, own int")
    expected = {"key": "key", "lat": "lat_right_right", "own": "own"}
    assert resolve_right_names(left_df, right_df, ["key"]) == expected


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        _create_skewed_df(spark, 100, "a"), ["key"], [F.desc("a")], 2, "place"
    )
    assert to_sorted_rows(top_df.filter("key = 0")) == [(0, 96, 2), (0, 99, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_local_df(
        spark, [(1, 9), (1, 9), (1, 4), (1, 4), (1, 2)], "id int, value int"
    )
    assert to_sorted_rows(mode_per_group(df, "id", "value", "n")) == [(1, 4, 2)]


@pytest.mark.usefixtures("either_size")
def test_lag_columns_match_window_lag(spark):
    df = _create_skewed_df(spark, 500, "a").withColumn(
        "value", F.expr("nullif(a % 5, 0)")
    )
    previous_value = F.lag("value").over(Window.partitionBy("key").orderBy("a"))
    actual_df = with_lag_columns(df, ["key"], ["a"], ["value"])
    assert_same_rows(actual_df, df.withColumn("previous_value", previous_value))


def test_row_comparison_accounts_for_duplicates(spark):
    left_df = create_local_df(spark, [(1,), (1,), (None,)], "x int")
    right_df = create_local_df(spark, [(1,), (None,), (2,)], "x int")
    assert to_sorted_rows(row_differences(left_df, right_df)) == [(1, 1), (2, -1)]
    require_same_rows(left_df, left_df)
    with pytest.raises(ValueError, match="differs"):
        require_same_rows(left_df, right_df)
