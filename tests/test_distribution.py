"""Test the operators that distribute skewed keys and large sorts across tasks."""

import itertools
import random
import re
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowglass.operators.joins import join_lookup
from flowglass.operators.ordering import (
    compute_exact_medians,
    repeat_rows_in_order,
    get_top_k_per_group,
    with_running_totals,
)
from flowglass.workspace import new_scratch_path, get_shared_folder, snapshot
from tests.comparison import assert_same_rows


def largest_task_share(df):
    sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(4000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 500) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_null_safe_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(300).selectExpr(
        "nullif(id, 0) AS key", "explode(array(1, 2)) AS value"
    )
    expected_df = skewed.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how).collect(), expected_df.collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    assert (
        largest_task_share(join_lookup(skewed, skewed.groupBy("key").count(), ["key"]))
        < 0.3
    )


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed, capsys):
    join_lookup(skewed, skewed.groupBy("key").count(), ["key"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_snapshot_size_accounts_for_string_length(spark):
    result = snapshot(
        spark.range(10).selectExpr("repeat('x', 1000) AS text", "id"),
        largest=F.max("id"),
    )
    assert (result.rows, result.metrics) == (10, {"largest": 9})
    assert 10_000 < result.size_bytes < 11_000


def test_size_estimate_stays_bounded_across_iterative_self_joins(spark, capsys):
    df = spark.range(3)
    for _ in range(10):
        df = snapshot(df.join(df, "id").join(df, "id")).frame
    df.explain("cost")
    assert not re.search(r"sizeInBytes=[\d.]+E\+\d{4}", capsys.readouterr().out)
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_running_totals_span_range_partitions_and_spread_hot_key(skewed, as_if_large):
    result = with_running_totals(
        skewed, [F.desc("id")], {"sum": F.col("id")}, by=["key"]
    )
    ids_by_key = {}
    for row in sorted(skewed.collect(), reverse=True):
        ids_by_key.setdefault(row.key, []).append(row.id)
    expected = [
        (row_id, key, running_total, sum(ids))
        for key, ids in ids_by_key.items()
        for row_id, running_total in zip(ids, itertools.accumulate(ids))
    ]
    assert_same_rows(result.collect(), expected)
    assert largest_task_share(result.filter("key IS NULL AND sum >= 0")) < 0.8


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_with_small_and_large_k(skewed, as_if_large, k):
    hot_key_rows = (
        get_top_k_per_group(skewed, ["id"], k, by=["key"])
        .filter("key IS NULL")
        .select("place", "id")
        .collect()
    )
    assert sorted(hot_key_rows) == [(rank, 2 * rank - 2) for rank in range(1, k + 1)]


def test_top_k_applies_partial_limit_before_shuffle_up_to_threshold(skewed, capsys):
    get_top_k_per_group(skewed, ["id"], 1000, by=["key"]).explain()
    assert re.search(r"WindowGroupLimit .*1000, Partial", capsys.readouterr().out)


def test_repeat_rows_splits_high_count_row_into_ordered_blocks(spark, as_if_large):
    counts_df = spark.createDataFrame(
        [("b", 95), ("a", 3), ("c", 4)], "text string, copies bigint"
    )
    expanded_df = repeat_rows_in_order(counts_df, ["text"], "copies", rows_per_block=10)
    assert expanded_df.collect() == list(
        enumerate("a" * 3 + "b" * 95 + "c" * 4, start=1)
    )
    assert largest_task_share(expanded_df) < 0.1


def test_exact_medians_match_statistics_module(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-20, 20) for _ in range(size)]
        for size in (0, 1, 2, 3, 4, 301, 302)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    result = compute_exact_medians(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value", "x"
    ).collect()
    expected = [
        (
            size,
            size + 1,
            size,
            *(
                (statistics.mean(values), statistics.median(values))
                if values
                else (None, None)
            ),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
