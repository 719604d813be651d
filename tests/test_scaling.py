"""Tests for the correctness and skew handling of the scaling primitives."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from crawlsieve.errors import JobError
from crawlsieve.graphs.pagerank import pagerank
from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import expanding_join, repeated_join, salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_folder,
)
from crawlsieve.scaling.windows import OrderedGroups
from crawlsieve.session import temporary_settings
from crawlsieve.sources import storage
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tests.support.spark import (
    get_max_partition_rows,
    simulate_executor_loss,
    get_physical_plan,
    list_scratch_folders,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of its rows, with AQE and auto-broadcast disabled."""
    settings = {
        limits.GROUP_ROWS_CONF: "1000",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield spark.range(NUM_ROWS, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )


def test_find_hot_keys_detects_only_keys_above_limit(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_same_rows(
        hot_keys.split(skewed, ["key"])[1].select("key").distinct(), [(0,)]
    )
    assert not find_hot_keys(skewed, ["id"])


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(spark, large_data_plans):
    df = spark.range(20_000 * 7).selectExpr("id % 20000 AS key", "id")
    hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.split(df, ["key"])[0].isEmpty()
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], hot=hot_keys)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.filter("count = 7").count() == 20_000 * 7


def test_hot_key_split_count_scales_with_row_count(spark):
    df = spark.range(10_111).selectExpr(
        "if(id < 10000, 0, if(id < 10101, 1, 2)) AS key"
    )
    split_counts_df = find_hot_keys(df, ["key"], limit=100).with_pieces(
        df.distinct(), ["key"]
    )
    assert_same_rows(split_counts_df, [(0, 100), (1, 2), (2, None)])


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_join_distributes_hot_key(skewed, columns):
    joined_df = salted_join(
        skewed.select(*columns), skewed.groupBy("key").count(), ["key"]
    )
    assert joined_df.count() == NUM_ROWS
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 6


@pytest.mark.parametrize("order", ["id", "key"], ids=["distinct rows", "all rows tied"])
def test_ordered_groups_distribute_hot_key(skewed, order):
    groups = OrderedGroups(["key"], [order])
    numbered_df = groups.apply(skewed, lambda df: groups.numbered(df, "n")).filter(
        "n > 0"
    )
    assert get_max_partition_rows(numbered_df) < NUM_ROWS / 6
    stats_df = numbered_df.filter("key = 0").agg(count_distinct("n"), F.max("n"))
    assert_same_rows(stats_df, [(NUM_ROWS // 3, NUM_ROWS // 3)])


def test_ordered_groups_distribute_duplicates_from_single_partition(spark):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "'key' AS key", "int(id < 0) AS at"
    )
    groups = OrderedGroups(["key"], ["at"])
    with temporary_settings(spark, {limits.GROUP_ROWS_CONF: "1000"}):
        numbered_df = groups.apply(
            duplicates_df, lambda df: groups.numbered(df, "n")
        ).filter("n > 0")
    assert get_max_partition_rows(numbered_df) < NUM_ROWS / 4
    assert_same_rows(
        numbered_df.agg(count_distinct("n"), F.max("n")), [(NUM_ROWS, NUM_ROWS)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_data_plans, how):
    keys = ["hot"] * 30 + ["unmatched"] * 20 + [None] * 20 + ["cold", "lonely"]
    df = make_df(
        spark, [(key, i % 9) for i, key in enumerate(keys)], "key string, value int"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_running_aggregates_match_native_window(spark, either_plan):
    rng = random.Random(0)
    keys = ["hot"] * 9 + ["warm"] * 3 + [None] * 3
    rows = [
        (rng.choice([*keys, f"cold{i // 40}"]), i, rng.choice([None, -2, i]))
        for i in range(300)
    ]
    df = make_df(spark, rows, "key string, at int, value int")
    groups = OrderedGroups(["key"], ["at"])
    value_col = col("value")

    def add_running_aggregates(subset_df):
        subset_df = groups.before(
            subset_df, total=(F.sum, value_col), most=(F.max, value_col)
        )
        return groups.after(subset_df, least=(F.min, value_col))

    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": F.sum(value_col).over(preceding_window),
            "most": F.max(value_col).over(preceding_window),
            "least": F.min(value_col).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(groups.apply(df, add_running_aggregates), expected_df)


@pytest.mark.parametrize(("limit", "broadcast"), [(1000, True), (100, False)])
def test_key_set_is_broadcast_only_within_size_limit(spark, limit, broadcast):
    settings = {
        limits.BROADCAST_BYTES_CONF: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        filtered_df = KeySet(
            make_df(spark, [(1,), (1,), (5,), (None,)], "id long")
        ).keep(spark.range(4))
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == broadcast
        assert_same_rows(filtered_df, [(1,)])


@pytest.mark.parametrize(
    ("settings", "in_plan"),
    [
        ({}, "INSET"),
        ({limits.LITERAL_KEYS_CONF: "10"}, "BroadcastHashJoin LeftSemi"),
        ({limits.BROADCAST_BYTES_CONF: "3000"}, "BroadcastHashJoin LeftAnti"),
        ({limits.BROADCAST_BYTES_CONF: "200"}, "SortMergeJoin LeftSemi"),
        ({limits.BROADCAST_BYTES_CONF: "0"}, "SortMergeJoin LeftSemi"),
    ],
    ids=["literals", "broadcast", "few strays", "many strays", "no broadcasts"],
)
def test_key_set_filter_is_exact_for_every_plan(spark, settings, in_plan):
    allowed_keys = [f"key {i}" for i in range(0, 4000, 5)] + [
        "",
        "it's",
        "${x}",
        "it's",
        None,
    ]
    values = [f"key {i}" for i in range(4000)] + ["", "it's", "${x}", "KEY 5", None] * 2
    df = materialize(make_df(spark, enumerate(values), "id int, name string"))
    with temporary_settings(
        spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        key_set = KeySet(make_df(spark, zip(allowed_keys), "name string"))
        filtered_df = key_set.keep(df)
        expected = [
            row for row in enumerate(values) if row[1] in set(allowed_keys) - {None}
        ]
        assert in_plan in get_physical_plan(filtered_df)
        assert_same_rows(filtered_df, expected)
        assert "hashpartitioning" not in get_physical_plan(key_set.prune(df))
        assert filtered_df.exceptAll(key_set.prune(df)).isEmpty()


def test_expanding_join_distributes_many_to_many_key(spark):
    df = spark.range(1_000, numPartitions=1).selectExpr("'key' AS key", "id")
    joined_df = expanding_join(
        materialize(df), materialize(df.toDF("key", "other")), ["key"]
    )
    assert joined_df.count() == 1_000_000
    assert get_max_partition_rows(joined_df) < 500_000


def test_repeated_join_shuffles_large_table_once_and_unpersists_on_exit(spark, skewed):
    lookup_df = materialize(skewed.groupBy("key").count())
    with repeated_join(materialize(skewed), ["key"], NUM_ROWS) as join:
        joined_df = join(lookup_df)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert get_max_partition_rows(joined_df) < NUM_ROWS / 6
        assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    assert "InMemoryRelation" not in get_physical_plan(join(lookup_df))


def test_salted_sliced_and_cached_rows_recover_from_executor_loss(spark, skewed):
    groups = OrderedGroups(["key"], ["id"])
    numbered_df = groups.apply(skewed, lambda df: groups.numbered(df, "n"))
    counts_df = numbered_df.groupBy("key").agg(F.max("n").alias("count"))
    expected = skewed.join(skewed.groupBy("key").count(), "key").toArrow()
    with repeated_join(materialize(skewed), ["key"], NUM_ROWS) as join:
        joined_df = join(counts_df)
        assert_same_rows(joined_df, expected)
        simulate_executor_loss(spark)
        assert_same_rows(joined_df, expected)


def test_materialize_writes_to_checkpoint_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.qualify_path(spark, file).startswith(
        storage.qualify_path(spark, get_checkpoint_folder(spark))
    )


def test_scratch_scope_deletes_all_but_retained_tables(spark):
    initial_folders = list_scratch_folders(spark)
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            retained_df = retain(
                materialize(materialize(spark.range(3)).filter("id > 0"))
            )
        assert len(list_scratch_folders(spark) - initial_folders) == 1
        assert_same_rows(retained_df, [(1,), (2,)])
    assert list_scratch_folders(spark) == initial_folders


def test_scratch_folders_do_not_accumulate_across_iterations(spark):
    initial_folders = list_scratch_folders(spark)
    pagerank(make_df(spark, [("a", "b")], "src string, dst string"), iterations=5)
    assert len(list_scratch_folders(spark) - initial_folders) == 3


def test_metrics_are_zero_for_empty_join(spark):
    empty_df = (
        spark.range(5).distinct().join(spark.range(5).filter("id < 0").distinct(), "id")
    )
    _, metrics = materialize_with_metrics(empty_df, rows=count("*"), ids=F.sum("id"))
    assert metrics == {"rows": 0, "ids": 0}


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
