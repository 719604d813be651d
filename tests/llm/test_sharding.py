"""Test that rows are distributed by shard weight and that layout changes minimize data movement."""

import json
import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from crawlsieve.llm.common.shuffling import with_shuffled_offset
from crawlsieve.llm.sharding import (
    Shard,
    assign_shards,
    regular_layout,
    shard_for_key,
    write_shards,
)
from crawlsieve.scaling import limits
from crawlsieve.session import temporary_settings
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tests.support.spark import (
    get_max_partition_rows,
    simulate_executor_loss,
    get_physical_plan,
)

NUM_ROWS = 40_000


def compute_shard_assignments(spark, *layouts) -> list[list[int]]:
    shard_cols = (
        shard_for_key("id", layout).alias(f"in_{n}") for n, layout in enumerate(layouts)
    )
    return [
        column.to_pylist()
        for column in spark.range(NUM_ROWS).select(*shard_cols).toArrow().columns
    ]


def assert_shard_distribution(assignments: list[int], layout: list[Shard]) -> None:
    weights = {shard.number: shard.weight for shard in layout if not shard.vacant}
    expected = {
        number: NUM_ROWS * weight / sum(weights.values())
        for number, weight in weights.items()
    }
    assert Counter(assignments) == pytest.approx(expected, rel=0.1)


def brute_force_shard(key: int | None, layout: list[Shard]) -> int:
    """Return the key's shard by computing every node's arrival time, including vacant shards."""
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    shards = {(shard.region, shard.rack, shard.number): shard for shard in layout}

    def get_leaves(path):
        return [leaf for leaf in shards if leaf[: len(path)] == path]

    def get_children(path):
        return {leaf[: len(path) + 1] for leaf in get_leaves(path)}

    def sample_delay(path):
        uniform = (
            (xxhash.xxh64_intdigest(json.dumps(path).encode(), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) / math.fsum(
            shards[leaf].weight for leaf in get_leaves(path)
        )

    def get_arrival_time(path):
        if path in shards:
            return math.inf if shards[path].vacant else sample_delay(path)
        return (
            sample_delay(path)
            + min(map(get_arrival_time, get_children(path)))
            - min(map(sample_delay, get_children(path)))
        )

    path = ()
    while path not in shards:
        path = min(get_children(path), key=get_arrival_time)
    return path[-1]


def test_assignments_match_brute_force_for_uniform_and_weighted_layouts(spark):
    rng = random.Random(0)
    keys = [None, 7, *range(-100, 300)]
    weighted_layout = [
        shard._replace(
            weight=rng.choice([1.0, 1.0, 1.0, 2.5]), vacant=rng.random() < 0.3
        )
        for shard in regular_layout(36)
    ]
    layouts = [*map(regular_layout, (1, 24, 25, 30)), weighted_layout]
    shard_cols = (
        shard_for_key("id", layout).alias(f"in_{n}") for n, layout in enumerate(layouts)
    )
    assigned_df = make_df(spark, [(key,) for key in keys], "id long").select(
        "id", *shard_cols
    )
    assert_same_rows(
        assigned_df,
        [
            (key, *(brute_force_shard(key, layout) for layout in layouts))
            for key in keys
        ],
    )


def test_shard_expression_appears_once_in_physical_plan(spark):
    assigned_df = assign_shards(spark.range(100), regular_layout(24), "id")
    assert (
        sum("region-1" in line for line in get_physical_plan(assigned_df).splitlines())
        == 1
    )


def test_overestimated_max_shard_size_does_not_change_slots(spark):
    df = spark.range(2_000).selectExpr(
        "id", "id % 3 AS shard", "xxhash64(id DIV 2) AS draw"
    )
    expected_df = with_shuffled_offset(df, "shard", lit(1), ["id"])
    assert_same_rows(
        with_shuffled_offset(df, "shard", lit(1), ["id"], 10**10), expected_df
    )


@pytest.mark.parametrize("count", [1, 4, 11, 24, 25, 28])
def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_it(spark, count):
    before, after = compute_shard_assignments(
        spark, regular_layout(count), regular_layout(count + 1)
    )
    assert {new for old, new in zip(before, after) if old != new} == {count}
    assert_shard_distribution(after, regular_layout(count + 1))


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    layout = regular_layout(24)
    reweighted_layout = [layout[0]._replace(weight=3.0), *layout[1:]]
    before, after = compute_shard_assignments(spark, layout, reweighted_layout[::-1])
    assert_shard_distribution(after, reweighted_layout)
    for old, new in {
        (layout[old], layout[new]) for old, new in zip(before, after) if old != new
    }:
        levels = ("region", "rack", "number")
        diverging_level = next(
            level for level in levels if getattr(old, level) != getattr(new, level)
        )
        assert getattr(new, diverging_level) == getattr(layout[0], diverging_level)


def test_vacating_shard_redistributes_its_rows_by_weight(spark):
    layout = [Shard(0, "eu", "a", 2.0), Shard(1, "eu", "a")]
    layout += [Shard(2, "eu", "b"), Shard(3, "us", "a")]
    vacated_layout = [shard._replace(vacant=shard.number == 1) for shard in layout]
    before, after = compute_shard_assignments(spark, layout, vacated_layout)
    assert {old for old, new in zip(before, after) if old != new} == {1}
    assert_shard_distribution(after, vacated_layout)


def test_hot_key_slots_are_assigned_in_parallel_without_python_udfs(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id", "'x' AS Shard"
    )
    settings = {limits.GROUP_ROWS_CONF: "1000", "spark.sql.adaptive.enabled": "false"}
    with temporary_settings(spark, settings):
        assigned_df = assign_shards(df, regular_layout(2), ties=["id"])
        assert assigned_df.columns == ["doc_id", "id", "shard", "slot"]
        assert "Python" not in get_physical_plan(assigned_df)
        assert get_max_partition_rows(assigned_df.filter("slot >= 0")) < NUM_ROWS / 4
        first_result = assigned_df.toArrow()
        simulate_executor_loss(spark)
        assert assigned_df.toArrow().sort_by("id") == first_result.sort_by("id")
    slot_stats_df = assigned_df.groupBy("shard").agg(
        count_distinct("slot"), F.max("slot") + 1, F.count("*")
    )
    assert all(len(set(row[1:])) == 1 for row in slot_stats_df.collect())


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned_df = assign_shards(spark.range(100), regular_layout(3), "id")
    write_shards(assigned_df, f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*assigned_df.columns),
        assigned_df,
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "k", 0.0)], [Shard(0, "r", "k")] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)
