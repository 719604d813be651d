"""Assign rows to shards in a region/rack hierarchy, using only built-in Spark functions.

Each row traverses the tree of regions, racks and shards by weighted rendezvous hashing. At each
level, every child draws an exponential arrival time from the row's key, with the child's weight as
the rate, and the earliest is selected (Weil et al., "CRUSH", 2006). Draws are independent of
sibling nodes, so rows move only into or out of subtrees whose weight has changed.

Shards can also be planned but *vacant*. A vacant shard is never selected, and the arrival times of
its rack and region are delayed until their first open shard arrives. The exponential distribution
is memoryless, so the other shards keep their exact proportions, and opening or closing a shard
moves only that shard's rows.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from crawlsieve.llm.common.rows import pack_columns
from crawlsieve.llm.common.shuffling import with_shuffled_offset
from crawlsieve.scaling.hot_keys import hash_keys

_LEVELS = ("region", "rack", "number")
_NODE_FIELDS = "name: string, weight: double"
_PARENT_FIELDS = f"{_NODE_FIELDS}, has_vacancy: boolean, is_even: boolean, planned: array<struct<{_NODE_FIELDS}>>"
_RACK_SCHEMA = (
    f"struct<{_PARENT_FIELDS}, open: array<struct<{_NODE_FIELDS}, number: int>>>"
)
_TREE_SCHEMA = f"struct<{_PARENT_FIELDS}, open: array<struct<{_PARENT_FIELDS}, open: array<{_RACK_SCHEMA}>>>>"


class Shard(NamedTuple):
    """A shard's location in the hierarchy and its relative share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def regular_layout(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build ``count`` equally weighted shards, padding the last region with vacant shards.

    Increasing the count by one moves rows only into the new shard.
    """
    per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            vacant=n >= count,
        )
        for n in range(math.ceil(count / per_region) * per_region)
    ]


def shard_for_key(key: str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key column. Null is treated as a regular key."""
    if all(shard.vacant for shard in layout):
        raise ValueError("the layout has no open shard")
    if len({shard.number for shard in layout if 0 < shard.weight < math.inf}) < len(
        layout
    ):
        raise ValueError("shards need distinct numbers and positive weights")
    tree = from_json(lit(json.dumps(_build_subtree(layout, ()))), _TREE_SCHEMA)
    number = _evaluate_once(
        hash_keys([key]), lambda key_hash: _descend(key_hash, tree, len(_LEVELS) - 1)
    )
    # Every key has a shard. Mark the result non-nullable so that a join does not repeat the
    # traversal for its null check.
    return coalesce(number, lit(-1))


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, consecutive from 0 in shuffled order.

    Rows with equal keys, including null, share a shard and get distinct slots, ordered by the
    tie-breaker columns ``ties``. No other column is inspected, so texts may be null, empty or of
    any length. Existing ``shard`` and ``slot`` columns are replaced, and empty input stays empty.
    """
    tie_cols = [f"tie_{i}" for i in range(1 + len(ties))]
    sharded = df.select(
        pack_columns(df, "shard", "slot"),
        shard_for_key(key, layout),
        hash_keys([key]),
        key,
        *ties,
    ).toDF("row", "shard", "draw", *tie_cols)
    weights = [shard.weight for shard in layout if not shard.vacant]
    largest_shard_rows = math.ceil(max(weights) / sum(weights) * df.count())
    numbered = with_shuffled_offset(
        sharded, "shard", lit(1), tie_cols, largest_shard_rows
    )
    return numbered.select("row.*", "shard", col("start").alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output to new ``shard=<n>`` partitions, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _build_subtree(shards: Sequence[Shard], path: tuple) -> dict:
    """Build the tree node at ``path`` from the shards under it.

    Of its ``planned`` children, only the ``open`` (not fully vacant) ones can be selected.
    ``is_even`` is true if neither weights nor vacancies bias the selection among them.
    """
    node = {
        "name": json.dumps(path),
        "weight": math.fsum(shard.weight for shard in shards),
        "has_vacancy": any(shard.vacant for shard in shards),
        "is_vacant": all(shard.vacant for shard in shards),
    }
    if len(path) == len(_LEVELS):
        return node | {"number": path[-1]}
    shards_by_path = defaultdict(list)
    for shard in sorted(shards):
        shards_by_path[(*path, getattr(shard, _LEVELS[len(path)]))].append(shard)
    children = [
        _build_subtree(group, child_path)
        for child_path, group in shards_by_path.items()
    ]
    candidates = [child for child in children if not child["is_vacant"]]
    is_uniform = (
        c["weight"] == candidates[0]["weight"] and not c["has_vacancy"]
        for c in candidates
    )
    return node | {
        "planned": [
            {"name": child["name"], "weight": child["weight"]} for child in children
        ],
        "open": candidates,
        "is_even": len(candidates) == 1 or all(is_uniform),
    }


def _descend(key_hash: Column, parent: Column, levels_below: int) -> Column:
    def find_position(
        select_fn: Callable[[Column], Column], score_fn: Callable[[Column], Column]
    ) -> Column:
        scores = transform(parent["open"], score_fn)
        return _evaluate_once(
            scores, lambda values: array_position(values, select_fn(values))
        )

    # A higher hash means an earlier arrival, so equally likely children can be compared by hash.
    by_hash = find_position(array_max, lambda child: _rendezvous_hash(key_hash, child))
    by_time = find_position(
        array_min, lambda child: _arrival_time(key_hash, child, levels_below)
    )
    position = when(parent["is_even"], by_hash).otherwise(by_time)
    selected = element_at(parent["open"], position.cast("int"))
    if not levels_below:
        return selected["number"]
    return _evaluate_once(
        selected, lambda child: _descend(key_hash, child, levels_below - 1)
    )


def _rendezvous_hash(key_hash: Column, node: Column) -> Column:
    return shiftrightunsigned(xxhash64(key_hash, node["name"]), 12)


def _weighted_draw(key_hash: Column, node: Column) -> Column:
    uniform = (_rendezvous_hash(key_hash, node) + 0.5) / float(2**52)
    return -log(uniform) / node["weight"]


def _arrival_time(key_hash: Column, node: Column, levels_below: int) -> Column:
    """Return an open node's draw plus the delay from its first planned to its first open shard."""
    if not levels_below:
        return _weighted_draw(key_hash, node)
    arrivals = transform(
        node["open"], lambda child: _arrival_time(key_hash, child, levels_below - 1)
    )
    draws = transform(node["planned"], lambda child: _weighted_draw(key_hash, child))
    delay = array_min(arrivals) - array_min(draws)
    return _weighted_draw(key_hash, node) + when(node["has_vacancy"], delay).otherwise(
        0.0
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
