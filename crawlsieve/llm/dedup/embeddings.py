"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated into one node, and a random-projection forest assigns the
quantized vectors to leaves. Candidates within a leaf are verified on their full-precision vectors,
in tiles of bounded size. A pair that shares several cells is counted only in the first. Each tile
can therefore emit one count and one edge per node, and the pairs themselves are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from crawlsieve.graphs.components import connected_components
from crawlsieve.llm.common.arrays import find_component_roots
from crawlsieve.llm.common.rows import row_hash, is_finite
from crawlsieve.llm.dedup.copies import ExactDuplicates
from crawlsieve.llm.dedup.cores import build_core_edges, with_zones
from crawlsieve.llm.dedup.forest import Splitter, build_forest, rescale_vectors
from crawlsieve.llm.dedup.screening import quantize_vectors, prune_leaves
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_ZONES = ("fringe", "far", "core")
# A leaf with more blocks than this is a dense cluster, where core detection is worth the cost.
_DENSE_CELL_BLOCKS = 2


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    trees: int = 8,
    leaf_rows: int = 256,
    tile_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors share a leaf
    and have a cosine similarity of at least ``threshold``, in double precision. Each connected
    component is identified by its minimum id, and that row is kept. About 1 in 75 splits separates
    a pair at the threshold, and the pair is missed only if that happens in every tree.

    A row has no links if its label is null, or its vector is null, empty, zero or not finite.
    Vectors of different lengths are not compared. Duplicate rows are linked to each other. The
    component id is null only if all member ids are null. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1 or min(trees, leaf_rows, tile_rows) < 1:
        raise ValueError("the threshold must be in (0, 1], and all sizes positive")
    is_valid = (
        isnotnull("label")
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select(
        col("vec_id").alias("id"),
        when(is_valid, row_hash("label", "embedding")).alias("fingerprint"),
        struct("label", size("embedding").alias("length")).alias("group"),
        col("embedding").alias("vector"),
    )
    splitter = Splitter(leaf_rows, spill=math.sqrt(2 - 2 * threshold) / 2)
    with scratch_scope(embeddings.sparkSession) as keep:
        duplicates = ExactDuplicates(rows, "group", "vector")
        quantized = quantize_vectors(
            duplicates.originals.select("node", "fingerprint", "group", "vector")
        )
        leaves = build_forest(quantized, splitter, trees, seed)
        cells = prune_leaves(quantized, leaves, threshold, tile_rows)
        edges = materialize(_links(duplicates.originals, cells, threshold, tile_rows))
        link_counts = edges.groupBy(col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        result = duplicates.labelled(
            connected_components(edges).join(link_counts, "node")
        ).selectExpr(
            "id AS vec_id",
            "zeroifnull(links) + copies - 1 AS n_links",
            "component_id",
            "id <=> component_id AS kept",
        )
        return keep(materialize(result))


def _links(
    vectors: DataFrame, leaves: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return edges spanning the linked nodes, with partial ``links`` counts to sum by ``src``."""

    def with_cell_sizes(zoned: DataFrame) -> tuple[DataFrame, int]:
        block_counts = (
            ceil(count_if(col("zone") == z) / tile_rows).alias(z) for z in _ZONES
        )
        sizes, metrics = materialize_with_metrics(
            zoned.groupBy("cell").agg(count("*").alias("rows"), *block_counts),
            largest=F.max("rows"),
        )
        max_rows = metrics["largest"]
        return (
            salted_join(zoned, sizes.filter("rows > 1"), ["cell"], at_most=max_rows),
            max_rows,
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    def compare_in_tiles(members: DataFrame) -> DataFrame:
        tiles = _tiles(vectors, members).groupBy("cell", "first_block", "second_block")
        return tiles.applyInArrow(compare, "src long, dst long, links long")

    members, max_rows = with_cell_sizes(leaves.withColumn("zone", lit("far")))
    is_dense = col("rows") > _DENSE_CELL_BLOCKS * tile_rows
    if max_rows <= _DENSE_CELL_BLOCKS * tile_rows:
        return compare_in_tiles(members)
    zoned = with_zones(vectors, materialize(members.filter(is_dense)), threshold)
    members = members.filter(~is_dense).unionByName(with_cell_sizes(zoned)[0])
    return compare_in_tiles(members).unionByName(build_core_edges(vectors, zoned))


def _tiles(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each vector to its tiles, listing its cores and preceding leaves in ``earlier``.

    A typical leaf is a single tile. A larger leaf is split into blocks, numbered by zone, with one
    tile per pair of blocks, except that core blocks are paired only with fringe blocks.
    """
    block_offset = (
        "CASE zone WHEN 'fringe' THEN 0 WHEN 'far' THEN fringe ELSE fringe + far END"
    )
    num_blocks = "CASE zone WHEN 'fringe' THEN fringe WHEN 'far' THEN far ELSE core END"
    num_partners = "fringe + CASE zone WHEN 'fringe' THEN far + core WHEN 'far' THEN far ELSE 0 END"
    leaf = struct(
        "cell",
        expr(f"{block_offset} + pmod(xxhash64(node), {num_blocks}) AS block"),
        expr(f"{num_partners} AS partners"),
    )
    assignments = members.groupBy("node").agg(
        sort_array(collect_list(leaf)).alias("leaves"),
        collect_list(expr("if(zone = 'core', ~cell, NULL)")).alias("cores"),
    )
    return (
        vectors.join(assignments, "node")
        .select("*", posexplode("leaves").alias("position", "leaf"))
        .filter("leaf.partners > 0")
        .withColumn("partner", expr("explode(sequence(0, leaf.partners - 1))"))
        .selectExpr(
            *("leaf.cell", "leaf.block", "node", "copies", "vector"),
            "least(leaf.block, partner) AS first_block",
            "greatest(leaf.block, partner) AS second_block",
            "concat(cores, slice(leaves.cell, 1, position)) AS earlier",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's link count and minimum reachable node within this tile.

    Pairs that share a core or an earlier leaf are counted there and skipped here.
    """
    tile = tile.sort_by("node")
    block, nodes, copy_counts = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = np.flatnonzero(block == tile["first_block"][0].as_py())
    right = np.flatnonzero(block == tile["second_block"][0].as_py())

    vectors = rescale_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    linked = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if tile["first_block"][0] == tile["second_block"][0]:
        linked = np.triu(linked, 1)
    if not linked.any():
        return pa.table(dict.fromkeys(("src", "dst", "links"), nodes[:0]))
    left_mask = linked.any(axis=1)
    right_mask = linked.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    linked = linked[left_mask][:, right_mask]
    earlier = tile["earlier"].combine_chunks()
    left_idx, right_idx = np.nonzero(
        linked & ~_leaf_overlap_matrix(earlier.take(left), earlier.take(right))
    )

    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])
    link_counts = np.bincount(src, copy_counts[dst], len(tile)).astype(np.int64)
    roots = find_component_roots(len(tile), src, dst)
    return pa.table({"src": nodes, "dst": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _leaf_overlap_matrix(*sides: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking which left and right leaf lists intersect."""
    shared_leaves = pa.array(np.intersect1d(*(side.flatten() for side in sides)))
    memberships = []
    for side in sides:
        columns = (
            pc.index_in(side.flatten(), shared_leaves)
            .fill_null(len(shared_leaves))
            .to_numpy()
        )
        is_member = np.zeros((len(side), len(shared_leaves) + 1), np.float32)
        is_member[side.value_parent_indices().to_numpy(), columns] = 1
        memberships.append(is_member[:, :-1])
    return memberships[0] @ memberships[1].T > 0
