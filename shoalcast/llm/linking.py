"""Connected components of similarity graphs with too many edges to materialize.

A group of n similar items has O(n^2) similar pairs, but n - 1 edges are enough to connect it. Tasks
therefore stop comparing items once they are connected and emit spanning edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoalcast.llm.frames import broadcast_if_small, release_memory, with_group_minimum
from shoalcast.sources.scratch import freeze

# Takes an item index and candidate indices; returns a mask of the candidates similar to the item.
Comparison = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "block", "other_block"]


def link_groups(
    members: DataFrame,
    items: DataFrame,
    make_comparator: Callable[[pa.Table], Comparison],
    block_bytes: int,
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connectivity as all within-group similar pairs.

    `members` has columns `group`, `node`, `n_bytes` and `centrality`. `items` has each `node` with
    the columns that `make_comparator` reads. Both should be materialized.

    Large groups are split into blocks of about `block_bytes`. Each block is first linked
    independently, together with its group's most central member (the anchor). Nodes connected to
    the anchor need not be compared with each other again, so a huge group of near-duplicates takes
    linear time. Only the unmatched nodes are then compared with the other blocks, one pair of
    blocks (a tile) at a time.
    """
    group_stats = members.groupBy("group").agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_members"),
        F.max(struct("centrality", "node"))["node"].alias("anchor"),
    )
    n_blocks = least(ceil(col("n_bytes") / block_bytes), col("n_members"))
    large_groups = freeze(
        group_stats.filter(n_blocks > 1).select(
            "group", "anchor", n_blocks.alias("n_blocks")
        )
    )
    block_id = pmod(xxhash64("node"), coalesce("n_blocks", lit(1)))
    assignments = members.join(
        broadcast_if_small(large_groups), "group", "left"
    ).withColumn("block", block_id)

    all_block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    anchor = col("anchor")
    blocks = assignments.filter(~anchor.eqNullSafe(col("node"))).select(
        "group", "block", "node"
    )
    blocks = blocks.union(large_groups.select("group", all_block_ids, "anchor"))
    initial_columns = {"other_block": lit(0), "known_root": col("node")}
    intra_block_edges = freeze(
        _link_tiles(blocks.withColumns(initial_columns), items, make_comparator)
    )
    if large_groups.isEmpty():
        return intra_block_edges.select("node", "root")

    roots = intra_block_edges.withColumnRenamed("root", "known_root")
    anchor_roots = roots.withColumnsRenamed(
        {"node": "anchor", "known_root": "anchor_root"}
    )
    node_root = coalesce("known_root", "node")
    anchor_root = coalesce("anchor_root", "anchor")
    is_unmatched = node_root != anchor_root
    labeled_members = freeze(
        assignments.filter(col("n_blocks") > 1)
        .join(roots, ["group", "block", "node"], "left")
        .join(anchor_roots, ["group", "block", "anchor"], "left")
        .withColumns(
            {
                "stray": is_unmatched,
                "known_root": when(is_unmatched, node_root).otherwise(anchor),
            }
        )
    )
    cross_block_edges = _link_tiles(
        _pair_unmatched_blocks(labeled_members, block_bytes), items, make_comparator
    )
    return intra_block_edges.union(freeze(cross_block_edges)).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    O(log^2 n) iterations even on a path graph. Each iteration is materialized, and no task has to
    collect all of a node's neighbours.
    """
    edges = freeze(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        neighbours = with_group_minimum(symmetric_edges, "root", "node", "least")
        larger_neighbours = neighbours.filter(col("node") > col("root"))
        edges = _canonicalize_edges(
            larger_neighbours.select("node", least("least", "root").alias("root"))
        )

        smaller_neighbours = with_group_minimum(edges, "node", "root", "least")
        relinked_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = freeze(
            _canonicalize_edges(
                smaller_neighbours.select(
                    relinked_node.alias("node"), col("least").alias("root")
                )
            )
        )
    return edges


def label_components(known_roots: np.ndarray, is_similar: Comparison) -> np.ndarray:
    """Label each item with the index of the first item in its connected component.

    Items with the same known root are already connected and are not compared.
    """
    labels = np.arange(len(known_roots))
    unvisited = np.arange(len(known_roots))
    while len(unvisited) > 1:
        start, unvisited = unvisited[0], unvisited[1:]
        frontier = [start]
        while frontier and len(unvisited):
            item = frontier.pop()
            is_connected = known_roots[unvisited] == known_roots[item]
            if not is_connected.all():
                is_connected[~is_connected] = is_similar(item, unvisited[~is_connected])
            labels[unvisited[is_connected]] = start
            frontier.extend(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
    return labels


def _pair_unmatched_blocks(labeled_members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block of a group's unmatched nodes with every block of that group."""
    unmatched = labeled_members.filter("stray")
    n_unmatched_blocks = least(ceil(F.sum("n_bytes") / block_bytes), count("*"))
    block_counts = broadcast_if_small(
        freeze(unmatched.groupBy("group").agg(n_unmatched_blocks.alias("n")))
    )
    member_replicas = labeled_members.join(block_counts, "group")
    member_replicas = member_replicas.withColumn(
        "other_block", explode(sequence(lit(0), col("n") - 1))
    )
    target_blocks = array_remove(sequence(lit(0), col("n_blocks") - 1), col("block"))
    unmatched_replicas = unmatched.join(block_counts, "group").withColumn(
        "block", explode(target_blocks)
    )
    unmatched_replicas = unmatched_replicas.withColumn(
        "other_block", pmod(xxhash64("node"), "n")
    )
    return member_replicas.unionByName(unmatched_replicas)


def _link_tiles(
    assignments: DataFrame,
    items: DataFrame,
    make_comparator: Callable[[pa.Table], Comparison],
) -> DataFrame:
    """Return (`group`, `block`, `node`, `root`) edges between known roots connected in a tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _iter_complete_tiles(batches):
            known_roots = table["known_root"].to_numpy()
            roots = known_roots.copy()
            for start, end in zip(starts, [*starts[1:], len(table)]):
                tile = slice(start, end)
                roots[tile] = known_roots[tile][
                    label_components(known_roots[tile], make_comparator(table[tile]))
                ]
            edges = np.stack(
                [table["group"], table["block"], known_roots, roots], axis=1
            )
            edges = np.unique(edges[known_roots != roots], axis=0)
            yield pa.record_batch(
                list(edges.T), names=["group", "block", "node", "root"]
            )
            release_memory()

    tile_items = assignments.select(*_TILE_KEYS, "node", "known_root").join(
        items, "node"
    )
    tiles = tile_items.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return tiles.mapInArrow(
        link_partition, "group long, block long, node long, root long"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows at tile boundaries, yielding each table with its tiles' start offsets."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        keys = np.stack([table[name] for name in _TILE_KEYS], axis=1)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        if starts[-1]:
            yield table[: starts[-1]].combine_chunks(), starts[:-1]
        pending = table[starts[-1] :]
    if pending:
        yield pending.combine_chunks(), np.zeros(1, int)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return (
        edges.filter(col("node") != col("root")).select(*ordered_endpoints).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select("node", lit(1).alias("up")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("degree")
    )
    return degrees.filter("up > 0 AND degree > 1").isEmpty()
