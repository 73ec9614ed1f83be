"""Hamming-distance similarity join over 64-bit values, implemented as a self-join of a binary trie.

Pairs of trie nodes are traversed together, accumulating the number of bits in which their paths differ,
and are pruned once that exceeds the error budget. With the whole budget available from the root, every
node would be paired with thousands of others, so the bits are treated as a ring of `max_distance` + 1
blocks. For any two values within that distance, there is a starting block from which the first j blocks
contain fewer than j differences, for every j (Qin and Xiao, "Pigeonring", 2018). There is therefore one
trie per starting block, and its budget starts at zero and increases by one with each block.

Spark traverses the upper trie levels while nodes are too large for one task. Tasks handle the rest locally.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
)

from tillwatch.llm.batches import BatchIterator, iter_slices, rebatch_by_key
from tillwatch.llm.components import UnionFind
from tillwatch.scratch import materialize

HASH_BITS = 64

# A trie node with more values than this is split by Spark instead of being processed in a single task.
MAX_NODE_VALUES = 50_000

_BITS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class _Ring:
    max_distance: int

    @property
    def turns(self) -> list[int]:
        """The bit offset of each block, which is also the rotation applied to the values in its trie."""
        return [
            HASH_BITS * block // (self.max_distance + 1)
            for block in range(self.max_distance + 1)
        ]

    @property
    def exact_depth(self) -> int:
        """The depth up to which the error budget is zero, so that a node is paired only with itself."""
        return HASH_BITS // (self.max_distance + 1)

    def budget(self, depth: int) -> int:
        return bisect_left(self.turns, depth) - 1


def _with_trie_node(paths_df: DataFrame, depth: int) -> DataFrame:
    return paths_df.withColumn("node", shiftrightunsigned("path", HASH_BITS - depth))


def _expand_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, bits: int, budget: int
) -> DataFrame:
    def select_children(side: str) -> DataFrame:
        parent = shiftrightunsigned("node", bits).alias(side)
        return children_df.select(
            "turn", parent, struct("node", "size").alias(f"{side}_child")
        )

    return (
        pairs_df.join(select_children("low"), ["turn", "low"])
        .join(select_children("high"), ["turn", "high"])
        .withColumn("size", greatest("low_child.size", "high_child.size"))
        .selectExpr("turn", "low_child.node AS low", "high_child.node AS high", "size")
        .filter(f"low <= high AND bit_count(low ^ high) <= {budget}")
    )


def _iter_task_sized_pairs(
    paths_df: DataFrame, ring: _Ring, node_values: int
) -> Iterator[DataFrame]:
    """Yield, for each depth, the paths under the unpruned node pairs that are small enough for a single task."""
    depth = ring.exact_depth
    paths_df = _with_trie_node(paths_df, depth)
    pairs_df = (
        paths_df.groupBy("turn", "node")
        .count()
        .selectExpr("turn", "node AS low", "node AS high", "count AS size")
    )
    while True:
        pair_id = monotonically_increasing_id() * HASH_BITS + (depth - 1)
        pairs_df = materialize(
            pairs_df.filter("low != high OR size > 1").withColumn("pair", pair_id)
        )
        pair_nodes_df = pairs_df.selectExpr(
            "*", "explode(array_distinct(array(low, high))) AS node"
        )
        is_large = col("size") > node_values
        task_paths_df = paths_df.join(pair_nodes_df.filter(~is_large), ["turn", "node"])
        yield task_paths_df.selectExpr("pair", "turn", "node = low AS is_low", "path")
        if pairs_df.filter(is_large).isEmpty():
            return
        bits = min(_BITS_PER_SHUFFLE, HASH_BITS - depth)
        depth += bits
        paths_df = materialize(
            _with_trie_node(
                paths_df.join(
                    pair_nodes_df.filter(is_large), ["turn", "node"], "left_semi"
                ),
                depth,
            )
        )
        children_df = paths_df.groupBy("turn", "node").agg(count("*").alias("size"))
        pairs_df = _expand_child_pairs(
            pairs_df.filter(is_large), children_df, bits, ring.budget(depth)
        )


def _descend_trie(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Return the child pairs that stay within `budget`. Each node is an index range into the sorted `paths`."""
    low_start, low_stop, high_start, high_stop, errors = pairs
    ones_before = np.concatenate(
        [[0], np.cumsum(paths >> (HASH_BITS - 1 - depth) & 1, dtype=np.int64)]
    )

    def split_range(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = stop - (ones_before[stop] - ones_before[start])
        return [(start, split), (split, stop)]

    children = []
    high_ranges = split_range(high_start, high_stop)
    for low_bit, low in enumerate(split_range(low_start, low_stop)):
        for high_bit, high in enumerate(high_ranges):
            child_errors = errors + (low_bit != high_bit)
            is_candidate = (
                (child_errors <= budget)
                & (low[0] < low[1])
                & (high[0] < high[1])
                & (low[0] <= high[0])
            )
            children.append(np.stack([*low, *high, child_errors])[:, is_candidate])
    return np.concatenate(children, axis=1)


def _link_pairs_depth_first(
    paths: np.ndarray, pairs: np.ndarray, ring: _Ring
) -> UnionFind:
    """Union the matching paths under `pairs`, traversing depth first to keep few pairs in memory.

    A pair whose paths are all in one component already is pruned, as it can't change the result. This
    avoids visiting every edge in a dense cluster of near-duplicates.
    """
    union_find = UnionFind(len(paths))
    stack = [(ring.exact_depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        low, low_stop, high, high_stop, _ = pairs
        is_match = np.bitwise_count(paths[low] ^ paths[high]) <= ring.max_distance
        union_find.link(low[is_match], high[is_match])
        run_ids = np.cumsum(np.diff(union_find.roots, prepend=0) != 0)
        is_uniform = (run_ids[low] == run_ids[low_stop - 1]) & (
            run_ids[high] == run_ids[high_stop - 1]
        )
        is_leaf_pair = (low_stop - low == 1) & (high_stop - high == 1)
        pairs = pairs[
            :,
            ~(
                is_leaf_pair
                | is_uniform & (union_find.roots[low] == union_find.roots[high])
            ),
        ]
        if pairs.size:
            children = _descend_trie(paths, pairs, depth, ring.budget(depth + 1))
            stack += [
                (depth + 1, children[:, chunk])
                for chunk in iter_slices(children.shape[1], _PAIRS_PER_BATCH)
            ]
    return union_find


def _link_partition_pairs(ring: _Ring, batches: BatchIterator) -> BatchIterator:
    for batch in rebatch_by_key(batches, "pair"):
        paths = batch["path"].to_numpy().view(np.uint64)
        rotations = batch["turn"].to_numpy().astype(np.uint64)
        starts = np.flatnonzero(np.diff(batch["pair"].to_numpy(), prepend=-1))
        stops = np.append(starts[1:], len(batch))
        splits = starts + np.add.reduceat(
            batch["is_low"].to_numpy(zero_copy_only=False), starts, dtype=np.int64
        )
        pairs = np.stack(
            [
                starts,
                splits,
                np.where(splits == stops, starts, splits),
                stops,
                np.zeros_like(starts),
            ]
        )
        values = (
            paths >> rotations | paths << (HASH_BITS - rotations) % HASH_BITS
        ).view(np.int64)
        min_values = _link_pairs_depth_first(paths, pairs, ring).lowest(values)
        yield pa.record_batch({"node": values, "lower": min_values}).filter(
            values != min_values
        )


def build_hamming_forest(
    nodes: DataFrame, max_distance: int, *, node_values: int = MAX_NODE_VALUES
) -> DataFrame:
    """Return `node` to `lower` edges with the same connected components as all pairs within `max_distance` bits.

    `nodes` must contain distinct values in the long column `node`. It is scanned several times.
    """
    if not 0 <= max_distance < HASH_BITS or node_values < 1:
        raise ValueError(
            f"max_distance must lie between 0 and {HASH_BITS - 1}, and node_values be positive"
        )
    ring = _Ring(max_distance)
    paths_df = nodes.select("node", explode(lit(ring.turns)).alias("turn")).selectExpr(
        "turn",
        f"shiftleft(node, turn) | shiftrightunsigned(node, {HASH_BITS} - turn) AS path",
    )
    return (
        reduce(DataFrame.union, _iter_task_sized_pairs(paths_df, ring, node_values))
        .repartition("pair")
        .sortWithinPartitions("pair", "path")
        .mapInArrow(partial(_link_partition_pairs, ring), "node long, lower long")
    )
