"""Self-join 64-bit fingerprints by Hamming distance, traversing pairs of nodes in their binary trie.

Each node pair tracks the Hamming distance between its prefixes. Once that exceeds the maximum distance, the pair and
its descendants are pruned. The top of the trie is traversed with joins while a node is too large for one task, so
skewed branches are split further than others. Tasks then traverse the remaining subtrie pairs in NumPy.
"""

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.operators.graphs import local_connected_components
from faultscope.operators.joins import broadcast_if_small
from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import materialize

NODE_SIZE = 1 << 15

_BITS = 64
_BITS_PER_JOIN = 4
_PAIRS_PER_STEP = 1 << 15


def hamming_self_join(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    spanning: bool = False,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """Return each pair ``a``, ``b`` of ``fingerprint`` values that differ in at most ``max_distance`` bits, once.

    The values must be distinct and non-null, and the input is scanned several times. With ``spanning``, each task
    emits a spanning forest with the same connected components instead of all pairs. A task holds two nodes of at most
    ``node_size`` values at a time.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, prefix_distance, *nodes in zip(*batch.columns):
                left, right = (
                    np.sort(node.values.to_numpy().view(np.uint64)) for node in nodes
                )
                matches = iter_close_pairs(
                    left, right, max_distance, depth.as_py(), prefix_distance.as_py()
                )
                for a, b in (
                    [_build_spanning_edges(matches, np.union1d(left, right))]
                    if spanning
                    else matches
                ):
                    yield pa.record_batch(
                        {"a": a.view(np.int64), "b": b.view(np.int64)}
                    )

    subtrie_pairs = reduce(
        DataFrame.union, _iter_subtrie_pairs(fingerprints, max_distance, node_size)
    )
    return subtrie_pairs.mapInArrow(find_edges, "a long, b long")


def iter_close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    depth: int = 0,
    prefix_distance: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two subtries together and yield batches of value pairs within ``max_distance``.

    Each subtrie is a sorted array of values that share a ``depth``-bit prefix. ``prefix_distance`` is the Hamming
    distance between the two prefixes; 0 means both are the same subtrie. A node is an index range into its array.
    The traversal is depth-first and processes a fixed number of pairs at a time to bound memory usage.
    """

    @cache
    def get_cumulative_ones(level: int) -> list[np.ndarray]:
        bits = ((values >> (_BITS - 1 - level)) & 1 for values in (left, right))
        return [np.insert(np.cumsum(side, dtype=np.int32), 0, 0) for side in bits]

    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        # When both nodes hold a single value, compare the values directly instead of descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = left[pairs[0, is_leaf_pair]]
        b = right[pairs[2, is_leaf_pair]]
        is_match = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            children = _split_child_ranges(
                pairs.compress(~is_leaf_pair, axis=1),
                *get_cumulative_ones(level),
                max_distance,
            )
            for start in range(0, children.shape[1], _PAIRS_PER_STEP):
                stack.append((level + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _split_child_ranges(
    pairs: np.ndarray, left_ones: np.ndarray, right_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Split both ranges of each pair on the next bit, and return the non-empty child pairs within ``max_distance``."""
    a_low, a_high, b_low, b_high, distances = pairs
    a_split = a_high - (left_ones[a_high] - left_ones[a_low])
    b_split = b_high - (right_ones[b_high] - right_ones[b_low])
    may_differ = distances < max_distance
    candidates = (
        ((a_low, a_split, b_low, b_split, distances), True),
        ((a_split, a_high, b_split, b_high, distances), True),
        ((a_low, a_split, b_split, b_high, distances + 1), may_differ),
        # Skip this case for a node paired with itself, where it is a symmetric duplicate of the one above.
        (
            (a_split, a_high, b_low, b_split, distances + 1),
            may_differ & (distances > 0),
        ),
    )
    return np.hstack(
        [
            np.stack(child).compress(
                is_allowed & (child[0] < child[1]) & (child[2] < child[3]), axis=1
            )
            for child, is_allowed in candidates
        ]
    )


def _build_spanning_edges(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each of the sorted ``values`` to the minimum of its connected component in ``pairs``, without self-loops."""
    roots = np.arange(len(values))
    for endpoints in pairs:
        roots = local_connected_components(
            *roots[np.searchsorted(values, endpoints)], len(values)
        )[roots]
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots[is_non_root]]


def _prefix(depth: int) -> Column:
    """Return the first ``depth`` bits of a fingerprint. Uses two shifts because a shift by 64 bits is a no-op."""
    first_shift = (_BITS - depth) // 2
    return F.shiftrightunsigned(
        F.shiftrightunsigned("fingerprint", first_shift), _BITS - depth - first_shift
    )


def _iter_subtrie_pairs(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Descend from the root, yielding at each depth the pairs whose nodes both hold at most ``node_size`` values."""
    pairs = fingerprints.selectExpr(
        "0L AS a", "0L AS b", "0 AS errors", "count(*) AS size"
    )
    for depth in range(0, _BITS + 1, _BITS_PER_JOIN):
        pairs = materialize(pairs)
        min_size, max_size = pairs.agg(F.min("size"), F.max("size")).first()
        if min_size <= node_size:
            yield _with_node_values(
                pairs.filter(F.col("size") <= node_size), fingerprints, depth
            )
        if max_size <= node_size:
            return
        pairs = _expand_child_pairs(
            pairs.filter(F.col("size") > node_size),
            fingerprints,
            depth + _BITS_PER_JOIN,
            max_distance,
        )


def _filter_by_node_prefix(
    pairs: DataFrame, fingerprints: DataFrame, depth: int
) -> DataFrame:
    """Keep the fingerprints whose ``depth``-bit prefix matches a node in ``pairs``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return fingerprints.join(
        broadcast_if_small(nodes), _prefix(depth) == F.col("node"), "left_semi"
    )


def _expand_child_pairs(
    pairs: DataFrame, fingerprints: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into the pairs of non-empty descendant nodes at ``depth`` that are within ``max_distance``."""
    node_sizes = (
        _filter_by_node_prefix(pairs, fingerprints, depth - _BITS_PER_JOIN)
        .groupBy(_prefix(depth).alias("node"))
        .count()
    )
    max_branch = 2**_BITS_PER_JOIN - 1
    candidates = (
        pairs.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(max_branch))))
        .withColumn("flips", F.explode(F.sequence(F.lit(0), F.lit(max_branch))))
        .filter(
            f"errors + bit_count(flips) <= {max_distance} AND (errors > 0 OR branch <= branch ^ flips)"
        )
        .selectExpr(
            f"shiftleft(a, {_BITS_PER_JOIN}) | branch AS a",
            f"shiftleft(b, {_BITS_PER_JOIN}) | (branch ^ flips) AS b",
            "errors + bit_count(flips) AS errors",
        )
    )
    child_pairs = candidates.join(node_sizes.toDF("a", "a_size"), "a").join(
        node_sizes.toDF("b", "b_size"), "b"
    )
    return child_pairs.select(
        "a", "b", "errors", F.greatest("a_size", "b_size").alias("size")
    )


def _with_node_values(
    pairs: DataFrame, fingerprints: DataFrame, depth: int
) -> DataFrame:
    """Return each pair's ``depth`` and prefix distance (``errors``) with the fingerprints in its two nodes."""
    filtered_df = _filter_by_node_prefix(pairs, fingerprints, depth)
    nodes = filtered_df.groupBy(_prefix(depth).alias("node")).agg(
        F.collect_list("fingerprint")
    )
    # These rows are few but expensive to process, so repartition explicitly to stop AQE from coalescing partitions.
    with_left_df = pairs.join(nodes.toDF("a", "left"), "a").repartition(
        get_shuffle_partitions(pairs.sparkSession), "b"
    )
    return with_left_df.join(nodes.toDF("b", "right"), "b").select(
        F.lit(depth).alias("depth"), "errors", "left", "right"
    )
