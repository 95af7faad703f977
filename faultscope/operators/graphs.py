"""Find connected components and resolve pointer chains in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.operators.joins import skew_join
from faultscope.sinks.folders import materialize

_EDGE_COLUMNS = ("a", "b")
# Three joins per pass quadruple the path length.
_JOINS_PER_PASS = 3


def _hash_priority(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def local_connected_components(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node, indexed from 0, with the lowest index in its connected component."""
    labels = np.arange(node_count)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_partition_edges(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Replace each partition's edges, ``edges_in_memory`` at a time, with star graphs over the same nodes.

    This shortens paths without a shuffle. The centre ``b`` of each star is the node with the lowest
    hash priority, which the other nodes would merge into anyway.
    """

    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in _EDGE_COLUMNS for batch in buffer]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = np.concatenate(
            [batch[f"lot_{side}"] for side in _EDGE_COLUMNS for batch in buffer]
        )
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        node_indices = np.argsort(priority_order)[codes]
        centres = local_connected_components(*np.split(node_indices, 2), len(nodes))
        return pa.record_batch({"a": nodes, "b": nodes.take(centres)})

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    with_priorities = edges.withColumns(
        {f"lot_{side}": _hash_priority(side, seed) for side in _EDGE_COLUMNS}
    )
    return with_priorities.mapInArrow(
        contract_batches, edges.schema.toNullable()
    ).filter("a != b")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the lowest hash priority among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(_hash_priority(side, seed).alias("lot"), F.col(side).alias("id"))
            for side in _EDGE_COLUMNS
        )
    )
    candidates = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their ``component`` in ``labels``, leaving unmatched nodes unchanged."""
    relabelled = skew_join(df, labels.toDF(node_col, "label"), node_col, "left")
    return relabelled.withColumn(node_col, F.coalesce("label", node_col)).drop("label")


def connected_components(
    edges: DataFrame, *, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` connected to another by ``edges`` (columns ``a`` and ``b``) with its ``component``.

    The label is one of the component's nodes. Each pass assigns pseudorandom priorities, merges every node
    into the one with the lowest priority among itself and its neighbours, and drops self-loops. The graph
    shrinks by a constant factor on average, regardless of its topology (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Neighbours are aggregated rather than collected
    into lists, so high-degree nodes are not a bottleneck.
    """
    merges = []
    for seed in count():
        edges = materialize(
            _contract_partition_edges(
                edges.select(*_EDGE_COLUMNS).filter("a != b").distinct(),
                seed,
                edges_in_memory,
            )
        )
        if merges and edges.isEmpty():
            break
        merges.append(materialize(_find_merge_targets(edges, seed)))
        edges = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])

    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = _relabel(previous_labels, "component", labels)
    return labels


def _traverse_by_pointer_jumping(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Traverse ``edges`` from all nodes at once by pointer jumping. Return the paths and whether a cycle was found.

    A path arrives at ``reached`` after ``hops`` edges; ``last``, ``last_marked`` and ``lowest`` describe
    the nodes before that one. It terminates at a node with no outgoing edge. Paths that are still open
    at the end have entered a cycle, and those that started on a cycle have traversed all of it.
    """
    paths = edges.select(
        "node",
        F.col("next").alias("reached"),
        F.lit(1).cast("long").alias("hops"),
        F.col("node").alias("last"),
        F.when(F.col("is_marked"), F.col("node")).alias("last_marked"),
        F.col("node").alias("lowest"),
        F.lit(True).alias("is_open"),
    )
    columns, previous_counts = paths.columns, None
    while True:
        extensions = paths.select(
            F.col("node").alias("reached"), F.struct(*columns).alias("onward")
        )
        paths = paths.withColumn("lowest_before", F.col("lowest"))
        for _ in range(_JOINS_PER_PASS):
            paths = skew_join(paths, extensions, "reached", "left").select(
                "node",
                "lowest_before",
                *(
                    F.coalesce(f"onward.{name}", name).alias(name)
                    for name in ("reached", "last", "last_marked")
                ),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.least("lowest", "onward.lowest").alias("lowest"),
                F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
            )
        paths = materialize(paths)
        open_count, endpoint_count, new_minimum_count = (
            paths.filter("is_open")
            .agg(
                F.count("*"),
                F.count_distinct("reached"),
                F.count_if(F.col("lowest") < F.col("lowest_before")),
            )
            .first()
        )
        if not open_count or (
            (open_count, endpoint_count) == previous_counts and not new_minimum_count
        ):
            return paths, open_count > 0
        previous_counts = (open_count, endpoint_count)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``next`` from every ``node`` in ``edges`` until a node has no outgoing edge or would be visited twice.

    For each ``node``, return the ``final`` node, the number of ``hops`` to it, an ``is_cycle`` flag, and
    ``last_marked``: the last visited node with ``is_marked`` set in ``edges``.
    """
    paths, has_cycles = _traverse_by_pointer_jumping(edges)
    acyclic_chains = paths.filter("NOT is_open").select(
        "node",
        F.col("reached").alias("final"),
        "hops",
        F.lit(False).alias("is_cycle"),
        "last_marked",
    )
    if not has_cycles:
        return acyclic_chains

    # Each cycle node is the endpoint of one path from the same cycle, whose last full traversal is that node's chain.
    open_paths = paths.filter("is_open")
    cycle_paths = open_paths.join(
        open_paths.select(F.col("reached").alias("node")).distinct(), "node"
    )
    cycle_lengths = cycle_paths.groupBy("lowest").agg(F.count("*").alias("length"))
    cycle_chains = materialize(
        skew_join(cycle_paths, cycle_lengths, "lowest").select(
            F.col("reached").alias("node"),
            F.col("last").alias("final"),
            (F.col("length") - 1).alias("hops"),
            F.lit(True).alias("is_cycle"),
            "last_marked",
        )
    )
    tail_paths, _ = _traverse_by_pointer_jumping(
        materialize(
            edges.join(open_paths, "node", "left_semi").join(
                cycle_chains, "node", "left_anti"
            )
        )
    )
    cycle_entries = cycle_chains.select(
        F.col("node").alias("reached"), F.struct(*cycle_chains.columns).alias("lap")
    )
    tail_chains = skew_join(tail_paths, cycle_entries, "reached").select(
        "node",
        "lap.final",
        (F.col("hops") + F.col("lap.hops")).alias("hops"),
        "lap.is_cycle",
        F.coalesce("lap.last_marked", "last_marked").alias("last_marked"),
    )
    return acyclic_chains.unionByName(cycle_chains).unionByName(tail_chains)
