"""Test connected components, chain resolution and graph-based jobs against Python reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators.graphs import connected_components, resolve_chains
from faultscope.operators.log_links import find_linked_groups
from faultscope.plans.trends import failure_incidents
from tests.awkward import LINK, generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    make_df,
    reference_connected_components,
    make_lines_df,
    collect_rows,
    settings,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("configuration", [{}, NO_PARTITION_COALESCING])
def test_connected_components_on_path_star_and_random_graphs(spark, configuration):
    rng = random.Random(3)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)),
        *[(5000, 5000), (6000, 6001), (6001, 6000), (6000, 6001)],
    ]
    with settings(spark, configuration):
        labels = collect_rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", [*edges, (7000, None)])
            )
        )
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = [
        group
        for group in reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        if len(group) > 1
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_resolve_chains_handles_long_paths_cycles_and_paths_into_cycles(spark):
    rng = random.Random(4)
    successors = dict(pairwise(range(90))) | dict(pairwise([*range(100, 200), 130]))
    successors |= {300: 300, 301: 300, 302: 303, 303: 302}
    successors |= {node: rng.randrange(400, 620) for node in range(400, 600)}
    marked = {node for node in successors if rng.random() < 0.1}
    expected = []
    for start in successors:
        visited = [start]
        while visited[-1] in successors and successors[visited[-1]] not in visited:
            visited.append(successors[visited[-1]])
        last_marked = next((node for node in reversed(visited) if node in marked), None)
        expected.append(
            (
                start,
                visited[-1],
                len(visited) - 1,
                visited[-1] in successors,
                last_marked,
            )
        )
    rows = [(node, target, node in marked) for node, target in successors.items()]
    edges_df = make_df(spark, "node int, next int, is_marked boolean", rows)
    assert_same_rows(resolve_chains(edges_df), expected)


def test_failure_incidents_match_pairwise_reference(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["task_events"] = tables["task_events"][:900]
    hosts = {task_id: host for task_id, _, _, host in tables["tasks"]}
    signatures = {
        task_id: value
        for task_id, name, value in tables["task_parameters"]
        if name == "pipeline_signature"
    }
    failures = {
        (event_id, ts, hosts.get(task_id), signatures.get(task_id))
        for event_id, task_id, state, ts in tables["task_events"]
        if state == "FAILED" and task_id is not None and ts is not None
    }
    edges = [
        (left, right)
        for left, right in combinations(failures, 2)
        if abs(left[1] - right[1]) <= timedelta(minutes=30)
        and any(
            left[index] is not None and left[index] == right[index] for index in (2, 3)
        )
    ]
    expected = []
    for component in reference_connected_components(failures, edges):
        event_ids, timestamps, *key_columns = zip(*component)
        distinct_counts = [len(set(values) - {None}) for values in key_columns]
        expected.append(
            (
                min(event_ids),
                min(timestamps),
                max(timestamps),
                len(event_ids),
                *distinct_counts,
            )
        )
    assert_same_rows(failure_incidents(spark, add_rows(tmp_path, tables)), expected)


def test_scripts_are_grouped_by_shared_spark_logs(spark):
    links = {
        "d": ["S:/1", "S:/2", "S:/1"],
        "b": ["S:\\2", "S:/3"],
        "c": ["S:/3"],
        "e": ["S:/X", "S:/1 "],
        "f": ["S:/x"],
        "g": ["S: "],
    }
    lines_df = make_lines_df(
        spark,
        {
            path: ["start", *(LINK + link for link in targets)]
            for path, targets in links.items()
        },
    )
    assert_same_rows(
        find_linked_groups(lines_df.union(lines_df), BUILT_IN_RULES),
        [
            ("b", "b", 3, 3),
            ("c", "b", 3, 3),
            ("d", "b", 3, 3),
            ("e", "e", 1, 1),
            ("f", "f", 1, 1),
        ],
    )
