"""Tests that compare single-task and distributed graph operators against dense linear algebra."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from peakpay.limits import TASK_LINKS
from peakpay.models.premium import department_premiums
from peakpay.operators.graph import kernels
from peakpay.operators.graph.components import connected_components
from peakpay.operators.graph.laplacian import solve_laplacian
from peakpay.operators.graph.pagerank import pagerank
from peakpay.operators.joins import SaltedRows
from peakpay.queries.rankings import (
    DEPARTMENT_CLUSTERS_SQL,
    department_clusters,
    department_transfer_rank,
)
from tests.support import (
    group_by_employee,
    create_df,
    get_physical_plan,
    collect_sorted,
    run_sql,
    salary_records,
    reference_connected_components,
    read_history_records,
)

EDGE_SCHEMA = "source long, target long, weight double"


def reference_pagerank(nodes, weights, damping):
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0), teleport
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize("task_links", ["500000", "150"])
def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, configure, task_links
):
    configure({TASK_LINKS.key: task_links})
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-1000, 1000), 2000)))
    edges += [(5000, node) for node in range(4000, 4600)]
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(150)
    ] + [(9000, 9000)]
    labels_df = connected_components(
        create_df(spark, edges, "source long, target long")
    )
    assert collect_sorted(labels_df) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("task_links", ["500000", "30"])
def test_pagerank_with_dangling_nodes_cycles_and_isolated_nodes(
    spark, configure, task_links
):
    configure({TASK_LINKS.key: task_links})
    rng, nodes = random.Random(0), list(range(60))
    weights = {
        (rng.randrange(30), rng.randrange(40)): float(rng.randrange(1, 9))
        for _ in range(90)
    }
    weights |= {(50, 51): 1.0, (51, 50): 3.0, (52, 50): 1.0}
    edges_df = create_df(
        spark, [(*pair, weight) for pair, weight in weights.items()], EDGE_SCHEMA
    )
    scores_df = pagerank(
        create_df(spark, zip(nodes), "node long"), edges_df, damping=0.6, tolerance=1e-6
    )
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        reference_pagerank(nodes, weights, 0.6), rel=1e-6
    )


@pytest.fixture
def small_tasks(configure):
    """Lower the per-task edge limit so the department graph in ``odd_data`` needs multiple tasks."""
    configure({TASK_LINKS.key: "20", "spark.sql.shuffle.partitions": "2"})


def test_distributed_department_clusters(spark, odd_data, small_tasks):
    assert collect_sorted(department_clusters(spark, odd_data)) == collect_sorted(
        run_sql(odd_data, DEPARTMENT_CLUSTERS_SQL)
    )


def test_distributed_department_premiums(spark, small_tasks):
    pairs = enumerate(combinations(range(10), 2))
    records = [
        (employee, dept, (1000 + employee) * (10 + dept))
        for employee, pair in pairs
        for dept in pair
    ]
    expected = [
        (dept, 0, pytest.approx(math.log(1 + dept / 10), abs=1e-7))
        for dept in range(10)
    ]
    assert (
        collect_sorted(department_premiums(salary_records(spark, records))) == expected
    )


def test_join_does_not_reshuffle_cached_edges(spark, capsys):
    with SaltedRows(
        create_df(spark, [(1, 2, 1.0)], EDGE_SCHEMA), ["source"]
    ).pinned() as edges:
        plan = get_physical_plan(
            edges.join(create_df(spark, [(1,)], "source long")), capsys
        )
    assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1


def test_solvers_raise_on_numerical_breakdown_or_stalled_convergence():
    nodes = pa.table({"node": [0, 1], "component": [0, 0], "load": [1.0, -1.0]})
    edges = pa.table({"source": [0], "target": [1], "weight": [math.nan]})
    with pytest.raises(ArithmeticError, match="broke down"):
        kernels.solve_grounded_laplacian(nodes, edges, ["load"], 1e-9)
    with pytest.raises(ArithmeticError, match="broke down"):
        kernels.solve_expected_visits(nodes, edges, 1e-9)
    monitor = kernels.ConvergenceMonitor(patience=2)
    assert not any(monitor.has_reached(error, 0.1) for error in (3, 4, 2, 2, 5))
    with pytest.raises(ArithmeticError, match="stalled"):
        monitor.has_reached(2, 0.1)


@pytest.mark.parametrize(
    ("data", "across_tasks"),
    [("odd_data", False), ("odd_data", True), ("medium_data", False)],
)
def test_department_transfer_rank_matches_reference_pagerank(
    spark, request, data, across_tasks
):
    data_dir = request.getfixturevalue(data)
    records = read_history_records(data_dir)
    histories = (
        sorted((timestamp, department) for _, department, _, timestamp in rows)
        for rows in group_by_employee(records).values()
    )
    transfers = Counter(
        (source, target)
        for history in histories
        for (_, source), (_, target) in pairwise(history)
        if source != target
    )
    if across_tasks:
        request.getfixturevalue("small_tasks")
        components = reference_connected_components(transfers)
        assert max(
            Counter(components[source] for source, _ in transfers).values()
        ) > TASK_LINKS.of(spark)
    expected = reference_pagerank(
        sorted({record[1] for record in records}), transfers, 0.85
    )
    assert dict(
        collect_sorted(department_transfer_rank(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("task_links", ["500000", "60"])
def test_solve_laplacian_recovers_values_on_dense_core_and_chain(
    spark, configure, task_links
):
    configure({TASK_LINKS.key: task_links})
    rng = random.Random(0)
    pairs = [
        (source, target) for source in range(30, 44) for target in range(source + 1, 44)
    ]
    pairs += [*pairwise(range(31)), (50, 51), (51, 52), (50, 52)]
    edges = [(*pair, rng.uniform(0.1, 10)) for pair in pairs]
    values = {node: rng.gauss() for node in [*range(44), 50, 51, 52, 60]}
    loads = dict.fromkeys(values, 0.0)
    for source, target, weight in edges:
        loads[source] += weight * (values[source] - values[target])
        loads[target] += weight * (values[target] - values[source])

    nodes_df = create_df(
        spark,
        [(node, load, 0.0) for node, load in loads.items()],
        "node long, load double, idle double",
    )
    actual = collect_sorted(
        solve_laplacian(
            nodes_df, create_df(spark, edges, EDGE_SCHEMA), ["load", "idle"]
        )
    )
    roots = reference_connected_components(pairs) | {60: 60}
    expected = [
        (
            node,
            roots[node],
            pytest.approx(values[node] - values[roots[node]], abs=1e-6),
            0,
        )
        for node in values
    ]
    assert actual == expected
