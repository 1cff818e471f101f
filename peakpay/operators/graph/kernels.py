"""NumPy kernels that run within a single task, on a subgraph whose size the caller has checked."""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Maximum number of consecutive iterations without improving on the lowest error.
MAX_STALLED_ITERATIONS = 200


class ConvergenceMonitor:
    """Detects convergence and raises ``ArithmeticError`` if the error stalls or becomes non-finite."""

    def __init__(self, patience: int = MAX_STALLED_ITERATIONS):
        self._patience = patience
        self._best = math.inf
        self._idle_steps = 0

    def has_reached(self, error: float, tolerance: float) -> bool:
        if not math.isfinite(error):
            raise ArithmeticError(f"The iteration broke down with an error of {error}")
        self._idle_steps = 0 if error < self._best else self._idle_steps + 1
        self._best = min(self._best, error)
        if self._idle_steps > self._patience:
            raise ArithmeticError(
                f"The iteration stalled at an error of {self._best}, above the target of {tolerance}"
            )
        return error <= tolerance


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in the edge batches with the lowest node id in its connected component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = np.union1d(edges["source"].to_numpy(), edges["target"].to_numpy())
    source, target = _edge_endpoint_indices(nodes, edges)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        endpoint_roots = np.sort([root[source], root[target]], axis=0)
        np.minimum.at(root, endpoint_roots[1], endpoint_roots[0])
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def solve_expected_visits(
    nodes: pa.Table, edges: pa.Table, tolerance: float
) -> pa.Table:
    """Solve ``visits = 1 + inflow``, where each edge contributes ``weight`` times its source's visits."""
    nodes = nodes.sort_by("node")
    source, target = _edge_endpoint_indices(nodes["node"].to_numpy(), edges)
    weight = edges["weight"].to_numpy()
    previous_visits = np.zeros(len(nodes))
    visits = np.ones(len(nodes))
    monitor = ConvergenceMonitor()
    while not monitor.has_reached((visits - previous_visits).max(), tolerance):
        previous_visits = visits
        visits = 1.0 + np.bincount(target, weight * visits[source], len(nodes))
    return nodes.append_column("visits", pa.array(visits))


def solve_grounded_laplacian(
    nodes: pa.Table, edges: pa.Table, rhs_cols: list[str], tolerance: float
) -> pa.Table:
    """Solve a component's Laplacian for each right-hand side by conjugate gradients, fixing its lowest-id node at 0."""
    nodes = nodes.sort_by("node")
    source, target = _edge_endpoint_indices(nodes["node"].to_numpy(), edges)
    weight = edges["weight"].to_numpy()
    node_count = len(nodes)
    degree = np.bincount(source, weight, node_count) + np.bincount(
        target, weight, node_count
    )
    preconditioner = np.concatenate([[0.0], 1 / degree[1:]])

    def solve(residual: np.ndarray) -> np.ndarray:
        solution = np.zeros(node_count)
        direction = preconditioner * residual
        error = initial_error = (residual * direction).sum()
        # On a path graph, the error may not decrease until updates have propagated along its full length.
        monitor = ConvergenceMonitor(MAX_STALLED_ITERATIONS + 10 * node_count)
        while not monitor.has_reached(error, tolerance**2 * initial_error):
            flow = weight * (direction[source] - direction[target])
            product = np.bincount(source, flow, node_count) - np.bincount(
                target, flow, node_count
            )
            alpha = error / (direction * product).sum()
            solution = solution + alpha * direction
            residual = residual - alpha * product
            previous_error = error
            error = (preconditioner * residual**2).sum()
            direction = preconditioner * residual + error / previous_error * direction
        return solution

    solutions = {rhs: solve(nodes[rhs].to_numpy()) for rhs in rhs_cols}
    return pa.table(
        {"node": nodes["node"], "component": nodes["component"], **solutions}
    )


def _edge_endpoint_indices(
    sorted_nodes: np.ndarray, edges: pa.Table
) -> list[np.ndarray]:
    return [
        np.searchsorted(sorted_nodes, edges[endpoint].to_numpy())
        for endpoint in ("source", "target")
    ]
