"""Solve graph Laplacian systems: the normal equations for fitting one value per node to
weighted observations of the differences along edges.

Iterative solvers need about as many iterations as the longest path has nodes. Large components are therefore
first reduced by exact elimination of low-degree nodes, which shortens every path by a constant factor per
pass. The reduced graph is small or well connected, so conjugate gradients converge quickly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from peakpay.limits import TASK_LINKS
from peakpay.operators.graph import kernels
from peakpay.operators.graph.components import symmetrize_edges, map_components
from peakpay.operators.joins import SaltedRows, lookup_join
from peakpay.sources.scratch import materialize, rolling_cache

#: Eliminating a node connects its neighbours pairwise, which adds at most 28 edges at this degree.
_MAX_ELIMINATED_DEGREE = 8
#: A pass is only worth its cost if the eliminated nodes account for at least this fraction of the edges.
_MIN_ELIMINATED_SHARE = 0.1
#: Solving a path takes quadratic time, so elimination continues down to the per-task edge limit divided by this.
_CHAIN_MARGIN = 16
_STEPS_PER_CHECKPOINT = 6
_STATE_COLUMNS = (
    "component",
    "degree",
    "value",
    "residual",
    "direction",
    "direction_product",
)


def solve_laplacian(
    nodes: DataFrame, links: DataFrame, loads: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Solve ``L x = b`` for each right-hand side column of ``nodes`` named in ``loads``.

    ``links`` has one row per edge, with ``source < target`` and a positive ``weight``. Each right-hand side
    must sum to 0 within a component. The result has ``node``, ``component`` (its lowest node id, where every
    solution is 0) and one solution column named after each right-hand side.
    """
    elimination_threshold = TASK_LINKS.of(links.sparkSession) // _CHAIN_MARGIN
    graph = nodes.select("node", *loads), links.select("source", "target", "weight")
    return _solve_components(
        *graph,
        list(loads),
        tolerance,
        elimination_threshold,
        if_larger=_eliminate_and_solve,
    )


def _solve_components(
    nodes: DataFrame,
    links: DataFrame,
    loads: list[str],
    tolerance: float,
    max_task_edges: int,
    if_larger: Callable,
) -> DataFrame:
    solution = map_components(
        nodes,
        links,
        in_task=lambda node_table, edge_table: kernels.solve_grounded_laplacian(
            node_table, edge_table, loads, tolerance
        ),
        across_tasks=lambda nodes_df, edges_df: if_larger(
            nodes_df, edges_df, loads, tolerance
        ),
        schema=", ".join(
            ["node long", "component long", *(f"{rhs} double" for rhs in loads)]
        ),
        max_task_links=max_task_edges,
    )
    return materialize(solution, "solution")


def _eliminate_and_solve(
    nodes: DataFrame, links: DataFrame, loads: list[str], tolerance: float
) -> DataFrame:
    """Eliminate low-degree nodes while it is cost-effective, solve the reduced system, then back-substitute."""
    max_task_edges = TASK_LINKS.of(links.sparkSession)
    eliminated = []
    nodes = nodes.drop("component")
    links = links.drop("component")
    while (edge_count := links.count()) * _CHAIN_MARGIN > max_task_edges:
        stars = materialize(
            _find_independent_stars(nodes, links, seed=len(eliminated)), "stars"
        )
        if (
            stars.agg(F.sum(size("spokes"))).first()[0] or 0
        ) < _MIN_ELIMINATED_SHARE * edge_count:
            break
        nodes = materialize(_eliminate_star_nodes(stars, nodes, loads), "nodes")
        links = materialize(_apply_star_mesh_transform(stars, links), "links")
        eliminated.append(stars)
    solution = _solve_components(
        nodes, links, loads, tolerance, max_task_edges, if_larger=_conjugate_gradients
    )
    for stars in reversed(eliminated):
        solution = materialize(
            solution.unionByName(_back_substitute(stars, solution, loads)), "solution"
        )
    return _ground_at_smallest_node(solution, loads) if eliminated else solution


def _find_independent_stars(nodes: DataFrame, links: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of low-degree nodes with their incident edges (``spokes``) and ``total`` weight."""
    directed_edges = symmetrize_edges(links)
    degrees = directed_edges.groupBy("node").count()
    candidates = materialize(
        degrees.filter(col("count") <= _MAX_ELIMINATED_DEGREE).select("node"),
        "sparse-nodes",
    )
    spokes = materialize(
        lookup_join(directed_edges, candidates, ["node"], "left_semi"), "spokes"
    )
    has_priority = xxhash64(lit(seed), "node") <= xxhash64(lit(seed), "neighbour")
    deferred_nodes = (
        spokes.filter(has_priority).select(col("neighbour").alias("node")).distinct()
    )
    return (
        spokes.join(deferred_nodes, "node", "left_anti")
        .groupBy("node")
        .agg(
            collect_list(struct("neighbour", "weight")).alias("spokes"),
            F.sum("weight").alias("total"),
        )
        .join(nodes, "node")
    )


def _explode_spokes(stars: DataFrame) -> DataFrame:
    """Return one row per spoke, with its ``share`` of the star's total weight."""
    return stars.select("*", inline("spokes")).withColumn(
        "share", col("weight") / col("total")
    )


def _eliminate_star_nodes(
    stars: DataFrame, nodes: DataFrame, loads: Sequence[str]
) -> DataFrame:
    """Remove each star's centre and distribute its right-hand side values to its neighbours by edge weight."""
    contributions = _explode_spokes(stars).select(
        "neighbour", *(col(rhs) * col("share") for rhs in loads)
    )
    remaining = nodes.join(stars, "node", "left_anti")
    return (
        remaining.union(contributions)
        .groupBy("node")
        .agg(*(F.sum(rhs).alias(rhs) for rhs in loads))
    )


def _apply_star_mesh_transform(stars: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each star's spokes with equivalent edges between its neighbours."""

    def build_edge(src: str, dst: str, weight: Column, removed: bool) -> list[Column]:
        return [least(src, dst), greatest(src, dst), weight, lit(removed)]

    spokes = _explode_spokes(stars)
    pairs = spokes.withColumn("other", explode("spokes")).filter(
        col("neighbour") < col("other.neighbour")
    )
    return (
        links.withColumn("removed", lit(False))
        .union(spokes.select(*build_edge("node", "neighbour", col("weight"), True)))
        .union(
            pairs.select(
                *build_edge(
                    "neighbour",
                    "other.neighbour",
                    col("share") * col("other.weight"),
                    False,
                )
            )
        )
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"), bool_or("removed").alias("removed"))
        .filter(~col("removed"))
        .drop("removed")
    )


def _back_substitute(
    stars: DataFrame, solution: DataFrame, loads: Sequence[str]
) -> DataFrame:
    """Compute the solution at each star's centre from its right-hand side and the solution at its neighbours."""
    neighbours = solution.select(
        col("node").alias("neighbour"), "component", struct(*loads).alias("there")
    )
    centre_values = (
        (
            F.max(col(rhs) / col("total")) + F.sum(col("share") * col("there")[rhs])
        ).alias(rhs)
        for rhs in loads
    )
    joined = lookup_join(
        _explode_spokes(stars).drop("spokes"), neighbours, ["neighbour"]
    )
    return joined.groupBy("node").agg(
        F.min("component").alias("component"), *centre_values
    )


def _ground_at_smallest_node(solution: DataFrame, loads: Sequence[str]) -> DataFrame:
    bases = materialize(
        solution.groupBy("component").agg(F.min(struct("node", *loads)).alias("base")),
        "bases",
    )
    shifted = ((col(rhs) - col("base")[rhs]).alias(rhs) for rhs in loads)
    return lookup_join(solution, bases, ["component"]).select(
        "node", col("base.node").alias("component"), *shifted
    )


def _conjugate_gradients(
    nodes: DataFrame, links: DataFrame, loads: Sequence[str], tolerance: float
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients using joins, solving all right-hand sides as one system.

    Uses the Chronopoulos-Gear variant, which needs one matrix-vector product and one aggregation per iteration.
    Edges are not reshuffled, and a zero-weight self-loop preserves each node's state through the product.
    """
    directed_edges = symmetrize_edges(links.drop("component"))
    self_loops = nodes.select(
        "node", col("node").alias("neighbour"), lit(0.0).alias("weight")
    )
    adjacency = SaltedRows(directed_edges.unionByName(self_loops), ["node"])
    # A preconditioner entry of 0 fixes the solution at 0 for each component's lowest-id node.
    preconditioner = when(col("node") == col("component"), 0.0).otherwise(
        1 / col("degree")
    )
    scaled_residual = preconditioner * col("residual")

    def with_laplacian_product(state: DataFrame) -> DataFrame:
        is_self_loop = col("node") == col("neighbour")
        state_aggregates = (
            F.max(when(is_self_loop, col(name))).alias(name) for name in _STATE_COLUMNS
        )
        return (
            adjacency.join(state)
            .groupBy(col("neighbour").alias("node"), "load")
            .agg(
                *state_aggregates, F.sum(col("weight") * scaled_residual).alias("pull")
            )
            .withColumn("product", col("degree") * scaled_residual - col("pull"))
        )

    state = (
        nodes.join(
            directed_edges.groupBy("node").agg(F.sum("weight").alias("degree")), "node"
        )
        .unpivot(["node", "component", "degree"], list(loads), "load", "residual")
        .withColumns(
            dict.fromkeys(["value", "direction", "direction_product"], lit(0.0))
        )
    )
    with adjacency.pinned(), rolling_cache(
        nodes.sparkSession, "gradients", _STEPS_PER_CHECKPOINT
    ) as cache:
        errors, alpha, monitor = [], 1.0, kernels.ConvergenceMonitor()
        while True:
            state = cache(with_laplacian_product(state))
            error, curvature = state.agg(
                *(F.sum(scaled_residual * col(c)) for c in ("residual", "product"))
            ).first()
            beta = error / errors[-1] if errors else 0.0
            errors.append(error)
            if monitor.has_reached(error, tolerance**2 * errors[0]):
                break
            alpha = error / (curvature - beta * error / alpha)
            direction = scaled_residual + beta * col("direction")
            direction_product = col("product") + beta * col("direction_product")
            state = state.withColumns(
                {
                    "direction": direction,
                    "direction_product": direction_product,
                    "value": col("value") + alpha * direction,
                    "residual": col("residual") - alpha * direction_product,
                }
            )
        return materialize(
            state.groupBy("node", "component").pivot("load", loads).sum("value"),
            "solution",
        )
