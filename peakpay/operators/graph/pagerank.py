"""Weighted PageRank.

When teleportation and dangling nodes both redistribute rank uniformly, a node's rank is proportional to its
expected visits from random walks that start once at every node and stop at a teleport or a dangling node.
These walks never leave a component, so components are solved independently and only normalization is global.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peakpay.limits import TASK_LINKS
from peakpay.operators.graph import kernels
from peakpay.operators.graph.components import map_components
from peakpay.operators.joins import SaltedRows
from peakpay.operators.ordered import WHOLE_GROUP, OrderedGroups, running_sum
from peakpay.sources.scratch import materialize, rolling_checkpoint

_STEPS_PER_CHECKPOINT = 10
#: Approximate relative floating-point error from summation order, which the convergence check ignores.
_ROUNDING_TOLERANCE = 1e-14


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores sum to 1 and are accurate to the relative ``tolerance``.

    ``edges`` has one row per directed node pair, with a positive ``weight``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, not {damping}")
    out_edges = OrderedGroups.of(edges, "source", ["target"]).annotate(
        total=running_sum("weight", WHOLE_GROUP)
    )
    transition_probability = damping * col("weight") / col("total")
    visits = map_components(
        nodes.select("node"),
        materialize(
            out_edges.rows.select(
                "source", "target", transition_probability.alias("weight")
            ),
            "shares",
        ),
        in_task=lambda node_table, edge_table: kernels.solve_expected_visits(
            node_table, edge_table, tolerance
        ),
        across_tasks=lambda nodes_df, edges_df: _run_power_iteration(
            nodes_df, edges_df, tolerance
        ),
        schema="node long, component long, visits double",
        max_task_links=TASK_LINKS.of(edges.sparkSession),
    )
    visits = materialize(visits, "visits")
    return visits.select(
        "node", (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    )


def _run_power_iteration(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration using joins that do not reshuffle edges. The last increase in visits bounds relative error."""
    out_edges = SaltedRows(
        edges.select(col("source").alias("node"), "target", "weight"), ["node"]
    )
    initial_visits = nodes.select("node", lit(1.0).alias("visits"))

    def compute_contributions(visits: DataFrame) -> DataFrame:
        inflow = out_edges.join(visits).select("target", col("weight") * col("visits"))
        return initial_visits.union(inflow)

    total_visits = F.sum("visits").alias("visits")
    with out_edges.pinned(), rolling_checkpoint(
        nodes.sparkSession, "visits"
    ) as checkpoint:
        visits, monitor = initial_visits, kernels.ConvergenceMonitor()
        while True:
            previous_visits = visits.withColumnRenamed("visits", "before")
            for _ in range(_STEPS_PER_CHECKPOINT - 1):
                visits = compute_contributions(visits).groupBy("node").agg(total_visits)
            combined = compute_contributions(visits).unionByName(
                previous_visits, allowMissingColumns=True
            )
            state = checkpoint(
                combined.groupBy("node").agg(
                    total_visits, F.max("before").alias("before")
                )
            )
            max_delta = state.agg(
                F.max((1 - _ROUNDING_TOLERANCE) * col("visits") - col("before"))
            ).first()[0]
            visits = state.drop("before")
            if monitor.has_reached(max_delta, tolerance):
                return materialize(nodes.join(visits, "node"), "visits")
