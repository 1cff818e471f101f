"""Graph analysis of departments, connected by employees who appear in more than one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from peakpay.operators.graph.components import connected_components, with_component
from peakpay.operators.graph.pagerank import pagerank
from peakpay.operators.ordered import (
    WHOLE_GROUP,
    OrderedGroups,
    running_count,
    running_sum,
)
from peakpay.plans.careers import department_changes
from peakpay.sources.scratch import materialize


def department_clusters(records: DataFrame) -> DataFrame:
    """Return each department's connected component, with the component's department and employee counts.

    An employee's departments are linked in a chain rather than pairwise, which yields the same
    components. Each employee is counted once, at the first department in their chain.
    """
    memberships = records.select("employee_id", "department_id")
    chains = OrderedGroups.of(
        memberships.distinct(),
        "employee_id",
        ["department_id"],
        grouped_from=memberships,
    )
    edge_columns = _edge_columns("previous.department_id", "department_id")
    edges = materialize(
        chains.with_previous().rows.groupBy(*edge_columns).count(), "department-steps"
    )
    components = connected_components(edges.filter(col("source").isNotNull()))

    chain_start_count = F.sum(when(col("source").isNull(), col("count")).otherwise(0))
    labelled_edges = with_component(
        edges.withColumnRenamed("target", "node"), components
    )
    departments = labelled_edges.groupBy("component", "node").agg(
        chain_start_count.alias("employees")
    )
    clusters = OrderedGroups.of(
        departments, "component", ["node"], grouped_from=components
    ).annotate(
        cluster_departments=running_count(WHOLE_GROUP),
        cluster_employees=running_sum("employees", WHOLE_GROUP),
    )
    return clusters.rows.select(
        col("node").cast("int").alias("department_id"),
        col("component").cast("int").alias("cluster_id"),
        "cluster_departments",
        "cluster_employees",
    )


def department_transfer_rank(records: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each department's PageRank ``score``, with edges weighted by the number of employee transfers."""
    transfers_by_edge = department_changes(records).groupBy(
        *_edge_columns("from_department", "to_department")
    )
    edges = materialize(transfers_by_edge.agg(count("*").alias("weight")), "transfers")
    nodes = materialize(
        records.select(col("department_id").cast("long").alias("node")).distinct(),
        "departments",
    )
    return pagerank(nodes, edges, damping).select(
        col("node").cast("int").alias("department_id"), "score"
    )


def _edge_columns(source: str, target: str) -> list[Column]:
    return [
        col(source).cast("long").alias("source"),
        col(target).cast("long").alias("target"),
    ]
