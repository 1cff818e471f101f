"""Employee salary rankings and graph analysis of department transfers."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.plans import network, ranking
from peakpay.queries.shared import QUALIFYING_EMPLOYEES, read_history


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid single-department employees in each department."""
    return ranking.top_earners(read_history(spark, data_dir), places=3)


TOP_EARNERS_SQL = f"""
SELECT department_id, row_number() OVER (PARTITION BY department_id ORDER BY peak DESC, employee_id)::INT AS place,
       employee_id, peak
FROM {QUALIFYING_EMPLOYEES} QUALIFY place <= 3
"""


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank single-department employees by peak salary, company-wide and within their department."""
    return ranking.salary_ranking(read_history(spark, data_dir))


SALARY_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY peak DESC) AS company_rank,
       rank() OVER (PARTITION BY department_id ORDER BY peak DESC) AS department_rank,
       cume_dist() OVER (ORDER BY peak) AS share_at_or_below
FROM {QUALIFYING_EMPLOYEES}
"""


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact peak salary statistics for single-department employees, per department and company-wide."""
    return ranking.salary_distribution(read_history(spark, data_dir))


SALARY_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN department_id IS NULL THEN 'company' ELSE 'department' END AS grain, department_id,
       count(*) AS employees, min(peak) AS min_peak,
       list_sort(list(peak))[(count(*) + 1) // 2] AS median_peak,
       list_sort(list(peak))[(9 * count(*) + 9) // 10] AS p90_peak,
       max(peak) AS max_peak, avg(peak) AS mean_peak
FROM {QUALIFYING_EMPLOYEES} GROUP BY ROLLUP (department_id) HAVING count(*) > 0
"""


def department_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of departments that share employees. The report can run on each independently."""
    return network.department_clusters(read_history(spark, data_dir))


DEPARTMENT_CLUSTERS_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT employee_id, department_id FROM employee_salary),
links AS (
    SELECT DISTINCT a.department_id, b.department_id AS other FROM seen AS a JOIN seen AS b USING (employee_id)),
reached AS (
    SELECT department_id, other FROM links
    UNION SELECT reached.department_id, links.other FROM reached JOIN links ON links.department_id = reached.other),
members AS (SELECT department_id, min(other) AS cluster_id FROM reached GROUP BY department_id)
SELECT department_id, cluster_id, cluster_departments, cluster_employees
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT department_id) AS cluster_departments,
           count(DISTINCT employee_id) AS cluster_employees
    FROM members JOIN seen USING (department_id) GROUP BY cluster_id) USING (cluster_id)
"""


def department_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each department's centrality based on direct and indirect inbound transfers."""
    return network.department_transfer_rank(read_history(spark, data_dir))
