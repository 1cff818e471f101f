"""Models fitted on the salary history."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.models import (
    anomalies,
    bands,
    clipping,
    movers,
    next_salary,
    premium,
    trend,
)
from peakpay.queries.shared import (
    HAS_VALID_TIMESTAMP,
    RECORD_COLUMNS_SQL,
    read_deliveries,
    read_history,
)
from peakpay.sources.scratch import new_scratch_path


def clipped_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum salary after removing outlier employees by iterative sigma clipping."""
    return clipping.sigma_clipped_max(read_history(spark, data_dir), deviations=4)


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five salary bands on single-department employees and assign each employee to a band."""
    return bands.salary_bands(read_history(spark, data_dir), bands=5)


def salary_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual log-salary growth and geometric mean salary per department."""
    return trend.salary_trends(read_history(spark, data_dir))


SALARY_TRENDS_SQL = f"""
SELECT department_id, count(*) AS records,
       CASE WHEN count(DISTINCT timpestamp) = 1 THEN NULL WHEN count(DISTINCT salary) = 1 THEN 0
            ELSE regr_slope(ln(salary), timpestamp) * 31557600 END AS log_growth,
       exp(avg(ln(salary))) AS typical_salary
FROM (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM employee_salary WHERE {HAS_VALID_TIMESTAMP} AND salary > 0) GROUP BY department_id
"""


def department_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's pay premium, controlling for employee effects and overall salary growth."""
    return premium.department_premiums(read_history(spark, data_dir))


def next_salary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-salary model, then predict each employee's latest salary from their earlier records."""
    return next_salary.backtest(
        read_history(spark, data_dir), new_scratch_path(spark, "next-salary-model")
    )


def move_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of disqualifying department transfers, then score every employee."""
    return movers.backtest(
        read_history(spark, data_dir), new_scratch_path(spark, "mover-model")
    )


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a salary anomaly detection model, then score each delivered record."""
    model_path = new_scratch_path(spark, "anomaly-model")
    anomalies.train(read_history(spark, data_dir), model_path)
    return anomalies.score(read_deliveries(spark, data_dir), model_path)
