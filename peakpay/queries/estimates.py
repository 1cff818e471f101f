"""Queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.operators.sampling import sample_keys
from peakpay.plans import estimates
from peakpay.queries.shared import read_deliveries, read_history
from peakpay.sources.parquet import write_parquet
from peakpay.sources.scratch import new_scratch_path


def headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per department and year, then estimate headcounts at three grains from the sketches alone."""
    sketches = estimates.headcount_sketches(read_history(spark, data_dir))
    return estimates.estimate_headcounts(
        write_parquet(sketches, new_scratch_path(spark, "headcount-sketches"))
    )


def salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly salary quantiles, including the extreme tail, to sanity-check a reported maximum."""
    return estimates.salary_quantiles(read_history(spark, data_dir))


def heavy_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter employee ids (at least 0.1% of records) without computing a count for every employee."""
    return estimates.find_heavy_hitter_employees(
        read_history(spark, data_dir), one_in=1000
    )


HEAVY_EMPLOYEES_SQL = """
SELECT employee_id, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS table_rows
FROM employee_salary GROUP BY employee_id QUALIFY records * 1000 >= table_rows
"""


def screened_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of employees disqualified by their history, then check deliveries against it."""
    exclusion_filter = estimates.write_exclusion_filter(
        read_history(spark, data_dir), new_scratch_path(spark, "exclusions")
    )
    return estimates.screen_deliveries(
        read_deliveries(spark, data_dir), exclusion_filter
    )


def employee_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of employees, keeping all their records so qualification is unaffected."""
    return sample_keys(read_history(spark, data_dir), ["employee_id"], share=0.1)
