"""Ranks and exact quantiles of qualifying employees' peak salaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, row_number, when

from peakpay.operators.joins import lookup_join
from peakpay.operators.ordered import cumulative_counts
from peakpay.plans.report import qualifying_employees
from peakpay.sources.scratch import materialize

#: Sentinel group id for the whole company, outside the 32-bit range of department ids.
_COMPANY_GROUP_ID = 1 << 32


def top_earners(records: DataFrame, places: int = 3) -> DataFrame:
    """Return the highest-paid qualifying employees in each department, breaking ties by lowest employee id.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``places`` rows per department, regardless of department size.
    """
    rank_window = Window.partitionBy("department_id").orderBy(
        desc("peak"), "employee_id"
    )
    ranked = qualifying_employees(records).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= places).select(
        "department_id", "place", "employee_id", "peak"
    )


def salary_ranking(records: DataFrame) -> DataFrame:
    """Rank qualifying employees by peak salary within the company and their department. Ties share a rank.

    Ranks are computed over distinct peak salaries and then joined back to the employees.
    """
    employees = materialize(qualifying_employees(records), "employees")
    counts = materialize(_cumulative_peak_counts(employees), "peak-counts")
    rank = col("group_size") - col("at_or_below") + 1
    company_ranks = counts.filter(_is_company()).select(
        "peak",
        rank.alias("company_rank"),
        (col("at_or_below") / col("group_size")).alias("share_at_or_below"),
    )
    department_ranks = counts.filter(~_is_company()).select(
        _department_id(), "peak", rank.alias("department_rank")
    )
    return lookup_join(
        lookup_join(employees, company_ranks, ["peak"]),
        department_ranks,
        ["department_id", "peak"],
    ).select(
        "employee_id",
        "department_id",
        "peak",
        "company_rank",
        "department_rank",
        "share_at_or_below",
    )


def salary_distribution(records: DataFrame) -> DataFrame:
    """Summarize qualifying peak salaries per department and company-wide. Quantiles are exact, not interpolated."""

    def quantile(percent: int) -> Column:
        return F.min(
            when(col("at_or_below") * 100 >= col("group_size") * percent, col("peak"))
        )

    employees = materialize(qualifying_employees(records).drop("employee_id"), "peaks")
    return (
        _cumulative_peak_counts(employees)
        .groupBy(
            when(_is_company(), "company").otherwise("department").alias("grain"),
            _department_id(),
        )
        .agg(
            F.sum("count").alias("employees"),
            F.min("peak").alias("min_peak"),
            quantile(50).alias("median_peak"),
            quantile(90).alias("p90_peak"),
            F.max("peak").alias("max_peak"),
            (F.sum(col("peak") * col("count")) / F.sum("count")).alias("mean_peak"),
        )
    )


def _cumulative_peak_counts(employees: DataFrame) -> DataFrame:
    """Return the cumulative histogram of peak salaries per ``group``: each department and the whole company."""
    group_ids = array(col("department_id").cast("long"), lit(_COMPANY_GROUP_ID))
    return cumulative_counts(
        employees.select(explode(group_ids).alias("group"), "peak"), "group", "peak"
    )


def _is_company() -> Column:
    return col("group") == _COMPANY_GROUP_ID


def _department_id() -> Column:
    return when(~_is_company(), col("group")).cast("int").alias("department_id")
