"""Anomaly scoring of delivered salaries relative to their employee, department and time.

Expected log salary is a baseline *level* plus company-wide growth. The model stores a level for every month
in which an employee was paid, so a late-arriving record is compared with pay at its event time. Two estimates
are combined by precision weighting: the employee's level around that time, downweighted the more distant it is
and if it comes from another department, and the department's typical pay. The history is as dirty as the
deliveries, so all estimates use medians for robustness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    log,
    percentile_approx,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_seconds,
    when,
)

from peakpay.functions.periods import has_valid_timestamp, month_number
from peakpay.models.observations import (
    array_median,
    seconds_to_years,
    filter_paid_records,
)
from peakpay.operators.joins import lookup_join
from peakpay.schemas import RECORD_COLUMNS
from peakpay.sources.folders import publish
from peakpay.sources.parquet import read_parquet, write_parquet
from peakpay.sources.scratch import temporary_scratch

_POSTING_KEYS = ["employee_id", "department_id"]
#: Window size of the rolling median over an employee's months. It ignores one-off errors but tracks lasting changes.
_SMOOTHING_MONTHS = 5
#: Growth is estimated from employees whose records span at least this many years.
_MIN_GROWTH_YEARS = 1.0
#: Weight, in employees, of the prior that shrinks a department's level towards the company level.
_PRIOR_EMPLOYEES = 3
#: Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SPREAD = 1.4826
#: Lower bound on every spread, so that perfectly regular pay does not make every raise an anomaly.
_MIN_SPREAD = 0.03
#: Lower bound on the spread between employees, so a few similar colleagues never outweigh an employee's own history.
_MIN_LEVEL_SPREAD = 0.2


def train(history: DataFrame, model_path: str) -> None:
    """Fit the model on all paid records and write ``postings``, ``employees``, ``departments`` and ``company``.

    The first two tables hold employee timelines, per department and across departments respectively. A timeline has
    one entry per calendar month, which bounds its size even for a shared account with many records.
    """
    spark = history.sparkSession
    with publish(spark, model_path) as output_dir, temporary_scratch(
        spark, "monthly-pay"
    ) as scratch:
        monthly_pay = write_parquet(_aggregate_monthly_pay(history), scratch)
        growth = _estimate_yearly_growth(monthly_pay)
        monthly_pay = monthly_pay.withColumn(
            "level", col("log_salary") - growth * col("time")
        )
        postings = write_parquet(
            _build_timelines(monthly_pay, *_POSTING_KEYS), f"{output_dir}/postings"
        )
        primary_posting = F.max(
            struct("records", "level", "time", "department_id")
        ).alias("busiest")
        primary_pay = (
            monthly_pay.groupBy("employee_id", "month")
            .agg(primary_posting)
            .select("employee_id", "busiest.*")
        )
        employees = write_parquet(
            _build_timelines(primary_pay, "employee_id"), f"{output_dir}/employees"
        )

        levels = postings.select(
            "department_id", array_median(col("timeline.level")).alias("level")
        )
        aggregates = _median("level").alias("department_level"), count("*").alias(
            "staff"
        )
        write_parquet(
            levels.groupBy("department_id").agg(*aggregates),
            f"{output_dir}/departments",
        )
        quartiles = percentile_approx("level", [0.25, 0.75])
        company = levels.unionByName(
            _get_monthly_changes(employees), allowMissingColumns=True
        ).agg(
            lit(growth).alias("growth"),
            _median("level").alias("level"),
            _mad_to_spread((quartiles[1] - quartiles[0]) / 2).alias("level_spread"),
            _mad_to_spread(_median(when(~col("moved"), col("step")))).alias(
                "step_spread"
            ),
            _mad_to_spread(_median(when(col("moved"), col("step")))).alias(
                "move_spread"
            ),
        )
        write_parquet(company, f"{output_dir}/company")


def score(deliveries: DataFrame, model_path: str, threshold: float = 6.0) -> DataFrame:
    """Return every delivered record with its ``expected_salary``, ``anomaly_score`` and ``is_anomaly``.

    The score is the distance from the expected salary in standard deviations, and ``basis`` is the most
    specific baseline available: ``employee``, ``department`` or ``company``. A salary of 0 or less is treated
    as 1, a null salary gets a null score, and a record without a valid timestamp uses its arrival time.
    """
    company, departments, postings, employees = (
        read_parquet(deliveries.sparkSession, f"{model_path}/{table}")
        for table in ("company", "departments", "postings", "employees")
    )
    company = company.first()
    event_seconds = when(has_valid_timestamp(), col("timpestamp")).otherwise(
        unix_seconds("arrived_at")
    )
    records = deliveries.select(
        "delivery_id", *RECORD_COLUMNS, seconds_to_years(event_seconds).alias("time")
    )
    records = _with_own_level(
        lookup_join(records, departments, ["department_id"], "left"),
        postings,
        employees,
    )

    headcount = col("staff")
    company_level = lit(company.level).cast("double")
    department_level = (
        headcount * col("department_level") + _PRIOR_EMPLOYEES * company_level
    ) / (headcount + _PRIOR_EMPLOYEES)
    group_level = coalesce(department_level, company_level)
    group_precision = max(company.level_spread, _MIN_LEVEL_SPREAD) ** -2

    drift_variance = greatest("own_spread", lit(company.step_spread)) ** 2 * (
        1 + col("years_off")
    )
    transfer_variance = when(
        col("is_new_department"), company.move_spread**2
    ).otherwise(0.0)
    employee_precision = coalesce(1 / (drift_variance + transfer_variance), lit(0.0))
    precision = employee_precision + group_precision
    level = (
        employee_precision * coalesce("own_level", group_level)
        + group_precision * group_level
    ) / precision

    expected = level + company.growth * col("time")
    observed = log(when(col("salary") < 1, 1).otherwise(col("salary")))
    basis = when(col("own_level").isNotNull(), "employee").when(
        headcount.isNotNull(), "department"
    )
    return records.select(
        "delivery_id",
        *RECORD_COLUMNS,
        basis.otherwise("company").alias("basis"),
        exp(expected).alias("expected_salary"),
        (F.abs(observed - expected) * sqrt(precision)).alias("anomaly_score"),
    ).withColumn("is_anomaly", col("anomaly_score") > threshold)


def _aggregate_monthly_pay(history: DataFrame) -> DataFrame:
    monthly_groups = filter_paid_records(history).groupBy(
        *_POSTING_KEYS, month_number().alias("month")
    )
    return monthly_groups.agg(
        log(_median("salary")).alias("log_salary"),
        seconds_to_years(avg("timpestamp")).alias("time"),
        count("*").alias("records"),
    )


def _estimate_yearly_growth(monthly_pay: DataFrame) -> float:
    rate = when(
        F.max("time") - F.min("time") >= _MIN_GROWTH_YEARS,
        regr_slope("log_salary", "time"),
    )
    return (
        monthly_pay.groupBy("employee_id")
        .agg(rate.alias("rate"))
        .agg(_median("rate"))
        .first()[0]
        or 0.0
    )


def _build_timelines(monthly_pay: DataFrame, *keys: str) -> DataFrame:
    timeline = sort_array(collect_list(struct("time", "level", "department_id")))
    return monthly_pay.groupBy(*keys).agg(timeline.alias("timeline"))


def _get_monthly_changes(timelines: DataFrame) -> DataFrame:
    """Return the absolute level change (``step``) and transfer flag (``moved``) between consecutive paid months."""

    def compute_change(month: Column, index: Column) -> Column:
        previous = get("timeline", index - 1)
        is_transfer = month["department_id"] != previous["department_id"]
        return struct(
            F.abs(month["level"] - previous["level"]).alias("step"),
            is_transfer.alias("moved"),
        )

    return timelines.select(inline_outer(transform("timeline", compute_change)))


def _with_own_level(
    records: DataFrame, postings: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add the employee's ``own_level`` and ``own_spread`` at each record's time, preferring same-department history."""

    def with_distance(month: Column) -> Column:
        return struct(
            F.abs(month["time"] - col("time")).alias("years_off"),
            month["level"].alias("level"),
        )

    records = lookup_join(
        records,
        postings.withColumnRenamed("timeline", "in_department"),
        _POSTING_KEYS,
        "left",
    )
    months_by_distance = sort_array(
        transform(coalesce("in_department", "timeline"), with_distance)
    )
    deviations = transform(
        "around.level", lambda level: F.abs(level - col("own_level"))
    )
    return (
        lookup_join(records, employees, ["employee_id"], "left")
        .withColumn("around", F.slice(months_by_distance, 1, _SMOOTHING_MONTHS))
        .withColumn("own_level", array_median(col("around.level")))
        .withColumn("own_spread", _mad_to_spread(array_median(deviations)))
        .withColumn("years_off", get("around.years_off", 0))
        .withColumn(
            "is_new_department", isnull("in_department") & isnotnull("department_id")
        )
    )


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5, 1000)


def _mad_to_spread(median_deviation: Column) -> Column:
    return greatest(_MAD_TO_SPREAD * median_deviation, lit(_MIN_SPREAD))
