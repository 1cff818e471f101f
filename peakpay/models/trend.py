"""Estimate annual salary growth per department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, exp, log, regr_slope, when

from peakpay.functions.periods import SECONDS_PER_YEAR
from peakpay.models.observations import filter_paid_records


def salary_trends(records: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log salary on time per department, using deduplicated paid records.

    ``log_growth`` is the slope per year, or null if all records have the same timestamp. ``typical_salary`` is
    the fitted salary at the mean time, which equals the geometric mean.
    """
    log_salary = log("salary")
    # Seconds are exact as doubles while years are not, so the slope is scaled after the fit.
    slope = regr_slope(log_salary, "timpestamp") * SECONDS_PER_YEAR
    log_growth = (
        when(F.min("timpestamp") == F.max("timpestamp"), None)
        .when(F.min("salary") == F.max("salary"), 0.0)
        .otherwise(slope)
    )
    return (
        filter_paid_records(records)
        .distinct()
        .groupBy("department_id")
        .agg(
            count("*").alias("records"),
            log_growth.alias("log_growth"),
            exp(avg(log_salary)).alias("typical_salary"),
        )
    )
