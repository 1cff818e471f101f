"""Shared helpers for preparing model training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, log, shiftright, size, sort_array

from peakpay.functions.periods import SECONDS_PER_YEAR, has_valid_timestamp
from peakpay.plans.report import qualifying_employees
from peakpay.schemas import RECORD_COLUMNS
from peakpay.sources.scratch import materialize

_HOLDOUT_MODULUS = 5


def filter_paid_records(records: DataFrame) -> DataFrame:
    """Keep records with a valid timestamp and a positive salary, so that time and log salary are defined."""
    return records.filter(has_valid_timestamp() & (col("salary") > 0)).select(
        *RECORD_COLUMNS
    )


def seconds_to_years(seconds: Column) -> Column:
    return seconds / SECONDS_PER_YEAR


def array_median(values: Column) -> Column:
    """Return the lower median of an array, or null if it is empty."""
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def get_positive_peaks(records: DataFrame) -> DataFrame:
    """Materialize the qualifying employees with a positive ``peak`` and add ``log_peak``."""
    peaks = (
        qualifying_employees(records)
        .filter(col("peak") > 0)
        .select("employee_id", "peak")
    )
    return materialize(peaks, "peaks").withColumn("log_peak", log("peak"))


def is_held_out() -> Column:
    """Return whether an employee is in the 20% holdout set, which is used for evaluation and never for training."""
    return col("employee_id") % _HOLDOUT_MODULUS == 0
