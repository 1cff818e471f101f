"""Estimate a plausible maximum salary by sigma clipping outliers, such as salaries entered in cents."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_pop, when

from peakpay.models.observations import get_positive_peaks

#: Prevents floating-point error from discarding a value that lies exactly on the clipping bound.
_LIMIT_SLACK = 1 + 1e-10


def sigma_clipped_max(records: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Return one row of ``kept, discarded, min_salary, max_salary``, or no rows if no employee has a positive peak.

    Each pass discards employees whose log peak is more than ``deviations`` standard deviations from the
    mean of the remaining employees, until no outliers are left. The remaining peaks always form a single
    interval, so each pass is one filtered aggregation and no data is rewritten.
    """
    if deviations < 1:
        raise ValueError(
            f"Fewer than one deviation could discard everyone; got {deviations}"
        )
    peaks = get_positive_peaks(records)
    log_peak = col("log_peak")
    lower_bound, upper_bound = -math.inf, math.inf
    while True:
        remaining = peaks.filter(log_peak.between(lower_bound, upper_bound))
        mean, stddev, min_value, max_value = remaining.agg(
            avg(log_peak), stddev_pop(log_peak), F.min(log_peak), F.max(log_peak)
        ).first()
        if min_value == max_value:
            break
        max_distance = deviations * stddev * _LIMIT_SLACK
        if mean - max_distance <= min_value and max_value <= mean + max_distance:
            break
        lower_bound = max(lower_bound, mean - max_distance)
        upper_bound = min(upper_bound, mean + max_distance)
    inlier_peak = when(log_peak.between(lower_bound, upper_bound), col("peak"))
    return peaks.agg(
        count(inlier_peak).alias("kept"),
        count_if(inlier_peak.isNull()).alias("discarded"),
        F.min(inlier_peak).alias("min_salary"),
        F.max(inlier_peak).alias("max_salary"),
    ).filter(col("kept") > 0)
