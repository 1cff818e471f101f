"""Predict an employee's next salary from their salary history, as a plausibility check on new records.

Pay grows through occasional raises, so the typical growth rate depends on the time since the last record
and on whether that record was a raise. The model is the median growth rate for each such segment, over all
consecutive salary pairs of the training employees. Medians make it robust to data entry errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    when,
)

from peakpay.functions.periods import SECONDS_PER_DAY
from peakpay.models.observations import (
    seconds_to_years,
    is_held_out,
    filter_paid_records,
)
from peakpay.operators.ordered import (
    PRECEDING_ROWS,
    WHOLE_GROUP,
    OrderedGroups,
    running_count,
    running_max,
)
from peakpay.sources.parquet import write_parquet
from peakpay.sources.scratch import materialize

_SEGMENT_COLUMNS = ["gap_class", "last_step"]
#: Segments with fewer training examples fall back to the global rate.
_MIN_EXAMPLES = 100
#: A salary above or below all earlier ones by more than this factor is an outlier, given enough earlier records.
_OUTLIER_FACTOR = 5
_MIN_SUPPORTING_RECORDS = 2
#: Keeps predictions finite when a rate observed over seconds is extrapolated over years.
_MAX_LOG_GROWTH = 50


def build_salary_examples(records: DataFrame) -> DataFrame:
    """Build one example per paid timestamp after an employee's first, with ``actual_salary`` and history features.

    Each timestamp uses its maximum salary. ``trusted_salary`` is the previous salary or, if that was an
    outlier, the one before it.
    """
    salaries = (
        filter_paid_records(records)
        .groupBy("employee_id", "timpestamp")
        .agg(F.max("salary").alias("salary"))
    )
    salary = col("salary")
    previous_salary = col("previous.salary")
    is_outlier = (salary / col("highest") > _OUTLIER_FACTOR) | (
        -col("lowest_negated") / salary > _OUTLIER_FACTOR
    )
    features = struct(
        "timpestamp",
        when(
            (col("witnesses") >= _MIN_SUPPORTING_RECORDS) & is_outlier, previous_salary
        )
        .otherwise(salary)
        .alias("trusted_salary"),
        when(salary > previous_salary, "raise")
        .otherwise("no raise")
        .alias("last_step"),
    )
    histories = (
        OrderedGroups.of(
            materialize(salaries, "moments"), "employee_id", ["timpestamp", "salary"]
        )
        .with_previous()
        .annotate(
            highest=running_max(salary, PRECEDING_ROWS),
            lowest_negated=running_max(-salary, PRECEDING_ROWS),
            witnesses=running_count(PRECEDING_ROWS),
        )
        .annotate(
            known=running_max(features, PRECEDING_ROWS),
            latest=running_max("timpestamp", WHOLE_GROUP),
        )
    )
    gap_seconds = col("timpestamp") - col("previous.timpestamp")
    return histories.rows.filter(previous_salary.isNotNull()).select(
        "employee_id",
        previous_salary.alias("previous_salary"),
        salary.alias("actual_salary"),
        "known.trusted_salary",
        seconds_to_years(gap_seconds).alias("gap_years"),
        floor(2 * log2(1 + gap_seconds / SECONDS_PER_DAY)).alias("gap_class"),
        "known.last_step",
        (col("timpestamp") == col("latest")).alias("is_latest"),
    )


def train(examples: DataFrame, model_path: str) -> DataFrame:
    """Fit, write and return the model: an annual log growth ``rate`` per segment, plus a global rate.

    There are fewer than 70 segments, since a gap is at most 130 years.
    """
    rate = log(col("actual_salary") / col("trusted_salary")) / col("gap_years")
    rates = examples.groupingSets([_SEGMENT_COLUMNS, []], *_SEGMENT_COLUMNS).agg(
        percentile_approx(rate, 0.5).alias("rate"), count("*").alias("examples")
    )
    return write_parquet(
        rates.filter(col("gap_class").isNull() | (col("examples") >= _MIN_EXAMPLES)),
        model_path,
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_salary``, computed without using the actual salary."""
    global_rate = model.filter(col("gap_class").isNull()).select("rate").scalar()
    log_growth = coalesce("rate", global_rate, lit(0.0)) * col("gap_years")
    clamped_growth = least(
        greatest(log_growth, lit(-_MAX_LOG_GROWTH)), lit(_MAX_LOG_GROWTH)
    )
    joined = examples.join(broadcast(model), _SEGMENT_COLUMNS, "left")
    return joined.select(
        *examples.columns,
        (col("trusted_salary") * exp(clamped_growth)).alias("predicted_salary")
    )


def backtest(records: DataFrame, model_path: str) -> DataFrame:
    """Train on employees outside the holdout set, then predict each employee's latest salary with the saved model."""
    examples = materialize(build_salary_examples(records), "examples").withColumn(
        "held_out", is_held_out()
    )
    model = train(examples.filter(~col("held_out")), model_path)
    return predict(examples.filter("is_latest"), model).select(
        "employee_id",
        "held_out",
        "previous_salary",
        "actual_salary",
        "predicted_salary",
    )
