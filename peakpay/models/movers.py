"""Predict the probability that an employee appears in a second department, using only their first record.

Department cardinality is too high for one coefficient each, so departments are target-encoded as the
smoothed log-odds of moving among employees who started there. A logistic regression uses that as an offset
and adds the starting year and salary. Its intercept calibrates the mean prediction to the training move rate.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, greatest, lit, log

from peakpay.functions.periods import pay_year
from peakpay.models.observations import is_held_out
from peakpay.operators.joins import lookup_join
from peakpay.plans.careers import sortable_record
from peakpay.plans.report import qualifies, summarize_employees
from peakpay.sources.folders import publish
from peakpay.sources.parquet import read_parquet, write_parquet
from peakpay.sources.scratch import materialize

#: Maps each lift column (group log-odds of moving minus global log-odds) to its grouping column.
_LIFTS = {"department_lift": "department_id", "year_lift": "start_year"}
_FEATURES = ["year_lift", "log_salary"]
#: Pseudo-count that smooths each group's move rate towards the global rate.
_PRIOR_EMPLOYEES = 20
_FEATURE_DECIMALS = 1
_REGULARIZATION = 1e-3
_MIN_SHARE = 1e-6


def build_first_record_examples(records: DataFrame) -> DataFrame:
    """Build one example per employee, with features from their first record and the ``moved`` label."""
    employees = summarize_employees(records, first=F.min(sortable_record()))
    return employees.select(
        "employee_id", "first.*", (~qualifies()).alias("moved")
    ).select(
        "employee_id",
        "department_id",
        pay_year().alias("start_year"),
        log(greatest("salary", lit(1))).alias("log_salary"),
        "moved",
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model and write it to a new directory as one table per lift and a single-row ``weights`` table."""
    spark = examples.sparkSession
    mover_count, employee_count = examples.agg(count_if("moved"), count("*")).first()
    global_rate = lit(
        min(max(mover_count / max(employee_count, 1), _MIN_SHARE), 1 - _MIN_SHARE)
    )
    smoothed_rate = (count_if("moved") + _PRIOR_EMPLOYEES * global_rate) / (
        count("*") + _PRIOR_EMPLOYEES
    )
    with publish(spark, model_path) as output_dir:
        for lift_col, group_col in _LIFTS.items():
            lifts = examples.groupBy(group_col).agg(
                (_log_odds(smoothed_rate) - _log_odds(global_rate)).alias(lift_col)
            )
            write_parquet(lifts, f"{output_dir}/{lift_col}")
        if 0 < mover_count < employee_count:
            weights = _fit_weights(_with_lifts(examples, output_dir))
        else:
            weights = {
                "intercept": _log_odds(global_rate),
                **dict.fromkeys(_FEATURES, 0.0),
            }
        weights_df = spark.range(1, numPartitions=1).select(
            *(lit(weights[name]).alias(name) for name in weights)
        )
        write_parquet(weights_df, f"{output_dir}/weights")


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``move_probability`` using a saved model. Unseen departments and years get a lift of 0."""
    weights = read_parquet(examples.sparkSession, f"{model_path}/weights").first()
    log_odds = (
        weights.intercept
        + col("department_lift")
        + sum(weights[name] * col(name) for name in _FEATURES)
    )
    probability = 1 / (1 + exp(-log_odds))
    return _with_lifts(examples, model_path).select(
        *examples.columns, probability.alias("move_probability")
    )


def backtest(records: DataFrame, model_path: str) -> DataFrame:
    """Train on employees outside the holdout set, then score all employees with the saved model."""
    examples = materialize(build_first_record_examples(records), "examples").withColumn(
        "held_out", is_held_out()
    )
    train(examples.filter(~col("held_out")), model_path)
    return predict(examples, model_path).select(
        "employee_id",
        col("department_id").alias("first_department_id"),
        "moved",
        "held_out",
        "move_probability",
    )


def _with_lifts(examples: DataFrame, model_path: str) -> DataFrame:
    for lift_col, group_col in _LIFTS.items():
        examples = lookup_join(
            examples,
            read_parquet(examples.sparkSession, f"{model_path}/{lift_col}"),
            [group_col],
            "left",
        )
    return examples.fillna(0.0, list(_LIFTS))


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit on examples aggregated by rounded features, so each iteration scans a small table, not every employee."""
    rounded_features = (
        F.round(name, _FEATURE_DECIMALS).alias(name)
        for name in ("department_lift", "log_salary")
    )
    move_rate = avg(col("moved").cast("double"))
    grid = examples.groupBy(*rounded_features, "year_lift").agg(
        move_rate.alias("label"), count("*").alias("count")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="department_lift",
        weightCol="count",
        regParam=_REGULARIZATION,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = regression.fit(assembler.transform(materialize(grid, "feature-grid")))
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURES, model.coefficients.tolist(), strict=True)),
    }


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
