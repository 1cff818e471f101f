"""Test the models against exact solutions and, on held-out employees, against simple baselines."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from peakpay.functions.periods import SECONDS_PER_YEAR
from peakpay.models import anomalies, movers, next_salary
from peakpay.models.bands import salary_bands
from peakpay.models.clipping import sigma_clipped_max
from peakpay.models.premium import department_premiums
from peakpay.queries.models import delivery_anomaly_scores
from tests.odd_tables import NEW_YEAR_2020, edge_case_deliveries, edge_case_records
from tests.support import (
    INT_MAX,
    group_by_employee,
    delivered_records,
    is_valid_timestamp,
    reference_peaks,
    collect_sorted,
    salary_records,
    reference_connected_components,
    read_history_records,
)

PEAK_LISTS = {
    "one peak": [500] * 7,
    "three peaks": [1] * 50 + [2, 3],
    "one dominant peak": [40_000] * 300 + [1, 2, 3, 4, 50_000, INT_MAX],
    "nearly equal": [INT_MAX - step for step in range(12)],
    "evenly spread": [round(1000 * 1.003**step) for step in range(503)],
    "hidden extremes": [1000 + step for step in range(100)] + [1300, 9000, 10**8],
    "exactly four deviations": [10] * 16 + [1000],
}


@pytest.fixture(params=["odd_data", "medium_data"])
def records(request):
    return read_history_records(request.getfixturevalue(request.param))


@pytest.fixture(params=["odd_data", "medium_data", *PEAK_LISTS])
def peak_records(request):
    if request.param in PEAK_LISTS:
        return [
            (employee, 1, peak)
            for employee, peak in enumerate(PEAK_LISTS[request.param])
        ]
    return read_history_records(request.getfixturevalue(request.param))


def filter_paid_records(records):
    return sorted(
        {
            record
            for record in records
            if record[2] > 0 and is_valid_timestamp(record[3])
        }
    )


def test_sigma_clipping_matches_reference(spark, peak_records):
    peaks = inliers = [
        peak for peak in reference_peaks(peak_records).values() if peak > 0
    ]
    while True:
        log_peaks = [math.log(peak) for peak in inliers]
        mean, threshold = statistics.mean(log_peaks), 4 * statistics.pstdev(
            log_peaks
        ) * (1 + 1e-12)
        if (
            remaining := [
                peak for peak in inliers if abs(math.log(peak) - mean) <= threshold
            ]
        ) == inliers:
            break
        inliers = remaining
    expected = [(len(inliers), len(peaks) - len(inliers), min(inliers), max(inliers))]
    assert (
        collect_sorted(sigma_clipped_max(salary_records(spark, peak_records)))
        == expected
    )


def test_salary_bands_converge_and_fit_no_worse_than_quantile_bins(spark, peak_records):
    result = (
        salary_bands(salary_records(spark, peak_records)).toPandas().sort_values("peak")
    )
    peaks = {
        employee: peak
        for employee, peak in reference_peaks(peak_records).items()
        if peak > 0
    }
    assert sorted(zip(result["employee_id"], result["peak"], strict=True)) == sorted(
        peaks.items()
    )

    log_peaks = np.log(result["peak"])
    centroids = result.groupby("band")["centre"].first()
    assert list(centroids.index) == list(range(1, min(5, len(set(peaks.values()))) + 1))
    assert centroids.is_monotonic_increasing
    assert (log_peaks.groupby(result["band"]).mean() - centroids).abs().max() <= 0.01
    min_distances = np.abs(log_peaks.to_numpy()[:, None] - centroids.to_numpy()).min(
        axis=1
    )
    assert ((log_peaks - result["centre"]).abs() <= min_distances + 1e-12).all()
    inertia = (
        (log_peaks - log_peaks.groupby(result["band"]).transform("mean")) ** 2
    ).sum()
    assert (
        inertia
        <= sum(
            group.var() * len(group)
            for group in np.array_split(log_peaks.to_numpy(), 5)
        )
        + 1e-12
    )


def test_premiums_match_dense_least_squares_fit(spark, records):
    pdf = pd.DataFrame(
        filter_paid_records(records),
        columns=["employee", "department", "salary", "time"],
    )
    first_department = pdf.groupby("employee")["department"].transform("first")
    base_departments = reference_connected_components(
        zip(pdf["department"], first_department, strict=True)
    )
    design = pd.get_dummies(pdf["department"], dtype=float).assign(
        time=pdf["time"] / SECONDS_PER_YEAR, pay=np.log(pdf["salary"])
    )
    demeaned = design - design.groupby(pdf["employee"]).transform("mean")
    effects = dict(
        zip(
            design.columns,
            np.linalg.lstsq(demeaned.drop(columns="pay"), demeaned["pay"])[0],
            strict=False,
        )
    )
    expected = [
        (
            department,
            base,
            (
                0
                if department == base
                else pytest.approx(effects[department] - effects[base], abs=1e-5)
            ),
        )
        for department, base in sorted(base_departments.items())
    ]
    assert (
        collect_sorted(department_premiums(salary_records(spark, records))) == expected
    )


def test_premiums_handle_identical_timestamps(spark):
    premiums = collect_sorted(
        department_premiums(
            salary_records(spark, [(1, 4, 100), (1, 5, 200), (2, 9, 50)])
        )
    )
    assert premiums == [(4, 4, 0), (5, 4, pytest.approx(math.log(2))), (9, 9, 0)]


def last_two_salaries(records):
    """Map each employee paid at two or more timestamps to (previous salary, latest salary, gap in seconds)."""
    transitions = {}
    for employee, employee_records in group_by_employee(
        filter_paid_records(records)
    ).items():
        max_salary_by_ts = dict(
            sorted((ts, salary) for _, _, salary, ts in employee_records)
        )
        if len(max_salary_by_ts) > 1:
            (previous_ts, previous), (latest_ts, latest) = list(
                max_salary_by_ts.items()
            )[-2:]
            transitions[employee] = previous, latest, latest_ts - previous_ts
    return transitions


def test_next_salary_is_no_worse_than_constant_growth_on_holdout(
    spark, large_data, tmp_path
):
    examples = last_two_salaries(read_history_records(large_data))
    history_df = spark.read.parquet(f"{large_data}/employee_salary.parquet")
    result = collect_sorted(next_salary.backtest(history_df, f"{tmp_path}/model"))
    assert [row[:4] for row in result] == [
        (employee, employee % 5 == 0, *examples[employee][:2]) for employee in examples
    ]

    growth = {
        employee: (math.log(actual / previous), gap)
        for employee, (previous, actual, gap) in examples.items()
    }
    rate = statistics.median(
        change / gap for employee, (change, gap) in growth.items() if employee % 5
    )
    baseline_errors = [
        abs(change - rate * gap)
        for employee, (change, gap) in growth.items()
        if employee % 5 == 0
    ]
    model_errors = [
        abs(math.log(predicted / actual))
        for _, held_out, _, actual, predicted in result
        if held_out
    ]
    assert statistics.median(model_errors) <= statistics.median(baseline_errors)


def test_examples_cover_all_transitions_and_detect_outliers_from_all_prior_salaries(
    spark, any_limits
):
    careers = {2001: [100] * 9 + [1000, 7], 2002: [900] + [100] * 8 + [1000, 7]}
    records = edge_case_records() + [
        (e, 1, pay, n)
        for e, career in careers.items()
        for n, pay in enumerate(career, 1)
    ]
    expected = []
    for employee, employee_records in group_by_employee(
        filter_paid_records(records)
    ).items():
        pay = list(
            dict(sorted((ts, salary) for _, _, salary, ts in employee_records)).values()
        )
        for n in range(1, len(pay)):
            *earlier, previous = pay[:n]
            is_outlier = n > 2 and (
                previous > 5 * max(earlier) or 5 * previous < min(earlier)
            )
            expected.append(
                (
                    employee,
                    previous,
                    pay[n],
                    earlier[-1] if is_outlier else previous,
                    n == len(pay) - 1,
                )
            )
    examples_df = next_salary.build_salary_examples(salary_records(spark, records))
    actual = collect_sorted(
        examples_df,
        "employee_id",
        "previous_salary",
        "actual_salary",
        "trusted_salary",
        "is_latest",
    )
    assert actual == sorted(expected)
    assert {(2001, 1000, 7, 100, True), (2002, 1000, 7, 1000, True)} <= set(actual)


def test_predicted_growth_uses_older_salary_transitions(spark, tmp_path):
    pay = [1000 * 2**year for year in range(12)] + [1000 * 2**11] * 5
    df = salary_records(
        spark,
        [(1, 1, salary, year * SECONDS_PER_YEAR) for year, salary in enumerate(pay, 1)],
    )
    assert next_salary.backtest(
        df, f"{tmp_path}/model"
    ).first().predicted_salary == pytest.approx(2 * pay[-1])


def test_holdout_salaries_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(model_name, latest_salary):
        df = salary_records(
            spark,
            [
                *edge_case_records(),
                (1000, 1, 100, 1),
                (1000, 1, latest_salary, NEW_YEAR_2020),
            ],
        )
        return dict(
            collect_sorted(
                next_salary.backtest(df, f"{tmp_path}/{model_name}"),
                "employee_id",
                "predicted_salary",
            )
        )

    predictions = get_predictions("low", 1)
    assert predictions == get_predictions("high", INT_MAX)
    assert predictions.keys() == last_two_salaries(edge_case_records()).keys() | {1000}
    assert all(0 < predicted < math.inf for predicted in predictions.values())


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_move_probabilities_are_calibrated_and_no_worse_than_department_rates(
    spark, large_data, tmp_path
):
    history_df = spark.read.parquet(f"{large_data}/employee_salary.parquet")
    result = movers.backtest(history_df, f"{tmp_path}/model").toPandas()
    training = result[~result["held_out"]]
    held_out = result[result["held_out"]]
    assert training["move_probability"].mean() == pytest.approx(
        training["moved"].mean(), abs=0.005
    )
    move_rates = training.groupby("first_department_id")["moved"].mean()
    baseline = (
        held_out["first_department_id"].map(move_rates).fillna(training["moved"].mean())
    )
    labels = held_out["moved"]
    assert area_under_curve(held_out["move_probability"], labels) >= area_under_curve(
        baseline, labels
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(edge_case_records(), id="odd rows"),
        pytest.param(
            [(1, 1, 10, 1), (5, 1, 10, 1), (5, 2, 10, 2)], id="no mover to learn from"
        ),
        pytest.param([(5, 1, 10, 1)], id="nobody to learn from"),
        pytest.param(
            [(1, 1, 10, 1), (1, 2, 10, 2), (2, 1, 10, 1)], id="identical starters"
        ),
        pytest.param(
            [(1, 1, 10, 1), (1, 2, 10, 2), (2, 3, 99, NEW_YEAR_2020)],
            id="perfectly separable",
        ),
    ],
)
def test_predicts_move_probability_for_every_employee_from_first_record(
    spark, tmp_path, rows
):
    result = collect_sorted(
        movers.backtest(salary_records(spark, rows), f"{tmp_path}/model")
    )
    expected = [
        (
            employee,
            min(history, key=lambda row: (row[3], row[1]))[1],
            len({row[1] for row in history}) > 1,
            employee % 5 == 0,
        )
        for employee, history in sorted(group_by_employee(rows).items())
    ]
    assert [row[:4] for row in result] == expected
    assert all(0 <= row[4] <= 1 for row in result)
    residuals = [
        probability - moved
        for _, _, moved, held_out, probability in result
        if not held_out
    ]
    assert abs(sum(residuals)) <= 0.01 * len(residuals)


def test_anomaly_scores_flag_only_data_entry_errors(spark, tmp_path):
    rng = random.Random(0)
    base_salaries = {
        employee: 30_000 * (1 + employee % 4) * rng.lognormvariate(0, 0.2)
        for employee in range(400)
    }

    def make_record(employee, years, error_factor=1):
        salary = (
            base_salaries[employee]
            * 1.05**years
            * rng.lognormvariate(0, 0.02)
            * error_factor
        )
        return (
            employee,
            employee % 4,
            round(salary),
            NEW_YEAR_2020 + years * SECONDS_PER_YEAR,
        )

    # Inject synthetic data entry errors: salaries entered as monthly amounts, with an extra zero or in cents.
    history = [
        make_record(e, years, 100 if (e + years) % 41 == 0 else 1)
        for e in base_salaries
        for years in range(6)
    ]
    error_factors = {
        employee: rng.choice([1 / 12, 10, 100])
        for employee in rng.sample(sorted(base_salaries), 30)
    }
    delivery_rows = [
        (1, *make_record(employee, 8, error_factors.get(employee, 1)))
        for employee in base_salaries
    ]
    delivery_rows += [
        (2, 900, *make_record(3, 8)[1:]),
        (2, 901, 77, *make_record(1, 8)[2:]),
    ]

    anomalies.train(salary_records(spark, history), f"{tmp_path}/model")
    deliveries_df = delivered_records(spark, delivery_rows).withColumn(
        "arrived_at", timestamp_seconds("timpestamp")
    )
    scored = (
        anomalies.score(deliveries_df, f"{tmp_path}/model")
        .toPandas()
        .set_index("employee_id")
    )
    assert set(scored.index[scored["is_anomaly"]]) == set(error_factors)
    assert list(scored.loc[[0, 900, 901], "basis"]) == [
        "employee",
        "department",
        "company",
    ]
    expected_salaries = {
        employee: base_salary * 1.05**8
        for employee, base_salary in base_salaries.items()
    }
    assert scored.loc[
        list(base_salaries), "expected_salary"
    ].to_dict() == pytest.approx(expected_salaries, rel=0.08)


def test_late_record_is_scored_against_salary_at_event_time(spark, tmp_path):
    months = [NEW_YEAR_2020 + SECONDS_PER_YEAR * (2 * n + 1) // 24 for n in range(36)]
    history = [(1, 1, 50_000 if n < 29 else 100_000, ts) for n, ts in enumerate(months)]
    anomalies.train(salary_records(spark, history), f"{tmp_path}/model")
    delivery_rows = [
        (n, 1, 1, salary, months[n] + 60)
        for n in (10, 33)
        for salary in (50_000, 100_000)
    ]
    deliveries_df = delivered_records(spark, delivery_rows).withColumn(
        "arrived_at", timestamp_seconds(lit(months[-1]))
    )
    scored = collect_sorted(
        anomalies.score(deliveries_df, f"{tmp_path}/model"),
        "delivery_id",
        "salary",
        "is_anomaly",
    )
    assert scored == [
        (10, 50_000, False),
        (10, 100_000, True),
        (33, 50_000, True),
        (33, 100_000, False),
    ]


def test_anomaly_score_is_finite_for_every_non_null_salary(
    spark, odd_data, tight_limits
):
    scores = collect_sorted(
        delivery_anomaly_scores(spark, odd_data), "salary", "anomaly_score"
    )
    assert len(scores) == len(edge_case_deliveries())
    assert all(
        score is None if salary is None else 0 <= score < math.inf
        for salary, score in scores
    )
