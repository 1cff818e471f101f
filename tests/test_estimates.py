"""Tests that compare sketches and samples against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from peakpay.operators.sampling import sample_keys
from peakpay.operators.sketches import (
    build_bloom_filter,
    find_heavy_hitters,
    probe_bloom_filter,
)
from peakpay.plans.estimates import PER_MILLE, estimate_headcounts, headcount_sketches
from peakpay.queries import estimates
from tests.support import (
    group_by_employee,
    create_df,
    reference_peaks,
    collect_sorted,
    run_sql,
    salary_records,
    read_history_records,
    get_pay_year,
)


@pytest.fixture(params=["odd_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_headcounts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for employee, department, _, timestamp in read_history_records(data_dir):
        for group in (
            ("department", department),
            ("year", get_pay_year(timestamp)),
            ("company", 0),
        ):
            groups[group].append(employee)
    expected = [
        (*group, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for group, ids in groups.items()
    ]
    assert collect_sorted(estimates.headcounts(spark, data_dir)) == sorted(expected)


def test_sketches_from_separate_tables_can_be_merged(spark):
    left_df, right_df = (
        headcount_sketches(salary_records(spark, [(n, 1, 1) for n in ids]))
        for ids in ([1, 2], [2, 3])
    )
    assert ("company", 0, 4, 3) in collect_sorted(
        estimate_headcounts(left_df.union(right_df))
    )


def test_quantiles_are_observed_salaries_within_rank_error_bound(spark, data_dir):
    salaries_by_year = defaultdict(list)
    for _, _, salary, timestamp in sorted(
        read_history_records(data_dir), key=lambda record: record[2]
    ):
        salaries_by_year[get_pay_year(timestamp)].append(salary)
    quantiles = collect_sorted(estimates.salary_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (year, p, len(salaries_by_year[year]))
        for year in sorted(salaries_by_year)
        for p in PER_MILLE
    ]
    for year, per_mille, count, salary in quantiles:
        below = bisect_left(salaries_by_year[year], salary)
        at_or_below = bisect_right(salaries_by_year[year], salary)
        assert below < at_or_below
        assert (
            below <= (per_mille + 0.5) / 1000 * count + 1
            and at_or_below >= (per_mille - 0.5) / 1000 * count - 1
        )


def test_heavy_hitter_threshold_is_inclusive(spark):
    keys = ["at"] * 10 + ["under"] * 9 + [None] * 11 + [str(i) for i in range(70)]
    assert collect_sorted(
        find_heavy_hitters(create_df(spark, zip(keys), "key string"), ["key"], 10)
    ) == [(None, 11, 100), ("at", 10, 100)]


def test_screening_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    records = read_history_records(data_dir)
    excluded_ids = group_by_employee(records).keys() - reference_peaks(records).keys()
    deliveries = run_sql(
        data_dir,
        "SELECT employee_id FROM salary_deliveries WHERE employee_id IS NOT NULL",
    )
    screened_rows = collect_sorted(estimates.screened_employees(spark, data_dir))
    assert [row[:2] for row in screened_rows] == sorted(
        Counter(deliveries["employee_id"].to_pylist()).items()
    )
    assert all(
        flagged for employee, _, flagged in screened_rows if employee in excluded_ids
    )
    non_excluded_flags = [
        flagged
        for employee, _, flagged in screened_rows
        if employee not in excluded_ids
    ]
    assert sum(non_excluded_flags) <= 0.02 * len(non_excluded_flags) + 5


def test_bloom_filter_works_above_broadcast_limit(spark, tight_limits):
    bloom = build_bloom_filter(
        spark.range(0, 40_000, 2).select(col("id").cast("int")), "id"
    )
    hits = {
        key
        for key, found in collect_sorted(
            probe_bloom_filter(spark.range(40_000), bloom, "id", "found")
        )
        if found
    }
    assert hits >= set(range(0, 40_000, 2))
    assert len(hits) < 20_000 * 1.01


def test_sample_keeps_all_rows_for_ten_percent_of_each_cohort(spark, data_dir):
    records = read_history_records(data_dir)
    sample = collect_sorted(estimates.employee_sample(spark, data_dir))
    all_ids = sorted(group_by_employee(records))
    sampled_ids = set(group_by_employee(sample))
    assert sample == [record for record in records if record[0] in sampled_ids]
    for cohort in (all_ids, all_ids[: len(all_ids) // 2], reference_peaks(records)):
        assert abs(
            len(sampled_ids.intersection(cohort)) - len(cohort) / 10
        ) <= 1 + 1.5 * math.sqrt(len(cohort))


def test_key_sampling_is_independent_of_other_keys(spark):
    full_sample_df = sample_keys(spark.range(1000), ["id"], 0.1)
    subset_sample_df = sample_keys(spark.range(500).repartition(3), ["id"], 0.1)
    assert collect_sorted(subset_sample_df) == collect_sorted(
        full_sample_df.filter("id < 500")
    )
