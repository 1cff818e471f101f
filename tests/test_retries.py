"""Test that retrying a partially completed task does not lose, duplicate or double-count rows."""

import pytest
from pyspark import TaskContext

from peakpay.operators.joins import lookup_join
from peakpay.plans.careers import department_stints
from peakpay.plans.ingest import load_files, load_with_quarantine
from peakpay.queries.shared import read_history, read_table
from tests.support import collect_sorted


@pytest.fixture
def flaky(configure):
    """Return a DataFrame transform that fails each task's first attempt after it emits one batch."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    return lambda df: df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    "load",
    [
        load_files,
        lambda lines_df, target: load_with_quarantine(
            lines_df, target, f"{target}-quarantine"
        ),
    ],
    ids=["by file", "by line"],
)
def test_loads_are_unaffected_by_task_retries(spark, odd_data, tmp_path, flaky, load):
    lines_df = read_table(spark, odd_data, "salary_lines")
    retried = load(flaky(lines_df), f"{tmp_path}/retried")
    baseline = load(lines_df, f"{tmp_path}/undisturbed")
    assert collect_sorted(retried.records) == collect_sorted(baseline.records)
    assert collect_sorted(retried.rejected) == collect_sorted(baseline.rejected)


def test_skew_aware_joins_and_windows_are_unaffected_by_task_retries(
    spark, odd_data, tight_limits, flaky
):
    history_df = read_history(spark, odd_data)
    employees_df = history_df.select("employee_id").distinct()
    assert collect_sorted(
        lookup_join(flaky(history_df), employees_df, ["employee_id"])
    ) == collect_sorted(history_df)
    assert collect_sorted(department_stints(flaky(history_df))) == collect_sorted(
        department_stints(history_df)
    )
