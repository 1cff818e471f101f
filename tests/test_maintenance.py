"""Tests that table maintenance is idempotent and matches a full recomputation."""

import pytest

from peakpay.limits import BUCKET_ROWS
from peakpay.plans.history import SalaryHistory, compact_history, rewrite_year
from peakpay.plans.peaks import PeakTable, find_invalid_deliveries
from peakpay.queries.shared import read_deliveries, read_history
from peakpay.schemas import RECORD_COLUMNS
from tests.odd_tables import NEW_YEAR_2020, edge_case_deliveries, edge_case_records
from tests.support import (
    get_codecs,
    delivered_records,
    snapshot_files,
    create_df,
    reference_peaks,
    collect_sorted,
    salary_records,
    get_pay_year,
)


def test_repeated_merge_inserts_new_records_and_quarantines_incomplete_rows_once(
    spark, tmp_path
):
    SalaryHistory.create(salary_records(spark, [(1, 1, 10), (1, 1, 10)]), str(tmp_path))
    deliveries_df = delivered_records(
        spark, [(1, 1, 1, 10), (1, 1, 1, 11), (2, 1, 1, 11), (2, 3, 1, 5, None)]
    )
    for _ in range(2):
        history = SalaryHistory(spark, str(tmp_path))
        history.merge(deliveries_df)
        assert collect_sorted(history.read(), "salary", "inserted") == [
            (10, False),
            (10, False),
            (11, True),
        ]
        assert collect_sorted(
            spark.read.parquet(history.quarantine_path), *deliveries_df.columns
        ) == [(2, 3, 1, 5, None)]


def test_merge_quarantines_rows_from_every_part_of_split_delivery(spark, tmp_path):
    history = SalaryHistory.create(salary_records(spark, []), str(tmp_path))
    first_part = [(1, None, 1, 10, 1)] * 2
    second_part = [(1, None, 1, 20, 1)]
    for part in (first_part, second_part, first_part + second_part):
        history.merge(delivered_records(spark, part))
    assert (
        collect_sorted(spark.read.parquet(history.quarantine_path).drop("batch"))
        == first_part + second_part
    )


@pytest.mark.parametrize("table", [SalaryHistory, PeakTable])
def test_opening_missing_table_or_creating_existing_table_raises(
    spark, tmp_path, table
):
    with pytest.raises(FileNotFoundError):
        table(spark, str(tmp_path))
    table.create(salary_records(spark, [(1, 1, 10)]), str(tmp_path))
    with pytest.raises(FileExistsError):
        table.create(salary_records(spark, [(1, 1, 10)]), str(tmp_path))


def test_compaction_deduplicates_and_partitions_by_year(spark, odd_data, tmp_path):
    compacted_df = compact_history(read_history(spark, odd_data), f"{tmp_path}/once")
    assert collect_sorted(compacted_df) == sorted(
        (*record, get_pay_year(record[3])) for record in set(edge_case_records())
    )
    assert collect_sorted(
        compact_history(compacted_df, f"{tmp_path}/twice")
    ) == collect_sorted(compacted_df)
    assert get_codecs(tmp_path / "once/pay_year=2020") == {"SNAPPY"}


def test_rewrite_year_leaves_other_partitions_unchanged(spark, tmp_path):
    target = f"{tmp_path}/table"
    compacted_df = compact_history(
        salary_records(spark, [(1, 1, 10, 0), (1, 1, 20, NEW_YEAR_2020)]), target
    )
    undated_snapshot = snapshot_files(f"{target}/pay_year=0")
    incoming_df = salary_records(
        spark, [(2, 1, 30, NEW_YEAR_2020), (1, 1, 20, NEW_YEAR_2020), (3, 1, 40, 0)]
    )
    rewrite_year(compacted_df.select(*RECORD_COLUMNS).union(incoming_df), target, 2020)
    assert collect_sorted(spark.read.parquet(target), "pay_year", "salary") == [
        (0, 10),
        (2020, 20),
        (2020, 30),
    ]
    assert snapshot_files(f"{target}/pay_year=0") == undated_snapshot


def test_apply_and_withdraw_are_idempotent_and_match_full_recomputation(
    spark, odd_data, tmp_path, configure
):
    configure({BUCKET_ROWS.key: str(len(edge_case_records()) // 3)})
    deliveries_df = read_deliveries(spark, odd_data)
    complete_rows = [row for row in edge_case_deliveries() if None not in row[:3]]
    invalid_delivery_ids = {row[4] for row in edge_case_deliveries() if None in row[:3]}
    table = PeakTable.create(read_history(spark, odd_data), str(tmp_path))

    assert collect_sorted(table.apply(deliveries_df)) != []
    assert collect_sorted(table.apply(deliveries_df)) == []
    assert dict(collect_sorted(table.read())) == reference_peaks(
        edge_case_records() + complete_rows
    )
    assert spark.read.parquet(table.quarantine_path).count() == len(
        edge_case_deliveries()
    ) - len(complete_rows)

    assert collect_sorted(table.withdraw(find_invalid_deliveries(deliveries_df))) != []
    assert collect_sorted(table.withdraw(find_invalid_deliveries(deliveries_df))) == []
    assert collect_sorted(table.apply(deliveries_df)) == []
    assert dict(collect_sorted(table.read())) == reference_peaks(
        edge_case_records()
        + [row for row in complete_rows if row[4] not in invalid_delivery_ids]
    )
    assert collect_sorted(table.withdrawn_deliveries()) == sorted(
        zip(invalid_delivery_ids)
    )


def test_reports_insert_update_delete_and_restore_changes(spark, tmp_path):
    table = PeakTable.create(
        salary_records(spark, [(1, 1, 10), (2, 1, 20), (3, 1, 30), (3, 2, 30)]),
        str(tmp_path),
    )
    delivery_df = delivered_records(
        spark, [(9, 1, 1, 15), (9, 2, 2, 5), (9, 3, 1, 99), (9, 4, 1, -4)]
    )
    expected_changes = [
        (1, "update", 10, 15),
        (2, "delete", 20, None),
        (4, "insert", None, 0),
    ]
    assert collect_sorted(table.preview(delivery_df)) == [
        (9, *change) for change in expected_changes
    ]
    assert collect_sorted(table.apply(delivery_df)) == expected_changes
    rollback_df = table.withdraw(create_df(spark, [(9,)], "delivery_id long"))
    assert collect_sorted(rollback_df) == [
        (1, "update", 15, 10),
        (2, "restore", None, 20),
        (4, "delete", 0, None),
    ]


def test_withdraw_preserves_separately_applied_deliveries(spark, tmp_path):
    table = PeakTable.create(salary_records(spark, [(1, 1, 10)]), str(tmp_path))
    for delivery in [(1, 1, 1, 50), (2, 1, 1, 90)]:
        table.apply(delivered_records(spark, [delivery]))
    assert collect_sorted(table.headline()) == [("MaxSalary", 90, 1)]
    assert collect_sorted(
        table.withdraw(create_df(spark, [(2,)], "delivery_id long"))
    ) == [(1, "update", 90, 50)]
    assert collect_sorted(table.headline()) == [("MaxSalary", 50, 1)]
