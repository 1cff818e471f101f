"""Tests for versioned append-only and keyed tables."""

import random

import pytest
from pyspark.sql.functions import col

from peakpay.schemas import declare
from peakpay.sources.tables import AppendTable, KeyedTable
from tests.support import snapshot_files, create_df, collect_sorted

KEY_VALUE_SCHEMA = declare([("key", "int", True), ("value", "int", False)])


def test_append_is_idempotent_per_batch_number(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    assert collect_sorted(table.read()) == []
    table.append(create_df(spark, [(1, 10)], KEY_VALUE_SCHEMA))
    table.append(create_df(spark, [(2, 20)], KEY_VALUE_SCHEMA), number=5)
    table.append(create_df(spark, [(3, 30)], KEY_VALUE_SCHEMA), number=5)
    table.append(create_df(spark, [(1, 10)], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [(1, 10, 0), (1, 10, 6), (2, 20, 5)]
    assert collect_sorted(spark.read.parquet(table.path)) == collect_sorted(
        table.read()
    )


@pytest.mark.parametrize("buckets", [1, 3])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, buckets
):
    rng = random.Random(0)
    table = KeyedTable(
        spark,
        f"{tmp_path}/table",
        KEY_VALUE_SCHEMA,
        ["key"],
        merge_every=2,
        buckets=buckets,
    )
    assert collect_sorted(table.read()) == []
    expected_state, expected_snapshots = {}, []
    for _ in range(8):
        updates = {
            key: rng.choice([None, rng.randrange(100), 0])
            for key in rng.sample(range(10), 5)
        }
        table.upsert(
            create_df(spark, updates.items(), KEY_VALUE_SCHEMA),
            delete_where=col("value").isNull(),
        )
        expected_state = {
            key: value
            for key, value in (expected_state | updates).items()
            if value is not None
        }
        expected_snapshots.append(sorted(expected_state.items()))
    assert [
        collect_sorted(table.read(as_of=version)) for version in range(8)
    ] == expected_snapshots
    assert sorted(folder.name for folder in tmp_path.glob("table/merged*")) == [
        "merged=2",
        "merged=4",
        "merged=6",
    ]
    assert (
        sorted(
            row
            for bucket in range(buckets)
            for row in collect_sorted(table.read(buckets=[bucket]))
        )
        == expected_snapshots[-1]
    )


def test_replaying_committed_version_is_noop(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, [(1, 10)], KEY_VALUE_SCHEMA), version=0)
    table.upsert(create_df(spark, [(1, None)], KEY_VALUE_SCHEMA), version=1)
    files_before = snapshot_files(tmp_path)
    table.upsert(create_df(spark, [(1, 10)], KEY_VALUE_SCHEMA), version=0)
    assert snapshot_files(tmp_path) == files_before
    assert collect_sorted(table.read()) == [(1, None)]
