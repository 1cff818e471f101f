"""Tests for extendible hash sharding against a reference that splits buckets recursively."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from peakpay.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    generate_documents,
)
from tests.support import sort_rows, collect_sorted


def reference_bucket_split(rows, max_bytes, bucket=1):
    """Split ``(doc_id, size, hash)`` rows on successive hash bits until each bucket fits or has one distinct hash."""
    total_bytes = sum(size for _, size, _ in rows)
    if total_bytes <= max_bytes or len({key_hash for *_, key_hash in rows}) == 1:
        return [
            (doc_id, size, bucket, total_bytes, total_bytes > max_bytes)
            for doc_id, size, _ in rows
        ]
    children = [
        [row for row in rows if row[2] >> 64 - bucket.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit, child in enumerate(children)
        for row in reference_bucket_split(child, max_bytes, 2 * bucket + bit)
    ]


def test_only_oversized_buckets_split_and_only_unsplittable_buckets_exceed_limit(spark):
    rng = random.Random(0)
    rows = [(n, "é" * rng.choice([5, 50, 900]), "ka", "a") for n in range(600)]
    input_df = create_documents_df(spark, rows + odd_documents())
    hashed_df = input_df.select(
        "doc_id", coalesce(octet_length("text"), lit(0)), xxhash64(lit(0), "doc_id")
    )
    assignments = collect_sorted(assign_shards(input_df, ShardSettings(max_bytes=3000)))
    assert assignments == sort_rows(reference_bucket_split(hashed_df.collect(), 3000))
    assert {row[0] for row in assignments if row[4]} == {1004, 1007}


@pytest.mark.usefixtures("any_limits")
def test_hot_keys_are_split_across_shards_to_fit_size_limit(spark, tmp_path):
    rows = [(n, "cold" * 5, "ka", "a") for n in range(300)] + [
        (700, "hot" * 10, "ka", "a")
    ] * 300
    rows += [(None, f"unnamed {n}" * 3, "ka", "a") for n in range(300)] + [
        (800, "x" * 4000, "ka", "a")
    ] * 2
    corpus = write_shards(
        create_documents_df(spark, rows),
        f"{tmp_path}/corpus",
        ShardSettings(max_bytes=3000),
    )
    stored = (
        corpus.rows().select(col("shard_id").alias("stored_in"), "document.*").toArrow()
    )
    assert collect_sorted(stored, "doc_id", "text", "lang", "source") == sort_rows(rows)
    sizes = Counter()
    for shard_id, text in collect_sorted(stored, "stored_in", "text"):
        sizes[shard_id] += len(text)
    assert [size for size in sizes.values() if size > 3000] == [4000, 4000]
    assert collect_sorted(corpus.manifest(), "shard_id", "n_bytes") == sorted(
        sizes.items()
    )


def test_written_shards_contain_all_rows_and_match_manifest(spark, tmp_path):
    rows = generate_documents(100) + odd_documents()
    input_df = create_documents_df(spark, rows)
    corpus = write_shards(
        input_df, f"{tmp_path}/corpus", ShardSettings(max_bytes=250_000)
    )
    stored = corpus.rows().select("document.*").toArrow()
    assert collect_sorted(stored, "doc_id", "text", "lang", "source") == sort_rows(rows)
    assert_unchanged_columns(stored, input_df)

    counts, sizes = Counter(), Counter()
    for shard_id, text in corpus.rows().select("shard_id", "document.text").collect():
        counts[shard_id] += 1
        sizes[shard_id] += len((text or "").encode())
    assert collect_sorted(corpus.manifest()) == [
        (n, f"{n:b}"[1:], counts[n], sizes[n], False) for n in sorted(counts)
    ]
    assert len(counts) > 1
    assert {shard_dir.name for shard_dir in tmp_path.glob("corpus/shards/shard*")} == {
        f"shard_id={n}" for n in counts
    }
    with pytest.raises(FileExistsError):
        write_shards(input_df, f"{tmp_path}/corpus")
