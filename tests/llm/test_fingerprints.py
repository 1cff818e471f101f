"""Test paragraph fingerprints against a reference implementation based on set differences."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from peakpay.llm.fingerprints import compare_fingerprints, compare_versions, fingerprint
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import create_df, get_physical_plan

VERSIONS_SCHEMA = "number int, old string, new string"
SPARK_HASH_SEED = 42


def hash_lines(text):
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), SPARK_HASH_SEED), signed=True)
        for line in lines
    }


def reference_diff(old, new):
    old, new = hash_lines(old), hash_lines(new)
    jaccard_similarity = len(old & new) / len(old | new) if old | new else 1.0
    return {
        "removed": sorted(old - new),
        "added": sorted(new - old),
        "likeness": pytest.approx(jaccard_similarity),
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_compare_versions_recovers_diffs_of_any_size(spark, capsys):
    rng = random.Random(0)
    pairs = [(None, None), (None, ""), ("", "a"), ("a", None)]
    pairs += [(" \n\t\n", "\n"), ("a\na\nb", "b\n\na"), ("a\r\nb", "a\nb")]
    pairs += [("same", "same")] * 2 + [
        (make_paragraphs(range(6000)), make_paragraphs(range(3000, 9500)))
    ]
    pairs += [
        tuple(make_paragraphs(rng.sample(range(2 * size), size)) for _ in range(2))
        for size in range(1, 120)
    ]
    df = with_conflicting_columns(
        create_df(
            spark,
            [(number, *pair) for number, pair in enumerate(pairs)],
            VERSIONS_SCHEMA,
        )
    )
    diff_df = compare_versions(df, "old", ["new"])
    assert diff_df.columns == df.columns
    assert "Python" not in get_physical_plan(diff_df, capsys)

    results = diff_df.toArrow().sort_by("number").to_pylist()
    for result, pair in zip(results, pairs, strict=True):
        new_fingerprint = result["new"].pop("fingerprint")
        assert result["new"] == reference_diff(*pair)
        assert (new_fingerprint == result["old"]) == (result["new"]["likeness"] == 1)
        assert len(new_fingerprint) < 2200


def test_compare_fingerprints_recovers_small_diffs_and_returns_null_for_large_diffs(
    spark,
):
    pairs = [
        (make_paragraphs(range(5000)), make_paragraphs(range(3, 5004))),
        ("", None),
        ("a", make_paragraphs(range(500))),
    ]
    df = create_df(
        spark, [(number, *pair) for number, pair in enumerate(pairs)], VERSIONS_SCHEMA
    )
    fingerprint_rows = [
        tuple(row)
        for row in df.select("number", fingerprint("old"), fingerprint("new")).collect()
    ]
    fingerprint_rows += [(3, None, fingerprint_rows[0][1]), (4, "8|", "16|")]
    diff_col = compare_fingerprints(col("old"), col("new"))
    diff_df = create_df(spark, sorted(fingerprint_rows), VERSIONS_SCHEMA).select(
        diff_col.alias("it")
    )
    assert diff_df.toArrow()["it"].to_pylist() == [
        *(reference_diff(*pair) for pair in pairs[:2]),
        None,
        None,
        None,
    ]
