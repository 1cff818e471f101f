"""Tests for the quality rules, using reference counts and synthetic low-quality texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from peakpay.llm import quality
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    generate_documents,
    generate_text,
    vocabulary,
    split_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_low_quality_texts():
    """Return low-quality rows that pass the base rules: symbols, a menu, all caps, numbers, repeated words and keywords."""
    rng = random.Random(2)
    words = split_words(generate_text(rng, n_words=300))
    rare_words = vocabulary("ka")[0][200:]
    texts = [
        "### ".join(words),
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(map(str, range(300))),
    ]
    texts += [
        " ".join(word for word in rng.sample(rare_words, 100) for _ in range(6)),
        " ".join(rng.sample(rare_words, 600)),
    ]
    return [(2000 + n, text, "ka", "site0") for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def references(spark):
    """Language profiles learned from a corpus where duplicates of one low-quality text dominate a language."""
    duplicates = [
        (3000 + n, make_low_quality_texts()[0][1], "ka", "site0") for n in range(100)
    ]
    return quality.learn_language_profiles(
        create_documents_df(
            spark,
            generate_documents(150)
            + odd_documents()
            + make_low_quality_texts()
            + duplicates,
        )
    )


def test_profiles_contain_most_frequent_words_despite_low_quality_duplicates(
    references,
):
    assert [profile.lang for profile in references] == ["el", "ka", "zv"]
    for profile in references:
        assert set(vocabulary(profile.lang)[0][:5]) <= set(profile.words)
        assert profile.classes[0] > 0.9 and profile.classes[-1] == 0


def test_counts_match_reference_and_only_low_quality_texts_are_rejected(
    spark, references
):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "b\r\n", "\n"]
    repetitive_rows = [
        (4000 + n, "".join(rng.choices(fragments, k=3 * n)), "ka", "a")
        for n in range(40)
    ]
    mislabelled_rows = [
        (5000, generate_text(rng, "zv", 900), "ka", "a"),
        (5001, generate_text(rng, "el", 900), "unheard of", "a"),
    ]
    clean_rows = generate_documents(60, seed=5) + mislabelled_rows
    rows = (
        clean_rows
        + odd_documents()
        + make_low_quality_texts()
        + repetitive_rows
        + [(6000, "a " * 8, "ka", "a"), (6001, "a " * 9, "ka", "a")]
    )
    assessed = quality.assess_quality(
        create_documents_df(spark, rows), references
    ).toArrow()
    assert collect_sorted(assessed, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row[:2]) for row in rows
    )

    results = {row["doc_id"]: row for row in assessed.to_pylist()}
    assert (
        all(results[row[0]]["kept"] for row in clean_rows)
        and results[1004]["kept"]
        and results[1006]["kept"]
    )
    assert [
        (results[row[0]]["base_failed"], results[row[0]]["kept"])
        for row in make_low_quality_texts()
    ] == [(False, False)] * 6
    assert [results[doc_id]["reference"] for doc_id in (5000, 5001, 1006, 1000)] == [
        "zv",
        "el",
        "zv",
        None,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in results.values())


def test_applies_only_base_rules_without_profiles(spark, capsys):
    input_df = create_documents_df(
        spark, odd_documents() + make_low_quality_texts()[:1]
    )
    filtered = quality.keep_good(input_df, references=[])
    assert "Python" not in get_physical_plan(filtered, capsys)
    filtered = filtered.toArrow()
    assert collect_sorted(filtered, "doc_id") == sort_rows(
        zip([None, 1004, 1005, 1005, 1005, 1006, 2000])
    )
    assert_unchanged_columns(filtered, input_df)


def test_jensen_shannon_distance(spark):
    rows = [([1, 2], [10, 20]), ([1, 0], [0, 7]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distance = quality.jensen_shannon_distance(col("p"), col("q"))
    actual = (
        create_df(spark, rows, "p array<long>, q array<long>")
        .select(distance.alias("it"))
        .toArrow()["it"]
        .to_pylist()
    )
    assert actual == [0, 1, pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))), None]
