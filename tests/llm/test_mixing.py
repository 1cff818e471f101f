"""Tests for data mixing against a reference implementation of raking (iterative proportional fitting)."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from peakpay.llm import mixing
from peakpay.llm.mixing import Margin, Mixture
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    split_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted

LABELLED_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, length int"
)
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"ka": 0.5, "el": 0.5},
    "topic": {"law": 0.3, "sport": 0.7},
}


def generate_skewed_rows(count=6000):
    """Generate rows skewed towards one source, with language and topic dependent on the source."""
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(["ka", "el"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices(
            ["law", "sport"], [2 if source == "books" else 1, 1 if lang == "ka" else 2]
        )[0]
        rows.append((doc_id, "text", source, lang, topic, rng.randrange(50, 150)))
    return rows


def reference_raking(rows, token_share):
    token_counts = Counter()
    for row in rows:
        token_counts[row[2:5]] += row[5]
    cells = list(token_counts)
    weights = np.array(list(token_counts.values()), float)
    for _ in range(200):
        for axis, targets in enumerate(TARGETS.values()):
            for value, target in targets.items():
                mask = np.array([cell[axis] == value for cell in cells])
                weights[mask] *= (
                    target * token_share * token_counts.total() / weights[mask].sum()
                )
    return {cell: weight / token_counts[cell] for cell, weight in zip(cells, weights)}


@pytest.mark.parametrize("cells_per_task", [100_000, 1])
def test_probabilities_match_reference_and_sample_meets_target_margins(
    spark, monkeypatch, capsys, cells_per_task
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    rows = generate_skewed_rows()
    mixture = Mixture(
        {name: Margin(name, weights) for name, weights in TARGETS.items()},
        0.2,
        col("length"),
    )
    decisions_df = mixing.get_sampling_decisions(
        create_df(spark, rows, LABELLED_SCHEMA), mixture
    )
    assert "Python" not in get_physical_plan(decisions_df, capsys)
    decisions = collect_sorted(decisions_df)
    assert {row[1:4]: row[5] for row in decisions} == pytest.approx(
        reference_raking(rows, 0.2), rel=0.005
    )
    sampled = [row for row in decisions if row[6]]
    for axis, targets in enumerate(TARGETS.values(), 1):
        token_counts = {
            value: sum(row[4] for row in sampled if row[axis] == value)
            for value in targets
        }
        assert {
            value: n / sum(token_counts.values()) for value, n in token_counts.items()
        } == pytest.approx(targets, abs=0.04)


def test_undersized_class_is_fully_sampled_and_unweighted_class_is_excluded(spark):
    rows = [
        (1, "", "large", "", "", 1000),
        (2, "", "small", "", "", 10),
        (3, "", "unnamed", "", "", 990),
    ]
    mixture = Mixture(
        {"source": Margin("source", {"large": 1, "small": 1, "absent": 5})},
        0.5,
        col("length"),
    )
    assert collect_sorted(
        mixing.mixture_report(create_df(spark, rows, LABELLED_SCHEMA), mixture)
    ) == [
        ("source", "large", 1000, 500, pytest.approx(500)),
        ("source", "small", 10, 500, 10),
        ("source", "unnamed", 990, 0, 0),
    ]


def test_full_sample_with_default_weights_keeps_all_rows_with_words(spark):
    margins = {
        "source": Margin("source"),
        "lang": Margin("lang"),
        "topic": Margin(mixing.minhash_topic("text")),
    }
    input_df = create_documents_df(spark, odd_documents())
    sampled = mixing.sample_mixture(
        input_df, Mixture(margins, token_share=1.0)
    ).toArrow()
    rows_with_words = [row for row in odd_documents() if split_words(row[1])]
    assert collect_sorted(sampled, "doc_id", "text", "lang", "source") == sort_rows(
        rows_with_words
    )
    assert_unchanged_columns(sampled, input_df)


def test_rejects_invalid_mixtures():
    with pytest.raises(ValueError):
        Margin("source", {"web": -1})
    with pytest.raises(ValueError):
        Mixture({"source": Margin("source")}, token_share=1.5)
