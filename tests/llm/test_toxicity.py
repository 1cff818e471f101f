"""Tests for weakly supervised toxicity classification, using simulated votes and synthetic toxic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peakpay.llm.toxicity import (
    Lexicon,
    Pattern,
    ToxicitySettings,
    mining,
    score_toxicity,
    train_toxicity_model,
)
from peakpay.llm.toxicity.label_model import LabelModel
from peakpay.llm.toxicity.terms import TermBatch
from peakpay.llm.toxicity.voters import compute_vote_masks
from peakpay.sources import scratch
from peakpay.sources.parquet import write_parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    odd_documents,
    generate_documents,
    split_words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"
EXAMPLE_SCHEMA = "text string, toxic double"
ENGLISH_INSULTS = ["idiot", "Moron!", "scum", "stupid", "worthless", "vermin"]
SYNTHETIC_INSULTS = ["grukk", "snarg", "blorf", "qwump", "fleeg", "hurgle"]


def generate_corpus(count, insults, seed):
    """Generate documents, inserting four of the insults into every seventh one."""
    rng, rows = random.Random(seed), []
    for doc_id, text, lang, source in generate_documents(count, seed, n_words=80):
        words = split_words(text)
        for insult in rng.sample(insults, 4 if doc_id % 7 == 0 else 0):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), lang, source))
    return rows


def predict_labels(model, rows):
    return [
        score >= 0.7
        for score in model.classifier.score(
            pa.array([row[1] for row in rows])
        ).to_pylist()
    ]


def true_labels(count):
    return [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(count)]


def train(spark, rows, labels):
    return train_toxicity_model(
        create_df(spark, rows, DOCUMENT_SCHEMA), create_df(spark, labels, LABEL_SCHEMA)
    )


def assert_same_model(actual, expected):
    assert actual.voters == expected.voters
    assert actual.classifier.vocabulary == expected.classifier.vocabulary
    assert actual.classifier.weights == pytest.approx(expected.classifier.weights)


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture each DataFrame written to scratch space during the test."""
    written_dfs = []

    def write_spy(df, target):
        written_dfs.append(df)
        return write_parquet(df, target)

    monkeypatch.setattr(scratch, "write_parquet", write_spy)
    return written_dfs


def test_label_model_estimates_accuracies_and_discounts_correlated_voters():
    rng, size = np.random.default_rng(0), 40_000
    is_toxic = rng.random(size) < 0.2
    rates = [(0.7, 0.01), (0.6, 0.05), (0.5, 0.02), (0.3, 0.2)]
    votes = [rng.random(size) < np.where(is_toxic, tpr, fpr) for tpr, fpr in rates]
    votes += [votes[3] ^ (rng.random(size) < 0.02) for _ in range(2)]
    vote_masks = sum(vote.astype(int) << bit for bit, vote in enumerate(votes))
    labels = np.where(np.arange(size) < 400, is_toxic, -1)
    patterns, counts = np.unique(
        np.column_stack([vote_masks, labels]), axis=0, return_counts=True
    )
    model = LabelModel.fit(
        patterns[:, 0],
        counts,
        np.where(patterns[:, 1] < 0, np.nan, patterns[:, 1]),
        [True] * 6,
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[vote].mean() for vote in votes], abs=0.03
    )
    assert model.correlations[3, 4] > 0.8 > 0.1 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b111000, 0b000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_voters_match_words_stems_and_patterns():
    voters = [
        Lexicon("word", ["fool"]),
        Lexicon("stem", ["idio*"], min_words=2),
        Pattern("pattern", "go away"),
    ]
    texts = pa.array(["", "“Fool!”", "foolish", "idiotic", "IDIOTS, idiocy: go away"])
    assert compute_vote_masks(TermBatch(texts), voters).tolist() == [
        0,
        0b001,
        0,
        0,
        0b110,
    ]


def test_family_is_independent_of_other_texts_in_batch():
    texts = ["", "one two", "a b c d e f g", "x", "a b c d e f g", "h i j k"]
    families = TermBatch(pa.array(texts)).families().tolist()
    assert families == [TermBatch(pa.array([text])).families()[0] for text in texts]
    assert len(set(families)) == 5


def test_learns_new_insults_from_few_labels_without_overfitting_to_duplicates(spark):
    rows = generate_corpus(700, SYNTHETIC_INSULTS, seed=1)
    duplicates = [
        (5000 + n, f"{rows[0][1]} lighthouse keeper", "ka", "a") for n in range(300)
    ]
    labels = [(n, int(n % 7 == 0)) for n in range(200)] + [
        (row[0], 1) for row in duplicates
    ]
    labels += [(None, 1), (1004, None), (1, 0)]
    input_df = create_documents_df(spark, rows + duplicates + odd_documents())
    model = train_toxicity_model(
        input_df,
        create_df(spark, labels, LABEL_SCHEMA),
        ToxicitySettings(max_training_rows=600),
    )
    held_out = generate_corpus(350, SYNTHETIC_INSULTS, seed=2)
    assert predict_labels(model, held_out) == [row[0] % 7 == 0 for row in held_out]
    assert predict_labels(model, [(0, f"{held_out[1][1]} lighthouse keeper")]) == [
        False
    ]

    scored = collect_sorted(
        score_toxicity(create_documents_df(spark, odd_documents()), model)
    )
    assert len(scored) == len(odd_documents())
    assert all(0 < score < 0.5 and prediction == 0 for _, score, prediction in scored)


def test_default_voters_work_without_labels(spark):
    model = train_toxicity_model(
        create_documents_df(spark, generate_corpus(500, ENGLISH_INSULTS, seed=3)),
        create_df(spark, [], LABEL_SCHEMA),
    )
    held_out = generate_corpus(140, ENGLISH_INSULTS, seed=4)
    assert predict_labels(model, held_out) == [row[0] % 7 == 0 for row in held_out]


@pytest.mark.parametrize(("repeats", "expected"), [(0, []), (50, [1, 1])])
def test_only_duplicated_examples_are_shuffled(
    spark, capsys, stored_steps, repeats, expected
):
    rows = generate_corpus(100, SYNTHETIC_INSULTS, seed=5)
    train(spark, rows + rows[:1] * repeats, true_labels(100))
    example_dfs = [df for df in stored_steps if "text" in df.columns]
    assert example_dfs
    assert [
        df.count()
        for df in example_dfs
        if "hashpartitioning" in get_physical_plan(df, capsys)
    ] == expected


def test_training_deduplicates_rows_including_null_ids_and_texts(spark):
    rows = generate_corpus(300, SYNTHETIC_INSULTS, seed=6) + list(
        dict.fromkeys(odd_documents())
    )
    rows += [(2000 + n, rows[n][1], "ka", "a") for n in range(20)]
    labels = [
        *true_labels(200),
        (None, 1),
        (1000, 0),
        (1001, 1),
        (1004, None),
        (1005, 0),
    ]
    rows_with_duplicates = rows + rows[::2] + odd_documents() + rows[:1] * 100
    assert_same_model(
        train(spark, rows_with_duplicates, labels), train(spark, rows, labels)
    )


@pytest.mark.parametrize("max_listed", [0, 1_000_000])
@pytest.mark.parametrize("base_rate", [0.0, 0.15, 0.9])
def test_candidate_terms_match_reference_counts(
    spark, monkeypatch, base_rate, max_listed
):
    monkeypatch.setattr(mining, "_MAX_LISTED", max_listed)
    examples = [
        (row[1], [1.0, 0.0, 0.0, 0.25, 0.0, 0.0, 0.5][row[0] % 7])
        for row in generate_corpus(200, SYNTHETIC_INSULTS, seed=7)
    ]
    examples += [
        ("", 1.0),
        ("", 0.0),
        (" ?! ", 0.0),
        ("barely cleared", 0.0),
        ("cleared", 0.0),
    ]
    examples += [("barely cleared", 1.0)] * 4
    toxic_counts, total_counts = Counter(), Counter()
    for text, label in examples:
        for term in TermBatch(pa.array([text])).distinct().to_pylist():
            toxic_counts[term] += label
            total_counts[term] += 1
    expected = [
        (term, toxic_counts[term], count)
        for term, count in sorted(total_counts.items())
        if toxic_counts[term] / (count + 3) >= 0.5
        and toxic_counts[term] / count > (2 + base_rate) / 3
    ]
    assert expected
    assert_same_rows(
        collect_sorted(
            mining._find_candidate_terms(
                create_df(spark, examples, EXAMPLE_SCHEMA), base_rate, 3
            )
        ),
        expected,
    )


@pytest.mark.parametrize("examples", [[], [("", 1.0)], [("calm words", 0.0)] * 5])
def test_mines_no_terms_without_toxic_words(spark, examples):
    assert (
        mining.mine_terms(create_df(spark, examples, EXAMPLE_SCHEMA), 0.0, 3, 10) == []
    )


def test_most_terms_from_clean_texts_are_not_shuffled(spark, monkeypatch):
    n_shuffled_rows = spark.sparkContext.accumulator(0)
    original_count_texts = mining._count_texts

    def count_texts_spy(batches, **kwargs):
        for counts in original_count_texts(batches, **kwargs):
            n_shuffled_rows.add(len(counts))
            yield counts

    monkeypatch.setattr(mining, "_count_texts", count_texts_spy)
    examples = [
        (f"{n} ugh", 1.0) if n % 10 == 0 else (str(n), 0.0) for n in range(1000)
    ]
    assert mining.mine_terms(
        create_df(spark, examples, EXAMPLE_SCHEMA), 0.1, 3, 10
    ) == ["ugh"]
    assert 100 < n_shuffled_rows.value < 300
