"""Tests for language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from peakpay.llm import language
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    generate_documents,
)
from tests.support import sort_rows, collect_sorted

SETTINGS = language.TrainingSettings(max_documents=150, buckets=2**15)


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        create_documents_df(spark, generate_documents(300) + odd_documents()), SETTINGS
    )


def predict_languages(model, texts):
    return model.predict(pa.array(texts, pa.string())).to_pylist()


def test_unseen_texts_are_identified_and_accepted(model):
    rows = generate_documents(300, seed=9, n_words=30)
    predictions = predict_languages(model, [row[1] for row in rows])
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (row[2], False) for row in rows
    ]


def test_single_word_scores_are_calibrated(model):
    rows = generate_documents(900, seed=9, n_words=1)
    predictions = predict_languages(model, [row[1] for row in rows])
    accuracy = np.mean(
        [
            prediction["lang_pred"] == row[2]
            for prediction, row in zip(predictions, rows, strict=True)
        ]
    )
    assert np.mean(
        [prediction["score"] for prediction in predictions]
    ) == pytest.approx(accuracy, abs=0.1)


def test_prediction_uses_full_text(model):
    prefix = generate_documents(1, n_words=2000)[0][1]
    body = generate_documents(2, n_words=20_000)[1][1]
    assert predict_languages(model, [f"{prefix} {body}"])[0]["lang_pred"] == "el"


@pytest.mark.parametrize("n_languages", [2, 9])
def test_scores_match_softmax_of_mean_embeddings(n_languages):
    rng, buckets = np.random.default_rng(0), 512
    embeddings = rng.normal(size=(buckets, 4))
    weights = rng.normal(size=(4, n_languages))
    model = language.LanguageModel(
        list(map(str, range(n_languages))),
        embeddings,
        weights,
        np.ones(buckets, bool),
        0,
    )
    texts = [row[1] for row in generate_documents(60)]
    examples = language._TrainingExamples(pa.array(texts), buckets)
    subwords = [examples.whole(i) for i in range(len(texts))]
    logits = (
        np.array([embeddings[subword_ids].mean(axis=0) for subword_ids in subwords])
        @ weights
    )
    expected = model.calibrated(logits, np.array(list(map(len, subwords)))).max(axis=1)
    assert [row["score"] for row in predict_languages(model, texts)] == pytest.approx(
        expected
    )


def test_rejects_unknown_languages(model):
    unknown_texts = [
        "это совсем другой язык и другое письмо",
        "这是另一种语言",
        "quick fox jumps by chewing huge pequod gum",
    ]
    assert all(
        row["rejected"] and row["lang_pred"] in model.languages
        for row in predict_languages(model, unknown_texts)
    )


def test_handles_edge_case_documents(spark, model):
    input_df = create_documents_df(spark, odd_documents())
    predictions = collect_sorted(language.identify_languages(input_df, model))
    assert len(predictions) == len(odd_documents())
    rows_without_letters = [
        (doc_id, "und", 0, True) for doc_id in (None, 1000, 1001, 1002, 1003)
    ]
    assert [row for row in predictions if row[1] == "und"] == rows_without_letters
    assert {(1004, "el"), (1005, "ka"), (1006, "zv"), (None, "ka")} <= {
        row[:2] for row in predictions if not row[3]
    }
    filtered = language.filter_identified(input_df, model).toArrow()
    assert collect_sorted(filtered, "doc_id") == sort_rows(
        row[:1] for row in predictions if not row[3]
    )
    assert_unchanged_columns(filtered, input_df)


def test_training_is_invariant_to_ids_row_order_and_duplicates(spark, model):
    rows = generate_documents(300) + odd_documents()
    rows = [(-n, *row[1:]) for n, row in enumerate(reversed(rows + rows[:3] * 100))]
    assert np.array_equal(
        language.train_language_model(
            create_documents_df(spark, rows), SETTINGS
        ).embeddings,
        model.embeddings,
    )


def test_rejects_all_texts_without_usable_training_data(spark):
    rows = [(1, "kata", None, "a"), (2, "42", "ka", "a")]
    untrained_model = language.train_language_model(
        create_documents_df(spark, rows), SETTINGS
    )
    assert predict_languages(untrained_model, ["kata"]) == [
        {"lang_pred": "und", "score": 0, "rejected": True}
    ]
