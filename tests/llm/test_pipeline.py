"""End-to-end pipeline tests on a small corpus with low-quality text, an unknown language and duplicates."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from peakpay.sources.scratch import materialize
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    generate_documents,
    generate_text,
    split_words,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = generate_documents(240)
    low_quality_row = (2000, "$$$ ".join(split_words(clean_rows[0][1])), "ka", "site0")
    to_cyrillic = str.maketrans("kaiutonmrsyKTNMRSY", "каиутонмрсыКТНМРСЫ")
    unknown_lang_row = (
        2001,
        generate_text(random.Random(3), n_words=25).translate(to_cyrillic),
        None,
        "site0",
    )
    duplicates = [
        (2002, *clean_rows[1][1:]),
        (2003, clean_rows[2][1] + " prz", *clean_rows[2][2:]),
    ]
    input_df = create_documents_df(
        spark,
        [*clean_rows, low_quality_row, unknown_lang_row, *duplicates, *odd_documents()],
    )
    pq.write_table(input_df.toArrow(), tmp_path / "documents.parquet")

    stage_outputs = {}

    def materialize_spy(df, name):
        return stage_outputs.setdefault(name, materialize(df, name))

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    stage_tables = [
        stage_outputs[name].toArrow() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    after_quality, after_language, after_dedup, after_mixing = (
        table["doc_id"].to_pylist() for table in stage_tables
    )

    assert set(after_quality) == {*range(240), 2001, 2002, 2003, 1004, 1005, 1006, None}
    assert set(after_quality) - set(after_language) == {2001}
    assert set(after_language) - set(after_dedup) == {2002, 2003}
    assert (after_language.count(1005), after_dedup.count(1005)) == (3, 2)
    assert set() < set(after_mixing) < set(after_dedup)
    assert len(encoded) == len(after_mixing) and set(
        encoded["doc_id"].to_pylist()
    ) == set(after_mixing)
    assert all(
        row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded.to_pylist()
    )
    for table in stage_tables:
        assert_unchanged_columns(table, input_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        create_documents_df(spark, []).toArrow(), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
