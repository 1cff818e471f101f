"""Tests for the built-in text processing jobs on the sample tables."""

import html
import os
import re
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import tokenizers

from peakpay.llm import queries
from tests.support import collect_sorted, run_sql

JOBS = [
    queries.near_duplicate_classes,
    queries.token_digests,
    queries.quality_verdicts,
    queries.mixed_sample,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.main_texts,
    queries.predicted_languages,
    queries.stored_shards,
]


def read_table_rows(data_dir, table, *columns):
    return collect_sorted(pq.read_table(f"{data_dir}/{table}.parquet"), *columns)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.quality_verdicts, queries.QUALITY_COUNTS_SQL),
        (queries.url_verdicts, queries.URL_RULES_SQL),
    ],
    ids=["quality", "urls"],
)
def test_matches_sql(spark, medium_data, job, sql):
    expected = run_sql(medium_data, sql)
    assert collect_sorted(
        job(spark, medium_data), *expected.column_names
    ) == collect_sorted(expected)


def test_token_digests_match_tokenizers_library(spark, medium_data):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert collect_sorted(queries.token_digests(spark, medium_data)) == expected


def test_main_texts_match_article_blocks(spark, medium_data):
    expected = []
    for page_id, page in read_table_rows(medium_data, "pages", "page_id", "html"):
        blocks = page.partition("<article>")[2].partition("</article>")[0].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append((page_id, "\n\n".join(filter(None, texts))))
    assert (
        collect_sorted(queries.main_texts(spark, medium_data), "page_id", "text")
        == expected
    )


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    languages = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = collect_sorted(queries.predicted_languages(spark, medium_data))
    assert [row[:2] for row in predictions] == [
        (doc_id, crc32(b"%d" % doc_id) % 3 == 1) for doc_id in languages
    ]
    is_correct = [
        predicted == languages[doc_id]
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    labels = dict(read_table_rows(large_data, "labels", "doc_id", "toxic"))
    scores = collect_sorted(queries.toxicity_scores(spark, large_data))
    toxic_preds, clean_preds = (
        [row[3] for row in scores if row[1] and labels.get(row[0]) == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds)
    assert sum(clean_preds) <= 0.01 * len(clean_preds)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(spark, medium_data, tmp_path, job):
    for table in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{medium_data}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []
