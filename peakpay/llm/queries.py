"""Predefined text processing jobs over a directory with ``documents``, ``labels`` and ``pages`` Parquet tables.

Each job takes ``(spark, data_dir)``. The ``..._SQL`` constants are DuckDB equivalents of the model-independent columns.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from peakpay.llm import (
    bpe,
    extraction,
    language,
    mixing,
    quality,
    sharding,
    similarity,
    toxicity,
    urls,
)
from peakpay.llm.urls import ALLOW, BLOCK, Rule
from peakpay.queries.shared import read_table
from peakpay.sources.scratch import new_scratch_path

CRAWL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def is_held_out() -> Column:
    """Return whether a row is in the third of ids whose labels are held out from training. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8 on five-word shingles)."""
    return similarity.jaccard_join(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_word_tokenizer()
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from its language profile and ``kept`` flag."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda n: array_to_string(words[n:n + 7], ' '))) AS phrase
    FROM split),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision when rebalancing sources, languages and topics."""
    return mixing.get_sampling_decisions(
        read_table(spark, data_dir, "documents"), mixing.tempered_mixture()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the crawl rules, falling back to its path template."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)


URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def stored_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, and return each stored document's shard id and size in bytes."""
    corpus = sharding.write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("long")
    return corpus.rows().select("document.doc_id", "shard_id", n_bytes.alias("n_bytes"))
