"""Corpus pipeline from raw documents to token IDs: quality filter, language ID, deduplication, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All but the last stage return rows of ``docs`` unchanged. Any model a stage trains is fitted on ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from peakpay.llm import bpe, language, mixing, quality, similarity
from peakpay.llm.queries import load_word_tokenizer
from peakpay.queries.shared import read_table
from peakpay.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or does not resemble prose in any corpus language."""
    return quality.keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as a declared language. A row's ``lang`` label may be null or wrong."""
    return language.filter_identified(docs, language.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest ID per group."""
    return similarity.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing sources, languages and topics. A null source or language is its own group."""
    return mixing.sample_mixture(docs, mixing.tempered_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the ``decoded`` text and ``n_tokens``. Null text produces no tokens."""
    return bpe.round_trip(docs, load_word_tokenizer()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
