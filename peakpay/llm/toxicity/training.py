"""Train a weakly supervised toxicity classifier from a corpus and a few labels, and score documents with it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from peakpay.limits import estimate_partition_count
from peakpay.llm.batches import map_texts, sanitize_text
from peakpay.llm.toxicity.classifier import FEATURES_TYPE, LinearClassifier, features
from peakpay.llm.toxicity.label_model import LabelModel
from peakpay.llm.toxicity.mining import MINED_VOTERS, mine_terms, build_mined_voters
from peakpay.llm.toxicity.voters import STANDARD_VOTERS, Lexicon, Voter, poll
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

#: Bounds the number of distinct vote masks, which the label model holds in memory.
_MAX_VOTERS = 20
#: Smoothing pseudo-counts, which set how many toxic texts a mined term needs. Posterior labels partly derive from
#: the first lexicon, so they are weaker evidence.
_LABEL_DOUBT, _POSTERIOR_DOUBT = 3, 5


@dataclass(frozen=True)
class ToxicitySettings:
    voters: Sequence[Voter] = STANDARD_VOTERS
    #: Maximum number of terms in a mined lexicon.
    max_terms: int = 2000
    #: Maximum number of posterior-labelled rows sampled to fit the classifier. Earlier steps use every row.
    max_training_rows: int = 20_000

    def __post_init__(self):
        if len(self.voters) + MINED_VOTERS > _MAX_VOTERS:
            raise ValueError(
                f"At most {_MAX_VOTERS - MINED_VOTERS} voters can be given"
            )


@dataclass(frozen=True)
class ToxicityModel:
    #: Configured and mined voters, in the same order as the label model's accuracies and correlations.
    voters: Sequence[Voter]
    label_model: LabelModel
    classifier: LinearClassifier


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the ``text`` of all documents and on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Labels are used to mine additional voters and to anchor the label model. ``labels`` may be empty, null labels are
    ignored, and multiple labels for a document are averaged. Each group of near-duplicates counts once in every step.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    doc_labels = materialize_with_metrics(
        doc_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic")), "labels"
    )
    texts = documents.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("row"),
        sanitize_text("text").alias("text"),
    )

    labelled = _drop_near_duplicates(lookup_join(texts, doc_labels, ["doc_id"]), ())
    base_rate = labelled.totals["rate"] or 0.0
    initial_terms = mine_terms(
        _with_texts(labelled, texts), base_rate, _LABEL_DOUBT, settings.max_terms
    )
    voters = [*settings.voters, *build_mined_voters(initial_terms)]

    votes = _drop_near_duplicates(
        lookup_join(texts, doc_labels, ["doc_id"], "left"), voters
    ).rows
    vote_counts = (
        votes.groupBy("ballot", F.round("toxic").alias("label")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    columns = (vote_counts[name].to_numpy() for name in ("ballot", "count", "label"))
    label_model = LabelModel.fit(*columns, [voter.accuses for voter in voters])

    posteriors = votes.select(
        "row", "has_copies", coalesce("toxic", _posterior(label_model)).alias("toxic")
    )
    examples = _with_texts(
        _sample_balanced(posteriors, settings.max_training_rows), texts
    )
    # Mine again on the posterior labels to add terms the few true labels missed and drop those that overfit them.
    seed_lexicons = (
        voter.terms
        for voter in settings.voters
        if isinstance(voter, Lexicon) and voter.accuses
    )
    refined_terms = mine_terms(
        examples, label_model.prior, _POSTERIOR_DOUBT, settings.max_terms
    )
    vocabulary = sorted(set(refined_terms).union(*seed_lexicons))
    return ToxicityModel(voters, label_model, _fit_classifier(examples, vocabulary))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full ``text``. Null or empty text scores like any text with no vocabulary matches.
    """
    scored = documents.select(
        "doc_id", map_texts("text", model.classifier.score, "double").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _drop_near_duplicates(
    texts: DataFrame, voters: Sequence[Voter]
) -> MaterializedResult:
    """Deduplicate texts and materialize their vote mask (``ballot``), label and ``row`` key.

    Near-duplicates with the same vote mask and label collapse to one row with ``has_copies`` set, as do repeated rows.
    """
    vote_struct = map_texts(
        "text", partial(poll, voters=voters), "struct<ballot: long, family: long>"
    )
    votes = texts.select("row", "toxic", vote_struct.alias("polled")).select(
        "row", "toxic", "polled.*"
    )
    duplicate_groups = votes.groupBy("family", "ballot", "toxic")
    deduplicated = duplicate_groups.agg(
        F.min("row").alias("row"), (count("*") > 1).alias("has_copies")
    )
    return materialize_with_metrics(
        deduplicated.drop("family"), "ballots", rate=avg("toxic")
    )


def _with_texts(selected: MaterializedResult, texts: DataFrame) -> DataFrame:
    """Join the ``selected`` rows to their text and materialize the result, with one row per key.

    Deduplication shuffles text, so it runs only if the join produced duplicates, and only on ``has_copies`` rows.
    """
    joined = materialize_with_metrics(
        lookup_join(texts.drop("doc_id"), selected, ["row"]), "examples"
    )
    examples = joined.rows
    has_duplicates = col("has_copies")
    if joined.count > selected.count:
        deduplicated = materialize(
            examples.filter(has_duplicates).dropDuplicates(["row"]), "copied-examples"
        )
        examples = examples.filter(~has_duplicates).unionByName(deduplicated)
    # Each input split writes a small file. Coalesce them to improve map-side aggregation of terms before a shuffle.
    return examples.drop("has_copies").coalesce(
        estimate_partition_count(texts.sparkSession, joined.size)
    )


def _posterior(label_model: LabelModel) -> Column:
    def compute_posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(vote_masks.to_numpy()))

    return arrow_udf(compute_posterior, "double")("ballot")


def _sample_balanced(posteriors: DataFrame, max_rows: int) -> MaterializedResult:
    """Sample up to half of ``max_rows`` per class, with a ``weight`` that restores the original class proportions."""
    is_toxic = col("toxic") >= 0.5
    max_per_class = max_rows // 2
    materialized = materialize_with_metrics(
        posteriors, "posteriors", n_toxic=count(when(is_toxic, 1))
    )
    n_toxic = materialized.totals["n_toxic"]
    n_clean = materialized.count - materialized.totals["n_toxic"]
    sample_fraction = (min(n_toxic, max_per_class) + min(n_clean, max_per_class)) / max(
        materialized.count, 1
    )

    def sample_class(is_in_class: Column, class_size: int) -> DataFrame:
        sample = (
            materialized.rows.filter(is_in_class)
            .orderBy(xxhash64("row"))
            .limit(max_per_class)
        )
        return sample.withColumn(
            "weight", lit(sample_fraction * max(class_size / max_per_class, 1))
        )

    return materialize_with_metrics(
        sample_class(is_toxic, n_toxic).union(sample_class(~is_toxic, n_clean)),
        "sample",
    )


def _fit_classifier(examples: DataFrame, vocabulary: list[str]) -> LinearClassifier:
    features_column = map_texts(
        "text", partial(features, vocabulary=vocabulary), FEATURES_TYPE
    )
    sample = (
        examples.select("row", "toxic", "weight", features_column.alias("features"))
        .toArrow()
        .sort_by("row")
    )
    targets = sample["toxic"].to_numpy()
    weights = sample["weight"].to_numpy()
    return LinearClassifier.fit(
        vocabulary, sample["features"].combine_chunks(), targets, weights
    )
