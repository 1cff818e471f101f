"""Cluster near-duplicate documents.

Exact duplicates are merged first, and candidate generation shuffles only fixed-size sketches. The text is then read
again to build full shingle sets for the documents that have a candidate match.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from peakpay.llm.batches import map_texts
from peakpay.llm.similarity.chosen_path import candidate_links
from peakpay.llm.similarity.kernels import SKETCH_TYPE, shingle_sets, sketch_texts
from peakpay.llm.similarity.settings import JoinSettings
from peakpay.llm.similarity.verification import verify_candidates
from peakpay.operators.graph.components import connected_components
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import materialize, materialize_with_metrics


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose word shingles meet the Jaccard similarity threshold with this row. There
    are no false positives, and each match is found with probability at least ``settings.recall``. A cluster is a
    connected component of the match graph. ``class_id`` is its smallest ``doc_id``, or null if all its IDs are null.

    Words are compared without normalization. A text shorter than a shingle counts as one shingle, so it matches
    only its exact duplicates. Null, empty and blank texts are duplicates of each other, as are identical rows.
    """
    return _cluster_documents(documents, settings).select(
        "row.doc_id", col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, choosing one with the smallest ``doc_id``."""
    matched_df = _cluster_documents(documents, settings).filter(col("n_links") > 0)
    is_canonical = col("row") == col("keeper")
    counts_df = matched_df.groupBy("row", is_canonical.alias("stays")).count()
    duplicates = counts_df.filter(~col("stays") | (col("count") > 1)).drop("count")
    duplicates = materialize_with_metrics(
        duplicates, "surplus", repeated_keepers=count(when(col("stays"), 1))
    )
    flagged_df = lookup_join(
        documents.select(_row_key(), struct("*").alias("document")),
        duplicates,
        ["row"],
        "left",
    )
    deduplicated_df = flagged_df.filter(col("stays").isNull())
    if duplicates.totals["repeated_keepers"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(["row"])
        )
    return deduplicated_df.select("document.*")


def _cluster_documents(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each document's ``row`` key, ``n_links`` and ``keeper``, the smallest row key in its cluster."""
    sketch_col = map_texts(
        "text", partial(sketch_texts, settings=settings), SKETCH_TYPE
    )
    sketches_df = documents.select(_row_key(), sketch_col.alias("sketched")).select(
        "row", "sketched.*"
    )
    sketches_df = materialize(
        sketches_df.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    deduplicated_df = sketches_df.groupBy("digest").agg(
        F.min(struct("row", "node", "sketch", "parity")).alias("first"),
        count("*").alias("copies"),
    )
    sets_df = materialize(deduplicated_df.select("digest", "copies", "first.*"), "sets")

    candidates = candidate_links(sets_df.select("node", "sketch", "parity"), settings)
    groups_df = connected_components(candidates.rows, candidates.count)
    edges = materialize_with_metrics(
        verify_candidates(
            _with_shingles(documents, sets_df, groups_df, settings), settings
        ),
        "links",
    )
    clusters_df = connected_components(
        edges.rows.select("root", "node").toDF("source", "target"), edges.count
    )

    # Use a union and a single aggregation to avoid two outer joins on node.
    combined_df = (
        sets_df.select("node", "digest", "row", (col("copies") - 1).alias("n_links"))
        .unionByName(edges.rows.drop("root"), allowMissingColumns=True)
        .unionByName(clusters_df, allowMissingColumns=True)
    )
    matched = combined_df.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.max("row").alias("row"),
        F.sum("n_links").alias("n_links"),
        coalesce(F.max("component"), "node").alias("component"),
    )
    matched = materialize_with_metrics(
        matched.filter(col("n_links") > 0), "related-sets"
    )
    canonical = matched.bounding(
        matched.rows.groupBy("component").agg(F.min("row").alias("keeper"))
    )
    lookup = matched.bounding(
        lookup_join(matched.rows, canonical, ["component"]).select(
            "digest", "keeper", "n_links"
        )
    )
    return lookup_join(
        sketches_df.select("digest", "row"), lookup, ["digest"], "left"
    ).select(
        "row",
        coalesce("keeper", "row").alias("keeper"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _with_shingles(
    documents: DataFrame,
    sets_df: DataFrame,
    groups_df: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Compute and materialize ``shingles`` for the sets that belong to a candidate ``group``."""
    candidates_df = sets_df.join(groups_df, "node").select(
        "row", "node", "copies", col("component").alias("group")
    )
    texts_df = lookup_join(
        documents.select(_row_key(), "text"),
        materialize_with_metrics(candidates_df, "candidates"),
        ["row"],
    )
    # Duplicate rows match more than once. The deduplication shuffle also rebalances the few remaining texts.
    texts_df = texts_df.groupBy("node", "group", "copies").agg(
        first("text").alias("text")
    )
    shingles = map_texts(
        "text", partial(shingle_sets, settings=settings), "array<long>"
    )
    return materialize(
        texts_df.select("node", "group", "copies", shingles.alias("shingles")),
        "shingles",
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate IDs. Null IDs sort last."""
    key_fields = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*key_fields).alias("row")
