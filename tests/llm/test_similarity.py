"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from peakpay.llm.batches import rebatch_by_group
from peakpay.llm.similarity import (
    JoinSettings,
    chosen_path,
    drop_near_duplicates,
    jaccard_join,
    verification,
)
from tests.llm.corpus import (
    assert_unchanged_columns,
    create_documents_df,
    odd_documents,
    generate_documents,
    generate_text,
    split_words,
)
from tests.support import (
    create_df,
    sort_rows,
    collect_sorted,
    reference_connected_components,
)


def get_shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def similar_pairs(sets):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


def reference_similarity_join(rows):
    pairs = similar_pairs([get_shingles(row[1]) for row in rows])
    roots = reference_connected_components(pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    clusters = [roots.get(i, i) for i in range(len(rows))]
    ids = {
        root: [
            row[0]
            for row, cluster in zip(rows, clusters)
            if cluster == root and row[0] is not None
        ]
        for root in clusters
    }
    return sort_rows(
        (row[0], min(ids[clusters[n]], default=None), degrees[n])
        for n, row in enumerate(rows)
    )


def mutate_text(rng, text, n_edits):
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_similar_texts():
    """Generate a large cluster near the threshold, a chain of edits, exact duplicates and texts sharing a long prefix."""
    rng = random.Random(0)
    base = generate_text(rng, n_words=200)
    prefix = generate_text(rng, n_words=80)
    chain = [generate_text(rng, n_words=150)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    cluster = [mutate_text(rng, base, rng.randrange(8)) for _ in range(90)]
    return [
        *cluster,
        *chain,
        *[generate_text(rng)] * 40,
        *(f"{prefix} {generate_text(rng, n_words=60)}" for _ in range(60)),
    ]


def test_clusters_and_link_counts_match_brute_force_with_split_buckets_and_groups(
    spark,
):
    similar_rows = [
        (2000 + n, text, "ka", "a") for n, text in enumerate(generate_similar_texts())
    ]
    rows = generate_documents(30) + odd_documents() + similar_rows
    joined_df = jaccard_join(
        create_documents_df(spark, rows), JoinSettings(bucket_sets=32, block_sets=16)
    )
    assert joined_df.dtypes == [
        ("doc_id", "bigint"),
        ("class_id", "bigint"),
        ("n_links", "bigint"),
    ]
    assert collect_sorted(joined_df) == reference_similarity_join(rows)


def test_deduplication_keeps_one_row_per_cluster_with_exact_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = [
        (1, " ".join(words), "ka", "a"),
        (2, " ".join(words[:84]), "ka", "a"),
    ]
    below_threshold = [
        (3, " x".join(words), "ka", "a"),
        (4, " x".join(words[:83]), "ka", "a"),
    ]
    input_df = create_documents_df(
        spark, at_threshold + below_threshold + odd_documents()
    )
    deduplicated = drop_near_duplicates(input_df).toArrow()
    assert collect_sorted(deduplicated, "doc_id") == sort_rows(
        zip([None, 1, 3, 4, 1000, 1003, 1004, 1005, 1005, 1006, 1007, 1008])
    )
    assert_unchanged_columns(deduplicated, input_df)


def test_skips_pairwise_comparison_for_near_identical_and_templated_texts(
    spark, monkeypatch
):
    tile_counts = []
    original_compare = verification._compare

    def compare_spy(tiles, settings):
        tile_counts.append(tiles.count())
        return original_compare(tiles, settings)

    monkeypatch.setattr(verification, "_compare", compare_spy)
    near_duplicates = [(n, 0, 1, [*range(100), -n]) for n in range(1, 201)]
    templated = [
        (n, 1, 1, [*range(100), *range(1000 * n, 1000 * n + 15)])
        for n in range(201, 401)
    ]
    candidates_df = create_df(
        spark,
        near_duplicates + templated,
        "node long, group long, copies long, shingles array<long>",
    )
    links_df = verification.verify_candidates(
        candidates_df, JoinSettings(block_sets=16)
    )
    assert collect_sorted(links_df) == [(node, 1, 199) for node in range(1, 201)]
    assert tile_counts == [0]


def test_adds_runs_until_target_recall_is_reached(spark, monkeypatch):
    run_batches = []
    empty_links_df = create_df(spark, [], "source long, target long")

    def fake_search(sets, runs, settings):
        run_batches.append(runs)
        return [empty_links_df], [9] * len(runs)

    monkeypatch.setattr(chosen_path, "_search", fake_search)
    settings = JoinSettings()
    chosen_path.candidate_links(empty_links_df, settings)
    n_runs = run_batches[-1].stop
    assert len(run_batches) == 2
    assert (
        settings.recall_of([9] * (n_runs - 1))
        < settings.recall
        <= settings.recall_of([9] * n_runs)
    )


def test_estimated_recall_matches_simulation():
    rng, settings = random.Random(0), JoinSettings()

    def pair_survives(similarity, depth):
        n_branches = int(1 / settings.threshold + rng.random())
        return depth == 0 or any(
            rng.random() < similarity and pair_survives(similarity, depth - 1)
            for _ in range(n_branches)
        )

    similarities = np.random.default_rng(0).binomial(96, 0.8, 20_000) / 96
    simulated_recall = np.mean(
        [
            pair_survives(similarity, 4) or pair_survives(similarity, 2)
            for similarity in similarities
        ]
    )
    assert settings.recall_of([4, 2]) == pytest.approx(simulated_recall, abs=0.01)


def test_rebatch_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [2], [], [2, 3, 4], [4])
    ]
    assert [
        size for _, sizes in rebatch_by_group(batches, ["key"]) for size in sizes
    ] == [2, 3, 1, 2]


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"recall": 1}, {"sketch_size": 2}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JoinSettings(**settings)
