"""Compare near-duplicate groups with a brute-force all-pairs reference."""

import random

import pytest

from branchwork.definitions import load_sql_definition
from branchwork.llm.near_duplicates import min_required_collisions, find_near_duplicates
from branchwork.llm.queries import near_duplicate_groups
from tests.llm import corpora
from tests.support import assert_same_rows


def brute_force(rows):
    shingles = {
        doc_id: corpora.shingle_set(corpora.split_words(corpora.lower(text)), 5)
        for doc_id, text in rows
    }

    def is_similar(a, b):
        return shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        )

    labels = corpora.find_connected_components(shingles, is_similar)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_transitive_matches_large_clusters_threshold_and_edge_case_rows(
    shuffling_spark,
):
    chain, cluster, boundary, shared = (
        corpora.generate_words(seed, 300) for seed in range(4)
    )
    word_lists = [
        *(chain[start : start + 104] for start in range(0, 120, 12)),
        *([*cluster[:i], "changed", *cluster[i + 1 : 90]] for i in range(0, 90, 3)),
        *([*shared[:60], *corpora.generate_words(seed, 12)] for seed in range(10, 16)),
        *(boundary[:104], boundary[:79], boundary[150:254], boundary[150:228]),
    ]
    texts = [
        *corpora.edge_case_texts(),
        *map(" ".join, word_lists),
        "\t".join(chain[:104]).upper(),
    ]
    rows = corpora.with_edge_case_ids(corpora.with_sequential_ids(texts))
    expected = brute_force(corpora.deduplicate_by_id(rows))
    assert [is_canonical for *_, is_canonical in expected[-5:-1]] == [
        True,
        False,
        True,
        True,
    ]
    assert_same_rows(
        find_near_duplicates(corpora.documents(shuffling_spark, rows)), expected
    )


def test_finds_all_duplicates_in_sparse_cluster_split_across_partitions(spark):
    """Many of these variants of one text match only their own truncated copy, or no other document."""
    rng = random.Random(1)
    original = corpora.generate_words("crowd", 120)
    texts = []
    for variant in range(150):
        edit_positions = rng.sample(range(120), variant % 7)
        words = [
            f"edit{variant}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]
        texts += [" ".join(words), " ".join(words[2:])][: 1 + variant % 2]
    rows = corpora.with_sequential_ids(texts)
    expected = brute_force(rows)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert_same_rows(
        find_near_duplicates(corpora.documents(spark, rows), lane_bytes=12_000),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpora.documents(spark, [])).collect() == []


def test_sample_matches_sql_definition(spark, sample):
    corpora.assert_matches_corpus_sql(
        near_duplicate_groups(spark, sample),
        sample,
        load_sql_definition("near_duplicate_groups"),
    )


def test_collision_threshold_depends_on_false_negative_rate():
    assert min_required_collisions(128, 1.0, 1e-6) == 128
    assert (
        64
        < min_required_collisions(128, 0.75, 1e-6)
        < min_required_collisions(128, 0.75, 1e-2)
        < 96
    )
    with pytest.raises(ValueError, match="too few"):
        min_required_collisions(8, 0.3, 1e-6)
