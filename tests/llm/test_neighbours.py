"""Tests for the k-NN quality classifier: parity with a reference implementation, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from branchwork.llm import neighbours
from branchwork.llm.neighbours import KnnModel, fit_knn_model, score_quality
from branchwork.llm.queries import quality_scores
from branchwork.llm.texts import Texts
from tests.llm import corpora
from tests.support import assert_same_rows, create_int_df


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(f"{word.upper()}$$$" for word in corpora.generate_words(seed, 60))


def test_blockwise_vote_matches_reference_including_ties(monkeypatch):
    monkeypatch.setattr(neighbours, "_PRODUCTS_PER_BLOCK", 200)
    rng = np.random.default_rng(1)
    examples, queries = (
        rng.integers(-2, 3, (count, 4)).astype(np.float32) / 4 for count in (60, 50)
    )
    labels = rng.integers(0, 2, 60).astype(float)

    def compute_vote(query):
        cosines = [float(query @ example) for example in examples]
        weights = [
            max(cosine, 0) if cosine >= sorted(cosines)[-5] else 0 for cosine in cosines
        ]
        return np.average(labels, weights=weights) if any(weights) else labels.mean()

    assert KnnModel(None, examples, labels).vote(queries, 5) == pytest.approx(
        list(map(compute_vote, queries))
    )


def plain_terms(text):
    words = corpora.split_words(text)
    counts = np.zeros(neighbours.NUM_TERMS)
    lowercased = [corpora.lower(word) for word in words]
    ngrams = [lowercased[start : start + 4] for start in range(len(words) - 3)]
    for i, word in enumerate(words):
        edge_bytes = (word.encode()[0], word.encode()[-2:][0], word.encode()[-1])
        shape = sum(
            neighbours._CHAR_CLASS_BY_BYTE[byte] * 6**power
            for power, byte in enumerate(reversed(edge_bytes))
        )
        shape = neighbours._ECHO if ngrams.count(lowercased[i : i + 4]) > 1 else shape
        counts[
            neighbours._STUTTER if i and lowercased[i - 1] == lowercased[i] else shape
        ] += 1
        (word_hash,) = Texts.of(pa.array([lowercased[i]])).words().hashes().tolist()
        counts[
            neighbours._FIRST_WORD
            + word_hash % (neighbours.NUM_TERMS - neighbours._FIRST_WORD)
        ] += 1
    return np.sqrt(counts)


def test_scores_match_reference_latent_semantic_analysis(spark):
    def l2_normalise(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    texts = [
        f"{corpora.generate_prose(n, 5 + n)} {generate_corrupted_text(n)[: n % 7 * 60]} {'la ' * (n % 6)}"
        for n in range(70)
    ]
    labels = np.array([int(seed % 7 < 4) for seed in range(40)])
    terms = np.array(list(map(plain_terms, texts)))
    tfidf = terms * (1 + np.log(41 / (1 + (terms[:40] > 0).sum(axis=0))))
    vectors = l2_normalise(tfidf @ np.linalg.svd(l2_normalise(tfidf[:40]))[2][:6].T)
    nearest = [
        (cosines, np.argsort(-cosines)[:7]) for cosines in vectors @ vectors[:40].T
    ]

    docs_df = corpora.documents(spark, corpora.with_sequential_ids(texts))
    model = fit_knn_model(
        docs_df,
        create_int_df(spark, enumerate(labels.tolist()), "doc_id label"),
        dimensions=6,
    )
    scores = [row.score for row in sorted(score_quality(docs_df, model).collect())]
    assert scores == pytest.approx(
        [np.average(labels[idx], weights=cosines[idx]) for cosines, idx in nearest],
        abs=1e-3,
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(corpus_dir, held_out_label):
        labels = [
            held_out_label if corpora.is_held_out(doc_id) else doc_id % 2
            for doc_id in range(40)
        ]
        documents = {
            "doc_id": range(40),
            "text": [corpora.generate_prose(doc_id) for doc_id in range(40)],
        }
        corpora.write_corpus(
            corpus_dir,
            documents=documents,
            labels={"doc_id": range(40), "quality": labels},
        )
        return quality_scores(spark, str(corpus_dir))

    assert_same_rows(
        compute_scores(tmp_path / "one", 0), compute_scores(tmp_path / "other", 1)
    )


def test_edge_case_rows_and_labels(spark):
    examples = [
        (
            100 + seed,
            (
                generate_corrupted_text(seed)
                if seed % 4 == 0
                else corpora.generate_prose(seed)
            ),
        )
        for seed in range(60)
    ]
    edge_case_labels = [(100, 1), (None, 1), (3, None), (4, 7), (999, 0)]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id, _ in examples),
        *edge_case_labels,
    ]
    rows = [
        *corpora.with_edge_case_ids(
            corpora.with_sequential_ids(corpora.edge_case_texts())
        ),
        (50, generate_corrupted_text("new")),
        *examples,
    ]
    docs_df = corpora.documents(spark, rows).coalesce(1)
    model = fit_knn_model(
        docs_df, create_int_df(spark, labels, "doc_id label"), most_examples=50
    )
    predictions = score_quality(docs_df, model).collect()
    scores = dict(predictions)
    assert len(model.labels) == 50
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[50] < 0.1 < 0.9 < scores[10] == scores[11]


def test_empty_tables(spark):
    empty_df = corpora.documents(spark, [])
    model = fit_knn_model(empty_df, create_int_df(spark, [], "doc_id label"))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(
        corpora.documents(spark, [(1, "some text")]), model
    ).collect() == [(1, 1)]


def test_held_out_recall_per_class(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in corpora.read_rows(sample, "labels")
    }
    predictions = [
        row
        for row in quality_scores(spark, sample).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
