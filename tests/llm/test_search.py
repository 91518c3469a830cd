import math
import random
import re
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from branchwork.definitions import load_sql_definition
from branchwork.llm import search as searching
from branchwork.llm.queries import benchmark_search
from branchwork.llm.search import BM25Scoring, search
from tests.llm import corpora
from tests.support import assert_same_rows


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", corpora.lower(text))


def brute_force_ranking(rows, items, top, scoring=BM25Scoring()):
    """Yield the top matches for each item by computing the BM25 score of every document, term by term."""
    term_freqs_by_doc = {
        doc_id: Counter(terms(text))
        for doc_id, text in corpora.deduplicate_by_id(rows)
        if terms(text)
    }
    total_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def score(term_freqs, query_terms):
        norm = (
            100
            - scoring.b_percent
            + scoring.b_percent
            * term_freqs.total()
            * len(term_freqs_by_doc)
            // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(term_freqs_by_doc) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + scoring.k1_tenths * norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    for item_id, text in items:
        ranked = sorted(
            (-score(term_freqs, set(terms(text))), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )[:top]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        )


def create_items_df(spark, items):
    return corpora.documents(spark, items).withColumnRenamed("doc_id", "item_id")


def generate_skewed_texts(seed, count, longest):
    """Generate synthetic texts with a few very frequent terms and a long tail of rare ones."""
    rng = random.Random(seed)
    return [
        " ".join(f"T{int(400 ** rng.random())}" for _ in range(rng.randint(1, longest)))
        for _ in range(count)
    ]


def test_sample_matches_sql_definition(spark, sample):
    corpora.assert_matches_corpus_sql(
        benchmark_search(spark, sample), sample, load_sql_definition("benchmark_search")
    )


@pytest.mark.parametrize(
    "plan",
    [
        {"stage_shares": ()},
        {"stage_shares": (0.02, 0.1, 0.4), "block_bytes": 6_000},
        {
            "block_bytes": 20_000,
            "wave_bytes": 2_000,
            "scoring": BM25Scoring(k1_tenths=0, b_percent=100),
        },
    ],
    ids=["one stage", "many stages and blocks", "waves of items"],
)
def test_ranking_matches_brute_force_for_every_plan(shuffling_spark, plan):
    rows = corpora.with_sequential_ids(generate_skewed_texts(1, 300, 30) * 2)
    items = corpora.with_sequential_ids(generate_skewed_texts(2, 90, 8))
    result_df = search(
        corpora.documents(shuffling_spark, rows),
        create_items_df(shuffling_spark, items),
        top=5,
        **plan,
    )
    assert_same_rows(
        result_df,
        brute_force_ranking(rows, items, 5, plan.get("scoring", BM25Scoring())),
    )


def test_prunes_accumulators_that_cannot_reach_top_k(spark):
    rows = corpora.with_sequential_ids(generate_skewed_texts(3, 2_000, 30))
    items = corpora.with_sequential_ids(generate_skewed_texts(4, 20, 12))
    accumulator_counts = []
    original_stored = searching.stored

    def store_and_count(df):
        stored_df = original_stored(df)
        if "cells" in stored_df.columns:
            accumulator_counts.append(
                stored_df.selectExpr("sum(length(cells)) div 4").first()[0]
            )
        return stored_df

    with mock.patch.object(searching, "stored", store_and_count):
        result_df = search(
            corpora.documents(spark, rows),
            create_items_df(spark, items),
            top=3,
            stage_shares=(0.05, 0.5),
        )
    assert_same_rows(result_df, brute_force_ranking(rows, items, 3))
    num_matching_pairs = len(list(brute_force_ranking(rows, items, len(rows))))
    assert (
        len(accumulator_counts) == 3
        and accumulator_counts[-1] == 0
        and max(accumulator_counts) < num_matching_pairs / 4
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = corpora.with_edge_case_ids(
        corpora.with_sequential_ids(
            [*corpora.edge_case_texts(), "x" * 300_000 + " one " + "la " * 200_000]
        )
    )
    items = [
        *corpora.with_sequential_ids(corpora.edge_case_texts()),
        (None, "ONE"),
        (50, "unheard of"),
        (51, "nowhere"),
    ]
    result_df = search(
        corpora.documents(spark, rows),
        create_items_df(spark, [*items, items[4], (50, "a lesser text")]),
        top=4,
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, brute_force_ranking(rows, items, 4))


def test_breaks_ties_by_lowest_doc_id_and_accepts_string_item_ids(spark):
    documents_df = corpora.documents(
        spark, [(doc_id, "same words") for doc_id in range(400, 0, -1)]
    )
    items_df = spark.createDataFrame(
        pa.table({"item_id": ["first"], "text": ["words"]})
    )
    result_df = search(documents_df, items_df, top=3, block_bytes=3_000)
    assert_same_rows(
        result_df.drop("score"), [("first", rank, rank) for rank in (1, 2, 3)]
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, None)])],
)
def test_empty_or_null_input_returns_no_rows(spark, rows, items):
    assert (
        search(corpora.documents(spark, rows), create_items_df(spark, items)).count()
        == 0
    )


def test_length_norms_do_not_overflow():
    lengths = pa.array([2_000_000_000], pa.int32()).to_numpy()
    assert BM25Scoring().norms(
        lengths, documents=10**11, terms=10**14
    ).tolist() == [50 + 10**8]
