"""Tests that operators carrying state across multiple shuffles return the same rows after shuffle output is lost."""

import pytest
from pyspark.sql.functions import col

from branchwork.llm.conversations import repair_conversations, build_repair_report
from branchwork.llm.extraction import extract_main_text
from branchwork.llm.passages import remove_repeated_passages
from branchwork.llm.pitman_yor import score_texts
from branchwork.llm.search import search
from tests.llm import corpora
from tests.losses import losing_shuffle_output
from tests.support import assert_same_rows


def sampled_scores(documents):
    return score_texts(documents, col("doc_id") > 3)


def removed_spans(documents):
    return remove_repeated_passages(documents).select("doc_id", "removed")


def best_matches(documents):
    return search(
        documents,
        documents.withColumnRenamed("doc_id", "item_id"),
        top=3,
        block_bytes=5_000,
    )


def repairs(documents):
    turns_df = documents.selectExpr(
        "doc_id div 16 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return build_repair_report(repair_conversations(turns_df, chunk_turns=8))


def articles(documents):
    return extract_main_text(
        documents.selectExpr(
            "doc_id AS page_id", "'//a.example' AS url", "text AS html"
        )
    )


@pytest.mark.parametrize(
    "operator", [sampled_scores, removed_spans, best_matches, repairs, articles]
)
def test_operator_recovers_from_lost_shuffle_output(shuffling_spark, operator):
    texts = [
        f"{corpora.generate_prose(seed)} {corpora.generate_prose(-1 - seed % 15, 90)}"
        for seed in range(20)
    ]
    documents_df = corpora.documents(
        shuffling_spark, corpora.with_sequential_ids(texts)
    )
    expected = operator(documents_df).collect()
    with losing_shuffle_output(shuffling_spark, every=2) as retried_stage_ids:
        assert_same_rows(operator(documents_df), expected)
    assert retried_stage_ids
