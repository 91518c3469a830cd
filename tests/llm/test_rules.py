"""Tests for quality rules: text metrics, unsupervised accuracy estimation, and agreement with labels."""

import random
import re
from collections import Counter

import pytest

from branchwork.definitions import load_sql_definition
from branchwork.llm.queries import rule_verdicts
from branchwork.llm.rules import (
    RULES,
    Rule,
    fit_label_model,
    score_with_rules,
    compute_text_metrics,
)
from tests.llm import corpora
from tests.support import assert_same_rows, physical_plan


def brute_force(doc_id, text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "<b> "], k=size))
        for size in range(0, 90, 2)
    ]
    texts = [*corpora.edge_case_texts(), *repetitive_texts]
    rows = corpora.with_edge_case_ids(corpora.with_sequential_ids(texts))
    scored_df = score_with_rules(corpora.documents(spark, rows))
    metrics_df = scored_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(metrics_df, [brute_force(*row) for row in rows])
    assert scored_df.where("quality BETWEEN 0 AND 1").count() == len(rows)


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.9]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.8 else -1
        votes = (
            (rng.random() < 0.7)
            * (true_label if rng.random() < accuracy else -true_label)
            for accuracy in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.8, *accuracies], abs=0.015
    )


def test_unreliable_rule_does_not_reject_good_texts(spark):
    # The low-quality documents are synthetic, deliberately corrupted text.
    texts = [
        (
            corpora.generate_prose(seed)
            if seed % 5
            else "### ".join(corpora.generate_words(seed, 60))
        )
        for seed in range(60)
    ]
    rules = {**RULES, "whim": Rule("doc_id % 2 = 0")}
    scored_df = score_with_rules(
        corpora.documents(spark, corpora.with_sequential_ids(texts)), rules
    )
    result_df = scored_df.selectExpr(
        "doc_id", "quality > 0.5", "array_contains(objections, 'whim')"
    )
    assert_same_rows(
        result_df, [(seed, seed % 5 > 0, seed % 2 == 0) for seed in range(60)]
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        compute_text_metrics(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert score_with_rules(corpora.documents(spark, [])).collect() == []


def test_sample_counts_match_sql_and_verdicts_agree_with_labels(spark, sample):
    verdicts_df = rule_verdicts(spark, sample)
    corpora.assert_matches_corpus_sql(
        verdicts_df, sample, load_sql_definition("text_counts")
    )
    labels = {
        row["doc_id"]: row["quality"] for row in corpora.read_rows(sample, "labels")
    }
    scored_rows = verdicts_df.where("NOT base_failed").collect()
    label_matches = [
        row.kept == labels[row.doc_id] for row in scored_rows if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
