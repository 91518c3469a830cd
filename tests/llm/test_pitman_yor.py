"""Tests for the Pitman-Yor language model: sampler correctness, normalisation, and scores against a baseline."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from branchwork.definitions import load_sql_definition
from branchwork.llm import gibbs, tasks, token_blocks
from branchwork.llm.arrays import pack
from branchwork.llm.gibbs import PitmanYorConfig
from branchwork.llm.messages import unpack_values
from branchwork.llm.pitman_yor import score_texts
from branchwork.llm.queries import language_model_scores
from branchwork.llm.seating import sample_table_counts, log_stirling
from tests.llm import corpora
from tests.support import assert_same_rows

SHORT_CHAIN = PitmanYorConfig(strength=1, parent_strength=1, burn_in=3, samples=3)
SHORTEST_CHAIN = PitmanYorConfig(burn_in=0, samples=1)


def reference_gibbs_probabilities(training_texts, texts, config, sweeps=150):
    """Estimate text probabilities with a sequential Gibbs sampler. Context None is the parent restaurant."""
    rng = random.Random(1)
    tables = defaultdict(lambda: defaultdict(list))
    bigrams = [
        bigram
        for text in training_texts
        for bigram in pairwise([" ", *text.split(), " "])
    ]
    uniform_prob = 1 / (len({word for _, word in bigrams}) + 1)

    def compute_seating_probs(context, word):
        """Return the probabilities of joining each of the word's existing tables and of opening a new one."""
        discount = config.discount if context else config.parent_discount
        strength = config.strength if context else config.parent_strength
        all_sizes = [size for sizes in tables[context].values() for size in sizes]
        new_table_weight = (strength + discount * len(all_sizes)) * (
            sum(compute_seating_probs(None, word)) if context else uniform_prob
        )
        return np.array(
            [*(size - discount for size in tables[context][word]), new_table_weight]
        ) / (strength + sum(all_sizes))

    def update_seating(context, word, delta):
        sizes = tables[context][word]
        weights = compute_seating_probs(context, word) if delta > 0 else sizes
        table = rng.choices(range(len(weights)), weights)[0]
        updated_sizes = [
            size + delta * (i == table) for i, size in enumerate([*sizes, 0])
        ]
        tables[context][word] = list(filter(None, updated_sizes))
        if context and len(tables[context][word]) != len(sizes):
            update_seating(None, word, delta)

    samples = []
    for sweep in range(sweeps):
        for bigram in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        samples.append(
            [
                [
                    sum(compute_seating_probs(*bigram))
                    for bigram in pairwise([" ", *text, " "])
                ]
                for text in texts
            ]
        )
    return [
        np.mean(text_samples, axis=0).prod()
        for text_samples in zip(*samples[sweeps // 5 :])
    ]


def test_stirling_numbers_match_enumerated_chinese_restaurant_seatings():
    seatings = [((), 1.0)]
    for _ in range(6):
        existing_table_seatings = [
            ((*sizes[:table], size + 1, *sizes[table + 1 :]), weight * (size - 0.6))
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
        seatings = existing_table_seatings + [
            ((*sizes, 1), weight) for sizes, weight in seatings
        ]
    expected = [
        sum(weight for sizes, weight in seatings if len(sizes) == num_tables)
        for num_tables in range(7)
    ]
    assert np.exp(log_stirling(6, 0.6)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [0, 1, 2, 9, 64, 65, 251, 400])
@pytest.mark.parametrize("rate", [0.01, 3, 40, 5_000])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    logits = log_stirling(customers, 0.7)[customers] + table_counts * np.log(rate)
    probs = np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
    mean = probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, rate), 0.7, np.random.default_rng(1)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ (table_counts - mean) ** 2), rel=0.08, abs=0.15
    )


def test_text_probabilities_sum_to_one_and_match_reference_sampler(spark):
    """With two known words and one out-of-vocabulary word, texts of up to nine words cover nearly all probability mass."""
    texts = [[]]
    for length in range(9):
        texts += [
            [*text, word]
            for text in texts
            if len(text) == length
            for word in ("a", "b", "unseen")
        ]
    training_rows = [
        (-i, text)
        for i, text in enumerate(["a b"] * 90 + ["a", "b", "", "b a b"] * 3, 1)
    ]
    documents_df = corpora.documents(
        spark, training_rows + corpora.with_sequential_ids(map(" ".join, texts))
    )
    scored_rows = (
        score_texts(documents_df, col("doc_id") < 0, SHORT_CHAIN)
        .filter("doc_id >= 0")
        .collect()
    )
    probs = [10**row.score for row in sorted(scored_rows)]
    assert sum(probs) == pytest.approx(1, abs=1e-4)
    expected = reference_gibbs_probabilities(
        [text for _, text in training_rows], texts[:13], SHORT_CHAIN
    )
    assert probs[:13] == pytest.approx(expected, rel=0.03, abs=0.01)


def blocked_gibbs_probabilities(training_texts, texts, config, sweeps):
    """Estimate text probabilities with the library's sampler, on one shard and without Spark to allow a long chain."""
    bigram_counts = Counter(
        bigram
        for text in training_texts
        for bigram in pairwise([" ", *text.split(), " "])
    )
    word_counts = Counter(word for _, word in bigram_counts.elements())
    word_ids = {word: i for i, word in enumerate(word_counts)}
    repeated_bigrams = np.array(
        [
            (word_ids[context], word_ids[word], n)
            for (context, word), n in bigram_counts.items()
            if n > 1
        ]
    )
    bigram_shard = pa.table(
        {
            "shard": [0],
            **dict(zip(("contexts", "words", "counts"), map(pack, repeated_bigrams.T))),
        }
    )
    word_id_counts = np.array(list(enumerate(word_counts.values())))
    word_shard = pa.table(
        {"shard": [0], **dict(zip(("words", "counts"), map(pack, word_id_counts.T)))}
    )
    chain = gibbs.ChainContext(config, 1, word_counts.total(), len(word_counts))

    def compute_bigram_prob(context, word):
        state = unpack_values(parent, "state", np.float32).reshape(2, -1)
        context_tables, discounted_counts = (
            dict(zip(word_counts, row)) for row in state
        )
        base_weight = (
            config.parent_strength + config.parent_discount * totals["tables"]
        ) * chain.uniform
        parent_prob = (discounted_counts.get(word, 0) + base_weight) / (
            config.parent_strength + totals["customers"]
        )
        bigram_tables = dict(
            zip(map(tuple, repeated_bigrams[:, :2]), unpack_values(seating, "tables"))
        )
        num_tables = bigram_tables.get(
            (word_ids.get(context), word_ids.get(word)), bigram_counts[context, word]
        )
        backoff_weight = config.strength + config.discount * context_tables.get(
            context, 0
        )
        return (
            bigram_counts[context, word]
            - config.discount * num_tables
            + backoff_weight * parent_prob
        ) / (config.strength + word_counts[context])

    seating, totals, samples = (
        pa.table(gibbs._initialise_seating(chain, bigram_shard)),
        {"tables": len(word_counts)},
        [],
    )
    for sweep in range(sweeps):
        rate, unseen_mass = chain.base_draws(sweep, totals["tables"])
        parent = pa.table(
            gibbs._resample_parent(chain, sweep, rate, word_shard, seating[:1])
        )
        (totals,) = parent[1:].to_pylist()
        samples.append(
            [
                [compute_bigram_prob(*bigram) for bigram in pairwise([" ", *text, " "])]
                for text in texts
            ]
        )
        seating = pa.table(
            gibbs._resample_pairs(
                chain, sweep + 1, totals["mass"] + unseen_mass, bigram_shard, parent[:1]
            )
        )
    return [
        np.mean(text_samples, axis=0).prod()
        for text_samples in zip(*samples[sweeps // 5 :])
    ]


def test_long_chain_matches_reference_sampler_including_low_probabilities():
    training_texts = ["a b"] * 12 + ["a", "b", "", "b a b"] * 2
    texts = [[], ["a", "b"], ["a", "a"], ["b", "b"], ["unseen"]]
    expected = reference_gibbs_probabilities(
        training_texts, texts, SHORT_CHAIN, sweeps=1_000
    )
    actual = blocked_gibbs_probabilities(
        training_texts, texts, SHORT_CHAIN, sweeps=1_500
    )
    assert min(expected) < 0.02 and actual == pytest.approx(expected, rel=0.1)


def test_edge_case_scores_are_independent_of_block_size(spark, monkeypatch):
    rows = corpora.with_edge_case_ids(
        corpora.with_sequential_ids(corpora.edge_case_texts())
    )
    documents_df = corpora.documents(spark, rows)
    is_training = col("doc_id") % 4 != 2
    single_block_rows = score_texts(
        documents_df.coalesce(1), is_training, SHORTEST_CHAIN
    ).collect()
    doc_tokens = [
        (doc_id, [*corpora.split_words(corpora.lower(text)), " "])
        for doc_id, text in rows
    ]
    training_counts = Counter(
        token
        for doc_id, tokens in doc_tokens
        if doc_id is not None and doc_id % 4 != 2
        for token in tokens
    )
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in training_counts for token in tokens),
            training_counts.total(),
        )
        for doc_id, tokens in doc_tokens
    ]
    assert_same_rows([row[:4] for row in single_block_rows], expected)
    assert all(
        -np.inf < row.score < 0 and row.perplexity > 1 for row in single_block_rows
    )
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 500)
    assert_same_rows(
        score_texts(documents_df.repartition(3), is_training, SHORTEST_CHAIN),
        single_block_rows,
    )


def test_relays_bound_fan_in_without_changing_scores(spark, monkeypatch):
    """All 150 blocks contain the bigram "of the" and the end token, making both hot keys."""
    texts = [f"of the kind{i % 7} and size{i % 40} is piece{i}" for i in range(150)]
    documents_df = corpora.documents(spark, corpora.with_sequential_ids(texts))
    is_training = col("doc_id") % 4 != 2
    expected = score_texts(documents_df, is_training, SHORTEST_CHAIN).collect()
    original_apply = tasks._apply

    def apply_with_group_size_limit(func, fields, *groups):
        if max(map(len, groups)) > 30:
            raise ValueError("crowded group")
        return original_apply(func, fields, *groups)

    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(tasks, "_apply", apply_with_group_size_limit)
    assert sorted(
        score_texts(
            documents_df, is_training, SHORTEST_CHAIN, most_messages=8
        ).collect()
    ) == sorted(expected)
    with pytest.raises(PythonException, match="crowded group"):
        score_texts(documents_df, is_training, SHORTEST_CHAIN, most_messages=150)


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_texts(corpora.documents(spark, []), lit(True), SHORTEST_CHAIN).collect()
        == []
    )
    untrained_df = score_texts(
        corpora.documents(spark, [(1, "two words")]), lit(False), SHORTEST_CHAIN
    )
    assert untrained_df.collect() == [(1, 3, 0, 0, 0, 0, 1)]


def test_sample_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample
):
    scores_df = language_model_scores(spark, sample)
    corpora.assert_matches_corpus_sql(
        scores_df, sample, load_sql_definition("unigram_scores")
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )
