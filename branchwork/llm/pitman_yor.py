"""Text scoring with a hierarchical Pitman-Yor bigram language model trained on the corpus itself.

Follows the Chinese restaurant representation of Teh (2006): each context word has a restaurant whose customers are the
words that follow it. Each table adds one customer to a shared parent restaurant with a uniform base distribution.
Nothing that grows with the corpus is broadcast or collected. Counts and seating arrangements stay sharded, and each
corpus block receives only the values its tokens need, routed through relays when there are many blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from branchwork.llm.arrays import lengths_to_offsets, pack, segment_sums, unpack
from branchwork.llm.corpus import select_id_and_text
from branchwork.llm.gibbs import ChainContext, PitmanYorConfig, Seating, sample_seatings
from branchwork.llm.messages import MAX_MESSAGES, Relays, unpack_values
from branchwork.llm.tasks import Columns, argsort_by_shard, map_cogroups, stored
from branchwork.llm.token_blocks import (
    block_pairs,
    count_pairs,
    count_words,
    encode_blocks,
)
from branchwork.operators.frames import union_all
from branchwork.sources.folders import discard

# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.1

# Score blocks in sequential waves to limit how much data is held in shuffle files at once.
_WAVES = 2

_LOOKUP_SCHEMA = "shard long, block long, values binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    documents: DataFrame,
    is_training: Column,
    prior: PitmanYorConfig = PitmanYorConfig(),
    most_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Texts are split on whitespace, ASCII-lowercased and terminated with one end token. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed unigram baseline),
    ``score`` (this model) and ``perplexity``. Both scores are log10 probabilities of the text. Each token's
    probability is its predictive probability averaged over the sampled seating arrangements.

    A null or empty text contains only the end token, and long texts are not truncated. With no training rows, every
    token maps to the unknown word and scores are 0. Duplicate rows are counted each time; they and null IDs are
    preserved in the output. Extra columns are ignored, and empty input returns no rows. The result is independent of
    partitioning and of ``most_messages``, the maximum fan-in of a shard from blocks or other shards.
    """
    texts = select_id_and_text(
        documents, coalesce(is_training, lit(False)).alias("is_training")
    )
    blocks, num_senders, num_shards = encode_blocks(texts)
    pair_relays = Relays(num_senders, most_messages)
    word_relays = Relays(num_senders, most_messages)
    pair_counts = count_pairs(blocks, num_shards, pair_relays)
    word_counts, num_tokens, vocab_size = count_words(blocks, num_shards, word_relays)
    chain = ChainContext(prior, num_shards, num_tokens, vocab_size)
    seatings = sample_seatings(chain, pair_counts, word_counts, most_messages)
    pair_responses = pair_relays.pass_back(
        _lookup_pair_counts(chain, pair_counts, seatings)
    ).withColumn("is_pair", lit(True))
    word_responses = word_relays.pass_back(
        _lookup_word_values(chain, word_counts, seatings)
    ).withColumn("is_pair", lit(False))
    responses = stored(pair_responses.union(word_responses))
    discard(
        pair_counts,
        word_counts,
        *(df for seating in seatings for df in (seating.of_pairs, seating.of_words)),
    )
    pair_relays.close()
    word_relays.close()

    wave_filters = (
        expr(f"pmod(xxhash64(block), {_WAVES}) = {wave}") for wave in range(_WAVES)
    )
    score_blocks = partial(
        map_cogroups,
        key="block",
        work=partial(_score_block, chain),
        schema=_SCORE_SCHEMA,
    )
    scores = union_all(
        stored(score_blocks(blocks.filter(in_wave), responses.filter(in_wave)))
        for in_wave in wave_filters
    )
    discard(blocks, responses)
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _lookup_pair_counts(
    chain: ChainContext, pair_counts: DataFrame, seatings: list[Seating]
) -> DataFrame:
    """Look up each block's discounted bigram counts, averaged over the sampled seating arrangements."""

    def lookup_shard(shard: pa.Table, states: pa.Table) -> Columns:
        counts = unpack_values(shard, "counts")
        discount = chain.prior.discount
        mean_tables = (
            unpack_values(states, "tables")
            .reshape(len(states), len(counts))
            .mean(axis=0)
        )
        return _gather_by_slot(
            shard,
            np.concatenate([[0, 1 - discount], counts - discount * mean_tables]).astype(
                np.float32
            ),
        )

    local_states = union_all(seating.of_pairs for seating in seatings).filter(
        "shard IS NULL"
    )
    requests = pair_counts.select("shard", "block", "counts", "slots")
    return map_cogroups(
        requests,
        local_states.selectExpr("origin AS shard", "tables"),
        "shard",
        lookup_shard,
        _LOOKUP_SCHEMA,
    )


def _lookup_word_values(
    chain: ChainContext, word_counts: DataFrame, seatings: list[Seating]
) -> DataFrame:
    """Look up the per-word values that each block needs (see :func:`_word_values_dtype`)."""
    prior = chain.prior
    parent_totals = [(seating.customers, seating.tables) for seating in seatings]

    def lookup_shard(shard: pa.Table, states: pa.Table) -> Columns:
        counts = unpack_values(shard, "counts")
        values = np.empty(len(counts), _word_values_dtype(chain))
        values["count"] = counts
        samples = (
            unpack_values(states.sort_by("sweep"), "state", np.float32)
            .reshape(prior.samples, 2, -1)
            .astype(float)
        )
        for sample_idx, (
            (context_tables, discounted_counts),
            (parent_customers, parent_tables),
        ) in enumerate(zip(samples, parent_totals)):
            base_mass = (
                prior.parent_strength + prior.parent_discount * parent_tables
            ) * chain.uniform
            values["left"][:, sample_idx] = (
                prior.strength + prior.discount * context_tables
            )
            values["chance"][:, sample_idx] = (discounted_counts + base_mass) / (
                prior.parent_strength + parent_customers
            )
        return _gather_by_slot(shard, values)

    local_states = union_all(seating.of_words for seating in seatings).filter(
        "shard IS NULL"
    )
    requests = word_counts.select("shard", "block", "counts", "slots")
    return map_cogroups(
        requests,
        local_states.selectExpr("origin AS shard", "sweep", "state"),
        "shard",
        lookup_shard,
        _LOOKUP_SCHEMA,
    )


def _word_values_dtype(chain: ChainContext) -> np.dtype:
    """Return the dtype for a word's count and per-sample backoff weight (``left``) and parent probability (``chance``)."""
    sample_shape = (chain.prior.samples,)
    return np.dtype(
        [
            ("count", np.int64),
            ("left", np.float32, sample_shape),
            ("chance", np.float32, sample_shape),
        ]
    )


def _gather_by_slot(shard: pa.Table, values: np.ndarray) -> Columns:
    requests = shard.filter(shard["block"].is_valid())
    slots, offsets = unpack(requests["slots"], np.int32)
    return {
        "shard": requests["shard"],
        "block": requests["block"],
        "values": pack(values[slots], offsets),
    }


def _score_block(chain: ChainContext, block: pa.Table, answers: pa.Table) -> Columns:
    answers = answers.sort_by([("is_pair", "ascending"), ("shard", "ascending")])
    num_word_rows = len(answers) - int(answers["is_pair"].to_numpy().sum())
    word_values = unpack_values(
        answers[:num_word_rows], "values", _word_values_dtype(chain)
    )
    pair_shards, pair_indices = block_pairs(block, chain.shards)[2:]
    discounted_counts = np.empty(len(pair_shards), np.float32)
    discounted_counts[argsort_by_shard(pair_shards)] = unpack_values(
        answers[num_word_rows:], "values", np.float32
    )

    tokens = unpack_values(block, "tokens", np.int32)
    offsets = lengths_to_offsets(unpack_values(block, "lengths"))
    contexts = np.roll(tokens, 1)
    counts = word_values["count"].copy()
    probs = discounted_counts[pair_indices].astype(np.float64)
    for backoff_weights, parent_probs in zip(
        word_values["left"].T, word_values["chance"].T
    ):
        probs += (backoff_weights / chain.prior.samples)[
            contexts
        ] * parent_probs.copy()[tokens]
    probs /= (chain.prior.strength + counts)[contexts]
    unigram_log_probs = np.log10(
        (counts + _BASE_SMOOTHING)
        / (chain.tokens + _BASE_SMOOTHING * (chain.vocabulary + 1))
    )
    return {
        "doc_id": block["doc_ids"].combine_chunks().flatten(),
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums((counts > 0)[tokens], offsets),
        "train_tokens": np.full(len(offsets) - 1, chain.tokens),
        "base_score": segment_sums(unigram_log_probs[tokens], offsets),
        "score": segment_sums(
            np.log10(np.minimum(probs, 1, out=probs), out=probs), offsets
        ),
    }
