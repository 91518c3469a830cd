"""Blocked Gibbs sampler for the seating arrangement of a hierarchical Pitman-Yor model, sharded by word and word pair.

Given the parent's word probabilities and one auxiliary gamma variable per restaurant, the table counts of all pairs are
independent, so a sweep can resample them in parallel. The pair shards then send their counts to the word shards, which
resample the parent and reply with new draws of those variables. A pair that occurs once always has one table, so it is
excluded from sampling.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwork.llm.arrays import factorize, pack, unpack
from branchwork.llm.messages import Relays, with_sender, unpack_values, with_state_row
from branchwork.llm.seating import sample_table_counts
from branchwork.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    pack_by_shard,
    stored,
    stored_with,
)
from branchwork.llm.token_blocks import assign_word_shards
from branchwork.sources.folders import discard

# In each sweep, shard ``origin`` emits one message per destination ``shard`` of the other type, plus its own state row.
_PAIR_MESSAGE_SCHEMA = (
    "origin long, shard long, words binary, joiners binary, tables binary"
)
_WORD_MESSAGE_SCHEMA = "origin long, shard long, weights binary, sweep int, state binary, customers long, tables long, mass long"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters of the context restaurants and their parent, and the length of the Gibbs chain."""

    discount: float = 0.8
    strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError("Strengths and the number of samples must be above 0.")


@dataclass(frozen=True)
class ChainContext:
    """Context shared by all tasks: the priors, shard count, training token count and vocabulary size."""

    prior: PitmanYorConfig
    shards: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The probability of a word under the uniform base distribution, which treats all unseen words as one."""
        return 1 / (self.vocabulary + 1)

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded by position in the chain, so a retried task reproduces the same draws."""
        return np.random.default_rng([self.prior.seed, *stream_key])

    def base_draws(self, sweep: int, num_tables: int) -> tuple[float, float]:
        """Sample the per-word new-table rate and the unseen word's weight for a parent with ``num_tables`` tables.

        The unseen word belongs to no shard, so the shards' total mass excludes it.
        """
        rng = self.random(sweep)
        discount = self.prior.parent_discount
        rate = (
            discount
            * rng.gamma(self.prior.parent_strength / discount + num_tables)
            * self.uniform
        )
        return rate, rng.gamma(rate)


@dataclass(frozen=True)
class Seating:
    """The shard outputs of one sweep, and the parent's total ``customers`` and ``tables``.

    A pair shard's state is ``tables``, the table count of each pair. A word shard's ``state`` is the table count of
    each word's restaurant, followed by each word's discounted customer count in the parent.
    """

    of_pairs: DataFrame
    of_words: DataFrame
    customers: int
    tables: int


def sample_seatings(
    chain: ChainContext, pairs: DataFrame, words: DataFrame, max_messages: int
) -> list[Seating]:
    """Run the chain from a typical seating arrangement and return the samples drawn after burn-in.

    A frequent word has pairs in every shard, so reports are routed through relays when a word shard would receive more
    than ``max_messages``.
    """
    pairs = pairs.filter("block IS NULL").select("shard", "contexts", "words", "counts")
    words = words.filter("block IS NULL").select("shard", "words", "counts")
    sum_exprs = {name: F.sum(name) for name in ("customers", "tables", "mass")}
    seatings = []
    parent_totals = {"tables": chain.vocabulary}
    last_sweep = chain.prior.burn_in + chain.prior.samples
    pair_output = stored(
        map_groups(
            pairs, "shard", partial(_initialise_seating, chain), _PAIR_MESSAGE_SCHEMA
        )
    )
    for sweep in range(last_sweep + 1):
        relays, (rate, unseen_mass) = Relays(
            chain.shards, max_messages
        ), chain.base_draws(sweep, parent_totals["tables"])
        reports = relays.pass_on(
            pair_output.filter("shard IS NOT NULL").select(
                "shard", "origin", "words", "joiners"
            )
        )
        resample = partial(_resample_parent, chain, sweep, rate)
        word_output, parent_totals = stored_with(
            map_cogroups(words, reports, "shard", resample, _WORD_MESSAGE_SCHEMA),
            **sum_exprs,
        )
        seatings.append(
            Seating(
                pair_output,
                word_output,
                parent_totals["customers"],
                parent_totals["tables"],
            )
        )
        if sweep < last_sweep:
            replies = relays.pass_back(
                word_output.filter("shard IS NOT NULL").select(
                    "origin", "shard", "weights"
                )
            )
            resample = partial(
                _resample_pairs, chain, sweep + 1, parent_totals["mass"] + unseen_mass
            )
            pair_output = stored(
                map_cogroups(pairs, replies, "shard", resample, _PAIR_MESSAGE_SCHEMA)
            )
        relays.close()
        if sweep <= chain.prior.burn_in:
            burn_in_sample = seatings.pop()
            discard(burn_in_sample.of_pairs, burn_in_sample.of_words)
    return seatings


def _index_pair_words(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct word hashes, and the indices into them of each pair's context and word."""
    all_hashes = np.concatenate(
        [
            unpack_values(pairs, "contexts", np.uint64),
            unpack_values(pairs, "words", np.uint64),
        ]
    )
    unique_indices, codes = factorize(all_hashes)
    return all_hashes[unique_indices], *np.split(codes, 2)


def _initialise_seating(chain: ChainContext, pairs: pa.Table) -> Columns:
    table_counts = np.ceil(
        unpack_values(pairs, "counts") ** chain.prior.discount
    ).astype(np.int64)
    return _build_pair_messages(chain, pairs, table_counts, *_index_pair_words(pairs))


def _resample_pairs(
    chain: ChainContext, sweep: int, mass: float, pairs: pa.Table, replies: pa.Table
) -> Columns:
    hashes, contexts, words = _index_pair_words(pairs)
    context_weights, word_weights = (
        unpack_values(replies.sort_by("origin"), "weights", np.float32)
        .reshape(-1, 2)
        .astype(np.float64)
        .T
    )
    rates = (
        chain.prior.discount
        * context_weights[contexts]
        * word_weights[words]
        / max(mass, 1)
    )
    rng = chain.random(sweep, 1, pairs["shard"][0].as_py())
    table_counts = sample_table_counts(
        unpack_values(pairs, "counts"), rates, chain.prior.discount, rng
    )
    return _build_pair_messages(chain, pairs, table_counts, hashes, contexts, words)


def _build_pair_messages(
    chain: ChainContext,
    pairs: pa.Table,
    table_counts: np.ndarray,
    hashes: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
) -> Columns:
    """Report how many customers joined an existing table, for each word both as a context and as the predicted word."""
    pair_joiners = unpack_values(pairs, "counts") - table_counts
    word_joiners = np.stack(
        [
            np.bincount(indices, pair_joiners, len(hashes))
            for indices in (contexts, words)
        ],
        axis=1,
    )
    reports = pack_by_shard(
        assign_word_shards(hashes, chain.shards),
        words=hashes,
        joiners=word_joiners.astype(np.int64),
    )
    shard = pairs["shard"][0].as_py()
    return with_state_row(
        with_sender("origin", shard, reports), origin=shard, tables=table_counts
    )


def _resample_parent(
    chain: ChainContext, sweep: int, rate: float, words: pa.Table, reports: pa.Table
) -> Columns:
    """Resample the parent's table counts, and draw each word's gamma variables as a context and as a predicted word."""
    prior = chain.prior
    shard = words["shard"][0].as_py()
    counts = unpack_values(words, "counts")
    reported_hashes, offsets = unpack(reports["words"], np.uint64)
    indices = np.searchsorted(unpack_values(words, "words", np.uint64), reported_hashes)
    context_tables, customers = (
        counts - np.bincount(indices, joiners, len(counts)).astype(np.int64)
        for joiners in unpack_values(reports, "joiners").reshape(-1, 2).T
    )
    rng = chain.random(sweep, 2, shard)
    parent_tables = sample_table_counts(
        customers, np.full(len(counts), rate), prior.parent_discount, rng
    )
    discounted_counts = customers - prior.parent_discount * parent_tables
    context_weights = rng.gamma(prior.strength / prior.discount + context_tables)
    word_weights = rng.gamma(discounted_counts + rate)
    weights = pack(
        np.stack([context_weights[indices], word_weights[indices]], axis=1).astype(
            np.float32
        ),
        offsets,
    )
    return with_state_row(
        with_sender("origin", shard, {"shard": reports["origin"], "weights": weights}),
        origin=shard,
        sweep=sweep,
        state=np.stack([context_tables, discounted_counts]).astype(np.float32),
        customers=int(customers.sum()),
        tables=int(parent_tables.sum()),
        mass=round(word_weights.sum()),
    )
