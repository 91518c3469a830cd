"""Encode a corpus as token blocks and aggregate its word and bigram counts into shards, all of bounded size.

Blocks and shards exchange packed arrays, one row per sender and receiver. To avoid hot keys, each block pre-aggregates
its counts before the shuffle, a context's bigrams are spread across many shards, and relays merge the rows for any
shard with too many senders. Each shard records the *slots* of the entries it receives, so it can answer later lookups
without the keys being resent.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from branchwork.llm.arrays import GOLDEN_RATIO_64, factorize, mix64, pack, unpack
from branchwork.llm.messages import (
    Relays,
    Rows,
    with_sender,
    unpack_values,
    with_state_row,
)
from branchwork.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_groups,
    pack_by_shard,
    split,
    stored,
    stored_with,
)
from branchwork.llm.texts import Texts

BLOCK_BYTES = 14 * 2**20
TOKENS_PER_SHARD = 1_500_000
_MIN_SHARDS = 12

# The end-of-text token, which also serves as the context of each text's first word.
_END_TOKEN_HASH = GOLDEN_RATIO_64

# Bigrams with a count of 0 or 1 use that count as their slot. Slots for repeated bigrams start here.
_FIRST_REPEATED = 2

_BLOCK_SCHEMA = "doc_ids array<long>, is_training binary, lengths binary, words binary, tokens binary, size long"
_WORD_COUNTS_SCHEMA = "shard long, block long, words binary, counts binary"
_PAIR_COUNTS_SCHEMA = (
    "shard long, block long, contexts binary, words binary, counts binary"
)


def encode_blocks(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Encode rows of ``doc_id``, ``text`` and ``is_training``, returning the blocks, block count and shard count."""
    encoded = map_batches(rows, _encode_block, _BLOCK_SCHEMA, batch_bytes=BLOCK_BYTES)
    blocks, metrics = stored_with(
        encoded.withColumn("block", monotonically_increasing_id()), tokens=F.sum("size")
    )
    return (
        blocks,
        metrics["rows"],
        max(_MIN_SHARDS, -(-metrics["tokens"] // TOKENS_PER_SHARD)),
    )


def count_words(
    blocks: DataFrame, shards: int, relays: Relays
) -> tuple[DataFrame, int, int]:
    """Return the sharded word counts, along with the total and distinct number of training tokens.

    Each shard has one row with its ``words`` and ``counts``, plus one row of ``slots`` per ``block`` or relay.
    """
    partial_counts = map_batches(
        blocks.drop("doc_ids"),
        partial(_partition_word_counts, shards=shards),
        _WORD_COUNTS_SCHEMA,
        batch_bytes=1,
    )
    schema = f"{_WORD_COUNTS_SCHEMA}, slots binary, tokens long, vocabulary long"
    aggregated = map_groups(
        relays.pass_on(partial_counts, np.int32),
        "shard",
        _aggregate_word_counts,
        schema,
    )
    word_counts, metrics = stored_with(
        aggregated, tokens=F.sum("tokens"), vocabulary=F.sum("vocabulary")
    )
    return word_counts, metrics["tokens"], metrics["vocabulary"]


def count_pairs(blocks: DataFrame, shards: int, relays: Relays) -> DataFrame:
    """Return sharded bigram counts, laid out like the word counts plus ``contexts``, listing only repeated bigrams."""
    partial_counts = map_batches(
        blocks.drop("doc_ids"),
        partial(_partition_pair_counts, shards=shards),
        _PAIR_COUNTS_SCHEMA,
        batch_bytes=1,
    )
    return stored(
        map_groups(
            relays.pass_on(partial_counts, np.int32),
            "shard",
            _aggregate_pair_counts,
            f"{_PAIR_COUNTS_SCHEMA}, slots binary",
        )
    )


def assign_word_shards(words: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition word hashes, so that responses concatenated in shard order line up with the sorted hashes."""
    return (words >> 32) * shards >> 32


def block_pairs(block: Rows, shards: int) -> tuple[np.ndarray, ...]:
    """Return the contexts, words and shard ids of a block's distinct bigrams, and each token's bigram index.

    A context's bigrams span an eighth of the shards, which limits skew while keeping runs that compress well.
    """
    hashes = unpack_values(block, "words", np.uint64)
    tokens = unpack_values(block, "tokens", np.int32)
    prev_tokens = np.roll(tokens, 1)
    unique_indices, pair_indices = factorize(
        prev_tokens.astype(np.int64) << 32 | tokens
    )
    contexts = hashes[prev_tokens[unique_indices]]
    words = hashes[tokens[unique_indices]]
    shard_ids = (
        assign_word_shards(contexts, shards)
        + assign_word_shards(words, max(2, shards // 8))
    ).astype(np.uint32) % shards
    return contexts, words, shard_ids, pair_indices


def _encode_block(batch: pa.RecordBatch) -> Columns:
    """Dictionary-encode a batch as one block: ``words`` holds the sorted distinct hashes, indexed by ``tokens``."""
    hashes, lengths = [], []
    for sub_batch in split(batch, BATCH_BYTES):
        words = Texts.of(sub_batch["text"]).lower().words()
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH))
        lengths.append(np.diff(words.offsets) + 1)
    hashes = np.concatenate(hashes)
    unique_indices, tokens = factorize(hashes)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "is_training": pack(batch["is_training"].to_numpy(zero_copy_only=False)),
        "lengths": pack(np.concatenate(lengths)),
        "words": pack(hashes[unique_indices]),
        "tokens": pack(tokens),
        "size": [len(tokens)],
    }


def _training_counts(block: Rows, places: np.ndarray, num_distinct: int) -> np.ndarray:
    is_training = np.repeat(
        unpack_values(block, "is_training", bool), unpack_values(block, "lengths")
    )
    return np.bincount(places[is_training], minlength=num_distinct).astype(np.int32)


def _partition_word_counts(block: Rows, shards: int) -> Columns:
    words = unpack_values(block, "words", np.uint64)
    counts = _training_counts(
        block, unpack_values(block, "tokens", np.int32), len(words)
    )
    return with_sender(
        "block",
        block["block"][0].as_py(),
        pack_by_shard(assign_word_shards(words, shards), words=words, counts=counts),
    )


def _partition_pair_counts(block: Rows, shards: int) -> Columns:
    contexts, words, shard_ids, pair_indices = block_pairs(block, shards)
    counts = _training_counts(block, pair_indices, len(words))
    return with_sender(
        "block",
        block["block"][0].as_py(),
        pack_by_shard(shard_ids, contexts=contexts, words=words, counts=counts),
    )


def _unpack_counts(sent: Rows) -> np.ndarray:
    is_relayed = sent["block"][0].as_py() < 0
    return unpack_values(sent, "counts", np.int64 if is_relayed else np.int32)


def _aggregate_word_counts(sent: Rows) -> Columns:
    words, offsets = unpack(sent["words"], np.uint64)
    unique_indices, slots = factorize(words)
    counts = np.bincount(slots, _unpack_counts(sent)).astype(np.int64)
    return with_state_row(
        {"shard": sent["shard"], "block": sent["block"], "slots": pack(slots, offsets)},
        shard=sent["shard"][0].as_py(),
        words=words[unique_indices],
        counts=counts,
        tokens=int(counts.sum()),
        vocabulary=int(np.count_nonzero(counts)),
    )


def _aggregate_pair_counts(sent: Rows) -> Columns:
    contexts, (words, offsets) = unpack_values(sent, "contexts", np.uint64), unpack(
        sent["words"], np.uint64
    )
    unique_indices, pair_indices = factorize(mix64(contexts) + words)
    counts = np.bincount(pair_indices, _unpack_counts(sent)).astype(np.int64)
    repeated = np.flatnonzero(counts > 1)
    slots = np.minimum(counts, 1).astype(np.int32)
    slots[repeated] = _FIRST_REPEATED + np.arange(len(repeated))
    return with_state_row(
        {
            "shard": sent["shard"],
            "block": sent["block"],
            "slots": pack(slots[pair_indices], offsets),
        },
        shard=sent["shard"][0].as_py(),
        contexts=contexts[unique_indices[repeated]],
        words=words[unique_indices[repeated]],
        counts=counts[repeated],
    )
