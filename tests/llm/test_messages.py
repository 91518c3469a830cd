"""Check that relays bound each shard's fan-in, preserve sums and route replies back to the original senders."""

from collections import Counter

import numpy as np
import pytest

from branchwork.llm.messages import Relays

MESSAGE_SCHEMA = "shard long, block long, contexts binary, words binary, counts binary"
REPLY_SCHEMA = "shard long, block long, echo binary"
MAX_COUNT = 2**31 - 1


def make_message(shard, sender):
    """Build a message with one entry common to all senders (its sum overflows int32), one to some, and one unique."""
    contexts, words = np.array([[1, 2, 3], [2, sender % 3, sender]], np.uint64)
    counts = np.array([[MAX_COUNT, 1], [0, 2], [5, 0]], np.int32)
    return shard, sender, contexts.tobytes(), words.tobytes(), counts.tobytes()


def sum_message_counts(messages):
    sums = Counter()
    for shard, sender, contexts, words, counts in messages:
        counts = (
            np.frombuffer(counts, np.int64 if sender < 0 else np.int32)
            .reshape(-1, 2)
            .tolist()
        )
        for context, word, pair in zip(
            np.frombuffer(contexts, np.uint64), np.frombuffer(words, np.uint64), counts
        ):
            sums.update(
                {
                    (shard, context, word, column): count
                    for column, count in enumerate(pair)
                }
            )
    return sums


def make_echo_replies(messages):
    """Build replies that echo the (context, word) key of each entry."""
    return sorted(
        (
            shard,
            sender,
            np.stack(
                [np.frombuffer(keys, np.uint64) for keys in (contexts, words)], axis=1
            ).tobytes(),
        )
        for shard, sender, contexts, words, _ in messages
    )


def test_skewed_shards_use_as_many_relay_levels_as_needed(shuffling_spark):
    sender_counts = {0: 60, 1: 9, 2: 4}
    sent = [
        make_message(shard, i << 31)
        for shard, num_senders in sender_counts.items()
        for i in range(num_senders)
    ]
    relays = Relays(senders=60, most_messages=4)
    received = relays.pass_on(
        shuffling_spark.createDataFrame(sent, MESSAGE_SCHEMA), np.int32
    ).collect()
    assert max(Counter(row.shard for row in received).values()) <= 4
    assert sum_message_counts(received) == sum_message_counts(sent)
    assert sorted(tuple(row) for row in received if row.shard == 2) == sent[-4:]
    replies_df = relays.pass_back(
        shuffling_spark.createDataFrame(make_echo_replies(received), REPLY_SCHEMA)
    )
    assert replies_df.columns == ["shard", "block", "echo"]
    assert sorted(map(tuple, replies_df.collect())) == make_echo_replies(sent)


def test_low_fan_in_skips_relays_and_empty_input_returns_no_replies(spark):
    empty_df = spark.createDataFrame([], MESSAGE_SCHEMA)
    assert Relays(senders=4, most_messages=4).pass_on(empty_df) is empty_df
    relays = Relays(senders=5, most_messages=4)
    assert (
        relays.pass_on(empty_df).collect()
        == relays.pass_back(spark.createDataFrame([], REPLY_SCHEMA)).collect()
        == []
    )


def test_rejects_fan_in_limit_below_two():
    with pytest.raises(ValueError, match="at least two"):
        Relays(senders=5, most_messages=1)
