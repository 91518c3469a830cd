"""Packed message exchange between senders and shards, with relays that limit each shard's fan-in.

A frequent word appears in every block of a corpus, so the number of messages for its shard would grow with the corpus.
Messages for such hot shards are routed to relays instead. Each relay sums the counts by key and forwards one message,
through more relay levels if needed (tree aggregation). Replies follow the same route in reverse. Sums don't depend on
how they are grouped, so relays do not affect the result.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, pmod, shiftright, xxhash64

from branchwork.llm.arrays import factorize, mix64, pack, unpack
from branchwork.llm.tasks import Columns, Lookup, map_cogroups, map_groups, stored
from branchwork.operators.frames import union_all
from branchwork.sources.folders import discard

MAX_MESSAGES = 2**20

# Relay IDs are negative and encode their level in the bits above this shift. An ID is unique only within its shard.
_LEVEL_SHIFT = 32
_RELAY_KEY = ["shard", "relay"]

_REPLY_SCHEMA = "shard long, sender long, values binary"

Rows = pa.RecordBatch | pa.Table


def unpack_values(
    rows: Rows, column_name: str, dtype: type | np.dtype = np.int64
) -> np.ndarray:
    return unpack(rows[column_name], dtype)[0]


def with_sender(sender_col: str, sender_id: int, messages: dict) -> dict:
    return {sender_col: np.full(len(messages["shard"]), sender_id), **messages}


def with_state_row(messages: dict, **state: object) -> dict:
    """Append one row of shard ``state`` to ``messages``, filling columns missing from either side with nulls."""
    state_columns = {
        name: pack(value) if isinstance(value, np.ndarray) else pa.array([value])
        for name, value in state.items()
    }
    table = pa.concat_tables(
        [pa.table(messages), pa.table(state_columns)], promote_options="default"
    )
    return dict(zip(table.column_names, table.columns))


class Relays:
    """Routes one exchange between senders and shards, keeping group sizes bounded for any number of ``senders``.

    A shard receives at most ``most_messages`` messages; for a relay the limit is approximate. Only messages for hot
    shards are relayed.
    """

    def __init__(self, senders: int, most_messages: int = MAX_MESSAGES):
        if most_messages < 2:
            raise ValueError("A relay must take at least two messages.")
        self._senders = senders
        self._most_messages = most_messages
        self._routes: list[DataFrame] = []
        self._written: list[DataFrame] = []

    def pass_on(self, messages: DataFrame, count_type: type = np.int64) -> DataFrame:
        """Return the messages to deliver to the shards, pre-aggregating those for hot shards through relays.

        A shard receives messages from either senders or relays, never both.

        The columns must be, in order: the shard, a non-negative sender ID, one or more columns of packed 64-bit keys,
        and one with a fixed number of counts per entry. Senders encode counts as ``count_type``, and relays as int64.
        """
        if (num_senders := self._senders) <= self._most_messages:
            return messages
        keys = messages.columns[2:-1]
        columns = ["shard", "sender", *keys, "counts"]
        schema = "shard long, relay long, sender long, places binary, " + ", ".join(
            f"{c} binary" for c in columns[2:]
        )
        num_relays = ceil(count("*") / self._most_messages).alias("relays")
        pending_df = self._stored(messages.toDF(*columns))
        delivered_dfs = []
        while num_senders > self._most_messages:
            hot_shards = Lookup.of(
                pending_df.groupBy("shard").agg(num_relays).filter("relays > 1")
            )
            self._written.append(hot_shards.table)
            relay_id = pmod(xxhash64("sender"), "relays") - (
                (len(self._routes) + 1) << _LEVEL_SHIFT
            )
            routed_df = hot_shards.join(
                pending_df, "shard", "left", may_be_hot=True
            ).withColumn("relay", relay_id)
            delivered_dfs.append(routed_df.filter("relays IS NULL").select(columns))
            merge = partial(_merge_messages, keys=keys, count_type=count_type)
            merged_df = self._stored(
                map_groups(
                    routed_df.filter("relays IS NOT NULL"), _RELAY_KEY, merge, schema
                )
            )
            self._routes.append(
                merged_df.filter("sender IS NOT NULL").select(
                    *_RELAY_KEY, "sender", "places"
                )
            )
            pending_df = (
                merged_df.filter("sender IS NULL")
                .select(*_RELAY_KEY, *columns[2:])
                .toDF(*columns)
            )
            num_senders = -(-num_senders // self._most_messages)
            count_type = np.int64
        return union_all([*delivered_dfs, pending_df]).toDF(*messages.columns)

    def pass_back(self, replies: DataFrame) -> DataFrame:
        """Route the shards' replies back through the relays to the original senders.

        The columns must be, in order: the shard, the recipient ID, and a fixed number of bytes per entry sent.
        """
        routed_df = replies.toDF("shard", "sender", "values")
        for level, routes in reversed(list(enumerate(self._routes, 1))):
            routed_df = self._stored(routed_df)
            is_current_level = shiftright("sender", _LEVEL_SHIFT) == -level
            relay_replies_df = routed_df.filter(is_current_level).toDF(
                *_RELAY_KEY, "values"
            )
            routed_df = routed_df.filter(~is_current_level).union(
                map_cogroups(
                    routes,
                    relay_replies_df,
                    _RELAY_KEY,
                    _scatter_replies,
                    _REPLY_SCHEMA,
                )
            )
        return routed_df.toDF(*replies.columns)

    def close(self) -> None:
        """Free the scratch space. Call only after the results of ``pass_on`` and ``pass_back`` have been read."""
        discard(*self._written)

    def _stored(self, df: DataFrame) -> DataFrame:
        self._written.append(stored(df))
        return self._written[-1]


def _merge_messages(sent: pa.Table, keys: Sequence[str], count_type: type) -> Columns:
    """Sum counts by key into one relay message, and record the indices of each sender's entries in it as ``places``."""
    key_arrays = {name: unpack_values(sent, name, np.uint64) for name in keys}
    offsets = unpack(sent[keys[0]], np.uint64)[1]
    unique_indices, inverse = factorize(
        reduce(lambda acc, key: mix64(acc) + key, key_arrays.values())
    )
    counts = unpack_values(sent, "counts", count_type).reshape(len(inverse), -1)
    return with_state_row(
        {
            "shard": sent["shard"],
            "relay": sent["relay"],
            "sender": sent["sender"],
            "places": pack(inverse, offsets),
        },
        **{name: sent[name][0].as_py() for name in _RELAY_KEY},
        **{name: values[unique_indices] for name, values in key_arrays.items()},
        counts=np.stack(
            [np.bincount(inverse, column) for column in counts.T], axis=1
        ).astype(np.int64),
    )


def _scatter_replies(routes: pa.Table, reply: pa.Table) -> Columns:
    indices, offsets = unpack(routes["places"], np.int32)
    values = unpack_values(reply, "values", np.uint8).reshape(indices.max() + 1, -1)
    return {
        "shard": routes["shard"],
        "sender": routes["sender"],
        "values": pack(values[indices], offsets),
    }
