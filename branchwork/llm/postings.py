"""Posting lists (an inverted index) for keys shared by multiple items."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size, sort_array, struct

from branchwork.llm.arrays import factorize, mix64, owners, run_offsets, unpack
from branchwork.llm.tasks import Columns, map_batches, map_groups, pack_by_shard, stored
from branchwork.operators.frames import get_shuffle_partitions
from branchwork.sources.folders import discard

POSTINGS_PER_SHARD = 500_000


def find_shared_posting_lists(
    items: DataFrame, estimated_postings: int, skipped: int = 0
) -> DataFrame:
    """Return each ``id`` with the posting ``lists`` it shares with other items, excluding its ``skipped`` longest.

    ``items`` has an ``id`` and its ``keys`` as packed 64-bit integers, about ``estimated_postings`` in total. Each list
    is identified by its ``key`` and has a ``length`` and a ``home`` (its minimum ID). Items with no lists left are omitted.

    Most keys occur once, so postings are sharded by key and unique keys are dropped before being expanded into rows.
    To avoid skew from hot keys, a key already known to be shared within a batch sends only one representative posting
    to its shard. Lengths are partially aggregated before the shuffle, and adaptive query execution handles join skew.
    """
    num_shards = max(
        get_shuffle_partitions(items), -(-estimated_postings // POSTINGS_PER_SHARD)
    )
    schema = "shard long, keys binary, ids binary, shared binary"
    sharded_postings = map_batches(
        items.select("id", "keys"),
        partial(_partition_postings, shards=num_shards),
        schema,
        batch_bytes=2**22,
    )
    shared_postings = stored(
        map_groups(
            sharded_postings, "shard", _filter_shared_postings, "key long, id long"
        )
    )
    key_stats = stored(
        shared_postings.groupBy("key").agg(
            count("*").alias("length"), F.min("id").alias("home")
        )
    )
    shortest_first = sort_array(collect_set(struct("length", "key", "home"))).alias(
        "lists"
    )
    lists_by_id = (
        shared_postings.join(key_stats, "key")
        .groupBy("id")
        .agg(shortest_first)
        .filter(size("lists") > skipped)
    )
    pruned_lists = stored(
        lists_by_id.withColumn("lists", F.slice("lists", 1, size("lists") - skipped))
    )
    discard(shared_postings, key_stats)
    return pruned_lists


def _partition_postings(batch: pa.RecordBatch, shards: int) -> Columns:
    keys, offsets = unpack(batch["keys"], np.uint64)
    ids = batch["id"].to_numpy()[owners(offsets)]
    keys, ids, is_shared, key_starts = _sort_postings_by_key(
        keys, ids, np.zeros(len(keys), bool)
    )
    is_representative = np.zeros(len(keys), bool)
    is_representative[key_starts] = True
    remaining_indices = _deduplicate_postings(keys, ids, is_shared & ~is_representative)
    output_indices = np.concatenate([key_starts, remaining_indices])
    shard_ids = (
        np.concatenate(
            [keys[key_starts], mix64(ids[remaining_indices].view(np.uint64))]
        )
        >> 32
    ) * shards >> 32
    return pack_by_shard(
        shard_ids,
        keys=keys[output_indices],
        ids=ids[output_indices],
        shared=is_shared[output_indices],
    )


def _filter_shared_postings(shard: pa.Table) -> Columns:
    columns = (
        unpack(shard[name], dtype)[0]
        for name, dtype in (("keys", np.int64), ("ids", np.int64), ("shared", bool))
    )
    keys, ids, is_shared, _ = _sort_postings_by_key(*columns)
    shared_indices = _deduplicate_postings(keys, ids, is_shared)
    return {"key": keys[shared_indices], "id": ids[shared_indices]}


def _deduplicate_postings(
    keys: np.ndarray, ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[
        factorize(keys[indices].view(np.uint64) + mix64(ids[indices].view(np.uint64)))[
            0
        ]
    ]


def _sort_postings_by_key(
    keys: np.ndarray, ids: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort postings by key and return the keys, IDs, updated shared-key flags and each key's start offset."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    offsets = run_offsets(keys)
    shared_mask = is_shared[order]
    shared_mask[1:] |= (keys[1:] == keys[:-1]) & (ids[1:] != ids[:-1])
    return (
        keys,
        ids,
        np.repeat(np.logical_or.reduceat(shared_mask, offsets[:-1]), np.diff(offsets)),
        offsets[:-1],
    )
