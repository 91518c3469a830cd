"""Clustering of similar items that share a posting list, without materializing candidate pairs.

Similar items co-occur in many lists, so lists are grouped by their *home*, the smallest id they contain. An item's text
is shuffled once to each of its homes, where bounded-size tasks merge the lists, compare full shingle sets and emit only
a spanning forest. Items that are already connected are skipped, so a cluster of near-duplicates costs about one
comparison per item. Similar items below the threshold, such as lines from the same template, are pruned by a bitmap
bound on their overlap, which takes a few machine words and avoids comparing their sets.

A home that is too large for one task is hash-partitioned into *lanes*. Every lane is first compared with a few pivot
lanes, which merges a large cluster into one component. Only the items outside that component are then compared with
the other lanes. No links are lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, expr, max_by, octet_length, xxhash64

from branchwork.llm.arrays import (
    factorize,
    from_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from branchwork.llm.components import connected_components
from branchwork.llm.shingles import Shingles
from branchwork.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_groups,
    split,
    stored,
    stored_with,
)
from branchwork.operators.frames import get_shuffle_partitions
from branchwork.sources.folders import discard

PIVOT_LANES = 4

# Per-item overhead in bytes, excluding text, and the size limit (as a fraction of a lane) for homes that share tasks.
_ITEM_BYTES = 100
_SMALL_HOME_FRACTION = 1 / 16

# Number of top candidates to compare first, since a match with one of them often makes the rest unnecessary.
_INITIAL_ATTEMPTS = 4

_MAX_PARITY_WORDS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their shingle sets, built by ``sets_of``, have a Jaccard similarity of at least ``threshold``.

    If ``coordinates`` is set, sets are compared only if signatures of that length have at least ``collisions`` matches.
    """

    sets_of: Callable[[pa.Array], Shingles]
    threshold: float
    coordinates: int = 0
    collisions: int = 0


def cluster_similar_items(
    items: DataFrame, similarity: SimilarityConfig, lane_bytes: int
) -> DataFrame:
    """Return the :func:`connected_components` of the graph linking all similar items that share a posting list.

    ``items`` has a unique ``id``, its ``text``, and its ``lists``, each with a ``key`` and a ``home``. A task holds
    about twice ``lane_bytes`` of text.
    """
    home_items = items.selectExpr(
        "id", "text", "lists", "explode(array_distinct(lists.home)) AS home"
    ).selectExpr(
        "id", "text", "home", "filter(lists, list -> list.home = home).key AS keys"
    )
    home_items, item_metrics = stored_with(
        home_items.withColumn("size", octet_length("text") + _ITEM_BYTES),
        size=F.sum("size"),
    )
    home_loads = home_items.groupBy("home").agg(
        (F.sum("size") / lane_bytes).alias("load")
    )
    homes, home_metrics = stored_with(
        home_loads.withColumn("lanes", ceil("load")), most_lanes=F.max("lanes")
    )
    lane_items = home_items.join(homes, "home").withColumn(
        "lane", expr("pmod(xxhash64(id), lanes)")
    )

    partners_expr = f"array_remove(sequence(0, if(lane < {PIVOT_LANES}, greatest(lanes - 1, 1), {PIVOT_LANES - 1})), lane)"
    num_shared_tasks = (
        int(item_metrics["size"] / (4 * _SMALL_HOME_FRACTION * lane_bytes)) + 1
    )
    task_expr = f"""if(load <= {_SMALL_HOME_FRACTION}, pmod(xxhash64(home), {num_shared_tasks}),
                  xxhash64(home, least(lane, partner), greatest(lane, partner))) AS task"""
    task_items = lane_items.selectExpr(
        "*", f"explode({partners_expr}) AS partner"
    ).selectExpr("*", task_expr, "id AS component")
    components = connected_components(_build_spanning_forests(task_items, similarity))
    if home_metrics["most_lanes"] > PIVOT_LANES + 1:
        non_pivot_items = lane_items.filter(
            f"lanes > {PIVOT_LANES + 1} AND lane >= {PIVOT_LANES}"
        )
        components = _link_remaining_items(
            non_pivot_items, components, similarity, lane_bytes
        )
    discard(home_items, homes)
    return components


def _link_remaining_items(
    lane_items: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    lane_bytes: int,
) -> DataFrame:
    """Compare the items outside their home's largest component with every non-pivot lane, in lane-sized blocks."""
    labelled = stored(
        lane_items.join(components, "id", "left").withColumn(
            "component", coalesce("component", "id")
        )
    )
    component_sizes = labelled.groupBy("home", "component").agg(
        F.sum("size").alias("size")
    )
    num_blocks = ceil((F.sum("size") - F.max("size")) / lane_bytes).alias("blocks")
    largest_component = max_by("component", "size").alias("crowd")
    pending_homes = stored(
        component_sizes.groupBy("home")
        .agg(largest_component, num_blocks)
        .filter("blocks > 0")
    )
    pending_items = labelled.join(pending_homes, "home")
    lane_side = pending_items.withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    block_side = pending_items.filter("component <> crowd").withColumn(
        "block", expr("pmod(xxhash64(id, home), blocks)")
    )
    non_pivot_lanes = expr(f"explode(sequence({PIVOT_LANES}L, lanes - 1))")
    task_items = lane_side.unionByName(block_side.withColumn("lane", non_pivot_lanes))
    edges = _build_spanning_forests(
        task_items.withColumn("task", xxhash64("home", "lane", "block")), similarity
    )
    merged_components = connected_components(edges.union(components))
    discard(labelled, pending_homes, components)
    return merged_components


def _build_spanning_forests(
    task_items: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    partitioned = task_items.select("task", "component", "text", "keys").repartition(
        get_shuffle_partitions(task_items), "task"
    )
    return map_groups(
        partitioned,
        "task",
        partial(_spanning_forest, similarity=similarity),
        "a long, b long",
    )


class _Block:
    """The items of one task. Only shingles shared by at least two items are kept, as no others can add to an overlap."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        shingle_batches = [
            similarity.sets_of(batch["text"])
            for batch in split(pa.record_batch({"text": texts}), BATCH_BYTES)
        ]
        self._signatures = np.concatenate(
            [batch.signatures(similarity.coordinates) for batch in shingle_batches]
        )
        self._sizes = np.concatenate(
            [np.diff(batch.offsets) for batch in shingle_batches]
        )
        self._collisions = similarity.collisions
        self._least = (
            Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        unique_indices, codes = factorize(
            np.concatenate([batch.hashes for batch in shingle_batches])
        )
        is_shared = (np.bincount(codes) > 1)[codes]
        self._shared_sizes = segment_sums(is_shared, lengths_to_offsets(self._sizes))
        self._shared, self._offsets = codes[is_shared], lengths_to_offsets(
            self._shared_sizes
        )
        self._marks = np.zeros(len(unique_indices), bool)

    def typical_first(self) -> np.ndarray:
        return np.argsort(-self._shared_sizes / self._sizes, kind="stable")

    def matches(self, item: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the overlap bounds and collision threshold, by descending collision count."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._shared_sizes[candidates], self._shared_sizes[item]),
                item,
                candidates,
            )
        ]
        if len(candidates) > _INITIAL_ATTEMPTS:
            hamming_distances = np.bitwise_count(
                self._parities[:, candidates] ^ self._parities[:, item, None]
            ).sum(0, np.int64)
            max_overlap = (
                self._shared_sizes[candidates]
                + self._shared_sizes[item]
                - hamming_distances
            ) // 2
            candidates = candidates[self._suffices(max_overlap, item, candidates)]
        if not self._collisions:
            return candidates
        collisions = np.count_nonzero(
            self._signatures[candidates] == self._signatures[item], axis=1
        )
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= self._collisions)]
        ]

    def similar(self, item: int, candidates: np.ndarray) -> np.ndarray:
        item_shingles = self._shared[self._offsets[item] : self._offsets[item + 1]]
        sizes = self._shared_sizes[candidates]
        self._marks[item_shingles] = True
        in_overlap = self._marks[
            self._shared[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marks[item_shingles] = False
        return candidates[
            self._suffices(
                np.add.reduceat(in_overlap, sizes.cumsum() - sizes), item, candidates
            )
        ]

    def _suffices(
        self, overlap: np.ndarray, item: int, candidates: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._least
        return (
            overlap * (numerator + denominator)
            >= (self._sizes[candidates] + self._sizes[item]) * numerator
        )

    @cached_property
    def _parities(self) -> np.ndarray:
        """XOR bitmaps, one column per item, in which each of the item's shared shingles flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference; see
        Sandes, Teodoro and Melo, "Bitmap Filter" (2020). A bitmap has about three bits per shingle of an average set.
        """
        num_items = len(self._sizes)
        num_words = min(
            1 + 3 * len(self._shared) // (64 * num_items), _MAX_PARITY_WORDS
        )
        hashes = mix64(self._shared.astype(np.uint64)) >> 32
        parities = np.zeros(num_words * num_items, np.uint64)
        flat_indices = (hashes * num_words >> 32).view(np.int64) * num_items + owners(
            self._offsets
        )
        np.bitwise_xor.at(parities, flat_indices, 1 << (hashes & 63))
        return parities.reshape(num_words, num_items)


def _spanning_forest(task: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Build a spanning forest by comparing each item with earlier, not yet connected items on its posting lists."""
    block = _Block(task["text"].combine_chunks(), similarity)
    ranks = np.argsort(block.typical_first())
    keys, offsets = from_list_array(task["keys"].combine_chunks())
    item_indices = owners(offsets)
    order = np.lexsort([ranks[item_indices], keys])
    postings = item_indices[order]
    list_offsets = run_offsets(keys[order])
    list_starts = np.empty_like(order)
    positions = np.empty_like(order)
    list_starts[order], positions[order] = np.repeat(
        list_offsets[:-1], np.diff(list_offsets)
    ), np.arange(len(order))

    component_ids = task["component"].to_numpy()
    unique_indices, labels = factorize(component_ids)
    probe_items = np.flatnonzero(segment_sums(positions - list_starts, offsets))
    for item in probe_items[np.argsort(ranks[probe_items])].tolist():
        key_slice = slice(offsets[item], offsets[item + 1])
        is_candidate = np.zeros(len(task), bool)
        for start, position in zip(
            list_starts[key_slice].tolist(), positions[key_slice].tolist()
        ):
            is_candidate[postings[start:position]] = True
        candidates = block.matches(
            item, (is_candidate & (labels != labels[item])).nonzero()[0]
        )
        for batch in (candidates[:_INITIAL_ATTEMPTS], candidates[_INITIAL_ATTEMPTS:]):
            if len(batch := batch[labels[batch] != labels[item]]):
                for label in set(labels[block.similar(item, batch)].tolist()):
                    labels[labels == labels[item]] = label
    roots = component_ids[unique_indices[labels]]
    return {
        "a": component_ids[component_ids != roots],
        "b": roots[component_ids != roots],
    }
