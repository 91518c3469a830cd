"""Ranked lexical search using pipelined term partitioning.

Based on Moffat, Webber, Zobel and Baeza-Yates, "A Pipelined Architecture for Distributed Text Query Evaluation" (2007).
Terms are partitioned into a few stages, rarest first, and each stage holds the postings for its terms. Queries (items)
are processed in batches (bundles) with sparse accumulators that hold partial document scores. Each stage cogroups its
postings with the incoming bundles, adds its terms' score contributions, and passes the bundles to the next stage.

A term can occur in every document, so postings and accumulators are also partitioned by document block. This limits
each group to one block of one stage, however frequent its terms are. Between stages, an accumulator is pruned if the
upper bound on its final score is below the query's current top-k threshold. Pruning does not affect the results, and
keeps the accumulators sparse until the most frequent terms, whose scores feed directly into the final top-k selection.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from branchwork.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    run_offsets,
    segment_sums,
    unpack,
)
from branchwork.llm.corpus import (
    select_id_and_text,
    deduplicate_by_doc_id,
    sanitized_text,
)
from branchwork.llm.tasks import Columns, map_batches, map_cogroups, stored, stored_with
from branchwork.llm.term_index import TermIndex, extract_terms
from branchwork.operators.frames import union_all
from branchwork.operators.ranking import top_n_per_group, assign_range_bands, sum_before
from branchwork.sources.folders import discard

ITEMS_PER_BUNDLE = 64
MAX_GAIN = 10**6

_STAGE_POSTINGS_SCHEMA = "block long, doc_ids binary, terms binary, lengths binary, documents binary, gains binary"

# ``cells`` are flat indices into the (bundle query, block document) score matrix. ``leaders`` are the top-k candidates.
_BUNDLE_SCHEMA = "block long, bundle int, cells binary, scores binary, leaders array<struct<item: int, doc_id: long, score: long>>"


@dataclass(frozen=True)
class BM25Scoring:
    """Fixed-point BM25, so that scores do not depend on summation order. Scores are scaled by 10 ** 9."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent."
            )

    def weights(self, frequencies: np.ndarray, documents: int) -> np.ndarray:
        ratios = (
            (2 * documents + 2) / (2 * frequency + 1)
            for frequency in frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Compute each document's length norm relative to the mean length, using Python integers to avoid overflow."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // max(terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def gains(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute the saturated term frequency factor that multiplies a term's IDF weight, at most ``MAX_GAIN``."""
        counts = counts.astype(np.int64)
        return (
            1000 * MAX_GAIN * counts // (1000 * counts + self.k1_tenths * norms)
        ).astype(np.int32)


@dataclass(frozen=True)
class _StageQueries:
    """The query ``terms`` evaluated in one stage, with their IDF ``weights`` and per-query score thresholds.

    An accumulator must reach ``needed`` to advance to the next stage, and ``bar`` to be a top-k candidate.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    bar: np.ndarray
    needed: np.ndarray


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 50,
    scoring: BM25Scoring = BM25Scoring(),
    stage_shares: Sequence[float] = (1 / 256, 1 / 16),
    block_bytes: int = 2**22,
    wave_bytes: int = 2**19,
) -> DataFrame:
    """Return the ``top`` documents for each query in ``items`` (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``. Terms are ASCII-lowercased runs of ASCII
    alphanumeric and non-ASCII characters. Repeated query terms count once. Only positive scores are returned, and ties
    are broken by ascending ``doc_id``.

    The result is exact and independent of the last three parameters. ``stage_shares`` sets the stages' document
    frequency cutoffs as fractions of the corpus, ``block_bytes`` is the amount of text whose postings one task holds,
    and ``wave_bytes`` is the amount of query text per wave, which bounds the broadcast size. Each wave scans the
    documents once.

    Null and empty texts have no terms: such documents are excluded from all statistics, and such queries return no
    rows. Long texts are not truncated. Null and duplicate document IDs are handled by :func:`deduplicate_by_doc_id`.
    Queries with the same ID, including null, are deduplicated by keeping the lexicographically greatest text. Extra
    columns are ignored, and no rows are returned if either input is empty.
    """
    if top < 1:
        raise ValueError("At least one document per item must be asked for.")
    texts = deduplicate_by_doc_id(select_id_and_text(documents))
    return union_all(
        _search_wave(texts, wave, top, scoring, stage_shares, block_bytes)
        for wave in _split_into_waves(items, wave_bytes)
    )


def _split_into_waves(items: DataFrame, wave_bytes: int) -> Iterator[pa.Table]:
    """Yield the queries as Arrow tables of at most ``wave_bytes`` plus one text. Always yields at least one table."""
    deduplicated = (
        items.select("item_id", sanitized_text())
        .groupBy("item_id")
        .agg(F.max("text").alias("text"))
    )
    with_sizes, totals = stored_with(
        deduplicated.selectExpr("*", "octet_length(text) + 16L AS size"),
        size=F.sum("size"),
    )
    if totals["size"] <= wave_bytes:
        yield with_sizes.toArrow()
    else:
        with_bands = assign_range_bands(with_sizes, [], "item_id")
        with_offsets = stored(sum_before(with_bands, [], "item_id", "size", "start"))
        for wave in range(-(-totals["size"] // wave_bytes)):
            if len(
                table := with_offsets.filter(
                    f"start div {wave_bytes} = {wave}"
                ).toArrow()
            ):
                yield table
        discard(with_bands, with_offsets)
    discard(with_sizes)


def _search_wave(
    texts: DataFrame,
    items: pa.Table,
    top: int,
    scoring: BM25Scoring,
    stage_shares: Sequence[float],
    block_bytes: int,
) -> DataFrame:
    spark = texts.sparkSession
    vocabulary, terms, offsets = _distinct_terms(items["text"])
    index = TermIndex.build(texts, vocabulary, block_bytes)
    weights = scoring.weights(index.frequencies, index.documents)[terms]
    term_stages = np.searchsorted(
        np.sort(stage_shares) * index.documents, index.frequencies
    )
    term_stages[index.frequencies == 0] = -1
    stages = np.unique(term_stages[term_stages >= 0]).tolist()

    bundles = spark.createDataFrame([], _BUNDLE_SCHEMA).limit(0)
    thresholds = np.ones(len(items), np.int64)
    for stage in stages:
        in_stage = term_stages[terms] == stage
        is_last = stage == stages[-1]
        max_remaining = (
            segment_sums(weights * (term_stages[terms] > stage), offsets) * MAX_GAIN
        )
        min_scores = (
            np.full_like(thresholds, np.iinfo(np.int64).max)
            if is_last
            else np.maximum(thresholds - max_remaining, 1)
        )
        stage_queries = _StageQueries(
            terms[in_stage],
            weights[in_stage],
            lengths_to_offsets(segment_sums(in_stage, offsets)),
            thresholds,
            min_scores,
        )
        build_postings = partial(
            _build_stage_postings,
            scoring=scoring,
            documents=index.documents,
            terms=index.terms,
        )
        stage_postings = map_batches(
            index.blocks,
            build_postings,
            _STAGE_POSTINGS_SCHEMA,
            model=term_stages == stage,
            batch_bytes=1,
        )
        previous_bundles = bundles
        accumulate = partial(_accumulate_stage_scores, top=top)
        bundles = stored(
            map_cogroups(
                stage_postings,
                previous_bundles.drop("leaders"),
                "block",
                accumulate,
                _BUNDLE_SCHEMA,
                model=stage_queries,
            )
        )
        discard(previous_bundles)
        if not is_last:
            kth_results = (
                _select_top_results(bundles, top).filter(f"place = {top}").toArrow()
            )
            thresholds = thresholds.copy()
            thresholds[kth_results["item"].to_numpy()] = kth_results["score"].to_numpy()

    id_lookup = spark.createDataFrame(
        pa.table({"item": np.arange(len(items)), "item_id": items["item_id"]})
    )
    ranked = stored(
        _select_top_results(bundles, top)
        .join(id_lookup, "item")
        .selectExpr("item_id", "place AS rank", "doc_id", "score")
    )
    discard(index.blocks, bundles)
    return ranked


def _distinct_terms(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each text's distinct terms as vocabulary indices, and the per-text offsets."""
    words, offsets = extract_terms(texts)
    encoded = words.dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    text_indices, term_ids = np.divmod(
        np.unique(owners(offsets) * vocab_size + encoded.indices.to_numpy()), vocab_size
    )
    return (
        encoded.dictionary,
        term_ids,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _select_top_results(bundles: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(
        bundles.selectExpr("inline(leaders)"), ["item"], [desc("score"), "doc_id"], top
    )


def _build_stage_postings(
    block: pa.RecordBatch,
    is_owned: np.ndarray,
    scoring: BM25Scoring,
    documents: int,
    terms: int,
) -> Columns:
    """Filter a block's posting lists to one stage's terms, replacing term frequencies with BM25 gains."""
    doc_lengths, term_ids, list_lengths, doc_indices, counts = (
        unpack(block[name], np.int32)[0]
        for name in ("sizes", "terms", "lengths", "documents", "counts")
    )
    in_stage = np.repeat(is_owned[term_ids], list_lengths)
    return {
        "block": block["block"],
        "doc_ids": block["doc_ids"],
        "terms": pack(term_ids[is_owned[term_ids]]),
        "lengths": pack(list_lengths[is_owned[term_ids]]),
        "documents": pack(doc_indices[in_stage]),
        "gains": pack(
            scoring.gains(
                counts[in_stage],
                scoring.norms(doc_lengths, documents, terms)[doc_indices[in_stage]],
            )
        ),
    }


def _accumulate_stage_scores(
    owned: pa.Table, arrived: pa.Table, visits: _StageQueries, top: int
) -> Columns:
    """Add one stage's score contributions for one block to every bundle's accumulators."""
    doc_ids = unpack(owned["doc_ids"], np.int64)[0]
    term_ids, list_lengths, doc_indices, gains = (
        unpack(owned[name], np.int32)[0]
        for name in ("terms", "lengths", "documents", "gains")
    )
    starts, ends = (
        lengths_to_offsets(list_lengths)[np.searchsorted(term_ids, visits.terms, side)]
        for side in ("left", "right")
    )
    query_indices = owners(visits.offsets)
    previous_bundles = {row["bundle"]: row for row in arrived.to_pylist()}

    accumulators = {"cells": [], "scores": []}
    candidates = []
    for bundle, first_query in enumerate(range(0, len(visits.bar), ITEMS_PER_BUNDLE)):
        query_slice = slice(
            first_query, min(first_query + ITEMS_PER_BUNDLE, len(visits.bar))
        )
        term_slice = slice(
            visits.offsets[query_slice.start], visits.offsets[query_slice.stop]
        )
        scores = np.zeros((query_slice.stop - first_query, len(doc_ids)), np.int64)
        if row := previous_bundles.get(bundle):
            scores.ravel()[np.frombuffer(row["cells"], np.int32)] = np.frombuffer(
                row["scores"], np.int64
            )
        posting_counts = ends[term_slice] - starts[term_slice]
        posting_indices = concat_ranges(starts[term_slice], posting_counts)
        cells = (
            np.repeat(
                (query_indices[term_slice] - first_query) * len(doc_ids), posting_counts
            )
            + doc_indices[posting_indices]
        )
        np.add.at(
            scores.ravel(),
            cells,
            np.repeat(visits.weights[term_slice], posting_counts)
            * gains[posting_indices],
        )

        retained_cells = np.flatnonzero(scores >= visits.needed[query_slice, None])
        accumulators["cells"].append(retained_cells.astype(np.int32).tobytes())
        accumulators["scores"].append(scores.ravel()[retained_cells].tobytes())
        candidates.append(
            _select_block_top_documents(
                scores, visits.bar[query_slice], doc_ids, first_query, top
            )
        )
    return {
        "block": [owned["block"][0].as_py()] * len(candidates),
        "bundle": np.arange(len(candidates), dtype=np.int32),
        **accumulators,
        "leaders": to_list_array(
            pa.concat_arrays(candidates), lengths_to_offsets(list(map(len, candidates)))
        ),
    }


def _select_block_top_documents(
    scores: np.ndarray,
    thresholds: np.ndarray,
    doc_ids: np.ndarray,
    first_query: int,
    top: int,
) -> pa.Array:
    """Return each query's ``top`` documents in the block, excluding any that score below its threshold."""
    if len(doc_ids) > top:
        exceeds_limit = np.count_nonzero(scores >= thresholds[:, None], axis=1) > top
        thresholds = thresholds.copy()
        thresholds[exceeds_limit] = np.partition(scores[exceeds_limit], -top, axis=1)[
            :, -top
        ]
    query_indices, doc_indices = np.nonzero(scores >= thresholds[:, None])
    candidate_scores = scores[query_indices, doc_indices]
    offsets = run_offsets(query_indices)
    top_indices = np.lexsort([doc_ids[doc_indices], -candidate_scores, query_indices])[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), top))
    ]
    columns = [
        (query_indices[top_indices] + first_query).astype(np.int32),
        doc_ids[doc_indices[top_indices]],
        candidate_scores[top_indices],
    ]
    return pa.StructArray.from_arrays(columns, ["item", "doc_id", "score"])
