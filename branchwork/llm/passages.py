"""Exact substring deduplication: remove long passages that occur more than once anywhere in the corpus.

The corpus is too large to index in one task, so it is sharded by content. A window's *anchor* is its minimizer, the
smallest hash of its k-grams, and consecutive windows with the same anchor form a *piece*. Identical windows have the
same anchor and so land in the same shard, where a Burrows-Wheeler transform finds the exact matches. Hashes are thus
only used for routing, and a piece with a unique anchor is never shuffled. Anchors and pieces are pre-aggregated before
the shuffle, and are only joined as materialized tables, whose skewed keys adaptive query execution can split.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from branchwork.llm import arrays
from branchwork.llm.burrows_wheeler import flag_repeated_windows
from branchwork.llm.corpus import deduplicate_by_doc_id
from branchwork.llm.tasks import Columns, map_batches, map_groups, stored, stored_with
from branchwork.llm.texts import PIECE_BYTES, Texts
from branchwork.operators.frames import get_shuffle_partitions
from branchwork.sources.folders import discard

SHARD_BYTES = 2**19

# An anchor is hot if its pieces would fill more than _CROWDED shards. Its windows are then resharded, with anchors
# chosen from _NARROWING times fewer, longer k-grams.
_CROWDED, _NARROWING = 4, 6


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` bytes that also occurs elsewhere.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end``
    UTF-8 byte offsets, and the ``kept`` bytes, which may begin or end mid-character. All occurrences are removed,
    including the first, repeats within one document and overlapping repeats. Matches never span documents.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_doc_id`, so a row that is delivered twice does not match itself. Extra columns are ignored,
    and empty input produces no rows.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be at least 1.")
    texts = documents.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "nvl(CAST(text AS binary), X'') AS text"
    )
    texts = deduplicate_by_doc_id(texts).withColumnRenamed("doc_id", "id")
    choices = min_length - min_length // 5 + 1 if min_length >= 5 else 1

    list_anchors = partial(_list_anchors, length=min_length, choices=choices)
    anchors = stored(map_batches(texts, list_anchors, "id long, anchor long, n long"))
    repeated_anchors = stored(
        anchors.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    anchors_by_doc = (
        anchors.join(repeated_anchors, "anchor")
        .groupBy("id")
        .agg(collect_list("anchor").alias("anchors"))
    )
    candidates = texts.join(anchors_by_doc, "id").withColumn("copies", lit(1))
    repeats = _find_repeated_spans(candidates, min_length, choices, shard_bytes)
    discard(anchors, repeated_anchors)

    spans_by_doc = repeats.groupBy("id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    annotated = texts.join(spans_by_doc, "id", "left").select(
        "id", "text", "spans.start", "spans.end"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return map_batches(annotated, _remove_spans, schema, batch_bytes=2**20)


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return the ``id``, ``start`` and ``end`` of the spans of ``texts`` in which every window is repeated.

    Identical pieces are indexed once, with their number of ``copies``. The distinct pieces of a hot anchor are searched
    recursively as separate texts, with fewer ``choices`` (candidate k-grams per window). Recursion stops at one choice,
    where a piece is a single window and its anchor is the hash of the whole window.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, offset long, anchor long, text binary, copies int"
    raw_pieces = map_batches(
        texts, partial(_split_into_pieces, length=length, choices=choices), schema
    )
    digest = unhex(sha2("text", 256))
    pieces = stored(raw_pieces.withColumn("digest", digest))
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    piece_counts = pieces.groupBy("anchor", col("digest").alias("id"), "text").agg(
        copies
    )
    distinct_pieces, piece_metrics = stored_with(
        piece_counts.withColumn("size", F.length("text")), size=F.sum("size")
    )

    anchor_skew = distinct_pieces.groupBy("anchor").agg(
        (F.sum("size") > _CROWDED * shard_bytes).alias("is_crowded")
    )
    hot_anchors, hot_metrics = stored_with(
        anchor_skew.filter(col("is_crowded") & lit(choices > 1))
    )
    regular_pieces, span_dfs = distinct_pieces, []
    if hot_metrics["rows"]:
        flagged = distinct_pieces.join(hot_anchors, "anchor", "left")
        regular_pieces = flagged.filter("is_crowded IS NULL")
        hot_pieces = flagged.filter("is_crowded").select("id", "text", "copies")
        span_dfs.append(
            _find_repeated_spans(
                hot_pieces, length, max(1, choices // _NARROWING), shard_bytes
            )
        )
    shard = pmod(
        xxhash64("anchor"), lit(piece_metrics["size"] // shard_bytes + 1)
    ).alias("shard")
    sharded = regular_pieces.select(shard, "id", "text", "copies").repartition(
        get_shuffle_partitions(regular_pieces), "shard"
    )
    shard_spans = map_groups(
        sharded,
        "shard",
        partial(_find_shard_repeats, length=length),
        "id binary, start long, end long",
    )
    span_dfs.append(stored(shard_spans))

    piece_spans = (
        span_dfs[0] if len(span_dfs) == 1 else span_dfs[0].union(span_dfs[1])
    ).withColumnRenamed("id", "digest")
    spans_with_offsets = pieces.select("id", "offset", "digest").join(
        piece_spans, "digest"
    )
    repeats = stored(
        spans_with_offsets.selectExpr(
            "id", "offset + start AS start", "offset + end AS end"
        )
    )
    discard(pieces, distinct_pieces, hot_anchors, *span_dfs)
    return repeats


def _iter_hashed_chunks(
    texts: Texts, length: int, choices: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the bytes in chunks to bound memory use. Chunks overlap so that each window lies fully in exactly one.

    Yields each chunk's start offset, its k-gram hashes, and a mask of valid window start positions.
    """
    for start in range(0, max(len(texts.data), 1), PIECE_BYTES):
        _, chunk = texts.part(
            start, min(start + PIECE_BYTES + length - 1, len(texts.data))
        )
        yield start, arrays.window_hashes(
            chunk.data, length - choices + 1
        ), arrays.valid_window_mask(chunk.offsets, length)


def _list_anchors(batch: pa.RecordBatch, length: int, choices: int) -> Columns:
    """Return each text's anchors, with the number of positions ``n`` at which each is selected in that text."""
    texts = Texts.of(batch["text"])
    chunk_positions = []
    anchors = []
    for start, hashes, is_window_start in _iter_hashed_chunks(texts, length, choices):
        positions = arrays.minimizers(hashes, choices, is_window_start)
        chunk_positions.append(start + positions)
        anchors.append(hashes[positions].view(np.int64))
    positions, unique_indices = np.unique(
        np.concatenate(chunk_positions), return_index=True
    )
    rows = arrays.segment_ids_at(texts.offsets, positions)
    anchors = np.concatenate(anchors)[unique_indices]
    order = np.lexsort([anchors, rows])
    offsets = arrays.run_offsets(rows[order], anchors[order])
    first_indices = order[offsets[:-1]]
    return {
        "id": batch["id"].take(rows[first_indices]),
        "anchor": anchors[first_indices],
        "n": np.diff(offsets),
    }


def _split_into_pieces(batch: pa.RecordBatch, length: int, choices: int) -> Columns:
    """Split each text into pieces of at most ``choices`` windows, filtered by the ``anchors`` column if present."""
    texts, runs = Texts.of(batch["text"]), []
    for start, hashes, is_window_start in _iter_hashed_chunks(texts, length, choices):
        anchors = arrays.window_minima(hashes, choices).view(np.int64)
        bounds = np.union1d(
            arrays.run_offsets(anchors, is_window_start),
            (texts.offsets - start).clip(0, len(hashes)),
        )
        valid_runs = np.flatnonzero(is_window_start[bounds[:-1]])
        runs.append(
            [
                start + bounds[valid_runs],
                start + bounds[valid_runs + 1],
                anchors[bounds[valid_runs]],
            ]
        )
    runs = np.hstack(runs)
    if "anchors" in batch.column_names:
        runs = runs[:, np.isin(runs[2], batch["anchors"].flatten().to_numpy())]
    run_starts, run_ends, anchors = runs
    counts = -((run_starts - run_ends) // choices)
    starts = np.repeat(run_starts, counts) + choices * arrays.concat_ranges(
        np.zeros_like(counts), counts
    )
    ends = np.minimum(starts + choices, np.repeat(run_ends, counts)) + length - 1
    rows = arrays.segment_ids_at(texts.offsets, starts)
    text_bytes = texts.data.tobytes()
    return {
        "id": batch["id"].take(rows),
        "offset": starts - texts.offsets[rows],
        "anchor": np.repeat(anchors, counts),
        "text": [
            text_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "copies": batch["copies"].take(rows),
    }


def _find_shard_repeats(shard: pa.Table, length: int) -> Columns:
    pieces = Texts.of(shard["text"])
    copies = np.repeat(
        shard["copies"].to_numpy().astype(np.uint8), np.diff(pieces.offsets)
    )
    is_repeated = flag_repeated_windows(
        pieces.data, copies * arrays.valid_window_mask(pieces.offsets, length), length
    )
    starts, ends = arrays.find_true_runs(is_repeated, pieces.offsets)
    rows = arrays.segment_ids_at(pieces.offsets, starts)
    base_offsets = pieces.offsets[rows]
    return {
        "id": shard["id"].take(rows),
        "start": starts - base_offsets,
        "end": ends - base_offsets + length - 1,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    (starts, offsets), (ends, _) = arrays.from_list_array(
        batch["start"]
    ), arrays.from_list_array(batch["end"])
    base_offsets = texts.offsets[arrays.owners(offsets)]
    is_removed = np.zeros(len(texts.data), bool)
    for start, end in zip(
        (base_offsets + starts).tolist(), (base_offsets + ends).tolist()
    ):
        is_removed[start:end] = True
    removed = texts.runs(is_removed)
    base_offsets = texts.offsets[arrays.owners(removed.offsets)]
    lengths = np.diff(texts.offsets)
    spans = pa.StructArray.from_arrays(
        [removed.starts - base_offsets, removed.ends - base_offsets], ["start", "end"]
    )
    kept_lengths = lengths - arrays.segment_sums(
        removed.ends - removed.starts, removed.offsets
    )
    return {
        "doc_id": batch["id"],
        "n_bytes": lengths,
        "removed": arrays.to_list_array(spans, removed.offsets),
        "kept": arrays.pack(
            texts.data[~is_removed], arrays.lengths_to_offsets(kept_lengths)
        ),
    }
