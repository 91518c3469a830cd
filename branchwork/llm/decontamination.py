"""Detection of benchmark contamination in documents using winnowing.

Following Schleimer, Wilkerson and Aiken (2003), both documents and benchmark items are fingerprinted with the minimum
k-gram hash of each sliding window. The selected k-gram depends only on the window's words, so two texts that share a
window are guaranteed to share a fingerprint within it. The two sides are joined on fingerprint, and each match is
expanded to the few windows around it.

The same passage can appear in many items and many documents. To limit join fan-out, fingerprints and windows are
joined as distinct values, and items are joined last, once per distinct item set that a document matches.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    expr,
    inline,
    monotonically_increasing_id,
)

from branchwork.llm.arrays import (
    to_list_array,
    valid_window_mask,
    minimizers,
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    window_hashes,
)
from branchwork.llm.corpus import select_id_and_text, sanitized_text
from branchwork.llm.tasks import Columns, Lookup, map_batches, stored, stored_with
from branchwork.llm.texts import Texts
from branchwork.operators.frames import disable_broadcast, union_all
from branchwork.sources.folders import discard

# Each entry holds a fingerprint and the hashes of the ``windows`` that contain its k-gram. Every window has ``size``
# words, and the first one starts at word index ``first``.
_FINGERPRINTS_SCHEMA = (
    "prints array<struct<size int, fingerprint long, first long, windows array<long>>>"
)

# Both values count 64-bit cells: the bitmap filter has about this many per benchmark fingerprint, capped at 16 MB.
_BITS_PER_FINGERPRINT = 64
_MAX_BITMAP_BITS = 2**21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item, or of the whole item if shorter.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and characters from other
    scripts, with A to Z lowercased. For each row of ``documents``, returns ``doc_id``, ``n_words``, the sorted matching
    ``item_ids``, and ``hit_words``, the sorted positions of the words inside a match. There are no false negatives.

    Null and empty texts have no words in either input. Items with a null ID contribute to ``hit_words`` but not to
    ``item_ids``, and duplicate items are listed once. Texts are searched in full regardless of length. Rows are
    processed independently, so duplicate rows and null IDs are preserved. Extra columns are ignored, an empty benchmark
    matches nothing, and empty ``documents`` input returns no rows.
    """
    benchmark_fingerprints, metrics = stored_with(
        _fingerprint_benchmark(benchmark, window_words, gram_words)
    )
    sizes = sorted(
        row.size for row in benchmark_fingerprints.select("size").distinct().collect()
    )
    fingerprint_batch = partial(
        _fingerprint_documents, sizes=sizes or [window_words], gram=gram_words
    )
    doc_fingerprints = map_batches(
        select_id_and_text(documents),
        fingerprint_batch,
        f"doc_id long, n_words long, {_FINGERPRINTS_SCHEMA}",
        model=_build_bitmap_filter(benchmark_fingerprints, metrics["rows"]),
    )
    doc_fingerprints = stored(
        doc_fingerprints.withColumn("row", monotonically_increasing_id())
    )

    fingerprint_lookup, window_lookup, item_set_lookup = _build_lookups(
        benchmark_fingerprints
    )
    candidates = fingerprint_lookup.join(
        doc_fingerprints.select("row", inline("prints")),
        "fingerprint",
        "left_semi",
        may_be_hot=True,
    )
    candidate_windows = candidates.selectExpr(
        "row", "size", "first", "posexplode(windows) AS (step, window)"
    )
    matches = stored(
        window_lookup.join(candidate_windows, "window", "inner", may_be_hot=True)
    )
    matched_items = item_set_lookup.join(
        matches.select("row", "item_set").distinct(),
        "item_set",
        "inner",
        may_be_hot=True,
    )
    matched_words = matches.selectExpr(
        "row", "explode(sequence(first + step, first + step + size - 1)) AS word"
    )
    matches_per_row = (
        union_all([matched_items.select("row", "item_id"), matched_words])
        .groupBy("row")
        .agg(
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("sort_array(collect_set(word)) AS hit_words"),
        )
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("item_ids", "hit_words")
    )
    result = stored(
        doc_fingerprints.join(disable_broadcast(matches_per_row), "row", "left").select(
            "doc_id", "n_words", *array_columns
        )
    )
    discard(
        benchmark_fingerprints,
        doc_fingerprints,
        matches,
        fingerprint_lookup.table,
        window_lookup.table,
        item_set_lookup.table,
    )
    return result


def _fingerprint_benchmark(
    benchmark: DataFrame, window_words: int, gram: int
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        word_hashes, offsets = _hash_words(batch)
        lengths = np.diff(offsets)
        sizes = np.repeat(np.minimum(lengths, window_words), lengths)
        window_masks = {
            int(size): valid_window_mask(offsets, size) & (sizes == size)
            for size in np.union1d(sizes, [window_words])
        }
        return {
            "item_id": batch["item_id"],
            "prints": _winnow(word_hashes, offsets, window_masks, gram),
        }

    items = benchmark.select("item_id", sanitized_text())
    fingerprints = map_batches(
        items,
        fingerprint_batch,
        f"item_id {items.schema[0].dataType.simpleString()}, {_FINGERPRINTS_SCHEMA}",
    )
    return fingerprints.select("item_id", inline("prints"))


def _build_lookups(fingerprints: DataFrame) -> tuple[Lookup, Lookup, Lookup]:
    """Build lookups for the distinct fingerprints, each distinct window's ``item_set`` hash, and each set's items."""
    item_windows = fingerprints.selectExpr(
        "item_id", "explode(windows) AS window"
    ).distinct()
    window_lookup = Lookup.of(
        item_windows.groupBy("window").agg(
            expr("bit_xor(xxhash64(item_id)) AS item_set")
        )
    )
    members = window_lookup.join(
        item_windows, "window", "inner", may_be_hot=True
    ).select("item_set", "item_id")
    return (
        Lookup.of(fingerprints.select("fingerprint").distinct()),
        window_lookup,
        Lookup.of(members.distinct()),
    )


def _build_bitmap_filter(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a size-capped bitmap that accepts every benchmark fingerprint and rejects most others before the join."""
    num_cells = min(
        1 << (num_fingerprints * _BITS_PER_FINGERPRINT).bit_length(), _MAX_BITMAP_BITS
    )
    bits = fingerprints.selectExpr(
        f"shiftrightunsigned(fingerprint, 6) & {num_cells - 1} AS cell",
        "shiftleft(1L, int(fingerprint & 63)) AS bit",
    )
    nonzero_cells = bits.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _fingerprint_documents(
    batch: pa.RecordBatch, sieve: np.ndarray, sizes: Sequence[int], gram: int
) -> Columns:
    word_hashes, offsets = _hash_words(batch)
    fingerprints = _winnow(
        word_hashes,
        offsets,
        {size: valid_window_mask(offsets, size) for size in sizes},
        gram,
        sieve,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(offsets),
        "prints": fingerprints,
    }


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return Texts.of(batch["text"]).word_hashes(Texts.is_alphanumeric)


def _winnow(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    window_masks: dict[int, np.ndarray],
    gram: int,
    sieve: np.ndarray | None = None,
) -> pa.Array:
    """Return a list of fingerprints per text. ``window_masks`` maps each window size to a mask of start positions."""
    batches = []
    for size, start_mask in window_masks.items():
        max_gram_offset = size - min(gram, size)
        gram_hashes = window_hashes(word_hashes, size - max_gram_offset)
        positions = minimizers(gram_hashes, max_gram_offset + 1, start_mask)
        if sieve is not None:
            positions = positions[
                (
                    sieve[(gram_hashes[positions] >> 6) & (len(sieve) - 1)]
                    >> (gram_hashes[positions] & 63)
                )
                & 1
                == 1
            ]
        text_indices = segment_ids_at(offsets, positions)
        span_starts = np.maximum(positions - max_gram_offset, offsets[text_indices])
        window_counts = (
            np.minimum(positions, offsets[text_indices + 1] - size) - span_starts + 1
        )
        candidate_hashes = window_hashes(
            word_hashes[concat_ranges(span_starts, window_counts + size - 1)], size
        )
        valid_hashes = candidate_hashes[
            valid_window_mask(lengths_to_offsets(window_counts + size - 1), size)
        ].view(np.int64)
        fields = {
            "text": text_indices,
            "size": np.full(len(positions), size, np.int32),
            "fingerprint": gram_hashes[positions].view(np.int64),
            "first": span_starts - offsets[text_indices],
            "windows": to_list_array(valid_hashes, lengths_to_offsets(window_counts)),
        }
        batches.append(pa.record_batch(fields))
    fingerprints = pa.concat_batches(batches).sort_by("text")
    fingerprint_offsets = np.searchsorted(
        fingerprints["text"].to_numpy(), np.arange(len(offsets))
    )
    return to_list_array(
        fingerprints.drop_columns("text").to_struct_array(), fingerprint_offsets
    )
