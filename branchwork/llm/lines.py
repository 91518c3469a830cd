"""Corpus-wide removal of exact and near-duplicate lines, such as menus and notices.

Each line gets a MinHash signature of its character shingles, split into LSH bands. Lines that collide in a band are
compared on their full shingle sets. Matches are grouped into connected components, and the first line of each is kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from branchwork.llm.arrays import mix64, lengths_to_offsets, owners, pack
from branchwork.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from branchwork.llm.linking import SimilarityConfig, cluster_similar_items
from branchwork.llm.postings import find_shared_posting_lists
from branchwork.llm.shingles import Shingles, minhash_seeds
from branchwork.llm.tasks import (
    Columns,
    join_annotations,
    map_batches,
    stored,
    stored_with,
)
from branchwork.llm.texts import PIECE_BYTES, Spans, Texts
from branchwork.sources.folders import discard

# ``id`` and ``check`` together form a line's 128-bit digest. ``id`` alone identifies it in the near-duplicate search.
_SKETCH_SCHEMA = "doc_id long, line int, id long, check long, keys binary"


def deduplicate_lines(
    documents: DataFrame,
    shingle_width: int = 10,
    threshold: float = 0.8,
    bands: int = 12,
    band_rows: int = 4,
    lane_bytes: int = 2**20,
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, zero-based ``removed_lines`` and full ``original`` row.

    Texts are split on line feeds. Two lines are linked if their character shingle sets, after ASCII lowercasing, have a
    Jaccard similarity of at least ``threshold``. A line shorter than a shingle counts as one shingle. Each component
    keeps the earliest line of its smallest ``doc_id``. Exact duplicates are always detected. A pair with similarity s
    is detected with probability 1 - (1 - s ** band_rows) ** bands: by default 99.8% at the threshold, higher above it.

    Blank lines are always kept. A text with no removed lines, including a null one, is returned unchanged, and a text
    with every line removed becomes empty. Texts and lines are never truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_doc_id`, extra columns appear only in ``original``, and empty input produces empty output.
    """
    documents = deduplicate_by_doc_id(documents)
    texts = select_id_and_text(documents)
    sketch_batch = partial(
        _sketch_lines, width=shingle_width, bands=bands, band_rows=band_rows
    )
    sketches, metrics = stored_with(map_batches(texts, sketch_batch, _SKETCH_SCHEMA))
    buckets = find_shared_posting_lists(sketches, metrics["rows"] * bands)

    lines = sketches.select("id", struct("doc_id", "line", "check").alias("place"))
    distinct_lines = lines.groupBy("id").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    colliding_lines = stored(
        distinct_lines.join(buckets, "id", "left").filter(
            "copies > 1 OR lists IS NOT NULL"
        )
    )
    exact_duplicates = lines.join(colliding_lines.filter("copies > 1"), "id").filter(
        "place <> first AND place.check = first.check"
    )

    # Assign ids in corpus order, so the smallest id in each component is the line to keep.
    sorted_lines = (
        colliding_lines.filter("lists IS NOT NULL")
        .select("first.*", "lists")
        .orderBy("doc_id", "line")
    )
    candidates = stored(sorted_lines.withColumn("id", monotonically_increasing_id()))
    similarity = SimilarityConfig(
        partial(_character_shingles, width=shingle_width), threshold
    )
    components = cluster_similar_items(
        _fetch_line_texts(candidates, texts).join(candidates, "id"),
        similarity,
        lane_bytes,
    )
    near_duplicates = candidates.join(components, "id", "left_semi")

    duplicates = exact_duplicates.select("place.doc_id", "place.line").union(
        near_duplicates.select("doc_id", "line")
    )
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("line")).alias("removed_lines")
    )
    annotated = join_annotations(
        documents.select("doc_id", struct("*").alias("original")),
        removed_by_doc,
        "doc_id",
        "left",
    )
    discard(sketches, buckets, colliding_lines, candidates, components)
    return annotated.select(
        "doc_id",
        _drop_lines(col("original.text"), col("removed_lines")).alias("text"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        "original",
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_number: get(lines, line_number)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once, rather than once per line.
    return when(line_numbers.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )


def _fetch_line_texts(lines: DataFrame, documents: DataFrame) -> DataFrame:
    lines_by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("id", "line")).alias("wanted")
    )
    joined = join_annotations(documents, lines_by_doc, "doc_id", "inner").select(
        "text", "wanted"
    )
    return map_batches(joined, _select_lines, "id long, text string", batch_bytes=2**22)


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(batch["text"], "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def _sketch_lines(
    batch: pa.RecordBatch, width: int, bands: int, band_rows: int
) -> Columns:
    raw_lines, offsets = _split_lines(batch)
    lines = Texts.of(raw_lines).lower()
    non_blank = np.flatnonzero(np.diff(lines.offsets))
    non_blank = non_blank[
        ~np.logical_and.reduceat(lines.is_space(), lines.offsets[non_blank])
    ]
    doc_indices = owners(offsets)[non_blank]
    line_spans = Spans(
        lines.data,
        lines.offsets[non_blank],
        lines.offsets[non_blank + 1],
        np.searchsorted(non_blank, offsets),
    )
    signatures = _signatures(lines, width, bands * band_rows)[non_blank]
    banded_hashes = mix64(signatures + minhash_seeds(bands * band_rows)).reshape(
        len(non_blank), bands, band_rows
    )
    return {
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "line": (non_blank - offsets[doc_indices]).astype(np.int32),
        "id": line_spans.hashes().view(np.int64),
        "check": line_spans.hashes(seed=1).view(np.int64),
        "keys": pack(banded_hashes.sum(axis=2), np.arange(len(non_blank) + 1)),
    }


def _signatures(lines: Texts, width: int, coordinates: int) -> np.ndarray:
    """Compute the lines' MinHash signatures in chunks, which overlap so every shingle is fully contained in one."""
    signatures = np.full((len(lines.offsets) - 1, coordinates), ~np.uint32(0))
    for start in range(0, len(lines.data), PIECE_BYTES):
        start, end = (
            lines.next_character(offset)
            for offset in (start, start + PIECE_BYTES + 4 * width)
        )
        first_line, chunk = lines.part(start, end)
        code_points, offsets = chunk.code_points()
        is_complete = np.diff(chunk.offsets) == np.diff(
            lines.offsets[first_line : first_line + len(offsets)]
        )
        valid_lines = np.flatnonzero(is_complete | (np.diff(offsets) >= width))
        chunk_signatures = Shingles.of(code_points, offsets, width).signatures(
            coordinates, np.uint32
        )[valid_lines]
        signatures[first_line + valid_lines] = np.minimum(
            signatures[first_line + valid_lines], chunk_signatures
        )
    return signatures


def _select_lines(batch: pa.RecordBatch) -> Columns:
    lines, offsets = _split_lines(batch)
    requested = batch["wanted"].flatten()
    line_indices = (
        np.repeat(offsets[:-1], batch["wanted"].value_lengths().to_numpy())
        + requested.field("line").to_numpy()
    )
    return {"id": requested.field("id"), "text": lines.take(line_indices)}


def _character_shingles(lines: pa.Array, width: int) -> Shingles:
    return Shingles.of(*Texts.of(lines).lower().code_points(), width).as_sets()
