"""Check that hashing very long texts in chunks bounds memory usage without changing the results."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from branchwork.llm import (
    decontamination,
    lines,
    near_duplicates,
    passages,
    term_index,
    texts,
)
from tests.llm import corpora

SKETCHES = {
    "near duplicates": partial(
        near_duplicates._sketch_documents, width=5, coordinates=8
    ),
    "lines": partial(lines._sketch_lines, width=10, bands=2, band_rows=2),
    "anchors": partial(passages._list_anchors, length=400, choices=321),
    "benchmark words": lambda batch: dict(
        enumerate(decontamination._hash_words(batch))
    ),
    "term index": partial(
        term_index._index_block, vocabulary=pa.array([b"the", b"la"])
    ),
}


def make_record_batch(text_values):
    ids = pa.array(range(len(text_values)), pa.int64())
    return pa.record_batch(
        {
            "doc_id": ids,
            "id": ids,
            "copies": ids,
            "text": [text or "" for text in text_values],
        }
    )


def use_small_batches(monkeypatch):
    for module in (texts, lines, passages):
        monkeypatch.setattr(module, "PIECE_BYTES", 97)
    monkeypatch.setattr(term_index, "BATCH_BYTES", 41)


@pytest.mark.parametrize("name", SKETCHES)
def test_sketch_is_independent_of_chunk_size(monkeypatch, name):
    def compute_sketch():
        columns = SKETCHES[name](
            make_record_batch([*corpora.edge_case_texts(), "語🙂é" * 500, "", "x"])
        )
        return {name: pa.array(values).to_pylist() for name, values in columns.items()}

    expected = compute_sketch()
    use_small_batches(monkeypatch)
    assert compute_sketch() == expected


def test_window_to_anchor_assignment_is_independent_of_chunk_size(monkeypatch):
    def collect_windows():
        pieces = pa.table(
            passages._split_into_pieces(
                make_record_batch(corpora.edge_case_texts()[:-1]), length=40, choices=33
            )
        ).to_pylist()
        return sorted(
            (
                piece["id"],
                piece["offset"] + start,
                piece["anchor"],
                piece["text"][start : start + 40],
            )
            for piece in pieces
            for start in range(len(piece["text"]) - 39)
        )

    expected = collect_windows()
    use_small_batches(monkeypatch)
    assert collect_windows() == expected


@pytest.mark.parametrize("name", SKETCHES)
def test_peak_memory_is_bounded_when_sketching_50mb_text(name):
    paragraphs = "\n".join(corpora.generate_prose(seed, 400) for seed in range(20))
    batch = make_record_batch([paragraphs * (50_000_000 // len(paragraphs))])
    tracemalloc.start()
    try:
        SKETCHES[name](batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * batch.nbytes
