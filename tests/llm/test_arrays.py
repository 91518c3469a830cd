"""Tests for the vectorised helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwork.llm import arrays
from branchwork.llm.shingles import Shingles
from branchwork.llm.tasks import split
from branchwork.llm.texts import Texts
from tests.llm.corpora import lower, shingle_set, split_words

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00🙂", max_size=30), max_size=6)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_and_hashing_match_reference(texts):
    words = Texts.of(pa.array(["sliced off", *texts], pa.string())[1:]).lower().words()
    expected = [word.encode() for text in texts for word in split_words(lower(text))]
    assert words.texts().to_arrow().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 7))
def test_distinct_shingle_counts_match_reference(texts, width):
    shingle_sets = Shingles.of(
        *Texts.of(pa.array(texts, pa.string())).code_points(), width
    ).as_sets()
    expected = [shingle_set(text or "", width) for text in texts]
    assert np.diff(shingle_sets.offsets).tolist() == list(map(len, expected))
    assert len(set(shingle_sets.hashes)) == len(set().union(*expected))


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=12), max_size=4), st.integers(1, 6)
)
def test_minimizers_are_sliding_window_minima(sequences, width):
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))
    values = np.array(sum(sequences, []), np.uint64)
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - width + 1)
    ]
    windows = [range(start, start + width) for start in starts]
    expected = {
        i for window in windows for i in window if values[i] == values[window].min()
    }
    assert arrays.minimizers(
        values, width, arrays.valid_window_mask(offsets, width)
    ).tolist() == sorted(expected)


def test_minhash_collision_rate_matches_jaccard_similarity():
    hashes = arrays.mix64(np.arange(1, 400_001, dtype=np.uint64)).reshape(-1, 80)
    left, right = (
        Shingles(part.ravel(), np.arange(len(part) + 1) * 70)
        for part in (hashes[:, :70], hashes[:, 10:])
    )
    for dtype in (np.uint32, np.uint64):
        collisions = (left.signatures(128, dtype) == right.signatures(128, dtype)).sum(
            axis=1
        )
        assert abs(collisions.mean() - 128 * 0.75) < 0.3
        assert abs(collisions.var() - 128 * 0.75 * 0.25) < 2


def test_splits_batches_by_size_without_losing_rows():
    batch = pa.record_batch({"text": ["x" * 1000] * 20 + [None, "y" * 50_000, ""]})
    chunks = list(split(batch, 5_000))
    assert pa.concat_batches(chunks) == batch
    assert max(map(len, chunks)) <= 5
