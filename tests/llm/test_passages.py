"""Tests for repeated passage removal and suffix/LCP arrays against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwork.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from branchwork.llm.passages import remove_repeated_passages
from branchwork.llm.queries import repeated_passages
from tests.llm import corpora
from tests.support import assert_same_rows, get_sample_dir


def brute_force(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_counts = Counter(
        text[end - length : end]
        for text in texts.values()
        for end in range(length, len(text) + 1)
    )
    for doc_id, text in texts.items():
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([1, 2, 2, 256]), max_size=80), st.integers(1, 20))
def test_suffix_array_and_capped_lcp_array_match_brute_force(symbols, limit):
    symbols = [*symbols, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected = [
        min(limit, len(os.path.commonprefix([symbols[a:], symbols[b:]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    symbols = np.array(symbols, np.uint16)
    assert build_suffix_array(symbols).tolist() == suffix_array
    assert build_lcp_array(symbols[np.array(suffix_array) - 1], limit).tolist() == [
        0,
        *expected,
    ]


def test_boundary_lengths_and_edge_case_rows_match_brute_force(spark):
    first, second, third = (
        corpora.generate_prose(seed, 200).encode("ascii", "ignore").decode()
        for seed in range(3)
    )
    texts = [
        *corpora.edge_case_texts(),
        *(
            f"1{first[:400]}1",
            f"2{first[:400]}2",
            f"3{second[:399]}3",
            f"4{second[:399]}4",
        ),
        *(third[:600], third[:300], third[300:600]),
        *(f"é{first[500:950]}ü", f"©{first[500:950]}ö", "z" * 400, "y" * 401),
    ]
    rows = corpora.with_edge_case_ids(corpora.with_sequential_ids(texts))
    result_df = remove_repeated_passages(corpora.documents(spark, rows))
    assert_same_rows(result_df, list(brute_force(corpora.deduplicate_by_id(rows), 400)))


def test_removes_injected_passages_at_or_above_min_length(spark, tmp_path):
    """Each passage has more than 50 words and appears in two documents, delimited by a different digit in each."""
    lengths = [None, 270, 399, 400, 900]
    passages = [
        " ".join(corpora.generate_words(n, 400)).encode("ascii", "ignore").decode()
        for n in lengths
    ]
    passages = [
        " ".join(word[:4] for word in text.split())[: n or 0]
        for text, n in zip(passages, lengths)
    ]
    texts = [
        f"{corpora.generate_prose(n)} {n}{passages[n // 2]}{n} {corpora.generate_prose(100 + n)}"
        for n in range(2 * len(lengths))
    ]
    assert all(len(passage.split()) > 50 for passage in passages[1:])
    corpus_dir = corpora.write_corpus(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    actual = sorted(repeated_passages(spark, corpus_dir).collect())
    assert [row.n_removed for row in actual] == [0] * 6 + [400] * 2 + [900] * 2


@pytest.mark.parametrize("length, shard_bytes", [(1, 10**6), (20, 1_000)])
def test_repartitioning_skewed_anchors_preserves_matches(
    shuffling_spark, length, shard_bytes
):
    rng = random.Random(1)
    affixes = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(300)]
    rows = corpora.with_sequential_ids(
        f"{prefix}common passage{suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    )
    result_df = remove_repeated_passages(
        corpora.documents(shuffling_spark, rows), length, shard_bytes
    )
    assert_same_rows(result_df, list(brute_force(rows, length)))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpora.documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    reference_rows = brute_force(
        [(row["doc_id"], row["text"]) for row in corpora.read_rows(sample_dir)], 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
