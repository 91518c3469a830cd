"""Tests for sequence packing: plan validity and efficiency, tokenizer parity, and lossless round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchwork.llm.bin_plan import pack_best_fit, linear_groups, plan_packing_patterns
from branchwork.llm.corpus import get_tokenizer_path
from branchwork.llm.encoding import TOKEN_ID_DTYPE, WordEncoder, tokenize_into_pieces
from branchwork.llm.packing import assemble_sequences, pack_pieces
from branchwork.llm.queries import TRAINING_TOKENIZER, packed_pieces
from tests.llm import corpora
from tests.support import assert_same_rows, create_int_df

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [
    *" \n\t  \u0085\x1cÉ×ş…語",
    " ",
    "  ",
    "the",
    "ing",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")
    return get_tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(file):
    tokenizer = Tokenizer.from_file(str(file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(file):
    return WordEncoder(file.read_text(encoding="utf-8"))


def validate_and_count_sequences(patterns, histogram, capacity):
    """Assert that a plan packs every piece exactly once within capacity, and return its sequence count."""
    packed_counts = Counter()
    for lengths, num_sequences in patterns:
        assert 0 < sum(lengths.elements()) <= capacity
        packed_counts.update(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in patterns)


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@hypothesis_settings
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**9), max_size=25
    ),
    st.integers(1, 30),
)
def test_plans_pack_every_piece(histogram, num_groups):
    validate_and_count_sequences(
        plan_packing_patterns(histogram, 100, num_groups), histogram, 100
    )


def brute_force_min_sequences(lengths, remaining_capacities=()):
    """Return the minimum number of sequences by trying every piece in every sequence."""
    if not lengths:
        return len(remaining_capacities)
    first, *rest = lengths
    candidates = [
        [*remaining_capacities[:i], free - first, *remaining_capacities[i + 1 :]]
        for i, free in enumerate([*remaining_capacities, 100])
    ]
    return min(
        brute_force_min_sequences(rest, state)
        for state in {tuple(sorted(state)) for state in candidates}
        if state[0] >= 0
    )


def test_small_plans_are_within_one_sequence_of_optimal():
    rng = np.random.default_rng(1)
    gap_counts = Counter()
    for _ in range(300):
        histogram = Counter(
            lengths := sorted(rng.integers(5, 70, 8).tolist(), reverse=True)
        )
        gap_counts[
            validate_and_count_sequences(
                plan_packing_patterns(histogram, 100), histogram, 100
            )
            - brute_force_min_sequences(lengths)
        ] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 290


def test_early_termination_is_logged_and_still_packs_every_piece(caplog):
    histogram = {length: 1_000 + length for length in range(14, 60, 3)}
    converged_count = validate_and_count_sequences(
        plan_packing_patterns(histogram, 100, most_pricings=None), histogram, 100
    )
    assert not caplog.text
    assert (
        validate_and_count_sequences(
            plan_packing_patterns(histogram, 100, most_pricings=1), histogram, 100
        )
        >= converged_count
    )
    assert "above its optimum" in caplog.text


def test_linear_groups_have_equal_size_and_round_lengths_up():
    groups = linear_groups({90: 1, 80: 4, 70: 1, 60: 3}, 3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        90: [[90, 1], [80, 2]],
        80: [[80, 2], [70, 1]],
        60: [[60, 3]],
    }


def test_pattern_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 6_000, 270: 6_000, 260: 6_000, 230: 12_000}
    assert (
        validate_and_count_sequences(
            pack_best_fit([], histogram, 1_000), histogram, 1_000
        )
        == 11_000
    )
    assert (
        validate_and_count_sequences(
            plan_packing_patterns(histogram, 1_000), histogram, 1_000
        )
        == 9_000
    )


def test_rounding_overhead_is_negligible_on_large_corpus():
    lengths = np.random.default_rng(1).lognormal(6.6, 1, 300_000).astype(int) % 2048 + 1
    histogram = Counter(lengths.tolist())
    assert (
        validate_and_count_sequences(
            plan_packing_patterns(histogram, 2048), histogram, 2048
        )
        <= 1.001 * lengths.sum() / 2048
    )


@hypothesis_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_word_encoder_matches_tokenizer_ids(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_edge_case_rows_round_trip_through_sequences(spark, file, encode):
    rows = corpora.with_edge_case_ids(
        corpora.with_sequential_ids(
            [*corpora.edge_case_texts(), " a" * 63, " a" * 64, " a" * 127]
        )
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(corpora.documents(spark, rows), file, capacity=64),
        capacity=64,
    )
    assert_gapless(packed_df.collect(), 64)
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, TOKEN_ID_DTYPE),
            np.cumsum(sequence.lengths)[:-1],
        )
        actual += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    encoded_docs = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    expected = [
        (doc_id, ids[max(end - 64, 0) : end])
        for doc_id, ids in encoded_docs
        for end in range(len(ids), 0, -64)
    ]
    assert_same_rows(actual, expected)


def test_packing_is_partition_invariant_with_skewed_lengths_and_conflicting_columns(
    spark,
):
    length_expr = "if(id % 3 = 0, 7, 1 + id % 20) AS length"
    pieces_df = spark.range(900).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        length_expr,
        "1 AS row",
        "2 AS lane",
        "-1 AS offset",
    )
    packed_rows = pack_pieces(pieces_df, capacity=20).collect()
    # Optimum: one sequence for each of the 300 pieces longer than 10; the 330 of length 7-10 that don't fit in those are paired.
    assert assert_gapless(packed_rows, 20) == 300 + 330 // 2
    assert {(row.row, row.lane) for row in packed_rows} == {(1, 2)}
    assert_same_rows(pack_pieces(pieces_df.repartition(5), capacity=20), packed_rows)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, file):
    assert (
        pack_pieces(tokenize_into_pieces(corpora.documents(spark, []), file)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_int_df(
                spark,
                [(1, 0, 0), (2, 0, None), (3, 0, 11), (4, 0, 10)],
                "doc_id piece length",
            ),
            capacity=10,
        )


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample, encode):
    packed_rows = packed_pieces(spark, sample).collect()
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], TOKEN_ID_DTYPE)
        for row in corpora.read_rows(sample)
    }
    assert sum(row.length for row in packed_rows) == sum(map(len, ids_by_doc.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in packed_rows
    )
    assert (
        assert_gapless(packed_rows, 2048)
        <= 1.01 * sum(map(len, ids_by_doc.values())) / 2048
    )
