"""Tests for the WordPiece automaton against a greedy longest-match-first reference tokenizer."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwork.llm.corpus import get_tokenizer_path
from branchwork.llm.queries import WORD_PIECE_VOCABULARY, token_counts
from branchwork.llm.word_pieces import PieceAutomaton, count_tokens, read_vocabulary
from tests.llm import corpora
from tests.support import assert_same_rows

MAX_PIECE_LENGTH = 30
VOCABULARY_STRATEGY = st.sets(
    st.from_regex("(##)?[aéè]{1,4}", fullmatch=True), max_size=25
)


def tokenize_greedy(word, vocabulary):
    pieces, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + MAX_PIECE_LENGTH), start, -1)
        if (
            end := next(
                (end for end in ends if prefix + word[start:end] in vocabulary), None
            )
        ) is None:
            return []
        pieces.append(word[start:end])
        start = end
    return pieces


def brute_force_token_counts(doc_id, text, vocabulary):
    words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[^\x20\x09-\x0D]", text or "")
    piece_counts = [len(tokenize_greedy(word, vocabulary)) for word in words]
    return (
        doc_id,
        len(words),
        sum(piece_counts) + piece_counts.count(0),
        piece_counts.count(0),
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    VOCABULARY_STRATEGY,
    st.booleans(),
    st.lists(st.text("aéè", min_size=1, max_size=12), max_size=10),
)
def test_automaton_counts_match_greedy_tokenizer(vocabulary, include_alphabet, words):
    vocabulary |= {"a", "é", "è", "##a", "##é", "##è"} if include_alphabet else set()
    automaton = PieceAutomaton(vocabulary)
    for word in words:
        assert automaton.count(word.encode()) == len(tokenize_greedy(word, vocabulary))


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    overlapping_pieces = ["a", "ab", "abab", "##ab", "##aba", "##b"]
    pieces = [
        *corpora.SYLLABLES,
        *(f"##{piece}" for piece in corpora.SYLLABLES),
        *overlapping_pieces,
        ".",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    vocabulary = read_vocabulary(tmp_path / "vocab.txt")
    rows = corpora.with_edge_case_ids(
        corpora.with_sequential_ids(corpora.edge_case_texts())
    )
    expected = [brute_force_token_counts(*row, set(pieces)) for row in rows]
    assert_same_rows(count_tokens(corpora.documents(spark, rows), vocabulary), expected)
    assert count_tokens(corpora.documents(spark, []), vocabulary).collect() == []


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_sample_matches_brute_force_with_public_vocabulary(spark, sample):
    vocabulary = set(read_vocabulary(get_tokenizer_path(WORD_PIECE_VOCABULARY)))
    expected = [
        brute_force_token_counts(row["doc_id"], row["text"], vocabulary)
        for row in corpora.read_rows(sample)
    ]
    assert_same_rows(token_counts(spark, sample), expected)
