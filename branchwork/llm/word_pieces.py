"""Count WordPiece tokens in linear time without materializing them.

Greedy WordPiece tokenization repeatedly takes the longest matching piece. Following Song et al., "Fast WordPiece
Tokenization" (2021), the vocabulary is compiled into a trie in which each node has a failure link to follow on a
mismatch, and failure pops, the pieces emitted when following it. Counting needs only the number of pops per node.
"""

from collections import deque
from collections.abc import Iterable
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from branchwork.llm.arrays import segment_sums, find_true_runs
from branchwork.llm.corpus import select_id_and_text
from branchwork.llm.tasks import Columns, map_batches
from branchwork.llm.texts import Texts

CONTINUATION_PREFIX = "##"
_SENTENCEPIECE_START = "▁"

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1


class PieceAutomaton:
    """A trie over a WordPiece vocabulary whose continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
            for byte in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        self._children = children
        self._fallback = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        self._link(terminal_nodes)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching can't tokenize it."""
        children = self._children
        failure_links = self._fallback
        pop_counts = self._popped
        node, num_pieces = _WORD_ROOT, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                num_pieces = num_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _CONTINUATION_ROOT:
            num_pieces = num_pieces + pop_counts[node]
            node = failure_links[node]
        return num_pieces if node == _CONTINUATION_ROOT else 0

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build the failure links breadth-first, since each depends on the links of shallower nodes."""
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._fallback[node], self._popped[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = self._fallback[parent]
                pop_count = self._popped[parent]
                while fallback != _NOWHERE and byte not in self._children[fallback]:
                    fallback, pop_count = (
                        self._fallback[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._fallback[node], self._popped[node] = (
                        self._children[fallback][byte],
                        pop_count,
                    )


def read_vocabulary(path: str | PathLike) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or convert a SentencePiece ``.model``.

    SentencePiece emits a bare word-start marker when no better piece matches. WordPiece has no such marker, so the
    conversion also allows every single-character piece to start a word.
    """
    if Path(path).suffix != ".model":
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    initial_pieces = [
        piece[1:]
        for piece in pieces
        if piece.startswith(_SENTENCEPIECE_START) and len(piece) > 1
    ]
    continuations = [
        piece for piece in pieces if not piece.startswith(_SENTENCEPIECE_START)
    ]
    return [
        *initial_pieces,
        *(piece for piece in continuations if len(piece) == 1),
        *(CONTINUATION_PREFIX + piece for piece in continuations),
    ]


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Text is split on ASCII whitespace, and every other non-alphanumeric ASCII character counts as a separate word. A
    word that can't be tokenized counts as one unknown token. Words and texts are never truncated, and null or empty
    texts have zero counts. Rows are processed independently, so duplicate rows and null ids are preserved. Extra
    columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(
        select_id_and_text(documents),
        _count_batch_tokens,
        schema,
        model=PieceAutomaton(vocabulary),
        batch_bytes=2**22,
    )


def _count_batch_tokens(batch: pa.RecordBatch, automaton: PieceAutomaton) -> Columns:
    texts = Texts.of(batch["text"])
    non_space_mask = ~texts.is_space()
    punct_offsets = np.flatnonzero(non_space_mask & ~texts.is_alphanumeric())
    words = texts.spans(
        *find_true_runs(
            non_space_mask,
            np.concatenate([texts.offsets, punct_offsets, punct_offsets + 1]),
        )
    )
    distinct_words, word_indices = words.distinct()
    piece_counts = np.fromiter(
        map(automaton.count, distinct_words.to_numpy(zero_copy_only=False)), np.int64
    )[word_indices]
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_tokens": segment_sums(np.maximum(piece_counts, 1), words.offsets),
        "n_unknown": segment_sums(piece_counts == 0, words.offsets),
    }
