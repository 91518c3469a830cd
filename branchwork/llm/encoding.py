"""Byte-level BPE tokenization, with the token IDs split into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from branchwork.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    unpack,
)
from branchwork.llm.corpus import select_id_and_text
from branchwork.llm.tasks import Columns, map_batches
from branchwork.llm.texts import Texts

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_PLAIN_WORD_LENGTH = 200
_WORDS_PER_CALL = 4_096

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of printable ASCII, line breaks, tabs and Latin letters. These split the same way in every Unicode version.
_IS_LATIN = np.isin(
    range(256), [*b"\t\n\r", *range(0x20, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xC9)]
)

# Bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class WordEncoder:
    """Produces the same IDs as the tokenizer, several times faster, by encoding each distinct word once per batch.

    A byte-level tokenizer never merges across a space that precedes a visible character, so the segments between such
    spaces can be encoded independently. Plain words take a fast path that applies the same merges with tiktoken.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_whitespace_tokens = any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_whitespace_tokens
        ):
            raise ValueError(
                "The tokenizer must be byte-level, and must neither add nor change any text."
            )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._definition = tokenizer_json
        self._ranks = _merge_ranks(config["model"])
        self._tokenizer = None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts and return the token IDs with per-text offsets."""
        if self._tokenizer is None:
            self._load()
        words, offsets = _split_words(Texts.of(column))
        is_plain = self._are_plain(words.dictionary)
        plain_words = words.dictionary.filter(is_plain)
        other_words = words.dictionary.filter(~is_plain)
        encoded = pa.concat_arrays(
            [*self._encode_plain(plain_words), self._encode_others(other_words)]
        )
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids, word_offsets = unpack(
            encoded.take(encoded_indices).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[offsets]

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the short ASCII or Latin words that have a leading space and contain no added token."""
        texts = Texts.of(words)
        starts = texts.offsets[:-1]
        lengths = np.diff(texts.offsets)
        mask = (texts.data[starts] == ord(" ")) & _IS_NON_SPACE_START[
            texts.data[starts + (lengths > 1)]
        ]
        mask &= (lengths <= _MAX_PLAIN_WORD_LENGTH) & np.logical_and.reduceat(
            _IS_LATIN[texts.data], starts
        )
        for token in self._added:
            mask &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        return mask

    def _encode_plain(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode many concatenated words per call, then recover the word boundaries from the token byte lengths."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = Texts.of(words.slice(start, _WORDS_PER_CALL))
            ids = np.array(
                self._by_ranks.encode_ordinary(str(word_batch.data, "utf-8")),
                TOKEN_ID_DTYPE,
            )
            yield pack(
                ids,
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), word_batch.offsets
                ),
            )

    def _encode_others(self, words: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(word.as_py().decode(), add_special_tokens=False)
            for word in words
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_ranks = Encoding(
            "plain",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))


def _split_words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space that precedes a visible character. Return dictionary-encoded words and per-text offsets."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    np.logical_and(
        texts.data[:-1] == ord(" "),
        _IS_NON_SPACE_START[texts.data[1:]],
        out=is_boundary[:-2],
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(texts.data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, texts.offsets
    )


def _merge_ranks(model: dict) -> dict[bytes, int]:
    """Map every single byte and merged token to its ID. IDs must follow merge order so that they can serve as ranks."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    if any(
        model["vocab"][previous] >= model["vocab"][current]
        for previous, current in pairwise(merged_tokens)
    ):
        raise ValueError("The tokenizer's ids must follow the order of its merges.")
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document's
    tokens, its ``length``, and its ``ids`` as little-endian uint32 values. Only a document's first piece can be partial.

    A null or empty text produces one piece containing only ``end_id``, and long texts are never truncated. Rows are
    encoded independently, so duplicate rows and null IDs are preserved. Extra columns are ignored, and empty input
    returns no rows.
    """
    encoder = WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode_batch = partial(_encode_and_split, capacity=capacity, end_id=end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(documents),
        encode_batch,
        schema,
        model=encoder,
        batch_bytes=6 * 2**20,
    )


def _encode_and_split(
    batch: pa.RecordBatch, encoder: WordEncoder, capacity: int, end_id: int
) -> Columns:
    ids, offsets = encoder.encode(batch["text"])
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = owners(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": pack(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(ends - starts)
        ),
    }
