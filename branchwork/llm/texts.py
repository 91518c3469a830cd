"""Represent a batch of texts as a single UTF-8 byte array, with words and lines as spans of that array."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from branchwork.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_true_runs,
    unpack,
)

# Longer texts are hashed in chunks of about this size.
PIECE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``data``. Spans ``offsets[i]`` to ``offsets[i + 1]`` (exclusive) belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        chunk_counts = np.maximum((lengths + 7) >> 3, 1)
        chunk_offsets = lengths_to_offsets(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunks = uint64_windows[
            np.repeat(self.starts, chunk_counts) + (chunk_indices << 3)
        ]
        chunks[chunk_offsets[1:] - 1] &= _LOW_BYTE_MASKS[
            lengths - ((chunk_counts - 1) << 3)
        ]
        chunks += (chunk_indices + (seed << 40) + 1).view(np.uint64) * GOLDEN_RATIO_64
        return mix64(
            np.add.reduceat(mix64(chunks), chunk_offsets[:-1]) + lengths.view(np.uint64)
        )

    def texts(self) -> "Texts":
        """Return each span as a separate text."""
        lengths = self.ends - self.starts
        return Texts(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct binary values and each span's index into them."""
        encoded = self.texts().to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        return cls(*unpack(column, np.uint8))

    def to_arrow(self) -> pa.Array:
        return pack(self.data, self.offsets)

    def pieces(
        self, size: int, word_mask_fn: Callable[["Texts"], np.ndarray]
    ) -> Iterator[tuple[int, "Texts"]]:
        """Yield one or more chunks of about ``size`` bytes, each with the index of its first text.

        Long texts are split across chunks at word boundaries, so per-chunk memory use doesn't grow with text length.
        """
        start = 0
        while True:
            end = min(start + size, len(self.data))
            while (
                len(
                    lookahead := word_mask_fn(
                        Texts(self.data[end : end + 4096], self.offsets[:1])
                    )
                )
                and lookahead.all()
            ):
                end += len(lookahead)
            end += int(lookahead.argmin()) if len(lookahead) else 0
            yield self.part(start, end)
            if (start := end) == len(self.data):
                return

    def part(self, start: int, end: int) -> tuple[int, "Texts"]:
        """Slice by byte range, returning the index of the text at ``start`` and the texts clipped to the range."""
        first = int(np.searchsorted(self.offsets, start, "right")) - 1
        offsets = self.offsets[
            first : max(np.searchsorted(self.offsets, end), first) + 1
        ]
        return first, Texts(self.data[start:end], offsets.clip(start, end) - start)

    def word_hashes(
        self, word_mask_fn: Callable[["Texts"], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the ASCII-lowercased words, along with per-text offsets."""
        hashes = []
        counts = np.zeros(len(self.offsets) - 1, np.int64)
        for first, chunk in self.pieces(PIECE_BYTES, word_mask_fn):
            words = chunk.lower().runs(word_mask_fn(chunk))
            hashes.append(words.hashes())
            counts[first : first + len(words.offsets) - 1] += np.diff(words.offsets)
        return np.concatenate(hashes), lengths_to_offsets(counts)

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of ASCII letters, digits and all non-ASCII bytes."""
        return (
            self.between("a", "z")
            | self.between("A", "Z")
            | self.between("0", "9")
            | (self.data >= 0x80)
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data | (self.between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from byte ranges, which must be sorted and non-empty."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, flags: np.ndarray) -> Spans:
        return self.spans(*find_true_runs(flags, self.offsets))

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace."""
        return self.runs(~self.is_space())

    def next_character(self, place: int) -> int:
        """Return the offset of the first character starting at or after ``place``, or the data length if none does."""
        while place < len(self.data) and self.data[place] & 0xC0 == 0x80:
            place += 1
        return min(place, len(self.data))

    def character_starts(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 != 0x80)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points and per-text offsets. The texts must be valid UTF-8."""
        points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), np.uint32)
        return points, self.offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), self.offsets
        )
