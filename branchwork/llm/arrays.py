"""NumPy helpers for ragged arrays: many short segments in one flat array, with ``offsets`` marking their boundaries."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given index ranges into one array of positions."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of True values. Runs never cross a segment boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct key, in ascending key order, and each element's index into that array."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return order[offsets[:-1]], codes


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` elements fits within its segment."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit rolling hash of the ``width`` elements starting at each position, zero-padded at the end."""
    padded = np.zeros(len(values) + width, np.uint64)
    padded[: len(values)] = values
    hashes, span = padded, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-span] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 2**64))
        doubled += hashes[span:]
        hashes, span = doubled, 2 * span
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[span:]
            span += 1
    return mix64(hashes[: len(values)])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` hashes starting at each position."""
    return _sliding_reduce(
        np.minimum, np.append(hashes, np.full(width - 1, ~np.uint64(0))), width
    )


def minimizers(hashes: np.ndarray, width: int, window_mask: np.ndarray) -> np.ndarray:
    """Return the positions of the minimum hashes, including ties, in the windows selected by ``window_mask``."""
    minima = window_minima(hashes, width) * window_mask
    max_of_minima = _sliding_reduce(
        np.maximum, np.append(np.zeros(width - 1, np.uint64), minima), width
    )
    is_covered = _sliding_reduce(
        np.logical_or, np.append(np.zeros(width - 1, bool), window_mask), width
    )
    return np.flatnonzero((max_of_minima == hashes) & is_covered)


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each segment as one binary value, which is much cheaper for Spark to transfer than an array."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = offsets * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty segments."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column. Nulls become empty segments."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = ufunc(values[:-step], values[step:])
        span = span + step
    return values
