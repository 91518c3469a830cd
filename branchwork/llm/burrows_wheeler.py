"""Duplicate substring detection in a bounded block of bytes, using the Burrows-Wheeler transform (BWT)."""

import numpy as np

from branchwork.llm.arrays import owners, concat_ranges, run_offsets

# Number of 9-bit symbols packed into the initial sort key.
_INITIAL_PREFIX_LENGTH = 7


def flag_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions whose next ``length`` bytes occur at least twice, counting each position by its weight.

    Zero-weight positions are neither counted nor flagged, which lets callers exclude windows that span two documents.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    group_ids = np.cumsum(lcp < length)
    weights = np.append(weights, 0)[suffix_array]
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = (np.bincount(group_ids, weights)[group_ids] > 1) & (
        weights > 0
    )
    return is_repeated[:-1]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must all be below 512 and end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and re-sorts only the suffixes still tied.
    """
    padded = np.append(
        symbols.astype(np.int64), np.zeros(_INITIAL_PREFIX_LENGTH, np.int64)
    )
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(_INITIAL_PREFIX_LENGTH):
        keys <<= 9
        keys |= padded[shift : shift + len(symbols)]
    suffix_array = np.empty(len(symbols), np.int64)
    ranks = np.empty(len(symbols), np.int32)
    rows = starts = np.arange(len(symbols))
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(rows):
        order = np.argsort(keys)
        starts = starts[order]
        offsets = run_offsets(keys[order])
        group_sizes = np.diff(offsets)
        first_rows = np.repeat(rows[offsets[:-1]], group_sizes)
        suffix_array[rows], ranks[starts] = starts, first_rows
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, starts = rows[tied], starts[tied]
        keys = first_rows[tied] << 32 | ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    Implements the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), which needs only the BWT. A
    breadth-first backward search extends the suffix intervals of each substring length by every preceding symbol. An
    interval with a previously unseen end sets the LCP value there, and only those intervals are extended further.
    Values are therefore produced in increasing order, and the search stops at ``max_lcp``. Intervals are traversed by
    BWT run, so repetitive text costs no more than other text.
    """
    size = len(bwt)
    run_bounds = run_offsets(bwt)
    run_ids = owners(run_bounds).astype(np.int32)
    run_symbols = bwt[run_bounds[:-1]]
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    shifts = lf_mapping[run_bounds[:-1]] - run_bounds[:-1]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size])
    for length in range(max_lcp):
        low_runs = run_ids[low]
        run_counts = run_ids[high - 1] - low_runs + 1
        runs = concat_ranges(low_runs, run_counts)
        preceding_symbols = run_symbols[runs]
        order = np.argsort(preceding_symbols, kind="stable")
        runs = runs[order]
        parents = np.repeat(np.arange(len(low)), run_counts)[order]
        offsets = run_offsets(preceding_symbols[order], parents)
        parents = parents[offsets[:-1]]
        last_runs = runs[offsets[1:] - 1]
        ends = np.minimum(run_bounds[last_runs + 1], high[parents]) + shifts[last_runs]
        unseen = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unseen):
            break
        first_runs = runs[offsets[unseen]]
        low = (
            np.maximum(run_bounds[first_runs], low[parents[unseen]])
            + shifts[first_runs]
        )
        high = ends[unseen]
        lcp[high] = length
    return lcp[:-1]
