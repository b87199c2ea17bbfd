"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, DCC 2009).

A suffix is S-type if it sorts before the next suffix in the text, and L-type otherwise. A leftmost
S-type (LMS) suffix is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted,
two scans induce the order of all the others.
"""

from __future__ import annotations

import numpy as np

_SEQUENTIAL_SCAN_THRESHOLD = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The text must end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    sa = _induced_sort(text, is_s_type, lms_positions)
    ranks = _rank_lms_substrings(text, lms_positions, sa[is_lms[sa]])
    if ranks.max() + 1 < len(ranks):
        return _induced_sort(text, is_s_type, lms_positions[suffix_array(ranks)])
    sorted_lms = np.empty_like(lms_positions)
    sorted_lms[ranks] = lms_positions
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    is_ascending = np.append(text[:-1] < text[1:], True)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    n, counts = len(text), np.bincount(text)
    s_counts = np.bincount(text[is_s_type], minlength=len(counts))
    bucket_ends = np.cumsum(counts)
    sizes = np.column_stack([counts - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sizes)

    sa = np.zeros(n, np.int32)
    slots, suffixes = _allocate_bucket_slots(
        text, bucket_ends - s_counts, lms_positions
    )
    sa[slots] = suffixes
    # Suffix 0 induces nothing, so 0 can also mark an empty slot.
    follows_s_type = np.concatenate([[False], is_s_type[:-1]])
    follows_l_type = np.concatenate([[False], ~is_s_type[:-1]])
    _scan(text, sa, bucket_ends - counts, ~is_s_slot, follows_l_type)
    _scan(text, sa[:0:-1], n - bucket_ends, is_s_slot[:0:-1], follows_s_type)
    return sa


def _scan(
    text: np.ndarray,
    sa: np.ndarray,
    heads: np.ndarray,
    is_pending: np.ndarray,
    can_induce: np.ndarray,
) -> None:
    """Scan ``sa`` and insert suffix ``i - 1`` into its bucket wherever ``can_induce[i]`` is set.

    Entries before the first pending slot are final, so they are processed in one vectorized step.
    Periodic text makes these chunks short, in which case the scan falls back to a sequential loop.
    """
    is_pending = np.append(is_pending, True)
    views = [memoryview(array) for array in (text, sa, heads, is_pending, can_induce)]
    start = 0
    while start < len(sa):
        end = start + int(is_pending[start:].argmax())
        if end - start < _SEQUENTIAL_SCAN_THRESHOLD:
            _induce_sequentially(
                *views, slice(start, start + _SEQUENTIAL_SCAN_THRESHOLD)
            )
            start += _SEQUENTIAL_SCAN_THRESHOLD
        else:
            chunk = sa[start:end].astype(np.int64)
            slots, suffixes = _allocate_bucket_slots(
                text, heads, chunk[can_induce[chunk]] - 1
            )
            sa[slots], is_pending[slots], start = suffixes, False, end


def _induce_sequentially(text, sa, heads, is_pending, can_induce, chunk: slice) -> None:
    for suffix in sa[chunk]:
        if can_induce[suffix]:
            symbol = text[suffix - 1]
            slot = heads[symbol]
            sa[slot], is_pending[slot], heads[symbol] = suffix - 1, False, slot + 1


def _allocate_bucket_slots(
    text: np.ndarray, heads: np.ndarray, suffixes: np.ndarray
) -> tuple:
    """Assign each suffix the next slot in its first symbol's bucket, and advance ``heads``."""
    indices = np.arange(len(suffixes))
    sort_keys = np.sort(text[suffixes].astype(np.int64) << 32 | indices)
    symbols = sort_keys >> 32
    run_starts = indices.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads[symbols] + indices - np.maximum.accumulate(run_starts)
    np.add.at(heads, symbols, 1)
    return slots, suffixes[sort_keys & 0xFFFFFFFF]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings share a rank."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=len(text) - 1) + 1
    lengths = by_position[sorted_lms]
    equals_next = lengths[:-1] == lengths[1:]
    active, depth = np.flatnonzero(equals_next), 0
    while len(active):
        is_match = (
            text[sorted_lms[active] + depth] == text[sorted_lms[active + 1] + depth]
        )
        equals_next[active[~is_match]] = False
        depth += 1
        active = active[is_match & (lengths[active] > depth)]
    by_position[sorted_lms] = np.concatenate([[0], np.cumsum(~equals_next)])
    return by_position[lms_positions]


def compute_permuted_lcp(text: np.ndarray, sa: np.ndarray, separator: int) -> tuple:
    """Return each suffix's predecessor in ``sa`` and their longest common prefix (LCP) length.

    Both arrays are indexed by text position. Prefixes end at any symbol <= ``separator``. If a
    suffix and its predecessor follow the same symbol, their LCP is one less than at the previous
    position, so only the irreducible values need comparisons (Kärkkäinen, Manzini and Puglisi,
    CPM 2009).
    """
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    is_boundary = np.minimum(prev_symbols, text) <= separator
    positions = np.flatnonzero(
        (prev_symbols != prev_symbols[predecessors]) | is_boundary
    )
    prefix_ends = np.zeros(len(text), np.int32)
    pred_positions, depth = predecessors[positions], 0
    while len(positions):
        symbols = text[positions + depth]
        is_match = (symbols == text[pred_positions + depth]) & (symbols > separator)
        finished = positions[~is_match]
        prefix_ends[finished] = finished + depth
        positions = positions[is_match]
        pred_positions = pred_positions[is_match]
        depth = depth + 1
    return predecessors, np.maximum.accumulate(prefix_ends) - np.arange(
        len(text), dtype=np.int32
    )
