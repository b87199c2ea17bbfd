"""T-occurrence search in one segment of an inverted index (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from threadpulse.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# The paper's coefficient for how much of the required overlap to allocate to long posting lists.
_MU = 0.0085


class IndexSegment:
    """An inverted index over a bounded number of sets (its members), numbered from 0.

    Each member has a size, plus the ids and weights of the posting lists that contain it.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        member_lists: RaggedArray,
        weights: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes, self._threshold = sizes, threshold
        self._n_shared = np.diff(lengths_to_offsets(weights)[member_lists.offsets])
        self._list_ids, list_indices = np.unique(
            member_lists.values, return_inverse=True
        )
        # Store all postings in one sorted array, packing list index and member into one integer.
        self._postings = np.sort(
            list_indices * len(sizes) + offsets_to_row_indices(member_lists.offsets)
        )
        self._starts = lengths_to_offsets(np.bincount(list_indices))
        self._members = memoryview(self._postings % max(len(sizes), 1))

    def search(
        self,
        query_size: int,
        list_ids: np.ndarray,
        weights: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> Iterator[int]:
        """Yield the candidates whose Jaccard similarity with the query set meets the threshold.

        The caller may clear entries of ``candidate_mask`` between results to skip those members.
        """
        num, den = self._threshold.as_integer_ratio()
        required_overlap = -(-num * (query_size + self._sizes) // (num + den))
        candidate_mask &= required_overlap <= np.minimum(self._n_shared, weights.sum())
        if not candidate_mask.any():
            return
        list_indices = np.searchsorted(self._list_ids, list_ids)
        is_indexed = self._list_ids.take(list_indices, mode="clip") == list_ids
        list_indices = list_indices[is_indexed]
        weights = weights[is_indexed]
        candidate_mask &= required_overlap <= weights.sum()
        if not candidate_mask.any():
            return

        lengths = self._starts[list_indices + 1] - self._starts[list_indices]
        longest_first = np.argsort(-lengths)
        list_indices = list_indices[longest_first]
        weights = weights[longest_first]
        min_overlap = int(required_overlap[candidate_mask].min())
        long_weight_budget = min(
            min_overlap - 1, min_overlap / (_MU * math.log2(lengths.max()) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), long_weight_budget, "right")
        long_list_bases = list_indices[:n_long] * len(self._sizes)
        long_weights = weights[:n_long]
        long_weight_sum = int(long_weights.sum())

        short_lists = list_indices[n_long:], weights[n_long:]
        for member, overlap in self._merge_skip(
            *short_lists, min_overlap - long_weight_sum, candidate_mask
        ):
            if overlap + long_weight_sum >= required_overlap[member]:
                probe_keys = long_list_bases + member
                found_keys = self._postings.take(
                    np.searchsorted(self._postings, probe_keys), mode="clip"
                )
                if (
                    overlap + long_weights[found_keys == probe_keys].sum()
                    >= required_overlap[member]
                ):
                    yield member

    def _merge_skip(
        self,
        list_indices: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
        candidate_mask: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge short lists; yield each candidate reaching ``min_overlap`` and its overlap."""
        members = self._members
        starts = self._starts[list_indices]
        ends = self._starts[list_indices + 1]
        cursors = zip(starts.tolist(), ends.tolist(), weights.tolist())
        heap = [(members[pos], pos, end, weight) for pos, end, weight in cursors]
        heapq.heapify(heap)
        while heap:
            member, popped, overlap = heap[0][0], [], 0
            while heap and heap[0][0] == member:
                popped.append(heapq.heappop(heap))
                overlap += popped[-1][3]
            if overlap >= min_overlap:
                if candidate_mask[member]:
                    yield member, overlap
                target = member + 1
            else:
                # Members that appear only in the popped lists cannot reach min_overlap.
                while heap and overlap + heap[0][3] < min_overlap:
                    popped.append(heapq.heappop(heap))
                    overlap += popped[-1][3]
                if not heap:
                    return
                target = heap[0][0]
            if not candidate_mask[target:].any():
                return
            target += int(candidate_mask[target:].argmax())
            for _, pos, end, weight in popped:
                pos = bisect_left(members, target, pos, end)
                if pos < end:
                    heapq.heappush(heap, (members[pos], pos, end, weight))
