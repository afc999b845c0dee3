"""Byte-pair merging: a heap over a linked list for long runs, a rank array for short words."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

_NO_RANK = 1 << 62


def merge_with_heap(parts: list, ranks: dict) -> int:
    """Merge neighbouring parts, always the pair of lowest rank first (the leftmost on a tie).

    ``parts`` are texts or byte strings and ``ranks`` gives the rank of each joined pair that may
    merge. The list is changed in place: a merged part stands where its left half stood and its
    right half becomes None. Returns the number of merges. Takes n log n steps.
    """
    rank_of = ranks.get
    # the current rank of the pair that begins at each part; a heap entry that differs is stale
    current = [rank_of(a + b, -1) for a, b in pairwise(parts)]
    heap = [rank << 32 | i for i, rank in enumerate(current) if rank >= 0]
    if not heap:
        return 0
    heapify(heap)
    n = len(parts)
    following = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    current.append(-1)
    merges = 0
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if current[left] != entry >> 32:
            continue
        right = following[left]
        parts[left] += parts[right]
        parts[right] = None
        current[right] = -1
        merges += 1
        after = following[left] = following[right]
        if after < n:
            before[after] = left
            current[left] = rank = rank_of(parts[left] + parts[after], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | left)
        else:
            current[left] = -1
        previous = before[left]
        if previous >= 0:
            current[previous] = rank = rank_of(parts[previous] + parts[left], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | previous)
    return merges


def merge_with_rank_array(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Parts of a short word: repeatedly drop the boundary inside the pair of lowest rank.

    Keeps the part boundaries and the rank of each adjacent pair in two contiguous lists. Every
    merge scans the ranks again, so the time grows with the square of the length.
    """
    rank_of = ranks.get
    bounds = list(range(len(word) + 1))
    adjacent = [rank_of(word[i : i + 2], _NO_RANK) for i in range(len(word) - 1)]
    while adjacent:
        lowest = min(adjacent)
        if lowest == _NO_RANK:
            break
        i = adjacent.index(lowest)
        del bounds[i + 1], adjacent[i]
        if i < len(adjacent):
            adjacent[i] = rank_of(word[bounds[i] : bounds[i + 2]], _NO_RANK)
        if i:
            adjacent[i - 1] = rank_of(word[bounds[i - 1] : bounds[i + 1]], _NO_RANK)
    return [word[a:b] for a, b in pairwise(bounds)]
