"""Merging the symbols of one long word in the order of a byte-pair vocabulary."""

from __future__ import annotations

import heapq
from collections.abc import Callable


def merge_in_order(ids: list[int], made: Callable[[int, int], int | None]) -> list[int]:
    """Merges pairs from the least rank on, the leftmost of equals first.

    ``made`` tells what two symbols make: the rank, shifted by 32 bits, and the new
    symbol; or None. A heap keeps the time in proportion to the length, up to a
    logarithm. Returns the symbols, with -1 where one went into its left neighbour.
    """
    ids, n = list(ids), len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(m >> 32, i, a, b, m & 0xFFFFFFFF) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := made(a, b)) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, a, b, symbol = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j >= n or ids[j] != b:
            continue  # one of the two has been merged since
        ids[i], ids[j] = symbol, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for x in (before[i], i):
            if x >= 0 and after[x] < n and (m := made(ids[x], ids[after[x]])) is not None:
                heapq.heappush(heap, (m >> 32, x, ids[x], ids[after[x]], m & 0xFFFFFFFF))
    return ids
