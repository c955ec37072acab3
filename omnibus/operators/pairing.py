"""One-to-one pairing of two lists of times that keeps both in order."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F


#: Pairs of a start and another time within reach whose values are kept at once.
KEPT_PAIRS = 1 << 20


def pair_in_order(starts: np.ndarray, others: np.ndarray, tolerance: int) -> np.ndarray:
    """The place in ``others`` that each start is paired with, or -1.

    Both lists are sorted; times in a pair differ by at most ``tolerance``. As many
    pairs as possible are made, with the least sum of differences; then each start
    in turn takes the earliest partner that allows this, and one rather than none.

    Dynamic programming from the last start backwards: ``best[j]`` is the value of
    pairing the starts seen so far with the others from place ``j`` on. Only the
    others within reach of a start are looked at. Starts are taken in blocks: the
    first pass keeps only the values at each block's end, from which the choice
    works the block out again, so memory doesn't grow with the number of pairs.
    """
    first = np.searchsorted(others, starts - tolerance, side="left")
    end = np.searchsorted(others, starts + tolerance, side="right")
    pair = tolerance * len(starts) + 1  # one more pair outweighs any difference
    best = np.zeros(len(others) + 1, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(end - first + 1) // KEPT_PAIRS)) + 1
    blocks = [range(a, b) for a, b in pairwise([0, *cuts.tolist(), len(starts)])]

    def work_out(block: range, reached: int, steps: list | None = None) -> int:
        for i in reversed(block):
            a, b = first[i], end[i]
            best[a:reached] = best[reached]  # out of reach of all later starts
            reached = a
            taken = pair - np.abs(others[a:b] - starts[i]) + best[a + 1:b + 1]
            best[a:b] = np.maximum(best[a:b], np.maximum.accumulate(taken[::-1])[::-1])
            if steps is not None:
                steps.append((taken, best[a:b].copy()))
        return reached

    after, reached = [], len(others)  # by block, from the last: the values that its starts can reach
    for block in reversed(blocks):
        last = max(reached, end[block[-1]]) if block else reached
        after.append((reached, best[reached:last + 1].copy()))
        if block.start:
            reached = work_out(block, reached)
    chosen, free = np.full(len(starts), -1), 0
    for block in blocks:
        reached, values = after.pop()
        best[reached:reached + len(values)] = values
        steps: list = []
        work_out(block, reached, steps)
        for i, (taken, value) in zip(block, reversed(steps), strict=True):
            free = max(free, first[i])
            at = free - first[i]
            if at < len(taken):
                same = np.flatnonzero(taken[at:] == value[at])
                if len(same):
                    chosen[i] = free + same[0]
                    free = chosen[i] + 1
    return chosen


def paired_places(tolerance: int):
    """A column function: the places that ``pair_in_order`` gives for two arrays of whole numbers."""
    def numbers(row: pa.ListScalar) -> np.ndarray:
        return np.zeros(0, np.int64) if row.values is None else row.values.to_numpy(zero_copy_only=False).astype(np.int64)

    @F.arrow_udf("array<int>")
    def places(starts: pa.Array, others: pa.Array) -> pa.Array:
        found = [pair_in_order(numbers(a), numbers(b), tolerance).astype(np.int32) for a, b in zip(starts, others, strict=True)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
    return places
