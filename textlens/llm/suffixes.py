"""Suffix arrays by induced sorting, with arrays that page to disk."""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np

IN_MEMORY = 1 << 24


def scratch(length: int, fill: int) -> np.ndarray:
    """An array of numbers; a long one lies in a file that goes with it."""
    if length <= IN_MEMORY:
        return np.full(length, fill, dtype=np.int64)
    with TemporaryFile() as file:
        array = np.memmap(file, dtype=np.int64, shape=length)
    array[:] = fill
    return array


def induce(text: np.ndarray, order: np.ndarray, kind: np.ndarray, slots: np.ndarray, step: int) -> None:
    """Moves an order from suffixes to the suffixes one character longer.

    ``order`` is a priority queue laid out by first character. Taken from the
    front (``step`` 1) or the back (-1), each suffix puts the one that starts a
    character earlier, if of the wanted ``kind``, into the next of the
    ``slots`` of its own first character. That slot always lies ahead, so all
    suffixes before the nearest such slot are final and can go at once.
    """
    at, batch, end = (0, 1024, len(order)) if step == 1 else (len(order) - 1, 1024, -1)
    while at != end:
        stop = min(at + batch, end) if step == 1 else max(at - batch, end)
        taken = np.arange(at, stop, step)
        before = order[taken] - 1
        wanted = before >= 0
        wanted[wanted] = kind[before[wanted]]
        before, taken = before[wanted], taken[wanted]
        if len(before):
            first = text[before]
            by_first = np.argsort(first, kind="stable")
            ranked = first[by_first]
            runs = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
            goal = np.empty_like(before)
            goal[by_first] = slots[ranked] + step * runs
            nearest = goal.min() if step == 1 else goal.max()
            if (stop - nearest) * step > 0:
                stop = int(nearest)
                final = (nearest - taken) * step > 0
                before, first, goal = before[final], first[final], goal[final]
                batch = max(64, batch // 2)
            else:
                batch *= 2
            order[goal] = before
            slots[first] = goal + step
        at = stop


def sorted_from(text: np.ndarray, smaller: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of the marked ones."""
    ends = np.cumsum(np.bincount(text))
    order = scratch(len(text), -1)
    last = text[marks]  # ascending: marks are sorted at least by first character
    order[ends[last] - (np.searchsorted(last, last, side="right") - np.arange(len(last)))] = marks
    induce(text, order, ~smaller, np.concatenate(([0], ends[:-1])), 1)
    induce(text, order, smaller, ends - 1, -1)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of a text of small whole numbers, in order.

    The text must end in a 0 that occurs nowhere else. Suffixes smaller than
    their successor whose predecessor is not are marked. Sorting the pieces
    between marks by induction names them; the names form a text of at most
    half the length, whose suffix array, found the same way, sorts the marks.
    """
    length = len(text)
    if length == 1:
        return np.zeros(1, dtype=np.int64)
    change = np.flatnonzero(np.diff(text))  # the last of each run of equal characters decides
    rises = text[change] < text[change + 1]
    smaller = np.append(rises[np.searchsorted(change, np.arange(length - 1))], True)
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = sorted_from(text, smaller, marks[np.argsort(text[marks], kind="stable")])
    is_mark = np.zeros(length, dtype=bool)
    is_mark[marks] = True
    pieces = order[is_mark[order]]
    names = np.zeros(length, dtype=np.int64)
    names[pieces] = np.cumsum(_differ(text, marks, pieces))
    short = names[marks]
    ranked = np.argsort(short) if short.max() + 1 == len(short) else suffix_array(short)
    return sorted_from(text, smaller, marks[ranked])


def _differ(text: np.ndarray, marks: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Whether each piece (from a mark to the next) differs from the one before it."""
    until = np.append(marks[1:], len(text) - 1)[np.searchsorted(marks, pieces)] - pieces + 1
    differ = np.append(False, until[1:] != until[:-1])
    left, offset = np.flatnonzero(~differ[1:]) + 1, 0
    while len(left):
        same = text[pieces[left] + offset] == text[pieces[left - 1] + offset]
        differ[left[~same]] = True
        offset += 1
        left = left[same]
        left = left[until[left] > offset]
    return differ


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each start, the length shared with the suffix before it in the order,
    at most the ``room`` that either has.

    Where both suffixes follow the same character, the length is one less than
    that of the start before; only the others are compared. ``room`` falls by
    one from each start to the next within a passage.
    """
    other = scratch(len(text), -1)
    other[order[1:]] = order[:-1]
    starts = np.arange(len(text))
    inherits = np.append(False, (room[1:] == room[:-1] - 1)) & (other > 0) & (np.append(-1, text[:-1]) == text[other - 1])
    compared = np.flatnonzero(~inherits)
    most = np.minimum(room[compared], np.where(other[compared] >= 0, room[other[compared]], 0))
    shared = np.zeros(len(compared), dtype=np.int64)
    left = np.flatnonzero(most > 0)
    while len(left):
        at = shared[left]
        left = left[text[compared[left] + at] == text[other[compared[left]] + at]]
        shared[left] += 1
        left = left[shared[left] < most[left]]
    source = np.maximum.accumulate(np.where(inherits, 0, starts))
    length = np.zeros(len(text), dtype=np.int64)
    length[compared] = shared
    return np.maximum(0, length[source] - (starts - source))
