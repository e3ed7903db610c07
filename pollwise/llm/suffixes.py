"""Suffix arrays by induced sorting, and which long strings in a text repeat.

Suffixes are of type S if smaller than the next one, else L. The leftmost S-type
ones of each run divide the text into short strings; once these are in order, one
scan up and one down the array put all others in place. The scans handle all
suffixes of one first character at once.
"""

from __future__ import annotations

import numpy as np


def _ranks(order: np.ndarray) -> np.ndarray:
    """The place of each entry of a sorted array among its equals."""
    first = np.flatnonzero(np.r_[True, order[1:] != order[:-1]]) if len(order) else order
    return np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S-type ones in order."""
    counts = np.bincount(text)
    end = np.cumsum(counts)
    begin = end - counts
    array = np.full(len(text), -1, np.int64)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    n_seeds = np.bincount(text[seeds], minlength=len(counts))
    array[(end - n_seeds)[text[seeds]] + _ranks(text[seeds])] = seeds
    used, letters = begin.copy(), np.flatnonzero(counts)

    def put(found: np.ndarray, kind: bool, next_free: np.ndarray, way: int) -> None:
        before = found[found > 0] - 1
        before = before[rising[before] == kind]
        before = before[np.argsort(text[before], kind="stable")]
        letter = text[before]
        array[next_free[letter] + way * _ranks(letter) - (way < 0)] = before
        next_free += way * np.bincount(letter, minlength=len(counts))

    for letter in letters:
        at = begin[letter]
        while at < used[letter]:
            new, at = array[at : used[letter]], used[letter]
            put(new, False, used, 1)
        put(array[end[letter] - n_seeds[letter] : end[letter]], False, used, 1)
    free = end.copy()
    free[0] -= 1  # the closing character is in place
    for letter in letters[::-1]:
        at = end[letter]
        while at > free[letter]:
            new, at = array[free[letter] : at][::-1], free[letter]
            put(new, True, free, -1)
        put(array[begin[letter] : used[letter]][::-1], True, free, -1)
    return array


def _order_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a string of names in order: pairs of ranks are ranked until all differ."""
    rank, width = names, 1
    while True:
        after = np.r_[rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)]
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if rank.max() == len(rank) - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` (small numbers, closed by the only 0) in order."""
    text = text.astype(np.uint16)
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    changes = np.flatnonzero(text[:-1] != text[1:])
    rising = np.r_[np.repeat(text[changes] < text[changes + 1], np.diff(np.r_[-1, changes])), True]
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    number = np.full(n, -1, np.int64)
    number[seeds] = np.arange(len(seeds))
    ordered = _induce(text, rising, seeds)
    ordered = ordered[number[ordered] >= 0]
    # Strings between seeds get names in order, the same for equal ones.
    length = np.diff(np.r_[seeds, n])[number[ordered]]
    same = length[1:] == length[:-1]
    open_pairs, at = np.flatnonzero(same), 0
    while len(open_pairs):
        a, b = np.minimum(ordered[open_pairs] + at, n - 1), np.minimum(ordered[open_pairs + 1] + at, n - 1)
        equal = text[a] == text[b]
        same[open_pairs[~equal]] = False
        at += 1
        open_pairs = open_pairs[equal & (length[open_pairs] >= at)]
    names = np.empty(len(seeds), np.int64)
    names[number[ordered]] = np.cumsum(np.r_[0, ~same])
    if names.max() < len(names) - 1:
        ordered = seeds[_order_names(names)]
    return _induce(text, rising, ordered)


def repeated_starts(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """For each piece, which of its strings of ``width`` bytes also start elsewhere in any piece.

    Common prefixes are computed in text order: that of a suffix is one less than
    that of the suffix before it, unless the characters before the two differ; only
    then are characters compared.
    """
    sizes = np.array([len(piece) + 1 for piece in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes) - 1
    text[ends] = 1
    text = np.r_[text, 0]
    array, n = suffix_array(text), len(text)
    previous = np.full(n, n - 1)
    previous[array[1:]] = array[:-1]
    compared = np.r_[True, text[:-1] != text[previous[1:] - 1]] | (previous == 0)
    starts = np.flatnonzero(compared)
    common, going = np.zeros(len(starts), np.int64), np.arange(len(starts))
    while len(going):
        a, b = starts[going] + common[going], previous[starts[going]] + common[going]
        going = going[text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)]]
        going = going[(starts[going] + common[going] < n - 1) & (previous[starts[going]] + common[going] < n - 1)]
        common[going] += 1
    last = np.cumsum(compared) - 1
    prefix = common[last] - (np.arange(n) - starts[last])
    room = np.repeat(ends, sizes) - np.arange(n - 1)
    hit = np.flatnonzero((prefix[:-1] >= width) & (room >= width))
    found = np.zeros(n, bool)
    found[hit] = True
    found[previous[hit]] = True
    return [found[end - size + 1 : end - width + 1] if size > width else found[:0] for end, size in zip(ends, sizes, strict=True)]
