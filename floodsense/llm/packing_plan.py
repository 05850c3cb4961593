"""Decide how pieces of known lengths share sequences of fixed capacity.

Only the histogram of lengths matters, so the work does not grow with the
corpus. A configuration is a set of sizes that fits one sequence. The linear
program asks for the fewest sequences whose configurations cover all pieces.
Multiplicative weights solve it: the sizes least covered so far weigh most, a
knapsack over those weights finds the most valuable configuration, and it is
used a little more. The fractional use of each configuration is then rounded
to whole sequences.

Sizes are counted in steps of a few tokens to keep the knapsack small. What the
steps waste is won back when real lengths take their places: the last place of
each sequence goes to the longest piece that still fits, and a configuration is
used only while that fills it. Pieces that rounding leaves over go where they fit
best, or into new sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

STEPS = 128
SHARPNESS = 25.0
#: Rounding uses a configuration while real pieces fill all but this share of a sequence.
WASTE = 0.001


class Group(NamedTuple):
    """``count`` sequences that each hold pieces of these lengths, in this order."""

    count: int
    lengths: tuple[int, ...]


def best_configuration(value: np.ndarray) -> np.ndarray:
    """How often each size 0..STEPS occurs in the most valuable set that fits (knapsack)."""
    sizes = np.flatnonzero(value)
    worth, last = np.zeros(STEPS + 1), np.zeros(STEPS + 1, int)
    for room in range(int(sizes[0]), STEPS + 1):
        fits = sizes[: np.searchsorted(sizes, room, "right")]
        total = value[fits] + worth[room - fits]
        best = int(total.argmax())
        worth[room], last[room] = total[best], fits[best]
    chosen, room = np.zeros(STEPS + 1, int), STEPS
    while last[room]:
        chosen[last[room]] += 1
        room -= last[room]
    return chosen


def fractional_cover(wanted: np.ndarray) -> dict[tuple[int, ...], float]:
    """How many sequences to give each configuration so that all ``wanted`` sizes are covered."""
    use: dict[tuple[int, ...], float] = {}
    covered = np.zeros(STEPS + 1)
    while (open_ := (wanted > 0) & (covered < wanted * (1 - 1e-9))).any():
        value = np.zeros(STEPS + 1)
        value[open_] = np.exp(-SHARPNESS * covered[open_] / wanted[open_]) / wanted[open_]
        value[open_] = np.maximum(value[open_], 1e-300)
        chosen = best_configuration(value)
        held = chosen > 0
        step = (wanted[held] / chosen[held]).min() / SHARPNESS
        covered += chosen * step
        sizes = tuple(np.repeat(np.arange(STEPS + 1), chosen)[::-1].tolist())
        use[sizes] = use.get(sizes, 0.0) + step
    return use


class _Stock:
    """Pieces still to be placed, by length."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)

    def longest(self, most: int, least: int = 1) -> int:
        """The longest length from ``least`` to ``most`` in stock, or 0."""
        i = bisect_left(self.lengths, most + 1) - 1
        return self.lengths[i] if i >= 0 and self.lengths[i] >= least else 0

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Group]:
    """Groups of equal sequences that hold ``counts[length]`` pieces of each length, all below ``capacity``."""
    step = -(-capacity // STEPS)
    stock = _Stock(counts)
    wanted = np.zeros(STEPS + 1)
    for length, n in counts.items():
        wanted[-(-length // step)] += n
    groups, running = [], 0.0
    for sizes, share in sorted(fractional_cover(wanted).items(), reverse=True):
        count = int(running + share) - int(running)
        running += share
        while count:
            room, lengths = capacity, []
            for i, size in enumerate(sizes):
                final = i == len(sizes) - 1
                most = room if final else min(room, size * step)
                length = stock.longest(most, 1 if final else (size - 1) * step + 1)
                if length:
                    lengths.append(length)
                    room -= length
            if room > capacity * WASTE:
                break
            times = min([count, *(stock.left[x] // lengths.count(x) for x in set(lengths))])
            while not times:  # a length that the places ask for more often than it is left
                scarce = next(x for x in lengths if stock.left[x] < lengths.count(x))
                lengths.remove(scarce)
                times = min([count, *(stock.left[x] // lengths.count(x) for x in set(lengths))])
            for length in lengths:
                stock.take(length, times)
            groups.append(Group(times, tuple(lengths)))
            count -= times
    return _fill(groups, stock, capacity)


def _fill(groups: list[Group], stock: _Stock, capacity: int) -> list[Group]:
    """Puts what is left where it fits best, longest first."""
    free = sorted((capacity - sum(g.lengths), *g) for g in groups)
    while stock.lengths:
        length = stock.lengths[-1]
        left = stock.left[length]
        i = bisect_left(free, (length,))
        if i < len(free):
            room, count, lengths = free.pop(i)
            times = min(count, left)
            if count > times:
                insort(free, (room, count - times, lengths))
        else:
            each = min(left, capacity // length)
            room, times, lengths = capacity, left // each, ()
            insort(free, (capacity - each * length, times, (length,) * each))
            stock.take(length, times * each)
            continue
        insort(free, (room - length, times, (*lengths, length)))
        stock.take(length, times)
    return [Group(count, lengths) for _, count, lengths in free]
