"""Patterns that fill sequences of fixed capacity, by column generation."""

from __future__ import annotations

import numpy as np


def _best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable way to fill the capacity with sizes 1 to len(prices), by dynamic programming."""
    value = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        options = prices[:n] + value[room - 1::-1][:n]
        pick = int(options.argmax())
        if options[pick] > value[room - 1] + 1e-12:
            value[room], last[room] = options[pick], pick + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(prices)), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return pattern


def _exchange(inverse: np.ndarray, direction: np.ndarray, leave: int) -> None:
    """Update the basis' inverse for a column that replaces the one at ``leave``."""
    row = inverse[leave] / direction[leave]
    inverse -= np.outer(direction, row)
    inverse[leave] = row


def _first_basis(sizes: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One pattern per size, filled from the largest size down, the inverse, and how often each is used.

    Each pattern is used until one of its sizes runs out; later patterns do
    without that size, so the patterns are independent.
    """
    basis, use, left = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), need.astype(float)
    inverse = np.eye(len(sizes))
    open_ = np.arange(len(sizes))
    while len(open_):
        room, pattern = capacity, np.zeros(len(sizes))
        while (at := int(np.searchsorted(sizes[open_], room, side="right")) - 1) >= 0:
            pattern[open_[at]] += 1
            room -= sizes[open_[at]]
        times = np.where(pattern[open_] > 0, left[open_] / np.maximum(pattern[open_], 1), np.inf)
        out = open_[int(np.argmin(times))]
        basis[:, out], use[out] = pattern, times.min()
        _exchange(inverse, pattern, out)
        left = left - use[out] * pattern
        open_ = open_[open_ != out]
    return basis, inverse, use


def fractional_patterns(demand: np.ndarray, capacity: int, slack: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (one per row) and how often to use each.

    ``demand[s - 1]`` pieces have size s.  Revised simplex over patterns that
    are made when needed; it ends when no pattern is worth more than
    ``1 + slack``, or when all but that share of the room is filled.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return np.zeros((0, len(demand))), np.zeros(0)
    # Tiny distinct additions keep ties from cycling.
    basis, inverse, use = _first_basis(sizes, demand[sizes - 1] + 1e-6 * np.arange(1, len(sizes) + 1), capacity)
    bound = demand @ np.arange(1, len(demand) + 1) / capacity
    prices = np.zeros(len(demand))
    while use.sum() > (1 + slack) * bound:
        duals = inverse.sum(axis=0)
        prices[sizes - 1] = np.maximum(duals, 0)
        column = _best_pattern(prices, capacity)[sizes - 1]
        if column @ duals <= 1 + slack:
            break
        direction = inverse @ column
        up = direction > 1e-9
        ratios = np.where(up, use / np.where(up, direction, 1), np.inf)
        leave = int(np.argmin(ratios))
        step = ratios[leave]
        use = np.maximum(use - step * direction, 0)
        use[leave] = step
        _exchange(inverse, direction, leave)
        basis[:, leave] = column
    patterns = np.zeros((len(sizes), len(demand)))
    patterns[:, sizes - 1] = basis.T
    return patterns, np.maximum(use, 0)


def whole_patterns(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole counts that hold every piece: the program's solution rounded down, the rest first-fit."""
    patterns, use = fractional_patterns(demand, capacity)
    times = np.floor(use + 1e-9).astype(np.int64)
    left = np.maximum(demand - times @ patterns.astype(np.int64), 0)
    rest: list[np.ndarray] = []
    room: list[int] = []
    for size in range(len(demand), 0, -1):
        for _ in range(int(left[size - 1])):
            at = next((i for i, r in enumerate(room) if r >= size), None)
            if at is None:
                at = len(rest)
                rest.append(np.zeros(len(demand)))
                room.append(capacity)
            rest[at][size - 1] += 1
            room[at] -= size
    used = times > 0
    return (np.concatenate([patterns[used], np.array(rest).reshape(-1, len(demand))]).astype(np.int64),
            np.concatenate([times[used], np.ones(len(rest), np.int64)]))
