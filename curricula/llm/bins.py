"""Packing plans: how pieces of given lengths share sequences of a fixed capacity.

A plan depends only on how many pieces have each length, so it is as small for
billions of pieces as for thousands.  It follows linear grouping: large lengths
are rounded up within groups of equal cardinality, a cutting-stock programme
over those few sizes chooses configurations, actual pieces take the places of
the rounded ones, and everything left is added best-fit, largest first.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Plan:
    """Runs of equally long pieces: piece ``start + i`` of a length goes to sequence ``sequence + i // each``.

    There it lies at ``offset + (i % each) * length``.
    """

    capacity: int
    runs: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)
    #: Free room to the stretches (first sequence, number of sequences) that have it.
    room: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, first: int, count: int, each: int, offset: int) -> None:
        """Place ``each`` pieces in each of ``count`` sequences from ``first`` on."""
        start = self.placed.get(length, 0)
        self.runs.append((length, start, count * each, first, each, offset))
        self.placed[length] = start + count * each

    def leave(self, first: int, count: int, free: int) -> None:
        if free and count:
            self.room.setdefault(free, []).append((first, count))


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 400) -> list:
    """(copies of each size, times to use it) from the cutting-stock programme by column generation."""
    k = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    amount = demand / np.diag(columns)
    for _ in range(rounds):
        price = np.linalg.solve(columns.T, np.ones(k))
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):  # the most valuable filling of each room
            fits = np.where(sizes <= room, worth[np.maximum(room - sizes, 0)] + price, -1.0)
            best = int(fits.argmax())
            worth[room], choice[room] = ((fits[best], best) if fits[best] > worth[room - 1]
                                         else (worth[room - 1], -1))
        if worth[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= int(sizes[choice[room]])
        change = np.linalg.solve(columns, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaving] * change, 0)
        amount[leaving] = ratio[leaving]
        columns[:, leaving] = column
    return [(columns[:, i].astype(int), int(amount[i] + 1e-6)) for i in range(k)]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 30,
                   large: tuple[float, ...] = (0.5, 0.3)) -> Plan:
    """The plan with the fewest sequences for ``counts`` pieces of each length (1 to ``capacity``).

    ``large`` lists the shares of the capacity from which a length may count as
    large; each gives a plan of its own.
    """
    return min((_plan(counts, capacity, groups, share) for share in large), key=lambda plan: plan.sequences)


def _plan(counts: dict[int, int], capacity: int, groups: int, large: float) -> Plan:
    plan, left = Plan(capacity), dict(counts)
    if full := left.pop(capacity, 0):
        plan.put(capacity, plan.open(full)[0], full, 1, 0)
    lengths = sorted((n for n in left if n > large * capacity), reverse=True)
    total = sum(left[n] for n in lengths)
    # Groups of equal cardinality, longest pieces first; a length may straddle two groups.
    members: list[list[list[int]]] = []
    if total:
        at, share = 0, -(-total // groups)
        for n in lengths:
            count = left[n]
            while count:
                if at % share == 0:
                    members.append([])
                part = min(count, share - at % share)
                members[-1].append([n, part])
                at, count = at + part, count - part
        chosen = configurations(np.array([m[0][0] for m in members]),
                                np.array([sum(c for _, c in m) for m in members], dtype=float), capacity)
        for copies, times in chosen:
            if not times or not copies.any():
                continue
            stretches = [(*plan.open(times), 0)]
            for group in np.repeat(np.arange(len(copies)), copies):
                after = []
                for first, count, used in stretches:
                    while count and members[group]:
                        piece = members[group][0]
                        part = min(count, piece[1])
                        plan.put(piece[0], first, part, 1, used)
                        left[piece[0]] -= part
                        after.append((first, part, used + piece[0]))
                        first, count, piece[1] = first + part, count - part, piece[1] - part
                        if not piece[1]:
                            members[group].pop(0)
                    if count:
                        after.append((first, count, used))
                stretches = after
            for first, count, used in stretches:
                plan.leave(first, count, capacity - used)
    _best_fit(plan, left)
    return plan


def _best_fit(plan: Plan, left: dict[int, int]) -> None:
    """Put the pieces ``left`` where they leave the least room, longest first."""
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        count = left[length]
        rooms = [free for free in plan.room if free >= length]
        heapq.heapify(rooms)
        while count:
            if not rooms:
                fits = plan.capacity // length
                plan.leave(*plan.open(-(-count // fits)), plan.capacity)
                heapq.heappush(rooms, plan.capacity)
            free = rooms[0]
            if not plan.room.get(free):
                plan.room.pop(free, None)
                heapq.heappop(rooms)
                continue
            first, many = plan.room[free].pop()
            each = min(free // length, count)
            take = min(many, count // each)
            plan.put(length, first, take, each, plan.capacity - free)
            plan.leave(first, take, free - each * length)
            plan.leave(first + take, many - take, free)
            count -= take * each
            if many > take:
                heapq.heappush(rooms, free)
