"""Deterministic automata over bytes, compiled from small regular expressions.

Patterns may use literals, ``\\`` escapes, ``[...]`` sets with ranges, groups,
``|``, ``?``, ``*``, ``+`` and ``{m}``/``{m,}``/``{m,n}``.  Several patterns
compile into one automaton, which reads each byte once for all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|.", re.S)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; state 0 is the start.

    ``accepts[state]`` is a bit mask of the patterns that end in that state.
    ``dead`` is the state that can't lead to any match, or -1.
    """

    table: np.ndarray
    accepts: np.ndarray
    dead: int


def _byte(token: str) -> int:
    if token.startswith("\\x"):
        return int(token[2:], 16)
    return ord(token[-1])


def _members(token: str, any_case: bool) -> frozenset[int]:
    if token.startswith("["):
        parts = _TOKEN.findall(token[1:-1])
        found: set[int] = set()
        while parts:
            low = _byte(parts.pop(0))
            if len(parts) > 1 and parts[0] == "-":
                found |= set(range(low, _byte(parts[1]) + 1))
                del parts[:2]
            else:
                found.add(low)
    else:
        found = {_byte(token)}
    if any_case:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class _Threads:
    """The nondeterministic automaton: free moves and byte moves by state."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.by_byte: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.by_byte.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int, backwards: bool) -> int:
        """Lay ``node`` out from ``start``; returns the state where it ends."""
        kind, *rest = node
        if kind == "byte":
            end = self.state()
            self.by_byte[start] = (rest[0], end)
            return end
        if kind == "all":
            for part in reversed(rest[0]) if backwards else rest[0]:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for part in rest[0]:
                self.free[start].append(first := self.state())
                self.free[self.add(part, first, backwards)].append(end)
            return end
        part, least, most = rest
        for _ in range(least):
            start = self.add(part, start, backwards)
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least if most is not None else 1):
            self.free[start].append(first := self.state())
            start = self.add(part, first, backwards)
            self.free[start].append(end)
        if most is None:
            self.free[end].append(first)
        return end

    def reach(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _parse(tokens: list[str], any_case: bool) -> tuple:
    branches, parts = [], []
    while tokens and tokens[0] != ")":
        token = tokens.pop(0)
        if token == "|":
            branches.append(("all", parts))
            parts = []
        elif token == "(":
            parts.append(_parse(tokens, any_case))
            tokens.pop(0)
        elif token in ("?", "*", "+") or token.startswith("{"):
            bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token)
            if bounds is None:
                low, comma, high = token[1:-1].partition(",")
                bounds = (int(low), int(high) if high else None if comma else int(low))
            parts.append(("repeat", parts.pop(), *bounds))
        else:
            parts.append(("byte", _members(token, any_case)))
    return ("any", [*branches, ("all", parts)])


def compile_patterns(
    patterns: list[str], *, any_case: tuple[int, ...] = (), search: bool = False, backwards: bool = False
) -> Automaton:
    """One minimal automaton for all ``patterns`` (up to 31).

    ``search``: matches may start at any byte, and a match counts where it
    first ends.  ``backwards``: the automaton reads the matches from their
    end.  ``any_case``: positions of the patterns whose letters match in
    either case.
    """
    threads = _Threads()
    origin = threads.state()
    ends = {}
    for i, pattern in enumerate(patterns):
        threads.free[origin].append(first := threads.state())
        ends[threads.add(_parse(_TOKEN.findall(pattern), i in any_case), first, backwards)] = i

    start = threads.reach({origin})
    numbers, table, accepts, todo = {start: 0}, [], [], [start]
    for states in todo:
        accepts.append(sum(1 << ends[s] for s in states if s in ends))
        moves = [threads.by_byte[s] for s in states if threads.by_byte[s]]
        targets: dict[int, set[int]] = {}
        for members, target in moves:
            for b in members:
                targets.setdefault(b, set()).add(target)
        row, seen = [0] * 256, {}
        for b in range(256):
            key = frozenset(targets.get(b, ()))
            if key not in seen:
                after = threads.reach(set(key))
                after = after | start if search else after
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                seen[key] = numbers[after]
            row[b] = seen[key]
        table.append(row)
    return _minimal(np.array(table, dtype=np.int32), np.array(accepts, dtype=np.int64), frozenset(), numbers)


def _minimal(table: np.ndarray, accepts: np.ndarray, nothing: frozenset, numbers: dict) -> Automaton:
    """Merge states that no further bytes tell apart."""
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        keys = np.column_stack([groups, groups[table]])
        _, first, finer = np.unique(keys, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == groups.max() + 1:
            break
        groups = finer
    # The start state becomes state 0.
    order = np.argsort(np.where(finer[first] == finer[0], -1, np.arange(len(first))), kind="stable")
    renumber = np.argsort(order)
    dead = int(renumber[finer[numbers[nothing]]]) if nothing in numbers else -1
    return Automaton(renumber[finer[table[first[order]]]].astype(np.int32), accepts[first[order]], dead)
