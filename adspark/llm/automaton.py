"""Regular expressions over bytes, compiled to minimal deterministic automata.

Supported syntax: literals, ``\\xHH`` and escaped punctuation, ``[...]`` classes
with ranges and negation, ``( | )`` groups, and ``? * + {m} {m,} {m,n}``.  A
match is the longest one from its start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Fragments:
    """Thompson construction: numbered states with byte moves and empty moves."""

    def __init__(self):
        self.moves: list[tuple[frozenset, int] | None] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.empty.append([])
        return len(self.moves) - 1

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for t in self.empty[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(seen)


class _Parser:
    def __init__(self, pattern: str, nfa: _Fragments):
        self.text, self.at, self.nfa = pattern, 0, nfa

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple[int, int]:
        branches = [self.sequence()]
        while self.peek() == "|":
            self.take()
            branches.append(self.sequence())
        start, end = self.nfa.state(), self.nfa.state()
        for a, b in branches:
            self.nfa.empty[start].append(a)
            self.nfa.empty[b].append(end)
        return start, end

    def sequence(self) -> tuple[int, int]:
        start = end = self.nfa.state()
        while self.peek() not in ("", "|", ")"):
            item_at = self.at
            a, b = self.item()
            low, high = self.repeat()
            item_end = self.at
            copies = [(a, b)]
            while len(copies) < max(low, high or 0, 1):
                self.at = item_at
                copies.append(self.item())
            self.at = item_end
            if high is None:
                self.nfa.empty[copies[-1][1]].append(copies[-1][0])
            after = self.nfa.state()
            for n, (a, b) in enumerate(copies):
                if n >= low:
                    self.nfa.empty[end].append(after)
                self.nfa.empty[end].append(a)
                end = b
            self.nfa.empty[end].append(after)
            end = after
        return start, end

    def repeat(self) -> tuple[int, int | None]:
        c = self.peek()
        if c and c in "?*+":
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[c]
        if c != "{":
            return 1, 1
        low, comma, high = self.text[self.at + 1:self.text.index("}", self.at)].partition(",")
        self.at = self.text.index("}", self.at) + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def item(self) -> tuple[int, int]:
        if self.peek() == "(":
            self.take()
            inner = self.choice()
            self.take()
            return inner
        allowed = self.byte_class() if self.peek() == "[" else frozenset([self.byte()])
        start, end = self.nfa.state(), self.nfa.state()
        self.nfa.moves[start] = (allowed, end)
        return start, end

    def byte(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        if ord(c) > 127:
            raise ValueError("patterns are ASCII; write other bytes as \\xHH")
        return ord(c)

    def byte_class(self) -> frozenset:
        self.take()
        negate = self.peek() == "^"
        self.at += negate
        allowed: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte()
            allowed.update(range(low, high + 1))
        self.take()
        return frozenset(range(256)) - allowed if negate else frozenset(allowed)


@dataclass(frozen=True)
class Automaton:
    """`table[state, byte]` is the next state, `accepts[state]` has bit r set when pattern r ends there.

    State 0 is the start.  In a searching automaton state 0 also means that no
    match is under way; in an anchored one `dead` is the state without a future.
    """

    table: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_patterns(patterns: list[str], search: bool) -> Automaton:
    """One automaton for all patterns; with `search` a match may start at every byte."""
    nfa = _Fragments()
    starts, ends = [], {}
    for number, pattern in enumerate(patterns):
        parser = _Parser(pattern, nfa)
        start, end = parser.choice()
        if parser.at != len(pattern):
            raise ValueError(f"unbalanced parenthesis in {pattern!r}")
        starts.append(start)
        ends[end] = 1 << number
    first = nfa.closure(starts)
    # Bytes that every move treats alike share a column while the subsets are built.
    sets = {m[0] for m in nfa.moves if m}
    signature = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {s: signature.index(s) for s in dict.fromkeys(signature)}
    subsets, order, rows = {first: 0}, [first], []
    for subset in order:
        row = {}
        for kind, example in kinds.items():
            reached = {m[1] for s in subset if (m := nfa.moves[s]) and example in m[0]}
            target = nfa.closure(reached) | (first if search else frozenset())
            if target not in subsets:
                subsets[target] = len(order)
                order.append(target)
            row[kind] = subsets[target]
        rows.append([row[s] for s in signature])
    table = np.array(rows, np.int64)
    accepts = np.array([sum(ends.get(s, 0) for s in subset) for subset in order], np.int64)
    # Minimisation: states stay together while they accept alike and move to the same groups.
    group = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    # Number the groups by first appearance, so that the start is state 0.
    _, example = np.unique(group, return_index=True)
    ranks = np.empty(len(example), np.int64)
    ranks[np.argsort(example)] = np.arange(len(example))
    example = np.sort(example)
    small = ranks[group[table[example]]]
    dead = -1 if frozenset() not in subsets else int(ranks[group[subsets[frozenset()]]])
    return Automaton(small.astype(np.uint16), accepts[example], dead)
