"""Regular expressions over bytes compiled into minimal deterministic automata.

Supports what secret rules need: bytes, ``.``, ``\\`` escapes of one byte, [sets] with
ranges and negation, (groups|with|alternatives), and the repeats ? * + {n}.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

_TOKEN = re.compile(r"\[\^?\]?[^\]]*\]|\\x[0-9a-fA-F]{2}|\\.|\{\d+\}|.", re.S)
ANY = frozenset(range(256))


def _byte_set(token: str) -> frozenset[int]:
    """The bytes that a set, an escape or a plain character stands for."""
    if token == ".":
        return ANY - {10}
    pattern = re.compile((token if len(token) > 1 else re.escape(token)).encode("latin-1"), re.S)
    return frozenset(b for b in range(256) if pattern.fullmatch(bytes([b])))


class Graph:
    """States with byte edges and empty edges, built piece by piece."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, start: int) -> int:
        """Append a pattern after ``start``; returns the state in which it has matched."""
        tokens = _TOKEN.findall(pattern)[::-1]
        end = self._alternatives(tokens, start)
        if tokens:
            raise ValueError(f"unbalanced bracket in {pattern}")
        return end

    def _alternatives(self, tokens: list[str], start: int) -> int:
        end = self.state()
        while True:
            first = self.state()
            self.empty[start].append(first)
            self.empty[self._sequence(tokens, first)].append(end)
            if not tokens or tokens[-1] != "|":
                return end
            tokens.pop()

    def _sequence(self, tokens: list[str], at: int) -> int:
        while tokens and tokens[-1] not in "|)":
            # A repeated part is built again for each repeat, from the same tokens.
            part = self._part(tokens)
            repeat = tokens.pop() if tokens and re.fullmatch(r"[?*+]|\{\d+\}", tokens[-1]) else "{1}"
            for _ in range(int(repeat[1:-1]) if repeat[0] == "{" else 1):
                # A state of its own, so that going back to repeat this part doesn't repeat the one before.
                before = self.state()
                self.empty[at].append(before)
                at = self._one(part, before)
            if repeat in ("?", "*"):
                self.empty[before].append(at)
            if repeat in ("*", "+"):
                self.empty[at].append(before)
        return at

    def _part(self, tokens: list[str]) -> list[str]:
        part = [tokens.pop()]
        depth = part[0] == "("
        while depth:
            part.append(tokens.pop())
            depth += {"(": 1, ")": -1}.get(part[-1], 0)
        return part

    def _one(self, part: list[str], at: int) -> int:
        if part[0] == "(":
            inner = part[-2:0:-1]
            first = self.state()
            self.empty[at].append(first)
            return self._alternatives(inner, first)
        first, end = self.state(), self.state()
        self.empty[at].append(first)
        self.edges[first].append((_byte_set(part[0]), end))
        return end

    def follow(self, states: Iterable[int], byte: int) -> list[int]:
        """Where the byte leads from any of the states, before empty edges."""
        return [target for s in states for accepted, target in self.edges[s] if byte in accepted]

    def backwards(self) -> Graph:
        """The graph with every edge turned round."""
        turned = Graph()
        for _ in self.edges:
            turned.state()
        for s, edges in enumerate(self.edges):
            for accepted, target in edges:
                turned.edges[target].append((accepted, s))
            for target in self.empty[s]:
                turned.empty[target].append(s)
        return turned

    def reached(self, states: Iterable[int]) -> frozenset[int]:
        """The states and all that empty edges lead to."""
        found, waiting = set(states), list(states)
        while waiting:
            new = [s for s in self.empty[waiting.pop()] if s not in found]
            found.update(new)
            waiting += new
        return frozenset(found)


class Automaton(NamedTuple):
    """``table`` gives the next state per state and byte, ``ends`` the numbers of the patterns that match up to a state.

    State 0 is the start. Equal ``ends`` are one object.
    """

    table: list[tuple[int, ...]]
    ends: list[tuple[int, ...]]


def _minimal(begin: Hashable, step: Callable, matched: Callable, alike: Callable) -> Automaton:
    """The automaton of all places that ``step(place, byte)`` reaches; places that no continuation tells apart are one state.

    ``matched(place)`` gives the patterns that match there; bytes with equal ``alike(byte)`` lead to the same places.
    """
    groups: dict[Hashable, int] = {}
    classes = [groups.setdefault(alike(b), len(groups)) for b in range(256)]
    samples = [classes.index(k) for k in range(len(groups))]
    numbers, places, rows = {begin: 0}, [begin], []
    for place in places:
        row = []
        for byte in samples:
            following = step(place, byte)
            if following not in numbers:
                numbers[following] = len(places)
                places.append(following)
            row.append(numbers[following])
        rows.append(row)
    ends = [matched(place) for place in places]
    block = _merged(rows, ends)
    first = {b: state for state, b in reversed(list(enumerate(block)))}
    one: dict[tuple[int, ...], tuple[int, ...]] = {}
    table = [tuple(block[rows[first[b]][c]] for c in classes) for b in range(len(first))]
    return Automaton(table, [one.setdefault(ends[first[b]], ends[first[b]]) for b in range(len(first))])


def _subsets(graph: Graph, begin: frozenset[int], end: int, step: Callable) -> Automaton:
    """Subset construction: the sets of states in which a graph may be are the places."""
    sets = {accepted for edges in graph.edges for accepted, _ in edges}
    return _minimal(begin, step, lambda places: (0,) if end in places else (), lambda byte: tuple(byte in s for s in sets))


def _compile_rule(pattern: str) -> Automaton:
    graph = Graph()
    start = graph.state()
    end = graph.add(pattern, start)
    begin = graph.reached([start])

    def step(places: frozenset[int], byte: int) -> frozenset[int]:
        targets = graph.follow(places, byte)
        if end in places and not targets:
            # The match is over, and the next may begin with this byte.
            targets = graph.follow(begin, byte)
        longer = [t for t in targets if end in graph.reached([t])]
        return graph.reached(longer) if longer else graph.reached(targets) | begin

    return _subsets(graph, begin, end, step)


def compile_rules(patterns: list[str]) -> Automaton:
    """One automaton that follows the matches of all patterns, leftmost and not overlapping within a pattern.

    A match may begin anywhere. ``ends`` holds a pattern from the first byte with which
    its match could end up to the last. Until then the pattern begins no other match.
    Each pattern has to end in a run: once it has matched, every further byte either
    makes the match longer or ends it.
    """
    rules = [_compile_rule(pattern) for pattern in patterns]

    def step(states: tuple[int, ...], byte: int) -> tuple[int, ...]:
        return tuple([rule.table[state][byte] for rule, state in zip(rules, states)])

    def matched(states: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(number for number, state in enumerate(states) if rules[number].ends[state])

    return _minimal((0,) * len(rules), step, matched, lambda byte: tuple(row[byte] for rule in rules for row in rule.table))


def compile_backwards(pattern: str) -> Automaton:
    """An automaton that reads a match of the pattern from its last byte to its first."""
    graph = Graph()
    start = graph.state()
    end = graph.add(pattern, start)
    turned = graph.backwards()
    return _subsets(turned, turned.reached([end]), start, lambda places, byte: turned.reached(turned.follow(places, byte)))


def _merged(rows: list[list[int]], ends: list[tuple[int, ...]]) -> list[int]:
    """Block of each state after splitting blocks until their states agree on all transitions; state 0 is in block 0."""
    keys: list = ends
    n_blocks = 0
    while True:
        found: dict = {}
        block = [found.setdefault(key, len(found)) for key in keys]
        if len(found) == n_blocks:
            return block
        n_blocks = len(found)
        keys = [(block[s], *[block[t] for t in row]) for s, row in enumerate(rows)]
