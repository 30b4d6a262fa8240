"""Compile a set of regular expressions into one minimal deterministic automaton.

The expressions use literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{n,m}`` over ASCII. They are read into a nondeterministic automaton, made
deterministic by subset construction over classes of equal bytes, and minimised
by refining the partition of its states. The result is an array of transitions.
"""

from __future__ import annotations

from itertools import count

import numpy as np

CLASSES = {"d": "0123456789",
           "w": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"}


def parse(pattern: str):
    """The expression as a tree of ("set", bytes), ("all", parts), ("any", parts), ("repeat", part, n, m)."""
    at = 0

    def character() -> frozenset[int]:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return frozenset({ord(pattern[at - 1])})
        at += 1
        if pattern[at - 1] == "x":
            at += 2
            return frozenset({int(pattern[at - 2:at], 16)})
        return frozenset(map(ord, CLASSES.get(pattern[at - 1], pattern[at - 1])))

    def bracket() -> frozenset[int]:
        nonlocal at
        negated = pattern.startswith("^", at)
        at += negated
        found: set[int] = set()
        while pattern[at] != "]":
            first = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                first = frozenset(range(min(first), max(character()) + 1))
            found |= first
        at += 1
        return frozenset(range(128)) - found if negated else frozenset(found)

    def piece():
        nonlocal at
        if pattern[at] == "(":
            at += 3 if pattern.startswith("(?:", at) else 1
            part = choice()
            at += 1
        elif pattern[at] == "[":
            at += 1
            part = ("set", bracket())
        else:
            part = ("set", character())
        while at < len(pattern) and pattern[at] in "?*+{":
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(pattern[at], (0, 0))
            if pattern[at] == "{":
                least, comma, most = pattern[at + 1:pattern.index("}", at)].partition(",")
                low, high = int(least), int(most) if most else None if comma else int(least)
                at = pattern.index("}", at)
            at += 1
            part = ("repeat", part, low, high)
        return part

    def choice():
        nonlocal at
        options = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
            else:
                options[-1].append(piece())
        return ("any", [("all", parts) for parts in options])

    return choice()


def fold_case(tree):
    """The tree with every letter in both cases."""
    if tree[0] == "set":
        return "set", frozenset(ord(c) for b in tree[1] for c in {chr(b).lower(), chr(b).upper()})
    if tree[0] == "repeat":
        return "repeat", fold_case(tree[1]), *tree[2:]
    return tree[0], [fold_case(part) for part in tree[1]]


def backwards(tree):
    """The tree of the reversed expression."""
    if tree[0] == "set":
        return tree
    if tree[0] == "repeat":
        return "repeat", backwards(tree[1]), *tree[2:]
    parts = [backwards(part) for part in tree[1]]
    return tree[0], parts[::-1] if tree[0] == "all" else parts


class Nfa:
    """States with free steps and steps on sets of bytes."""

    def __init__(self):
        self.free: dict[int, set[int]] = {}
        self.steps: dict[int, tuple[frozenset[int], int]] = {}
        self.names = count()

    def state(self) -> int:
        self.free[new := next(self.names)] = set()
        return new

    def add(self, tree, start: int) -> int:
        """Build the tree from ``start`` and return where it ends."""
        if tree[0] == "set":
            before, end = self.state(), self.state()
            self.free[start].add(before)
            self.steps[before] = (tree[1], end)
            return end
        if tree[0] == "all":
            for part in tree[1]:
                start = self.add(part, start)
            return start
        end = self.state()
        if tree[0] == "any":
            for part in tree[1]:
                self.free[self.add(part, start)].add(end)
            return end
        _, part, low, high = tree
        for _ in range(low):
            start = self.add(part, start)
        if high is None:
            loop = self.state()
            self.free[start].add(loop)
            self.free[self.add(part, loop)].add(loop)
            start = loop
        for _ in range((high or low) - low):
            self.free[start].add(end)
            start = self.add(part, start)
        self.free[start].add(end)
        return end

    def reach(self, state: int) -> frozenset[int]:
        """The state and all that free steps lead to."""
        seen, todo = {state}, [state]
        while todo:
            todo += (fresh := self.free[todo.pop()] - seen)
            seen |= fresh
        return frozenset(seen)


def compile_search(trees: list) -> tuple[np.ndarray, np.ndarray]:
    """One automaton that reports, after every byte, which expressions end there.

    Returns ``transitions`` (a row of 256 next states per state; the search starts
    in state 0) and ``found`` (a mask per state with bit i set if expression i
    just ended). States that report something come after all others.
    """
    nfa = Nfa()
    begin = nfa.state()
    ends = {nfa.add(tree, begin): 1 << i for i, tree in enumerate(trees)}
    # Bytes that no set tells apart share a column until the end.
    told = [[b in chars for chars, _ in nfa.steps.values()] for b in range(256)]
    kinds = {key: kind for kind, key in enumerate(dict.fromkeys(map(tuple, told)))}
    kind_of = np.array([kinds[tuple(row)] for row in told])
    examples = [int(np.flatnonzero(kind_of == kind)[0]) for kind in range(len(kinds))]

    # What each state leads to with each kind of byte, free steps included.
    leads = {state: [nfa.reach(to) if example in chars else frozenset() for example in examples]
             for state, (chars, to) in nfa.steps.items()}
    initial = nfa.reach(begin)
    names, table, todo = {initial: 0}, [], [initial]
    for subset in todo:
        moves = [leads[state] for state in subset if state in leads]
        row = []
        for kind in range(len(examples)):
            # Every place in the text may begin an expression, so the start is always included.
            after = initial.union(*[move[kind] for move in moves])
            if after not in names:
                names[after] = len(names)
                todo.append(after)
            row.append(names[after])
        table.append(row)
    table = np.array(table)
    found = np.array([sum({ends[s] for s in subset if s in ends}) for subset in todo])

    # Minimise: states stay together while they report the same and lead to the same groups.
    group, groups = np.unique(found, return_inverse=True)[1], 0
    while groups != (groups := len(np.unique(group))):
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    order = np.unique(group, return_index=True)[1]
    order = order[np.lexsort((group[order] != group[0], found[order] > 0))]
    renamed = np.empty(groups, np.int64)
    renamed[group[order]] = np.arange(groups)
    return renamed[group[table[order]]][:, kind_of], found[order]
