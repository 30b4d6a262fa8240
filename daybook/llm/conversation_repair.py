"""Repair the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn, or empty. Every turn is kept, given another role or deleted, and
empty turns may be inserted. A dynamic program over the turns keeps the cheapest
edits that end in each of four states. The edits so far are nodes of a tree, so that
states share what they have in common; a node knows its ancestors 1, 2, 4, ... steps
up and a rolling hash of all its edits. Of equally cheap edits the alphabetically
first ones win, for which the hashes lead to the first difference; the letters
before it are compared too, so that equal hashes of different edits do no harm.

The turns of a conversation pass through one task as a stream, sorted by Spark.
What all states agree on is settled and written out on the way. Of settled turns the
task only keeps a digest each, to tell repeats, and the letter of the edit.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)

#: The state after keeping a turn, by the initial of its role and the state before.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
        ("a", USER): ASSISTANT}

#: The state after a turn with the role that fits, by the state before, and that role.
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = ("user", "user", "assistant", "user")

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

SOUND_PAIRS = {"su", "ua", "au"}

BLANK = " \t\n\v\f\r"

#: Turns between two looks at what is settled.
SETTLE_EVERY = 512

BASE, PRIME = 1_000_003, (1 << 61) - 1

#: No edits. A node holds its ancestors 1, 2, 4, ... steps up, its letter, depth and hash.
ROOT = ((), "", 0, 0)

AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def extended(node: tuple, letter: str) -> tuple:
    """The edits of ``node`` and one more."""
    ancestors, step = [node], 0
    while len(ancestors[step][0]) > step:
        ancestors.append(ancestors[step][0][step])
        step += 1
    return ancestors, letter, node[2] + 1, (node[3] * BASE + ord(letter)) % PRIME


def _cut_to(node: tuple, depth: int) -> tuple:
    while node[2] > depth:
        node = node[0][(node[2] - depth).bit_length() - 1]
    return node


def precedes(a: tuple, b: tuple) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` in the alphabet."""
    x, y = _cut_to(a, b[2]), _cut_to(b, a[2])
    letters = None
    if x[3] != y[3]:
        for step in reversed(range(len(x[0]))):
            if step < len(x[0]) and x[0][step][3] != y[0][step][3]:
                x, y = x[0][step], y[0][step]
        letters = x[1], y[1]
        x, y = x[0][0], y[0][0]
    while x is not y:
        if x[1] != y[1]:
            letters = x[1], y[1]
        x, y = x[0][0], y[0][0]
    return a[2] < b[2] if letters is None else letters[0] < letters[1]


def _letters(node: tuple, above: tuple) -> str:
    """The edits of ``node`` after those of its ancestor ``above``."""
    found = []
    while node is not above:
        found.append(node[1])
        node = node[0][0]
    return "".join(reversed(found))


def _offer(paths: list, state: int, cost: int, node: tuple, letter: str) -> None:
    """Let ``state`` be reached by one more edit if that is cheaper, or as cheap and first."""
    known = paths[state]
    if known is None or cost < known[0]:
        paths[state] = cost, extended(node, letter)
    elif cost == known[0]:
        new = extended(node, letter)
        if precedes(new, known[1]):
            paths[state] = cost, new


class Edits:
    """The cheapest edits of the turns so far, for each state they can end in."""

    def __init__(self):
        self.paths: list[tuple[int, tuple] | None] = [(0, ROOT), None, None, None]

    def _insert(self) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if self.paths[state]:
                cost, node = self.paths[state]
                _offer(self.paths, FITTING[state], cost + INSERT, node, "I")
        # An assistant's turn can be followed by all that may follow the other two, without
        # a system turn at most: such states cannot win any more once they cost too much.
        sound = self.paths[ASSISTANT][0]
        for state, advantage in ((START, DELETE), (SYSTEM, 0)):
            if self.paths[state] and self.paths[state][0] > sound + advantage:
                self.paths[state] = None

    def add(self, initial: str, useless: bool, truncated: bool) -> None:
        """Take in a turn; a useless one must be deleted."""
        self._insert()
        after: list[tuple[int, tuple] | None] = [None] * 4
        for state, path in enumerate(self.paths):
            if path:
                cost, node = path
                _offer(after, state, cost + DELETE, node, "D")
                if not useless:
                    cost += TRUNCATED * truncated
                    kept = KEPT.get((initial, state))
                    if kept is not None:
                        _offer(after, kept, cost, node, "K")
                    if kept != FITTING[state]:
                        _offer(after, FITTING[state], cost + REROLE, node, "R")
        self.paths = after

    def settled(self) -> str:
        """The first edits that all states share; they are dropped here."""
        live = [path[1] for path in self.paths if path]
        shared = live[0]
        for node in live[1:]:
            shared, node = _cut_to(shared, node[2]), _cut_to(node, shared[2])
            while shared is not node:
                step = max((s for s, up in enumerate(shared[0]) if up is not node[0][s]), default=0)
                shared, node = shared[0][step], node[0][step]
        done = _letters(shared, ROOT)
        for state, path in enumerate(self.paths):
            if path:
                node = ROOT
                for letter in _letters(path[1], shared):
                    node = extended(node, letter)
                self.paths[state] = path[0], node
        return done

    def finish(self) -> tuple[int, str]:
        """The cost of all edits, and those not yet settled."""
        self._insert()
        empty, sound = self.paths[START], self.paths[ASSISTANT]
        if empty and (empty[0] < sound[0] or (empty[0] == sound[0] and precedes(empty[1], sound[1]))):
            sound = empty
        return sound[0], _letters(sound[1], ROOT)


class Conversation:
    """One conversation: its faults, and its turns until their edits are settled."""

    def __init__(self, conv_id: int, write: Callable[[int, int, str, str, str], None]):
        self.conv_id, self.write = conv_id, write
        self.edits, self.state, self.place = Edits(), START, 0
        self.waiting: deque[tuple[str, str]] = deque()
        self.audit: list[str] = []
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before = None
        self.turns: tuple[int, int, int] | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            first, last, distinct = self.turns or (turn, None, 0)
            self.turns = first, turn, distinct + (turn != last)
        initial = role[:1]
        if self.before is not None and self.before + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.before = initial
        key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
        end = text.rstrip(BLANK)[-1:]
        blank = not end
        duplicate = not blank and key in self.seen
        truncated = not blank and not duplicate and end not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.edits.add(initial, blank or duplicate, truncated)
        self.waiting.append((role, text))
        if len(self.waiting) % SETTLE_EVERY == 0:
            self._apply(self.edits.settled())

    def _apply(self, letters: str) -> None:
        self.audit.append(letters)
        for edit in letters:
            role, text = (ROLES[self.state], "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                continue
            if edit == "R":
                role = ROLES[self.state]
            self.state = KEPT[role[:1], self.state]
            self.write(self.conv_id, self.place, edit, role, text)
            self.place += 1

    def finish(self) -> tuple:
        cost, letters = self.edits.finish()
        self._apply(letters)
        first, last, distinct = self.turns or (0, -1, 0)
        return (self.conv_id, last - first + 1 - distinct, self.blank, self.duplicate, self.truncated,
                self.illegal, cost, "".join(self.audit))


def repair_audit(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the
    last; the turns whose first fault is ``blank`` (no text), ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no full stop, question or exclamation mark at the end);
    ``illegal``, the neighbours whose roles do not follow each other; ``cost``; ``audit``, a
    letter for each edit: D(elete) costs 2, I(nsert) 5, K(eep) 0, R(erole) 1, and a truncated
    turn that stays 5; and ``repaired_sha256``, the digest of the repaired lines ``role:text``.

    Turns without a number come first, and equal numbers go by role and text. A null
    role or text counts as a space. Repeated rows are duplicates. Rows without
    ``conv_id`` are one conversation. An empty table has no conversations. Other columns do not matter.
    """
    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, lines = [], []
        digest = hashlib.sha256()

        def write(_, place, edit, role, text):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())

        for conversation in _repaired(batches, write):
            if conversation is None:
                yield _batch(done, AUDIT)
                done.clear()
            else:
                done.append((*conversation, digest.hexdigest()))
                digest = hashlib.sha256()
    return _in_order(conversations, conv_id, turn, role, text).mapInArrow(audits, AUDIT)


def repaired_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``place`` from 0, ``edit``, ``role`` and ``text``.

    Rows are read as by ``repair_audit``. Inserted turns have an empty text.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for conversation in _repaired(batches, lambda *row: done.append(row)):
            if conversation is None:
                yield _batch(done, TURNS)
                done.clear()
    return _in_order(conversations, conv_id, turn, role, text).mapInArrow(turns, TURNS)


def _in_order(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation in a row, in one partition."""
    return (conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch],
              write: Callable[[int, int, str, str, str], None]) -> Iterator[tuple | None]:
    """The figures of each conversation once all of it is written, and None after each batch."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current.finish()
                current = Conversation(conv_id, write)
            current.add(turn, role, text)
        yield None
    if current is not None:
        yield current.finish()
        yield None


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows) if rows else [[]] * len(names), types)],
        names=list(names))
