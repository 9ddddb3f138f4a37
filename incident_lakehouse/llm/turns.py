"""Repair the structure of conversations with the cheapest edits, and keep an audit of them.

A good conversation is empty, or has an optional system turn and then turns of a
user and an assistant in alternation, the assistant's last.  Each turn is kept,
given another role or deleted, and turns without text may be put in.  A dynamic
program goes over the turns with one state for each place in this order.

The audit of a state, one letter an edit, is a linked list that shares its start
with the audits it grew from.  A node links to its ancestors 1, 2, 4, ... places
before it, as far as these numbers divide its depth, and has a rolling hash of
its whole audit.  Two audits of equal cost are compared by a search for their
longest common prefix.  Nodes with equal hashes are taken for equal only if they
are the same node; otherwise the audits are read out.

Turns come sorted from Spark and pass through a task one by one.  Each state has
a digest of the text repaired so far, so no conversation's text is held.  What the
audits of all states share is written out from time to time and its nodes are
let go; where they share little, a turn takes up to half a kilobyte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
CLOSING = ".!?"
#: Costs of the edits K (keep), R (another role), D (delete) and I (insert), and of leaving a truncated turn in.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: in each state, by a role's initial, the next state.  The states are the last role's initial.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
GOOD_ENDS = ("", "a")
#: Initials of neighbouring turns that are in order.
IN_ORDER = ("su", "ua", "au")
BASE, MODULUS = 0x9E3779B97F4A7C15, (1 << 61) - 1
SETTLED_EVERY = 256

REPAIRED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """The last edit of an audit, linked to those before it.  An audit's first node stands for no edit."""

    __slots__ = ("letter", "depth", "hash", "before")

    def __init__(self, letter: str = "", parent: Edit | None = None):
        self.letter = letter
        self.before: list[Edit] = []
        if parent is None:
            self.depth = self.hash = 0
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * BASE + ord(letter)) % MODULUS
        self.before.append(parent)
        while self.depth >> len(self.before) << len(self.before) == self.depth:
            half = self.before[-1]
            self.before.append(half.before[len(self.before) - 1])

    def at(self, depth: int) -> Edit:
        """The ancestor at a depth."""
        node = self
        while node.depth > depth:
            node = node.before[min(len(node.before), (node.depth - depth).bit_length()) - 1]
        return node

    def letters(self) -> str:
        """The audit since its first node."""
        found, node = [], self
        while node.before:
            found.append(node.letter)
            node = node.before[0]
        return "".join(reversed(found))


def parted(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first nodes in which two audits differ; the same node twice if the shorter one starts the longer."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    if a.hash == b.hash:
        return a, b
    while True:  # go back as far as the audits still differ
        apart = next((k for k in range(len(a.before) - 1, -1, -1) if a.before[k].hash != b.before[k].hash), None)
        if apart is None:
            return a, b
        a, b = a.before[apart], b.before[apart]


def less(a: Edit, b: Edit) -> bool:
    """Whether an audit comes before another in ASCII order."""
    x, y = parted(a, b)
    same = x is y or bool(x.before) and x.before[0] is y.before[0]
    if not same:  # equal hashes of different audits, or of equal ones that grew apart
        return a.letters() < b.letters()
    return x.letter < y.letter if x is not y else a.depth < b.depth


@dataclass
class Way:
    """The best way to a state: its cost, audit and a digest of the repaired text."""

    cost: int
    edits: Edit
    text: hashlib._Hash
    empty: bool = True

    def more(self, letter: str, cost: int, turn: str | None = None) -> Way:
        """This way with one more edit, and with the turn that it leaves."""
        text = self.text
        if turn is not None:
            text = text.copy()
            text.update((turn if self.empty else "\n" + turn).encode("utf-8", "surrogatepass"))
        return Way(self.cost + cost, Edit(letter, self.edits), text, self.empty and turn is None)

    def beats(self, other: Way | None) -> bool:
        return other is None or self.cost < other.cost or self.cost == other.cost and less(self.edits, other.edits)


@dataclass
class Repair:
    """The repair of one conversation, fed turn by turn."""

    ways: dict[str, Way] = field(default_factory=lambda: {"": Way(0, Edit(), hashlib.sha256())})
    settled: list[str] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    numbers: int = 0
    first: int | None = None
    last: int | None = None
    initial: str | None = None
    turns: int = 0

    def __post_init__(self):
        self.ways = self.inserted(self.ways)

    def add(self, number: int | None, role: str | None, text: str | None) -> None:
        """Take the next turn; turns come by number, those without one first."""
        role, text = role or "", text or ""
        if number is not None and number != self.last:
            self.numbers += 1
            self.first, self.last = number if self.first is None else self.first, number
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in IN_ORDER
        self.initial = initial
        fault = self.fault(role, text)
        if fault:
            self.faults[fault] += 1
        self.ways = self.inserted(self.edited(role, text, fault))
        self.turns += 1
        if self.turns % SETTLED_EVERY == 0:
            self.settle()

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn."""
        inner = text.rstrip(SPACES)
        if not inner:
            return "blank"
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest in self.seen:
            return "duplicate"
        self.seen.add(digest)
        return None if inner[-1] in CLOSING else "truncated"

    def edited(self, role: str, text: str, fault: str | None) -> dict[str, Way]:
        """The best way to each state after the turn is kept, given another role or deleted."""
        ways: dict[str, Way] = {}
        left = CUT_OFF if fault == "truncated" else 0
        for state, way in self.ways.items():
            choices = [(state, "D", DELETE, None)]
            if fault not in ("blank", "duplicate"):
                kept = NEXT[state].get(role[:1])
                if kept:
                    choices.append((kept, "K", KEEP + left, f"{role}:{text}"))
                choices += [(to, "R", RENAME + left, f"{ROLES[to]}:{text}") for to in NEXT[state] if to in ROLES and to != kept]
            for to, letter, cost, turn in choices:
                if to not in ways or way.cost + cost <= ways[to].cost:
                    new = way.more(letter, cost, turn)
                    if new.beats(ways.get(to)):
                        ways[to] = new
        return ways

    def inserted(self, ways: dict[str, Way]) -> dict[str, Way]:
        """Ways that get better by turns put in; cheaper ones are followed first, so each state is left once."""
        waiting = set(ways)
        while waiting:
            state = min(waiting, key=lambda s: ways[s].cost)
            waiting.remove(state)
            for to in NEXT[state]:
                if to in ROLES and (to not in ways or ways[state].cost + INSERT <= ways[to].cost):
                    new = ways[state].more("I", INSERT, f"{ROLES[to]}:")
                    if new.beats(ways.get(to)):
                        ways[to] = new
                        waiting.add(to)
        return ways

    def settle(self) -> None:
        """Write out the start that all audits share, and begin new lists after it."""
        ways = list(self.ways.values())
        shared = ways[0].edits
        for way in ways[1:]:
            depth = min(shared.depth, way.edits.depth)
            low, high = 0, depth  # the deepest node that both have
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if shared.at(middle) is way.edits.at(middle) else (low, middle - 1)
            shared = shared.at(low)
        if max(way.edits.depth for way in ways) - shared.depth > SETTLED_EVERY:
            return
        self.settled.append(shared.letters())
        tails = [way.edits.letters()[shared.depth:] for way in ways]
        nodes = {"": Edit()}
        for way, tail in zip(ways, tails):
            for end in range(1, len(tail) + 1):
                if tail[:end] not in nodes:
                    nodes[tail[:end]] = Edit(tail[end - 1], nodes[tail[: end - 1]])
            way.edits = nodes[tail]

    def row(self) -> tuple:
        """The counts, the cost, the audit and the digest of the repaired text."""
        best = None
        for state in GOOD_ENDS:
            if state in self.ways and self.ways[state].beats(best):
                best = self.ways[state]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, best.cost, "".join(self.settled) + best.edits.letters(), best.text.hexdigest()


def _repaired(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPAIRED.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    now, repair, done = None, None, []
    for batch in rows:
        for conversation, number, role, text in zip(*(batch.column(i) for i in range(4))):
            key = conversation.as_py()
            if repair is None or key != now:
                if repair:
                    done.append((now, *repair.row()))
                now, repair = key, Repair()
            repair.add(number.as_py(), role.as_py(), text.as_py())
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done = []
    if repair:
        yield pa.record_batch([pa.array([x], t) for x, t in zip((now, *repair.row()), types)], names)


def repair(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of each conversation of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by number (null first), those of equal number by role and text.
    A turn's first fault counts: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no full stop, ``!`` or ``?`` at its end); nulls read as
    empty.  ``gaps`` counts missing numbers, ``illegal`` neighbours in a wrong order.
    ``audit`` has the edits' initials and of equally cheap ones is the least in
    ASCII order; ``repaired_sha256`` is the digest of the repaired lines ``role:text``.
    Rows without ``conv_id`` make up one conversation.
    """
    sorted_turns = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
                    .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return sorted_turns.mapInArrow(_repaired, REPAIRED)
