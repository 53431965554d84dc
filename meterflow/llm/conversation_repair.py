"""Repairs conversations whose turns are out of order, with the cheapest edits, and keeps an audit of them.

A repaired conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn.  Turns can be kept, given the other speaker, deleted or inserted.  Dynamic
programming reads the turns in order and holds the cheapest edits for each place in that pattern.  The
edits so far are a path in a tree, so that what two ways have in common is stored once.  If two ways
cost the same, the first letter in which they differ decides; a search over ancestors finds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a cut-off turn costs on top, unless it is deleted.
TRUNCATED_COST = 5

#: Places in the pattern: before all turns, and after one of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The place after the next user's or assistant's turn.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {USER: "u", ASSISTANT: "a"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

SPACES = " \t\n\x0b\x0c\r"
#: Edits that a tree holds before it is written down and started anew.
TREE_SIZE = 8192

_BASE, _PRIME = 1_000_003, (1 << 61) - 1

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class EditTree:
    """Strings of edits as nodes that add one letter to their parent.

    A string is looked up by its rolling hash, and parent and letter are compared too; so equal strings
    are one node.  ``up`` holds a node's ancestors 1, 2, 4, ... letters before it.
    """

    def __init__(self):
        self.letter, self.hash, self.depth, self.up = [""], [0], [0], [()]
        self.known: dict[int, list[int]] = {}

    def __len__(self) -> int:
        return len(self.letter)

    def extend(self, node: int, letter: str) -> int:
        """The string of a node and one more letter."""
        hashed = (self.hash[node] * _BASE + ord(letter)) % _PRIME
        alike = self.known.setdefault(hashed, [])
        for other in alike:
            if self.up[other][0] == node and self.letter[other] == letter:
                return other
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        alike.append(len(self.letter))
        self.letter.append(letter)
        self.hash.append(hashed)
        self.depth.append(self.depth[node] + 1)
        self.up.append(tuple(up))
        return alike[-1]

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        x, y = (self._lifted(node, self.depth[node] - min(self.depth[a], self.depth[b])) for node in (a, b))
        if x == y:  # one string starts with the other
            return self.depth[a] < self.depth[b]
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.up[x][k] != self.up[y][k]:
                x, y = self.up[x][k], self.up[y][k]
        return self.letter[x] < self.letter[y]

    def _lifted(self, node: int, letters: int) -> int:
        while letters:
            k = letters.bit_length() - 1
            node, letters = self.up[node][k], letters - (1 << k)
        return node

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


class Repair:
    """One conversation, read turn by turn; memory does not depend on the length of its texts.

    ``ways`` has for each place in the pattern the cheapest cost, the edits as a node, and the running
    digest of the repaired text.
    """

    def __init__(self):
        self.tree, self.written = EditTree(), {}
        self.ways = {START: (0, 0, hashlib.sha256())}
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.turns, self.before = 0, None

    def _offer(self, ways: dict, place: int, cost: int, node: int, letter: str, digest, *line: bytes) -> bool:
        """Takes a way to a place if it is the best so far; ``line`` is what it adds to the repaired text."""
        old = ways.get(place)
        if old and old[0] < cost:
            return False
        node = self.tree.extend(node, letter)
        if old and old[0] == cost and not self.tree.less(node, old[1]):
            return False
        ways[place] = (cost, node, digest, line)
        return True

    def _insert(self) -> None:
        """Adds the ways that insert turns at this point."""
        todo = list(self.ways)
        while todo:
            place = todo.pop()
            cost, node, digest = self.ways[place]
            after, found = FOLLOWS[place], dict(self.ways)
            if self._offer(found, after, cost + COSTS[INSERT], node, INSERT, digest, _label(place, ROLES[after])):
                self.ways[after] = _hashed(found[after])
                todo.append(after)

    def take(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """The next turn; ``repeated`` if an earlier one has the same role and text."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL_NEIGHBOURS
        self.before = initial
        end = text.rstrip(SPACES)[-1:]
        blank, truncated = not end, bool(end) and end not in ".!?" and not repeated
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        self._insert()
        ways: dict = {}
        for place, (cost, node, digest) in self.ways.items():
            self._offer(ways, place, cost + COSTS[DELETE], node, DELETE, digest)
        if not (blank or repeated):
            extra, data = TRUNCATED_COST * truncated, text.encode()
            for place, (cost, node, digest) in self.ways.items():
                after = FOLLOWS[place]
                if initial == "s" and place == START:
                    self._offer(ways, SYSTEM, cost + extra, node, KEEP, digest, _label(place, role), data)
                if initial == INITIALS[after]:
                    self._offer(ways, after, cost + extra, node, KEEP, digest, _label(place, role), data)
                else:
                    self._offer(ways, after, cost + COSTS[REROLE] + extra, node, REROLE, digest, _label(place, ROLES[after]), data)
        self.ways = {place: _hashed(way) for place, way in ways.items()}
        if len(self.tree) > TREE_SIZE:
            self._write_down()

    def _write_down(self) -> None:
        """Starts a new tree, in which each way's edits so far are one letter, in their order.

        All ways have edited the same turns, so that none of their strings starts with another.
        """
        order = sorted(self.ways, key=cmp_to_key(lambda p, q: -1 if self.tree.less(self.ways[p][1], self.ways[q][1]) else 1))
        written = {chr(k): self._audit(self.ways[place][1]) for k, place in enumerate(order)}
        self.tree, self.written = EditTree(), written
        self.ways = {place: (self.ways[place][0], self.tree.extend(0, chr(k)), self.ways[place][2]) for k, place in enumerate(order)}

    def _audit(self, node: int) -> tuple:
        """The edits of a way, as a chain of (earlier edits, string)."""
        text = self.tree.text(node)
        return (self.written[text[0]], text[1:]) if text[:1] in self.written else (None, text)

    def result(self) -> tuple:
        self._insert()
        ends = [self.ways[place] for place in (START, ASSISTANT) if place in self.ways]
        cost, node, digest = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and self.tree.less(other[1], node):
                cost, node, digest = other
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        parts, audit = [], self._audit(node)
        while audit:
            audit, part = audit
            parts.append(part)
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(reversed(parts)), digest.hexdigest()


def _label(place: int, role: str) -> bytes:
    """How the line of a turn starts that follows a place."""
    return (b"" if place == START else b"\n") + role.encode() + b":"


def _hashed(way: tuple) -> tuple:
    cost, node, digest, line = way
    if line:
        digest = digest.copy()
        for part in line:
            digest.update(part)
    return cost, node, digest


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    return turns.sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def audit_conversations(turns: DataFrame, *, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and a digest of the repaired text.

    ``turns`` has conv_id, turn (a number), role and text.  Turns are read by number, null first; turns with
    one number by role and text.  A null role or text is read as a space, and a null conv_id is a conversation too.

    gaps: numbers missing between the first and the last turn.  A turn's first fault counts: blank, duplicate (role
    and text of an earlier turn) or truncated (no ``.``, ``!`` or ``?`` at its end).  illegal: neighbours that no
    conversation has.  audit: K (kept), R (other speaker), D (deleted) and I (inserted, without text), the first by
    alphabet among the cheapest.  Blank and duplicate turns are always deleted.  repaired_sha256: of the lines
    ``role:text`` of the repaired conversation.  With ``ids``, its conversations have a row even if no turn
    is left.  Other columns are not read.

    One task reads a conversation, as a stream, because the digest of a text can only be worked out in order.
    """
    rows = _plain(turns).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = _in_order(rows.withColumn("repeated", F.row_number().over(same) > 1))

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(column.split()[0] for column in RESULT.split(", "))]
        now, repair = None, None
        for batch in batches:
            done = []
            keys = batch.column(0)
            for key, *turn in zip(keys.to_pylist(), *(column.to_pylist() for column in batch.columns[1:])):
                if repair is None or key != now:
                    if repair:
                        done.append((now, *repair.result()))
                    now, repair = key, Repair()
                repair.take(*turn)
            if done:
                yield _batch(done, keys.type, names)
        if repair:
            yield _batch([(now, *repair.result())], keys.type, names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    found = rows.mapInArrow(audited, f"conv_id {kind}, {RESULT}")
    if ids is None:
        return found
    nothing = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    ids = ids.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *nothing, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _batch(rows: list[tuple], key: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), turn, role and text.

    ``audits`` is the result of ``audit_conversations`` for the same turns.  An inserted turn has a null
    number and an empty text.
    """
    audits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = audits.union(_plain(turns).withColumn("kind", F.lit(1))).repartition("conv_id")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, n = "", 0, START, 0
        for batch in batches:
            out: list[tuple] = []

            def add(key, turn: int | None, role: str, text: str) -> None:
                nonlocal n
                out.append((key, n, turn, role, text))
                n += 1

            def inserts(key) -> None:
                nonlocal at, place
                while edits[at : at + 1] == INSERT:
                    at, place = at + 1, FOLLOWS[place]
                    add(key, None, ROLES[place], "")

            for key, turn, role, text, kind in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == 0:
                    edits, at, place, n = text, 0, START, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        place = SYSTEM if edit == KEEP and role[:1] == "s" else FOLLOWS[place]
                        add(key, turn, ROLES[place] if edit == REROLE else role, text)
                inserts(key)
            kinds = [batch.column(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], t) for k, t in enumerate(kinds)], ["conv_id", "place", "turn", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(both, "kind").mapInArrow(repaired, f"conv_id {kind}, place long, turn long, role string, text string")
