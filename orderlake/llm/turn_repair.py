"""Repairing the structure of conversations with the fewest and smallest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. Turns may
be kept, given another role, deleted or inserted, each at a cost. A Viterbi search over the last role finds
the cheapest edits; of equally cheap ones the first in alphabetical order is taken.

The search reads turns as a stream. Its surviving paths, one per last role, form a tree of back pointers.
Branches that nothing refers to are dropped. As soon as all survivors descend from one edit, everything up
to it is final, is given out and forgotten, so memory is bounded by what is still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.batches import in_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: Faults of a turn; one that has several counts as the first.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: The role that must follow each last role; "" stands before the first turn.
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
LEGAL_PAIRS = ("su", "ua", "au")


class Edit:
    """A node of the tree: an edit, the turn it leaves (none for a deletion), and what follows it."""

    __slots__ = ("parent", "kind", "turn", "depth", "cost", "followers")

    def __init__(self, parent: Edit | None, kind: str, turn: tuple[str, str] | None, cost: int):
        self.parent, self.kind, self.turn, self.cost = parent, kind, turn, cost
        self.depth = parent.depth + 1 if parent else 0
        self.followers: list[Edit | str] = []


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the path to ``a`` is cheaper than that to ``b``, or as cheap and earlier in the alphabet.

    Only what comes after the last common edit is compared. Of equally cheap paths through the same turns to
    the same role none starts with the other, so what follows later can't change the answer.
    """
    if a.cost != b.cost:
        return a.cost < b.cost
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.parent
        else:
            right.append(b.kind)
            b = b.parent
    return left[::-1] < right[::-1]


class TurnRepair:
    """The search over one conversation."""

    def __init__(self):
        self.final = Edit(None, "", None, 0)
        self.survivors: dict[str, Edit] = {}
        self._keep({"": self.final})

    def _keep(self, best: dict[str, Edit]) -> None:
        """Make ``best`` the survivors, after trying insertions, and drop the branches they leave behind."""
        last = [r for r in best]
        while last:  # an insertion may call for another
            role = last.pop()
            new = NEXT_ROLE[role]
            inserted = Edit(best[role], INSERT, (new, ""), best[role].cost + COST[INSERT])
            if new[0] not in best or precedes(inserted, best[new[0]]):
                best[new[0]] = inserted
                last.append(new[0])
        # After an assistant turn all can follow that can at the start or after a system turn, but for
        # keeping a system turn, which deletion replaces.
        for role, spare in (("", COST[DELETE]), ("s", 0)):
            if role in best and best[role].cost > best["a"].cost + spare:
                del best[role]
        for role, edit in best.items():
            edit.followers.append(role)
            while edit.parent and edit not in edit.parent.followers:
                edit.parent.followers.append(edit)
                edit = edit.parent
        for role, edit in self.survivors.items():
            edit.followers.remove(role)
            while not edit.followers and edit is not self.final:
                edit.parent.followers.remove(edit)
                edit = edit.parent
        self.survivors = best

    def add(self, role: str, text: str, fault: int) -> Iterator[Edit]:
        """Read the next turn; returns the edits that have become final."""
        best: dict[str, Edit] = {}

        def offer(last: str, edit: Edit) -> None:
            if last not in best or precedes(edit, best[last]):
                best[last] = edit

        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for last, edit in self.survivors.items():
            offer(last, Edit(edit, DELETE, None, edit.cost + COST[DELETE]))
            if fault not in (BLANK, DUPLICATE):
                new = NEXT_ROLE[last]
                offer(new[0], Edit(edit, REROLE, (new, text), edit.cost + COST[REROLE] + extra))
                if role[:1] == new[0] or (role[:1] == "s" and last == ""):
                    offer(role[0], Edit(edit, KEEP, (role, text), edit.cost + extra))
        self._keep(best)
        return self._settled()

    def _settled(self) -> Iterator[Edit]:
        while len(self.final.followers) == 1 and isinstance(self.final.followers[0], Edit):
            self.final = self.final.followers[0]
            self.final.parent = None
            yield self.final

    def finish(self) -> Iterator[Edit]:
        """The remaining edits. A conversation ends with an assistant turn or has none."""
        edit = self.survivors["a"]
        if "" in self.survivors and precedes(self.survivors[""], edit):
            edit = self.survivors[""]
        rest = []
        while edit is not self.final:
            rest.append(edit)
            edit = edit.parent
        return reversed(rest)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each conversation's rows together and by turn (nulls first).

    A null role or text is one space. Rows of one turn go by role and text. One shuffle brings conversations
    together; sorting, which can spill, does the rest.
    """
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = conversations.select("conv_id", F.col("turn").cast("long"), space("role"), space("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = rows.withColumn("seen", seen).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "seen").select("conv_id", "turn", "role", "text", "fault")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each ``conv_id`` with its rows as a stream."""
    rows = (row for batch in in_slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _all_edits(turns: Iterable[tuple]) -> Iterator[Edit]:
    search = TurnRepair()
    for _, _, role, text, fault in turns:
        yield from search.add(role, text, fault)
    yield from search.finish()


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the edits of every conversation, in order.

    Without those of kind ``D``, whose role and text are null, they are the repaired conversation.
    ``conversations`` has ``conv_id, turn, role, text``.
    """
    schema = StructType.fromDDL("conv_id long, position long, edit string, role string, text string")

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, enumerate(_all_edits(turns))) for conv_id, turns in _conversations(batches))
        rows = ((conv_id, position, e.kind, *(e.turn or (None, None))) for conv_id, numbered in found for position, e in numbered)
        return _in_batches(rows, to_arrow_schema(schema))

    return ordered_turns(conversations).mapInArrow(edits, schema)


def audit(conv_id: int, turns: Iterable[tuple]) -> tuple:
    """One conversation's row of ``audit_conversations``."""
    faults, illegal, numbers, first, last, before = [0] * 4, 0, 0, None, None, None

    def counted() -> Iterator[tuple]:
        nonlocal illegal, numbers, first, last, before
        for row in turns:
            _, turn, role, _, fault = row
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in LEGAL_PAIRS
            before = role[:1]
            if turn is not None:
                first = turn if first is None else first
                numbers += turn != last
                last = turn
            yield row

    digest, kinds, cost, line_end = hashlib.sha256(), [], 0, ""
    for edit in _all_edits(counted()):
        kinds.append(edit.kind)
        cost = edit.cost
        if edit.turn:
            digest.update((line_end + ":".join(edit.turn)).encode())
            line_end = "\n"
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv_id, gaps, *faults[1:], illegal, cost, "".join(kinds), digest.hexdigest()


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults and its repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the rows with that fault, ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` is that of the cheapest edits, ``audit`` their initials, and ``repaired_sha256`` a digest of the
    repaired turns as lines of ``role:text``.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = StructType.fromDDL(f"conv_id long, {counts}, audit string, repaired_sha256 string")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((audit(*conversation) for conversation in _conversations(batches)), to_arrow_schema(schema))

    return ordered_turns(conversations).mapInArrow(describe, schema)
