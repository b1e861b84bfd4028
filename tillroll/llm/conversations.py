"""Repair damaged conversations with the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in
turn, ending with the assistant.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted.  `repair_conversations` finds the
cheapest edits by a Viterbi search over the role of the last turn kept.  Of
equally cheap edits, those whose initials come first in ASCII order win.

The search reads a conversation's turns as a stream.  Edits lie in a tree of
branches, each with a count of the branches that continue it.  A branch that
none continues is dropped, and as soon as all survivors share an ancestor, its
edits are final and leave the tree.  Texts never wait for a decision: each
survivor hashes its own repaired text.  So a task holds one character per
undecided edit, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3

# The state is the initial of the last turn kept, empty before the first one.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
TO_INSERT = {"": "u", "s": "u", "u": "a", "a": "u"}
TO_FINISH = {"": "", "s": "ua", "u": "a", "a": ""}
# What it can cost at most to go on from the first state as one could from the second.
SWITCH = {("a", ""): 4, ("s", ""): 6, ("u", ""): 7, ("", "s"): 0, ("a", "s"): 0, ("u", "s"): 3,
          ("", "u"): 3, ("s", "u"): 3, ("a", "u"): 3, ("", "a"): 6, ("s", "a"): 6, ("u", "a"): 3}

REPAIRS = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
             audit string, repaired_sha256 string"""


@lru_cache(maxsize=None)
def moves(initial: str, unusable: bool, cut: bool) -> dict[str, list[tuple]]:
    """From each state, the best way over one turn to each next state: (next, cost, edits, inserted roles, new role).

    An empty new role keeps the turn's own; None means that the turn is deleted.
    """
    out = {}
    for state in MAY_FOLLOW:
        best, at, cost, edits, inserted = {}, state, 0, "", ()
        for _ in range(3):
            ways = [(at, cost + DELETE, edits + "D", inserted, None)]
            if not unusable:
                used = cost + CUT * cut
                ways.append((TO_INSERT[at], used + REROLE, edits + "R", inserted, ROLES[TO_INSERT[at]]))
                if initial and initial in MAY_FOLLOW[at]:
                    ways.append((initial, used, edits + "K", inserted, ""))
            for way in ways:
                best[way[0]] = min(best.get(way[0], way), way, key=lambda w: w[1:3])
            at, cost, edits, inserted = TO_INSERT[at], cost + INSERT, edits + "I", (*inserted, ROLES[TO_INSERT[at]])
        out[state] = list(best.values())
    return out


class Branch:
    """Edits shared by all survivors above it in the tree; ``users`` counts the branches that continue it."""

    __slots__ = ("parent", "edits", "users")

    def __init__(self, parent: Branch | None, edits: list[str]) -> None:
        self.parent, self.edits, self.users = parent, edits, 0


class Survivor:
    """The best edits so far that end in one state, with the hash of the text they give."""

    __slots__ = ("state", "cost", "branch", "sha")

    def __init__(self, state: str, cost: int, branch: Branch, sha) -> None:
        self.state, self.cost, self.branch, self.sha = state, cost, branch, sha


class Repair:
    """The search through one conversation, turn by turn.

    Survivors stay in the order of their complete edits.  Each has used up the
    same turns, so none's edits begin another's, and a tie between two of them
    is settled by that order, whatever follows.
    """

    def __init__(self) -> None:
        self.final: list[str] = []
        self.survivors = [Survivor("", 0, Branch(None, []), hashlib.sha256())]

    def read(self, role: str, text: str, unusable: bool, cut: bool) -> None:
        ways = moves(role[:1] if role[:1] in "sua" else "", unusable, cut)
        best = {}
        for rank, old in enumerate(self.survivors):
            for way in ways[old.state]:
                key = (old.cost + way[1], rank, way[2])
                if way[0] not in best or key < best[way[0]][0]:
                    best[way[0]] = key, old, way
        kept = [found for state, found in best.items()
                if not any(other[0][0] + SWITCH[o, state] < found[0][0] for o, other in best.items() if o != state)]
        kept.sort(key=lambda found: found[0][1:])
        self.survivors = self._grow(kept, role, text)
        self._settle()

    def _grow(self, kept: list[tuple], role: str, text: str) -> list[Survivor]:
        old_survivors, uses = self.survivors, Counter(id(old) for _, old, _ in kept)
        grown = []
        for (cost, _, edits), old, (state, _, _, inserted, new_role) in kept:
            branch, sha = old.branch, old.sha
            lines = [f"{r}:" for r in inserted] + ([] if new_role is None else [f"{new_role or role}:{text}"])
            if lines:
                sha = sha.copy()
                sha.update(("\n" * (old.state != "") + "\n".join(lines)).encode())
            if uses[id(old)] == 1:
                branch.edits.append(edits)
            else:
                branch.users += 1
                branch = Branch(branch, [edits])
            grown.append(Survivor(state, cost, branch, sha))
        for old in old_survivors:
            branch = old.branch
            while id(old) not in uses and branch.users == 0 and branch.parent:
                branch = branch.parent
                branch.users -= 1
        return grown

    def _settle(self) -> None:
        """Take out the edits that all survivors share."""
        path = [self.survivors[0].branch]
        while path[-1].parent:
            path.append(path[-1].parent)
        while True:
            root = path.pop()
            root.parent = None
            self.final += root.edits
            root.edits = []
            if root.users != 1:
                return

    def finish(self) -> tuple[int, str, str]:
        """(cost, edits, hash of the repaired text) after the last turn."""
        ends = [(s.cost + INSERT * len(TO_FINISH[s.state]), rank, s) for rank, s in enumerate(self.survivors)]
        cost, _, best = min(ends, key=lambda e: e[:2])
        tail, branch = ["I" * len(TO_FINISH[best.state])], best.branch
        while branch:
            tail += reversed(branch.edits)
            branch = branch.parent
        sha = best.sha.copy()
        sha.update("".join(f"\n{ROLES[r]}:" for r in TO_FINISH[best.state]).encode())
        return cost, "".join(self.final) + "".join(reversed(tail)), sha.hexdigest()


def _repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of the conversations of a partition sorted by conversation and turn."""
    schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                       + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summary() -> tuple:
        gaps = 0 if low is None else high - low + 1 - turns
        return conv, gaps, *faults, illegal, *repair.finish()

    repair, rows = None, []
    conv = low = high = before = None
    for batch in batches:
        for conv_id, turn, role, text, again in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "again"))):
            if repair is None or conv_id != conv:
                if repair:
                    rows.append(summary())
                repair, conv, low, high, before = Repair(), conv_id, None, None, None
                turns, illegal, faults = 0, 0, [0, 0, 0]
            if text is None:
                continue
            if turn is not None and turn != high:
                low, high, turns = turn if low is None else low, turn, turns + 1
            inked = text.strip(WHITE)
            fault = 0 if not inked else 1 if again else 2 if inked[-1] not in ".!?" else None
            if fault is not None:
                faults[fault] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            repair.read(role, text, fault in (0, 1), fault == 2)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if repair:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(summary(), schema)], schema=schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, cheapest edits and repaired hash.

    Turns are read by number, unnumbered ones first, equal numbers by role and
    text.  A missing role or text counts as one space.  A turn has at most one
    fault: blank, a duplicate of an earlier turn, or truncated (it doesn't end
    a sentence).  Blank and duplicate turns are deleted.  ``audit`` holds one
    initial for each edit: Keep, Rerole, Delete, Insert.  Ids in
    ``conversations`` that have no turn get zeros and an empty audit.

    A hash of a whole text has to be taken in order, so one task streams each
    conversation; duplicates are numbered before, by sorts that spill to disk.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = rows.repartition("conv_id").withColumn("again", copy > 1) \
        .sortWithinPartitions("conv_id", "turn", "role", "text", "again")
    return ordered.mapInArrow(_repair_stream, REPAIRS)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, its source row (none if inserted) and any new role."""
    types = {"conv_id": pa.int64(), "place": pa.int64(), "row": pa.int64(), "new_role": pa.string()}
    for batch in batches:
        for conv_id, audit in zip(batch["conv_id"].to_pylist(), batch["audit"].to_pylist()):
            # Users and assistants come in pairs, so an odd number of turns starts with a system turn.
            led = (len(audit) - audit.count("D")) % 2
            row = place = 0
            for first in range(0, len(audit), 100_000):
                rows = []
                for edit in audit[first:first + 100_000]:
                    row += edit != "I"
                    if edit != "D":
                        place += 1
                        role = None if edit == "K" else "user" if (place - led) % 2 else "assistant"
                        rows.append((conv_id, place, None if edit == "I" else row, role))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), places numbered from 1."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", role, text))
    numbered = turns.select(F.col("conv_id").alias("conv"), number.alias("number"), role.alias("role"), text.alias("text"))
    edits = repairs.select("conv_id", "audit").mapInArrow(_edit_rows, "conv_id long, place long, row long, new_role string")
    joined = edits.join(numbered, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("row") == F.col("number")), "left")
    return joined.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
