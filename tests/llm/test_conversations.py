"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import random

from tillroll.llm import conversations as talk

ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, edits, text) of the cheapest edits, by trying all of them."""
    best = None

    def go(i, state, cost, edits, lines, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and state in ("", "a"):
            best = min(best or (cost, edits, lines), (cost, edits, lines))
        other = "a" if state == "u" else "u"
        if inserted < 2:
            go(i, other, cost + 3, edits + "I", (*lines, f"{ROLES[other]}:"), inserted + 1)
        if i < len(rows):
            role, text, unusable, cut = rows[i]
            go(i + 1, state, cost + 4, edits + "D", lines, 0)
            if not unusable:
                fits = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
                if role and role[0] in fits:
                    go(i + 1, role[0], cost + 3 * cut, edits + "K", (*lines, f"{role}:{text}"), 0)
                go(i + 1, other, cost + 3 + 3 * cut, edits + "R", (*lines, f"{ROLES[other]}:{text}"), 0)

    go(0, "", 0, "", (), 0)
    return best


def digest(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest_and_first_in_order():
    draw = random.Random(1)
    for _ in range(500):
        rows = [(draw.choice(["user", "user", "assistant", "system", "tool", ""]), str(i), *draw.choice(
            [(False, False)] * 3 + [(True, False), (False, True)])) for i in range(draw.randint(0, 6))]
        repair = talk.Repair()
        for row in rows:
            repair.read(*row)
        cost, edits, lines = cheapest(rows)
        assert repair.finish() == (cost, edits, digest(lines))


def test_undecided_edits_stay_in_few_branches():
    """Users only: two ways stay equally cheap to the end, and neither may pile up branches."""
    repair = talk.Repair()
    for _ in range(20_000):
        repair.read("user", "x.", False, False)
    branches = set()
    for survivor in repair.survivors:
        branch = survivor.branch
        while branch:
            branches.add(id(branch))
            branch = branch.parent
    assert len(branches) < 10
    cost, edits, _ = repair.finish()
    assert len(edits) == 20_000 and cost == 30_000


def test_settled_edits_leave_the_tree():
    repair = talk.Repair()
    for _ in range(1000):
        repair.read("user", "x.", False, False)
        repair.read("assistant", "y.", False, False)
    assert len(repair.final) >= 1990


def test_faults_and_repaired_turns(spark):
    rows = [(1, None, "user", "Who?"), (1, 0, "assistant", "Me."), (1, 4, "user", "Who?"), (1, 4, None, None),
            (2, 0, "user", "Cut off"), (2, 1, "assistant", "Yes."), (2, 1, "assistant", "Yes."), (None, 3, "system", "Be kind.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    repairs = talk.repair_conversations(turns, ids)
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == {None, 1, 2, 3} and repairs.count() == 4
    assert found[1][1:8] == (3, 1, 1, 0, 2, 8, "KKDD")
    assert found[2][1:8] == (0, 0, 1, 1, 1, 7, "KKD")
    assert found[3][1:] == (0, 0, 0, 0, 0, 0, "", digest([]))
    assert found[None][7] == "D"
    texts = {}
    for r in talk.repaired_turns(turns, repairs).orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {i: digest(texts.get(i, [])) for i in found} == {i: r.repaired_sha256 for i, r in found.items()}
