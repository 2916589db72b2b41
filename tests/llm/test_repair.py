import hashlib
import itertools
import random
import re

import pytest

from tarmac.llm.digests import joined_sha256
from tarmac.llm.repair import cheapest_edits, repair_conversations

RIGHT = re.compile(r"(s?(ua)+)?")


def all_edits(marks):
    """Every audit of at most three insertions with its cost, tried one by one."""
    turns = [marks[i:i + 2] for i in range(0, len(marks), 2)]
    found = []
    for inserted in range(4):
        for letters in itertools.product("KRD", repeat=len(turns)):
            for spots in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
                audit, roles, cost = "", [("",)], 0
                for i in range(len(turns) + 1):
                    for _ in range(spots.count(i)):
                        audit, cost = audit + "I", cost + 2
                        roles.append(("u", "a"))
                    if i == len(turns):
                        break
                    (initial, fault), letter = turns[i], letters[i]
                    audit += letter
                    if letter == "D":
                        cost += 3
                        continue
                    if fault in "bd":
                        break
                    cost += (letter == "R") * 2 + (fault == "t")
                    roles.append((initial,) if letter == "K" else ("u", "a"))
                else:
                    continue
                if i == len(turns) and any(RIGHT.fullmatch("".join(r)) for r in itertools.product(*roles)):
                    found.append((cost, audit))
    return found


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(150):
        marks = "".join(rng.choice("ssuuuaaa*") + rng.choice("....tbd") for _ in range(rng.randint(0, 4)))
        assert cheapest_edits(marks) == min(all_edits(marks)), marks


def test_long_conversations_are_joined_from_segments(monkeypatch):
    rng = random.Random(2)
    made_up = ["".join(rng.choice("suuuaaa*") + rng.choice("....tbd") for _ in range(n)) for n in (9, 17, 40, 61)]
    whole = [cheapest_edits(m) for m in made_up]
    monkeypatch.setattr("tarmac.llm.repair.SEGMENT", 3)
    assert [cheapest_edits(m) for m in made_up] == whole
    assert len(cheapest_edits("u.a." * 50_000)[1]) == 100_000


@pytest.fixture(scope="module")
def repaired(spark):
    """Made-up conversations: sound, with faults, without an id, with NULLs and repeated rows."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 0, "system", "Be kind."), (2, 2, "assistant", "Yes."), (2, 5, "user", " \n"), (2, 5, "assistant", "Yes."),
            (3, None, None, None), (3, 4, "user", "What"), (3, 4, "user", "What"),
            (None, 0, "user", "Lost."), (4, 7, "user", "x" * 3_000_000 + "."), (4, 8, "assistant", "Long.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, mark string")
    return repair_conversations(turns, spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, 9)], "conv_id long"))


def test_reports_of_odd_conversations(repaired):
    got = {r.conv_id: tuple(r)[1:] for r in repaired.reports.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 1, 1, 0, 2, 8, "KIKDD"), 3: (0, 1, 1, 1, 2, 9, "DDD"),
                   4: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}


def test_repaired_turns_read_in_order(repaired, spark):
    turns = {}
    for r in sorted(repaired.turns.collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text[:9]))
    assert turns[1] == [("user", "Hi."), ("assistant", "Hello.")]
    assert turns[2] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes.")]
    assert turns[4] == [("user", "x" * 9), ("assistant", "Long.")]
    for found in turns.values():
        assert RIGHT.fullmatch("".join(role[0] for role, _ in found))


def test_no_turns(spark):
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.reports.collect() == [] and empty.turns.collect() == []


def test_digest_of_texts_in_order(spark):
    rows = spark.createDataFrame([(i % 3 or None, i, str(i) if i % 5 else None) for i in range(40)], "k long, at long, text string")
    got = {r.k: r.sha for r in joined_sha256(rows, ["k"], ["at"], "text", ",", "sha").collect()}
    assert got == {k: hashlib.sha256(",".join(str(i) if i % 5 else "" for i in range(40) if (i % 3 or None) == k).encode()).hexdigest() for k in (1, 2, None)}
