"""Repairs against trying all edits. All turns are made up for the tests."""

import hashlib
import random
from itertools import product

from loomstar.llm.conversation_repair import Parse, repair_report, repaired_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"


def _cheapest(turns):
    """(cost, edits) of the best repair of (initial, unusable, cut off) turns, by trying all edits."""
    best = None
    inserts = list(product(("", "I", "II"), repeat=len(turns) + 1))
    for actions in product("KRD", repeat=len(turns)):
        if any(t[1] and a != "D" for t, a in zip(turns, actions)):
            continue
        base = sum({"K": 0, "R": 3, "D": 4}[a] + 3 * (t[2] and a != "D") for t, a in zip(turns, actions))
        for filled in inserts:
            edits = "".join(i + a for i, a in zip(filled, [*actions, ""]))
            key = (base + 3 * edits.count("I"), edits)
            if best and key >= best:
                continue
            left = iter(turns)
            roles = [{"K": turn[0] if turn else "", "D": None}.get(e, "?") for e in edits for turn in [None if e == "I" else next(left)]]
            roles = [r for r in roles if r is not None]
            wanted = ("s" if len(roles) % 2 else "") + "ua" * (len(roles) // 2)
            if wanted != "s" and all(r == w or (r == "?" and w != "s") for r, w in zip(roles, wanted)):
                best = key
    return best


def test_every_short_conversation_gets_its_cheapest_repair():
    rng = random.Random(1)
    for size in [0, 1, 1, 2, 2, 3, 3] + [4] * 25:
        turns = [(rng.choice("ssuuaa-"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(size)]
        parse = Parse()
        for role, unusable, cut_off in turns:
            parse.add(role if role != "-" else "", unusable, cut_off and not unusable)
        assert parse.result() == _cheapest([(r, u, c and not u) for r, u, c in turns]), turns


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),  # repeated
        (1, 4, "assistant", " \n"),  # blank
        (1, 5, "assistant", "I was cut"),
        (2, None, None, None),
        (None, 3, "assistant", "Fine."),
        (None, 2, "user", "How are you?"),
    ]
    frame = _frame(spark, rows)
    got = {r.conv_id: r for r in repairs(frame).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.edits) == (2, 1, 1, 1, 2, 11, "KKDDK")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].edits) == (0, 1, 4, "D")
    assert (got[None].cost, got[None].edits) == (0, "KK")
    turns = [(r.place, r.turn, r.role, r.text) for r in repaired_turns(frame, repairs(frame)).collect() if r.conv_id == 1]
    assert turns == [(0, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (2, 5, "assistant", "I was cut")]


def test_digests_cover_inserted_and_rerolled_turns(spark):
    rows = [(5, 0, "user", "A."), (5, 1, "user", "B."), (5, 2, "tool", "C."), (6, 0, "assistant", "D.")]
    report = {r.conv_id: r for r in repair_report(_frame(spark, rows), _frame(spark, [*rows, (7, 0, "user", "gone")])).collect()}
    assert (report[5].audit, report[5].cost) == ("KIKR", 6)
    assert report[5].repaired_sha256 == hashlib.sha256(b"user:A.\nassistant:\nuser:B.\nassistant:C.").hexdigest()
    assert (report[6].audit, report[6].cost) == ("IK", 3)
    assert report[6].repaired_sha256 == hashlib.sha256(b"user:\nassistant:D.").hexdigest()
    assert (report[7].cost, report[7].audit, report[7].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_one_long_conversation_without_roles(spark):
    rows = [(1, i, None, f"Text {i}.") for i in range(30_001)]
    (found,) = repairs(_frame(spark, rows)).collect()
    assert found.cost == 4 + 3 * 30_000 and found.edits == "D" + "R" * 30_000
    assert repairs(_frame(spark, [])).collect() == []
