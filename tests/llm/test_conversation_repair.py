"""Conversation repair against every possible edit. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from floodwatch.llm.conversation_repair import cheapest_edits, examine_conversations, repaired_turns

INSERTS = [(), *product("ua", repeat=1), *product("ua", repeat=2)]
SOUND = re.compile(r"(s?(ua)+)?")


def best_of_all_edits(turns: bytes) -> tuple[int, str]:
    """Cheapest and then alphabetically first edits, by trying all."""
    best = None
    for gaps in product(INSERTS, repeat=len(turns) + 1):
        for edits in product("DKua", repeat=len(turns)):
            cost, roles, text = 5 * sum(map(len, gaps)), "".join(gaps[0]), "I" * len(gaps[0])
            for turn, edit, gap in zip(turns, edits, gaps[1:]):
                fault = turn // 4
                if edit == "D":
                    cost += 2
                else:
                    cost += 100 * (fault == 2) + 5 * (fault == 1) + (edit != "K")
                    roles += "xsua"[turn % 4] if edit == "K" else edit
                text += edit if edit in "DK" else "R"
                roles += "".join(gap)
                text += "I" * len(gap)
            if SOUND.fullmatch(roles) and (best is None or (cost, text) < best):
                best = cost, text
    return best


def test_edits_are_the_cheapest_and_first():
    for n in range(3):
        for turns in product(range(12), repeat=n):
            assert cheapest_edits(bytes(turns)) == best_of_all_edits(bytes(turns)), turns
    assert cheapest_edits(bytes([2, 2, 3])) == best_of_all_edits(bytes([2, 2, 3]))


def test_long_conversations_pass_their_checkpoints():
    rng = random.Random(4)
    turns = bytes(rng.choice([1, 2, 3, 2, 3, 6, 7, 10, 0]) for _ in range(20_000))
    cost, edits = cheapest_edits(turns)
    halves = [cheapest_edits(turns[:10_000])[0], cheapest_edits(turns[10_000:])[0]]
    assert len(edits) - edits.count("I") == len(turns)
    assert abs(cost - sum(halves)) <= 10
    assert cheapest_edits(bytes([2, 3]) * 50_000) == (0, "KK" * 50_000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, None, "user", None), (2, 5, "user", "Why"), (2, 6, "robot", "Because! \n"),
        (3, 1, "assistant", "Yes."), (3, 2, "user", "No."), (None, 1, None, " "), (4, 1, "user", "é" * 40_000 + "?"), (4, 2, "assistant", "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'x' as edits", "1 as place")
    examined = examine_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in examined.collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KKKD"),
        2: (0, 1, 0, 1, 2, 6, "DDD"),
        3: (0, 0, 0, 0, 0, 2, "RR"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 1, 0, 0, 0, 2, "D"),
    }
    mended = sorted(((r["conv_id"], r["place"], r["role"], r["text"][:4]) for r in repaired_turns(turns, examined).collect()))
    assert mended == [
        (1, 0, "system", "Be k"), (1, 1, "user", "Hell"), (1, 2, "assistant", "Hi."),
        (3, 0, "user", "Yes."), (3, 1, "assistant", "No."), (4, 0, "user", "éééé"), (4, 1, "assistant", "."),
    ]
    nothing = turns.limit(0)
    assert examine_conversations(nothing).count() == 0 == repaired_turns(nothing, examine_conversations(nothing)).count()
