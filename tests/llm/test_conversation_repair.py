"""Repairs of conversations that are made up for the tests."""

import hashlib
import heapq
import random

from storefront.llm import conversation_repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string, cost int"


def repaired(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in conversation_repair.repair(df).collect()}


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_edits_by_hand(spark):
    big = 2**53
    found = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "One?"), (2, 3, "user", "One?"), (2, 6, "assistant", "cut off"), (2, 9, "user", " \t"),
        (3, 0, "assistant", "Yes."), (3, None, "user", "No?"),
        (4, 1, None, "Who."), (4, 2, "assistant", None),
        (big, 0, "user", "a."), (big + 1, 0, "user", "b."), (None, 0, "user", "c."), (None, 1, "assistant", "d.")])
    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    # Turns 4, 5, 7 and 8 are missing.
    assert found[2][1:] == (4, 1, 1, 1, 1, 11, "KDKD", digest("user:One?", "assistant:cut off"))
    assert found[3][1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:No?", "assistant:Yes."))
    assert found[4][1:] == (0, 1, 0, 0, 1, 8, "DD", digest(""))
    assert found[big].repaired_sha256 == digest("user:a.", "assistant:") and found[big + 1].repaired_sha256 == digest("user:b.", "assistant:")
    assert found[None].audit == "KK" and len(found) == 7
    assert repaired(spark, []) == {}


def cheapest(codes: str) -> tuple[int, str]:
    """The least cost and then the first letters, by uniform-cost search over the whole conversation."""
    after, waiting, seen = {"-": "u", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "-")], set()
    while True:
        cost, path, i, last = heapq.heappop(waiting)
        if i == len(codes) and last in "-a":
            return cost, path
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(waiting, (cost + 3, path + "I", i, after[last]))
        if i < len(codes):
            heapq.heappush(waiting, (cost + 4, path + "D", i + 1, last))
            role, more = codes[i].lower(), 3 * codes[i].isupper()
            if role != "x":
                heapq.heappush(waiting, (cost + 3 + more, path + "R", i + 1, after[last]))
                if role == after[last] or (role, last) == ("s", "-"):
                    heapq.heappush(waiting, (cost + more, path + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first(spark):
    draw = random.Random(5)
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    codes = ["".join(draw.choice("suauauauoSUAOxx") for _ in range(draw.randint(1, 30))) for _ in range(400)]
    rows = [(i, k, roles[c.lower()], "" if c == "x" else f"{k}" + "." * c.islower()) for i, cs in enumerate(codes) for k, c in enumerate(cs)]
    found = repaired(spark, rows)
    assert [(found[i].cost, found[i].audit) for i in range(len(codes))] == [cheapest(c) for c in codes]


def test_a_long_conversation_is_settled_as_it_goes():
    long = conversation_repair.Conversation()
    for k in range(100_000):
        long.add(k, ("user", "assistant")[k % 2], f"turn {k}" + "." * (k % 100 != 1))
        assert len(long.open) < 100
    report = long.report()
    assert report["cost"] == 3 * 1000 and report["audit"] == "K" * 100_000
