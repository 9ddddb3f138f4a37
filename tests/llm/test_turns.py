"""Repairs against a search over all edits of short conversations.  All turns are made up."""

import hashlib
import random
from functools import lru_cache

import pytest

from incident_lakehouse.llm import turns


def plain(rows):
    """The counts and the best repair of one conversation, trying all edits of each turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        inner = text.strip(turns.SPACES)
        faults.append("blank" if not inner else "duplicate" if (role, text) in seen else "" if inner[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(at, state, inserts=0):
        """Cost, audit and repaired lines of the rest."""
        found = [(0, "", ())] if at == len(rows) and state in ("", "a") else []
        if inserts < 3:
            for initial, role in (("u", "user"), ("a", "assistant")):
                if initial == ("a" if state == "u" else "u"):
                    cost, audit, lines = best(at, initial, inserts + 1)
                    found.append((cost + 5, "I" + audit, (f"{role}:", *lines)))
        if at < len(rows):
            _, role, text = rows[at]
            cost, audit, lines = best(at + 1, state)
            found.append((cost + 2, "D" + audit, lines))
            if faults[at] not in ("blank", "duplicate"):
                for letter, price, new in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    initial = new[:1]
                    if initial == ("a" if state == "u" else "u") or state == "" and initial == "s" and letter == "K":
                        cost, audit, lines = best(at + 1, initial)
                        found.append((cost + price + 5 * (faults[at] == "truncated"), letter + audit, (f"{new}:{text}", *lines)))
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, lines = best(0, "")
    initials = [role[:1] for _, role, _ in rows]
    numbers = {n for n, *_ in rows if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, size):
    roles, texts = ["user", "user", "assistant", "system", "tool", ""], ["Hi.", "Why?", "cut o", "", " \t", "Yes! ", "é"]
    return [(i * 2, rng.choice(roles), rng.choice(texts) * rng.randrange(1, 3)) for i in range(size)]


@pytest.mark.parametrize("settled", [1, 4, 256])
@pytest.mark.parametrize("modulus", [turns.MODULUS, 5])
def test_repairs_equal_a_search_over_all_edits(monkeypatch, settled, modulus):
    """Also with hashes that collide all the time, and with lists that are cut at every turn."""
    monkeypatch.setattr(turns, "SETTLED_EVERY", settled)
    monkeypatch.setattr(turns, "MODULUS", modulus)
    rng = random.Random(settled)
    for _ in range(300):
        rows = made_up(rng, rng.randrange(1, 13))
        repair = turns.Repair()
        for row in rows:
            repair.add(*row)
        assert repair.row() == plain(tuple(rows)), rows


def test_long_conversations_stay_cheap():
    repair = turns.Repair()
    for i in range(20_000):
        repair.add(i, "user", f"Question {i}?")
    assert repair.row()[5:7] == (10_000, "KR" * 10_000)


def test_table_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (2, None, None, None), (3, 5, "user", "x" * 300_000),
            (None, 1, "user", "Lost."), (4, None, "system", "Be kind."), (4, 1, "user", "Hi!"), (4, 9, "assistant", "Hello!")]
    found = turns.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as cost"))
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got[1][:-1] == (0, 0, 1, 0, 1, 2, "KDK") and got[1][-1] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert got[2] == (0, 1, 0, 0, 0, 2, "D", hashlib.sha256(b"").hexdigest())
    assert got[3][:-1] == (0, 0, 0, 1, 0, 2, "D")
    assert got[None][:-1] == (0, 0, 0, 0, 0, 2, "D")
    assert got[4][:-1] == (7, 0, 0, 0, 0, 0, "KKK")
    assert turns.repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
