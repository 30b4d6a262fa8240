"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from daybook.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[dict, int, str, str]:
    """Faults, cost, edits and repaired lines, from all edits of the turns that are left."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at: int, last: str, inserts: int) -> tuple[int, str, tuple]:
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]

        def then(price, letter, line, *state):
            cost, letters, lines = best(*state)
            options.append((price + cost, letter + letters, line + lines))
        if inserts < 2:
            new = follows[-1]
            then(5, "I", (f"{'user' if new == 'u' else 'assistant'}:",), at, new, inserts + 1)
        if at < len(turns):
            role, text = turns[at]
            then(2, "D", (), at + 1, last, 0)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                if role[:1] and role[:1] in follows:
                    then(extra, "K", (f"{role}:{text}",), at + 1, role[0], 0)
                for new in ("user", "assistant"):
                    if new[0] in follows:
                        then(extra + 1, "R", (f"{new}:{text}",), at + 1, new[0], 0)
        return min(options, default=(10 ** 9, "", ()))
    cost, letters, lines = best(0, "", 0)
    counts = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
    return counts, cost, letters, "\n".join(lines)


def made_up(rng: random.Random, turns: int) -> list[tuple[str, str]]:
    texts = ["Hi.", "How are you?", "no end", "", " ", "Fine!", "é.", "ok. \n"]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool"]),
             rng.choice(texts) if rng.random() < 0.6 else f"Line {i}.") for i in range(turns)]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    return {i: made_up(rng, rng.randrange(0, 14)) for i in range(300)}


def test_edits_equal_a_search_over_all_edits(spark, conversations):
    rows = [(i, place, role, text, "clash") for i, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair.repair_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {i for i, turns in conversations.items() if turns}
    for i, row in got.items():
        counts, cost, letters, lines = plain_repair(conversations[i])
        assert (row.cost, row.audit) == (cost, letters), conversations[i]
        assert {fault: row[fault] for fault in counts} == counts
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        roles = [role[:1] for role, _ in conversations[i]]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_settling_early_changes_nothing(spark, conversations, monkeypatch):
    def run():
        found = []
        for turns in conversations.values():
            one = repair.Conversation(0, lambda *row: None)
            for place, (role, text) in enumerate(turns):
                one.add(place, role, text)
            found.append(one.finish())
        return found
    whole = run()
    monkeypatch.setattr(repair, "SETTLE_EVERY", 2)
    assert run() == whole


def test_equal_hashes_of_different_edits_do_no_harm(monkeypatch, conversations):
    def audit(turns):
        one = repair.Conversation(0, lambda *row: None)
        for place, (role, text) in enumerate(turns):
            one.add(place, role, text)
        return one.finish()
    honest = [audit(turns) for turns in conversations.values()]
    monkeypatch.setattr(repair, "PRIME", 3)
    assert [audit(turns) for turns in conversations.values()] == honest


def test_a_long_conversation_holds_few_turns_at_a_time():
    one = repair.Conversation(0, lambda *row: None)
    most = 0
    for place in range(40_000):
        role = "user" if place % 3 == 0 else "assistant"
        one.add(place, role, f"Turn {place}." if place % 7 else "")
        most = max(most, len(one.waiting))
    assert most <= 2 * repair.SETTLE_EVERY
    assert len(one.finish()[-1].replace("I", "")) == 40_000


def test_repaired_turns_are_sound_and_match_the_digest(spark, conversations):
    rows = [(i, None if place == 1 else place, role, text, None) for i, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA)
    lines: dict[int, list] = {}
    for row in sorted(repair.repaired_turns(frame).collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in repair.repair_audit(frame).collect():
        found = lines.get(row.conv_id, [])
        assert row.repaired_sha256 == hashlib.sha256("\n".join(found).encode()).hexdigest()
        roles = "".join(line[0] for line in found)
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"


def test_gaps_nulls_repeats_and_empty_tables(spark):
    rows = [(1, 2, "user", "Hi.", None), (1, 2, "user", "Hi.", None), (1, 6, "assistant", "Yes.", None),
            (2, None, None, None, None), (None, None, "user", "x", None)]
    got = {r.conv_id: r for r in repair.repair_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (3, 1, "KDK", 2)
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert (got[None].truncated, got[None].audit) == (1, "D")
    assert repair.repair_audit(spark.createDataFrame([], SCHEMA)).count() == 0
