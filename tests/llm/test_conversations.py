"""Conversations here are made up of single words; their damage is deliberate."""

import functools
import hashlib
import random

from feira.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, edit string, audit string"


def cheapest(roles, faults):
    """The cheapest edits, and of these the first in ASCII order, by trying all of them."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserted):
        found = [(0, "")] if i == len(roles) and last in ("", "a") else []

        def go(cost, edit, *state):
            then = best(*state)
            if then:
                found.append((cost + then[0], edit + then[1]))

        to = follow[last][-1]
        if inserted < 3:
            go(2, "I", i, to, inserted + 1)
        if i < len(roles):
            go(3, "D", i + 1, last, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                go(2 + extra, "R", i + 1, to, 0)
                if roles[i] in follow[last]:
                    go(extra, "K", i + 1, roles[i], 0)
        return min(found) if found else None

    return best(0, "", 0)


def streamed(roles, faults, spill_bytes=1 << 20):
    current = conversations.Conversation(spill_bytes)
    for turn, (role, fault) in enumerate(zip(roles, faults)):
        current.add(turn, role, b"%d" % turn, fault)
    return current.finish()


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(4000):
        length = rng.randint(0, 9)
        roles = [rng.choice("suaux ") for _ in range(length)]
        faults = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(length)]
        found = streamed(roles, faults)
        assert (found["cost"], found["audit"]) == cheapest(tuple(roles), tuple(faults)), (roles, faults)


def test_giant_conversations_spill_their_notes():
    rng = random.Random(2)
    roles = [rng.choice("ua") for _ in range(150_000)]
    faults = [rng.choice([None, "truncated", "blank"]) for _ in roles]
    assert streamed(roles, faults, 1000) == streamed(roles, faults)
    assert len(conversations.STEP_LIST) < 5000


def test_repairs_faults_of_each_kind(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 4, "user", "Hi."), (1, 5, "assistant", "cut off"),
            (2, None, "assistant", "First."), (2, 3, "user", None), (2, 3, "user", "Same."), (2, 3, "user", "Same."),
            (3, 1, None, " \n"), (None, 1, "user", "No id."), (4, 1, "user", "x" * 70_000 + "."), (4, 2, "assistant", "é?")]
    table = spark.createDataFrame([(*r, "p", "e", "a") for r in rows], SCHEMA).repartition(4)
    found, messages = conversations.repair(table)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got[1] == (2, 0, 1, 1, 0, 6, "KKDD") and got[2][:6] == (0, 1, 1, 0, 2, 10)
    assert got[3] == (0, 1, 0, 0, 0, 3, "D") and got[4] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI") and len(got) == 5
    texts = {}
    for r in messages.collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert texts[None] == [(0, "user", "No id."), (1, "assistant", "")] and 3 not in texts
    assert all([p for p, *_ in t] == list(range(len(t))) for t in texts.values())
    assert all([role for _, role, _ in t] == ["user", "assistant"] * (len(t) // 2) for t in texts.values())
    sums = {r.conv_id: r.sha256 for r in conversations.digests(messages).collect()}
    assert sums == {i: hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in rows).encode()).hexdigest()
                    for i, rows in texts.items()}


def test_no_messages_give_no_conversations(spark):
    found, messages = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == messages.count() == conversations.digests(messages).count() == 0
