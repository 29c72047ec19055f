"""Conversation repair against trying every audit, on turns made up for the test."""

import random

from tidemark.llm.conversations import FOLLOWS, ROLES, cheapest_audit, repair_conversations
from tidemark.llm.edit_paths import Paths


def all_audits(roles, found):
    """The cheapest audit, ASCII-least among equals, out of all that cost no more than deleting everything."""
    best = [(3 * len(roles), "D" * len(roles))]

    def go(i, end, cost, audit):
        if cost > best[0][0]:
            return
        if i == len(roles) and end in ("", "a"):
            best[0] = min(best[0], (cost, audit))
        for role, after in FOLLOWS[end].items():
            if role in ROLES:
                go(i, after, cost + 2, audit + "I")
            if i < len(roles) and found[i] not in ("blank", "duplicate"):
                cut = found[i] == "truncated"
                if role in ROLES:
                    go(i + 1, after, cost + 2 + cut, audit + "R")
                if role == roles[i]:
                    go(i + 1, after, cost + cut, audit + "K")
        if i < len(roles):
            go(i + 1, end, cost + 3, audit + "D")

    go(0, "", 0, "")
    return best[0]


def test_finds_the_first_of_the_cheapest_audits():
    rng = random.Random(5)
    for _ in range(600):
        n = rng.randrange(7)
        roles = [rng.choice("suaau ") for _ in range(n)]
        found = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_audit(roles, found) == all_audits(roles, found), (roles, found)


def test_paths_compare_as_their_strings_do(monkeypatch):
    for modulus in (None, 7):  # with so small a modulus, most equal hashes lie
        if modulus:
            monkeypatch.setattr("tidemark.llm.edit_paths._MOD", modulus)
        rng, paths, strings = random.Random(2), Paths(), [""]
        for _ in range(400):
            node, letter = rng.randrange(len(strings)), rng.choice("DIKR")
            strings.append(strings[node] + letter)
            assert paths.add(node, letter) == len(strings) - 1
        for _ in range(20_000):
            a, b = rng.randrange(len(strings)), rng.randrange(len(strings))
            assert paths.less(a, b) == (strings[a] < strings[b])
        assert [paths.text(n) for n in range(len(strings))] == strings


def test_faults_and_repairs(spark):
    turns = [
        ("sound", 0, "system", "Be kind."), ("sound", 1, "user", "Hello?"), ("sound", 2, "assistant", "Hello!"),
        ("gap", 4, "user", "Who?"), ("gap", 9, "user", "Me."), ("gap", 9, "user", "Me."), ("gap", None, None, "lost"),
        ("blank", 1, "user", None), ("blank", 2, "assistant", " \n"), ("open", 1, "user", "And then"),
        (None, 1, "assistant", "Only an answer."),
    ]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id string, turn int, role string, text string, cost int").repartition(3)
    out = {r.conv_id: r for r in repair_conversations(df).collect()}
    numbers = lambda name: tuple(out[name])[1:8]
    assert numbers("sound") == (0, 0, 0, 0, 0, 0, "KKK")
    assert numbers("gap") == (4, 0, 1, 1, 3, 8, "DKRD")  # the nameless turn goes, the second question becomes the answer
    assert [(t.role, t.text) for t in out["gap"].repaired] == [("user", "Who?"), ("assistant", "Me.")]
    assert numbers("blank") == (0, 2, 0, 0, 0, 6, "DD") and out["blank"].repaired == []
    assert numbers("open") == (0, 0, 0, 1, 0, 3, "D")
    assert numbers(None) == (0, 0, 0, 0, 0, 2, "IK") and out[None].repaired[0].role == "user"
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_very_long_conversation_takes_little_time():
    cost, audit = cheapest_audit(["u"] * 30_000, [None] * 30_000)
    assert (cost, audit) == (30_000, "KR" * 15_000)
