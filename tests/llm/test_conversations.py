"""Conversation repair against a search over all edits, on chat turns made up for these tests."""

import itertools
import random
import re

import pytest

from tillcraft.llm.conversations import audit_conversations, cheapest_edits, repaired_turns
from tillcraft.llm.edit_paths import EditPaths

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns, inserts=3):
    """All edit sequences with few inserts at each place that give a sound order of roles, with their costs."""
    choices = []
    for initial, must_go, truncated in turns:
        options = [("D", "", 3)]
        if not must_go:
            options += [("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
            options += [("K", initial, truncated)] if initial else []
        choices.append(options)
    extra = [list(p) for n in range(inserts) for p in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(extra, repeat=len(turns) + 1):
            roles, audit, cost = "".join(gaps[0]), "I" * len(gaps[0]), 2 * len(gaps[0])
            for (letter, role, price), gap in zip(edits, gaps[1:]):
                roles += role + "".join(gap)
                audit += letter + "I" * len(gap)
                cost += price + 2 * len(gap)
            if SOUND.fullmatch(roles):
                yield cost, audit


def test_edits_are_cheapest_and_smallest():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 3, 3):
        for _ in range(6):
            turns = [(rng.choice(["s", "u", "a", "u", "a", " ", ""]), rng.random() < .2, rng.random() < .3) for _ in range(size)]
            assert cheapest_edits(turns) == min(every_repair(turns, inserts=3 if size < 3 else 2)), turns


def test_string_order_matches_plain_comparison():
    rng, paths, nodes = random.Random(1), EditPaths(), [0]
    for _ in range(800):
        nodes.append(paths.add(rng.choice(nodes[-20:]), rng.choice("AB")))
    for _ in range(3000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert paths.text(paths.lesser(a, b)) == min(paths.text(a), paths.text(b))


def test_equal_hashes_of_different_strings_are_told_apart():
    paths = EditPaths()
    a, b = paths.add(paths.add(0, "K"), "D"), paths.add(paths.add(0, "D"), "K")
    paths._hash = [0] * len(paths._hash)
    assert paths.lesser(a, b) == b


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),
        (2, 0, "user", "Is it open?"), (2, 0, "user", "Is it open?"), (2, 5, "assistant", "It is"), (2, 6, "user", " \t"),
        (3, None, None, None),
        (4, 2, "assistant", "No question came first." * 5000), (4, None, "system", "Be brief."),
        (None, 1, "user", "Who am I?"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, digest string")


def test_audits_and_repaired_turns(turns):
    audits = audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (4, 1, 1, 1, 1, 7, "KDKD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "KIK"), None: (0, 0, 0, 0, 0, 2, "KI")}
    lines = {}
    for conv, position, role, text in repaired_turns(turns, audits).collect():
        lines.setdefault(conv, []).append((position, role, text))
    assert lines == {
        1: [(0, "user", "Hello."), (1, "assistant", "Good day!")],
        2: [(0, "user", "Is it open?"), (1, "assistant", "It is")],
        4: [(0, "system", "Be brief."), (1, "user", ""), (2, "assistant", "No question came first." * 5000)],
        None: [(0, "user", "Who am I?"), (1, "assistant", "")]}


def test_no_turns(turns):
    audits = audit_conversations(turns.limit(0))
    assert audits.count() == 0 and repaired_turns(turns.limit(0), audits).count() == 0
