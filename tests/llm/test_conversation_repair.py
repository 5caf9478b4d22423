"""Repairs of conversations against a search through all edits.  All messages
are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from jobmart.llm.conversation_repair import lightest_edits, repair_report, repaired_conversations, steps_of

SOUND = re.compile("(s?(ua)+)?")


def every_repair(codes):
    """(cost, edits, roles) of all edits with at most two insertions."""
    options = []
    for c in codes:
        extra = 5 if c.isupper() else 0
        options.append([(2, "D", "")] if c == "-" else [(2, "D", ""), (extra, "K", c.lower()), (1 + extra, "R", "u"), (1 + extra, "R", "a")])
    for chosen in itertools.product(*options):
        for n in range(3):
            for places in itertools.combinations_with_replacement(range(len(codes) + 1), n):
                for added in itertools.product("ua", repeat=n):
                    edits, roles, cost = "", "", 5 * n
                    for k in range(len(codes) + 1):
                        for place, role in zip(places, added):
                            if place == k:
                                edits, roles = edits + "I", roles + role
                        if k < len(codes):
                            cost, edits, roles = cost + chosen[k][0], edits + chosen[k][1], roles + chosen[k][2]
                    if SOUND.fullmatch(roles):
                        yield cost, edits, roles


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(1)
    made = ["", "s", "u", "a", "U", "sS", "uu", "aUa", "-", "uA"] + ["".join(draw.choice("suaoSUA-") for _ in range(draw.randint(2, 4))) for _ in range(60)]
    for codes in made:
        cost, edits, roles = min(every_repair(codes))
        for block in (1, 2, 256):
            assert lightest_edits(codes, block) == edits, codes
        if codes:
            assert "".join(s[1::2] for s in steps_of(codes, edits)).replace("-", "") == roles


def test_blocks_make_no_difference():
    draw = random.Random(2)
    for weights in [(8, 30, 30, 1, 1, 3, 3, 4), (9, 1, 1, 1, 1, 1, 1, 1)]:
        codes = "".join(draw.choices("suaoSUA-", weights, k=700))
        whole = lightest_edits(codes, 1000)
        assert all(lightest_edits(codes, n) == whole for n in (1, 7, 256))


# Made-up messages: (conv_id, turn, role, text).
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "cut off"), (2, 5, "assistant", "Yes. \n"),
    (3, None, "user", None), (3, None, None, "Odd."), (3, 7, "assistant", "Yes."), (3, 7, "assistant", "Yes."),
    (None, 1, "user", "Nobody's."), (None, 2, "tool", "Answer!"),
    (4, 1, "user", " \t\n"), (4, 2, "user", ""),
]


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(*r, 9, "x") for r in ROWS],
                                 "conv_id bigint, turn bigint, role string, text string, place int, cost string")


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(conversations):
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(conversations).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Hi.")),
        2: (2, 0, 0, 1, 2, 4, "DKDK", sha("user:Two.", "assistant:Yes. \n")),
        3: (0, 1, 1, 0, 2, 5, "RDKD", sha("user:Odd.", "assistant:Yes.")),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Nobody's.", "assistant:Answer!")),
        4: (0, 2, 0, 0, 1, 4, "DD", sha("")),
    }


def test_messages(conversations, spark):
    rows = repaired_conversations(conversations.where("conv_id = 2")).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(2, 1, "user", "Two.", 3), (2, 2, "assistant", "Yes. \n", 5)]
    # A truncated question without an answer is cheaper to delete than to keep.
    one = spark.createDataFrame([(1, 0, "user", "What now?"), (1, 1, "user", "x" * 200_000 + ".")], conversations.schema.names[:4])
    assert [r.role for r in repaired_conversations(one).orderBy("position").collect()] == ["user", "assistant"]
    assert repair_report(conversations.limit(0)).count() == 0
