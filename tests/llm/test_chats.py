"""Chat formatting and repair against plain versions, on turns made up for these tests."""

import itertools
import json
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from hitparade.llm import chat_format, chat_layouts, chat_repair, queries

TURNS = "conv_id long, turn long, role string, text string"


def test_layouts(spark):
    said = [("user", "ask"), ("assistant", "tell")]
    records = [  # made-up chats, one for each way to write them
        ({"prompt": "ask", "completion": "tell", "id": 3}, "prompt_completion", said),
        ({"prompt": "ask", "response": None}, "prompt_response", [("user", "ask"), ("assistant", "")]),
        ({"instruction": "ask", "input": "this", "output": "tell"}, "instruction_input", [("user", "ask\n\nthis"), said[1]]),
        ({"instruction": "ask", "input": "", "output": "tell"}, "instruction_input", said),
        ({"messages": [{"role": r, "content": t} for r, t in said], "role_play": True}, "messages", said),
        ({"system": "be", "messages": [{"role": "user", "content": "ask"}]}, "system_messages", [("system", "be"), said[0]]),
        ({"conversations": [{"from": "human", "value": "ask"}, {"from": "gpt", "value": "tell"}]}, "conversations", said),
        ({"role": "tool", "text": "x" * 3_000_000}, "message", [("tool", "x" * 3_000_000)]),
        ({"prompt": "ask"}, None, None), ({"messages": []}, None, None), ([1], None, None)]
    lines = [(i, json.dumps(r), "kept") for i, (r, _, _) in enumerate(records)] + [(90, None, "kept"), (91, "{bad", "kept")]
    df = spark.createDataFrame(lines, "id int, line string, layouts string")
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in chat_layouts.canonical_turns(
        df.withColumn("record", F.try_parse_json("line")), "record").collect()}
    assert got == {i: (name, turns) for i, (_, name, turns) in enumerate(records)} | {90: (None, None), 91: (None, None)}


def test_format_round_trip(spark):
    parts = ["### ", "#", ": ", "</turn>", "</turn", ">", "\\", "\\\\", "\n", "user", " ", "é🎉", "assistant"]
    rng = random.Random(1)
    turns = [(i, 0, rng.choice(["user", "assistant", "a: b", "x\\", "</turn>", "### ", ""]),
              "".join(rng.choice(parts) for _ in range(rng.randrange(9)))) for i in range(600)]
    turns += [(600, 0, None, None), (601, 0, "assistant", "a\\" * 500_000)]
    pieces = chat_format.format_turns(spark.createDataFrame(turns, TURNS))
    for r in chat_format.read_turns(pieces).collect():
        role, text = turns[r.conv_id][2] or "", turns[r.conv_id][3] or ""
        assert (r.role, r.text, r.loss_text) == (role, text, text if role == "assistant" else "")
        assert r.piece.count("</turn>") == r.piece.count("### ") == 1 and r.piece.endswith("</turn>\n")


def plain_repair(letters):
    """Cheapest (cost, audit) by trying every edit at every turn."""
    @lru_cache(None)
    def rest(i, state, inserted):
        found = [] if i < len(letters) or state not in chat_repair.SOUND else [(0, "")]

        def go(cost, edit, j, to, n=0):
            more = rest(j, to, n)
            if more:
                found.append((cost + more[0], edit + more[1]))

        for role in "ua":
            if state in chat_repair.STEPS[role] and inserted < 3:
                go(3, "I", i, chat_repair.STEPS[role][state], inserted + 1)
        if i < len(letters):
            go(4, "D", i + 1, state)
            if letters[i] not in chat_repair.GONE:
                extra = 3 if letters[i].isupper() else 0
                for role, cost, edit in ((letters[i].lower(), 0, "K"), ("u", 3, "R"), ("a", 3, "R")):
                    if state in chat_repair.STEPS.get(role, {}):
                        go(cost + extra, edit, i + 1, chat_repair.STEPS[role][state])
        return min(found, default=None)

    return rest(0, chat_repair.BEGIN, 0)


def test_parser():
    every = itertools.chain(*(itertools.product("suaxSUA02", repeat=n) for n in range(5)))
    rng = random.Random(2)
    for letters in [*every, *(rng.choices("suaxSUAX0123", k=rng.randrange(5, 60)) for _ in range(300))]:
        letters = "".join(letters)
        assert chat_repair.cheapest(chat_repair.parse(letters)) == plain_repair(letters)


@pytest.mark.parametrize("bits", [12, 3])
def test_repair(spark, monkeypatch, bits):
    """Short chunks must give the same repairs; conversation 3 is long, 4 ends empty, 5 has no turn numbers."""
    monkeypatch.setattr(chat_repair, "CHUNK_BITS", bits)
    turns = [(1, 0, "system", "Be."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "So \n"),
             (2, 0, "assistant", "Yes."), (2, 1, None, "No?"), (4, 0, "user", " \t"), (4, 3, "user", None),
             (5, None, "user", "a."), (5, None, "assistant", "b.")]
    turns += [(3, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(301)]
    df = spark.createDataFrame(turns, TURNS).repartition(5)
    got = {r.conv_id: r for r in queries.repaired_chats(df, df.select("conv_id").distinct(), ["turn", "text"]).collect()}
    show = lambda i: tuple(got[i])[1:8]
    assert show(1) == (1, 0, 1, 1, 1, 7, "KKDK")
    assert show(2) == (0, 0, 0, 0, 1, *plain_repair("ax"))
    assert show(3) == (0, 0, 0, 0, 0, 3, "K" * 301 + "I")
    assert show(4) == (2, 2, 0, 0, 1, 8, "DD")
    assert show(5) == (0, 0, 0, 0, 0, 0, "KK")
    rows = chat_repair.faults(df, ["turn", "text"])
    left = chat_repair.repaired_turns(rows, chat_repair.repair(rows)).where("conv_id = 1").orderBy("position").collect()
    assert [(r.position, r.role, r.text) for r in left] == [(0, "system", "Be."), (1, "user", "Hi."), (2, "assistant", "So \n")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert queries.formatted_chats(empty).count() == 0
    assert queries.repaired_chats(empty, spark.createDataFrame([(8,)], "conv_id long"), ["turn"]).first()[1:] == (
        0, 0, 0, 0, 0, 0, "", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
