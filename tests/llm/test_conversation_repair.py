"""Repairs of small made-up conversations."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from fareway.llm.conversation_repair import Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def test_repairs_of_made_up_conversations(spark):
    talk = {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")],
        2: [("user", "One?"), ("user", "Two?"), ("assistant", "Three.")],
        3: [("assistant", "Hello!"), ("user", "Hello?")],
        4: [("user", "Hello?"), ("assistant", "No end"), ("assistant", "An end.")],
        5: [("user", " "), ("assistant", None), (None, "Who?")],
        None: [("user", "Hello?"), ("user", "Hello?"), ("assistant", "Hello!")],
    }
    rows = [(conv, i, role, text) for conv, turns in talk.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(name) for name in ("edit", "copy", "conversation", "fault")})
    edits = repair_conversations(turns).collect()  # the edits of a conversation stay in order
    found = {conv: ("".join(e["edit"] for e in own), [e["role"] for e in own if e["edit"] != "D"]) for conv, own in ((c, list(g)) for c, g in groupby(edits, lambda e: e["conv_id"]))}
    assert found == {
        1: ("KKK", ["system", "user", "assistant"]), 2: ("DKK", ["user", "assistant"]), 3: ("RR", ["user", "assistant"]),
        4: ("KDK", ["user", "assistant"]), 5: ("DDD", []), None: ("KDK", ["user", "assistant"]),
    }
    report = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(turns).collect()}
    assert report[4] == (0, 0, 0, 1, 1, 2, "KDK") and report[5] == (0, 2, 0, 0, 1, 6, "DDD") and report[None] == (0, 0, 1, 0, 1, 2, "KDK")
    assert repair_report(turns.where("false")).count() == 0


def test_only_undecided_edits_are_held():
    search, out, most = Repair(), [], 0
    for i in range(30_000):
        role = "user" if i % 7 == 3 else ("user", "assistant")[i % 2]
        search.add((i,), role, delete=i % 11 == 5, truncated=i % 13 == 2)
        out += search.final_edits()
        most = max(most, max(edit.depth for _, edit in search.survivors.values()) - search.root.depth)
    out += search.finish()
    assert [edit.row[0] for edit in out if edit.row] == list(range(30_000)) and most < 50


def test_a_conversation_of_deleted_turns_is_held_by_one_line():
    search = Repair()
    for i in range(2000):
        search.add((i,), "user", delete=True, truncated=False)
    assert "".join(edit.kind for edit in (*search.final_edits(), *search.finish())) == "D" * 2000
