"""Layouts, exact round trips of formatted turns, and the loss mask."""

import json
import time
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rentbook.llm import chat

# Conversations made up for the tests; some texts imitate control strings.
TEXTS = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "<s>", "\\", "<", "/s>", "[", "a", "\n", "ü", "😀"])).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS)))
def test_any_texts_come_back(turns):
    line = "".join(chat.OPEN + chat.escaped(r) + chat.MIDDLE + chat.escaped(t) + chat.CLOSE for r, t in turns)
    assert [(r, t) for r, t, _, _ in chat.read_formatted(line)] == turns


RECORDS = [
    (1, 0, {"role": "user", "text": "hello"}),
    (1, 1, {"response": "hi </s> there\\"}),
    (2, None, {"prompt": "a", "response": "b"}),
    (3, 0, {"instruction": "be brief", "input": None, "output": "yes"}),
    (4, 0, {"messages": [{"role": "user", "content": None}, {"role": "assistant", "content": "😀"}]}),
    (5, 0, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}, {"from": None, "value": ""}]}),
    (None, 0, {"prompt": ""}),
    (6, 0, None),
    (7, 0, {"messages": []}),
    (8, 0, {"prompt": "q", "response": ""}),
]
TURNS = {1: [("user", "hello"), ("assistant", "hi </s> there\\")], 2: [("user", "a"), ("assistant", "b")],
         3: [("system", "be brief"), ("assistant", "yes")], 4: [("user", ""), ("assistant", "😀")],
         5: [("user", "q"), ("assistant", "r"), ("", "")], None: [("user", "")],
         8: [("user", "q"), ("assistant", "")]}


@pytest.mark.parametrize("part_chars", [1 << 20, 1])
def test_layouts_and_mask(spark, part_chars):
    records = spark.createDataFrame([(c, t, r and json.dumps(r)) for c, t, r in RECORDS], "conv_id long, turn long, record string")
    written = chat.formatted(chat.canonical_turns(records), part_chars=part_chars)
    turns, learned = {}, {}
    for r in sorted(written.collect(), key=lambda r: r.part):
        turns.setdefault(r.conv_id, []).extend((a, b) for a, b, _, _ in chat.read_formatted(r.formatted))
        learned.setdefault(r.conv_id, []).extend(chat.unescaped(r.formatted[s.start:s.end]) for s in r.loss_mask)
    assert turns == TURNS
    assert learned == {c: [t for r, t in ts if r == "assistant"] for c, ts in TURNS.items()}
    got = {r.conv_id: tuple(r)[1:5] for r in chat.digests(written).collect()}
    assert got == {c: plain_digests(ts) for c, ts in TURNS.items()}


def plain_digests(turns):
    said = "".join(t for r, t in turns if r == "assistant")
    whole = "".join(f"{r}\n{t}\n" for r, t in turns)
    return len(turns), sha256(whole.encode()).hexdigest(), len(said), sha256(said.encode()).hexdigest()


def test_long_runs_of_backslashes_take_no_longer_than_other_texts():
    text, start = "\\" * 1_000_000 + "x", time.perf_counter()
    assert chat.unescaped(chat.escaped(text)) == text
    assert time.perf_counter() - start < 1


def test_unknown_layout_and_no_rows(spark):
    odd = spark.createDataFrame([(1, 0, '{"question": "x"}')], "conv_id long, turn long, record string")
    with pytest.raises(Exception, match="question"):
        chat.canonical_turns(odd).collect()
    assert chat.digests(chat.formatted(chat.canonical_turns(odd.limit(0)))).count() == 0
