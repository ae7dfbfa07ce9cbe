from __future__ import annotations

import hashlib
import json
from collections import defaultdict

from pyspark.sql import functions as F

from basketflow.llm.chat_format import CONTROL_STRINGS, ESCAPE, LAYOUTS, escaped, format_conversations, format_turn_rows, record_turns, unescaped, with_turns

# Made-up turns, some of them trying to forge control strings.
HOSTILE = "".join(CONTROL_STRINGS) + f"{ESCAPE}0{ESCAPE}e <|turn<|turn|>|> \\ \n"
ROWS = [
    (1, 2, "assistant", HOSTILE), (1, 1, "user", "hi"), (1, 1, "user", "hi"), (1, 3, "tool\n<|end|>", None),
    (2, 0, None, ""), (2, None, "assistant", "no turn"), (None, 0, "assistant", "no id"), (3, 5, "user", "x" * 100_000),
    *((4, t, ("user", "assistant")[t % 2], f"{t} é\U0001f600") for t in range(2_000)),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    by_id = defaultdict(list)
    for c, t, r, x in ROWS:
        by_id[c].append(((t is not None, t or 0), r or "", x or ""))
    want = []
    for c, turns in by_id.items():
        turns.sort()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        want.append((c, len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss), digest(loss)))
    got = [tuple(r)[:5] for r in format_turn_rows(rows).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert format_turn_rows(rows.limit(0)).collect() == []


def test_no_control_string_survives_in_a_text(spark):
    df = spark.createDataFrame([(HOSTILE,), ("plain",)], "text string")
    for raw, safe, back in df.select("text", escaped(F.col("text")), unescaped(escaped(F.col("text")))).collect():
        assert back == raw and not any(c in safe for c in CONTROL_STRINGS)


def test_layouts(spark):
    # Made-up records, one for each known layout and two for none.
    records = [
        {"role": "user", "text": "a"},
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"prompt": "a", "response": "b"},
        {"instruction": "a", "input": "", "output": "b"},
        {"question": "a"},
        [1, 2],
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, js string")
    got = {r.id: r for r in with_turns(df.select("id", F.parse_json("js").alias("record"))).collect()}
    assert [got[i].layout for i in range(7)] == [x.name for x in LAYOUTS] + [None, None]
    assert [[tuple(t) for t in got[i].turns] for i in (1, 2, 4, 5)] == [
        [("user", "a"), ("assistant", None)], [("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b")], [],
    ]


def test_real_records_differ_a_little(spark):
    # Made-up records with fields that no layout knows, without optional ones, and with empty lists.
    records = [
        {"id": 7, "messages": [{"role": "user", "content": "a", "name": "x"}, {"role": "assistant", "content": "b", "tool": {"messages": []}}], "meta": {"role": [1]}},
        {"messages": []},
        {"messages": [{"role": "user"}]},
        {"conversations": []},
        {"instruction": "a", "output": "b", "source": None},
        {"prompt": "a", "response": "b", "score": {"x": [1, {"y": 2}]}},
        {"prompt": "a", "text": "b"},
        {"messages": "no list"},
        "text", None,
    ]
    df = spark.createDataFrame([(i, json.dumps(r), "old", "old") for i, r in enumerate(records)], "id int, js string, layout string, turns string")
    got = with_turns(df.select("id", F.parse_json("js").alias("record"), "layout", "turns"))
    assert got.columns == ["id", "record", "layout", "turns"]
    rows = sorted(got.select("id", "layout", "turns").collect())
    assert [r.layout for r in rows[:7]] == ["messages", "messages", "messages", "from_value", "instruction", "prompt_response", None]
    assert [[tuple(t) for t in r.turns] for r in rows[:7]] == [
        [("user", "a"), ("assistant", "b")], [], [("user", None)], [], [("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b")], [],
    ]
    assert len(rows) == len(records) and all(not r.turns for r in rows[6:])


def test_turns_of_one_record_keep_their_order(spark):
    said = [("user", "z"), ("assistant", "y"), ("user", "x"), ("assistant", "w"), ("system", "a")]
    js = json.dumps({"messages": [{"role": r, "content": t} for r, t in said]})
    df = spark.createDataFrame([(1, 0, js), (1, 1, js)], "conv_id long, turn long, js string").withColumn("record", F.parse_json("js"))
    text = format_conversations(record_turns(with_turns(df), "conv_id", "turn"), "conv_id", "turn").first().formatted
    assert text == "".join(f"<|turn|>{r}\n{t}<|end|>" for r, t in said * 2)


def test_formatted_text(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    row = format_conversations(rows, "conv_id", "turn").first()
    assert row.formatted == "<|turn|>user\na<|end|><|turn|>assistant\nb<|end|>"
    assert [tuple(m) for m in row.loss_mask] == [(21, 0), (18, 1)]
