"""Chat formatting: turns and trained texts come back as they were.  All turns are made up for the test."""

from __future__ import annotations

import hashlib

from skytiles.llm.chat import conversation_digests, format_examples


def test_round_trip_with_marks_in_texts(spark):
    talks = {
        1: [("system", "Be <s>brief</s>"), ("user", "a</s><s>assistant<m>x"), ("assistant", r"<\s> <\\m> </s"), ("user", "é"), ("assistant", "日本</s>")],
        2: [("user", "no reply <m>")],
        3: [("assistant", "first"), ("user", None), ("assistant", None), (None, "who? $1 \\1"), ("assistant", "<<s>"), ("user", "bye")],
        4: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    }
    rows = [(c, t, role, text, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, example string")
    found = {r.conv_id: r for r in conversation_digests(df).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for c, turns in talks.items():
        replies = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(replies), sha(replies))
    examples = format_examples(df.where("conv_id = 3")).orderBy("example").collect()
    assert [(e.example, e.loss_chars) for e in examples] == [(1, 5), (3, 0), (5, 5), (6, 0)]
    assert examples[2].text.startswith(examples[1].text) and examples[0].text[examples[0].loss_start :] == "first</s>"


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
