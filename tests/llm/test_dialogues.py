"""Perspective rotation: the mask covers the text, and trained runs are the speaker's messages."""

from __future__ import annotations

import random

from tillage.llm.dialogues import rotate_perspectives

# Made-up chat turns, with a marker look-alike, nulls, a repeated turn and a system-only dialogue.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 2, "bo", "Hi <|end|>"), (1, 1, "ann", "Hello"), (1, 3, None, "who?"), (1, 4, "ann", None),
    (2, 0, "user", "A"), (2, 0, "user", "A"), (2, 5, "assistant", "B"), (2, None, "user", "late"), (3, 0, "system", "alone"),
]


def runs(row):
    out, at = [], 0
    for m in row.mask:
        out.append((row.text[at:at + m.n_chars], m.train))
        at += m.n_chars
    assert at == len(row.text)
    return out


def test_every_speaker_is_assistant_once(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, speaker int")
    got = {(r.conv_id, r.segment, r.speaker): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bo"), (1, 0, "unknown"), (2, 0, "user"), (2, 0, "assistant")}
    assert [t for t, train in runs(got[1, 0, "ann"]) if train] == ["Hello<|end|>", "<|end|>"]
    assert [t for t, train in runs(got[1, 0, "bo"]) if train] == ["Hi <\\|end|><|end|>"]
    assert got[1, 0, "bo"].text.startswith("<|system|>\nBe kind.<|end|>\n<|user ann|>\nHello<|end|>\n<|assistant|>\nHi")
    assert [m.role for m in got[1, 0, "bo"].messages] == ["system", "user", "assistant", "user", "user"]
    assert [m.content for m in got[2, 0, "user"].messages] == ["A", "A", "B", "late"]


def brute_force(turns):
    """Each speaker's view of each made-up dialogue: (role, name, content) of every message in order."""
    views = {}
    for conv in {t[0] for t in turns}:
        said = sorted((t[1] is None, t[1] or 0, t[2] or "unknown", t[3] or "") for t in turns if t[0] == conv)
        for speaker in {who for _, _, who, _ in said} - {"system"}:
            roles = ["assistant" if who == speaker else "system" if who == "system" else "user" for _, _, who, _ in said]
            views[conv, speaker] = [(role, who if role == "user" else None, text) for role, (_, _, who, text) in zip(roles, said)]
    return views


def test_views_equal_brute_force_in_long_and_sparse_dialogues(spark):
    chance = random.Random(6)
    turns = [*TURNS, *((4, i, "ab"[i % 2], f"m{i}") for i in range(2000)), (4, -1, "system", "rules"), (6, 0, "x", "long " * 100_000)]
    turns += [(5, 1000 * i, "system" if i == 0 else chance.choice("abc"), str(i)) for i in range(30)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): [tuple(m) for m in r.messages] for r in rotate_perspectives(df).collect()}
    assert got == brute_force(turns)


def test_very_long_dialogues_continue_with_their_system_message(spark):
    turns = [(c, i, "ab"[i % 2] if i else "system", str(i)) for c in (1, 2) for i in range(25 * c)] + [(3, i, "a", "x") for i in range(3)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = rotate_perspectives(df, 25).orderBy("conv_id", "segment", "speaker").collect()
    assert [(r.conv_id, r.segment, r.speaker, r.n_messages) for r in rows] == [
        (1, 0, "a", 25), (1, 0, "b", 25), (2, 0, "a", 25), (2, 0, "b", 25), (2, 1, "a", 26), (2, 1, "b", 26), (3, 0, "a", 3)]
    assert [m.content for m in rows[4].messages] == ["0", *map(str, range(25, 50))]
    assert rows[4].messages[0].role == "system"
    assert rotate_perspectives(df.limit(0)).count() == 0
