"""Round trips of conversations; all turns are made up here."""

from __future__ import annotations

import hashlib

from fleetmart.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, window string, offset int"
TRICKY = "<|turn|>user<|text|> <\\|end|> </s>[INST] ok [/INST] [\\\\INST] <<s> <"


def conversations() -> list[tuple]:
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", TRICKY), (1, 2, "assistant", TRICKY), (2, 0, None, None), (2, None, "assistant", ""), (None, 0, "assistant", "alone")]
    rows += [(3, 0, "system", "rules")] + [(3, i, ("user", "assistant")[i % 2], f"{i} " + "word é " * (i * 7 % 90)) for i in range(1, 120)]
    rows += [(4, 0, "assistant", "long " * 5000), (4, 1, "user", "x"), (4, 1, "user", "x")]
    return rows


def test_round_trip_and_loss_mask(spark):
    rows = conversations()
    turns = spark.createDataFrame([(*r, "kept out", 1) for r in rows], SCHEMA)
    found = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv_id, r in found.items():
        own = sorted(((t is None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv_id))
        said = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        target = "".join(text for *_, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())


def test_windows_keep_budget_system_turn_and_history(spark):
    turns = spark.createDataFrame([(*r, None, None) for r in conversations() if r[0] == 3], SCHEMA)
    windows = chat_format.format_conversations(turns).orderBy("window").collect()
    assert len(windows) > 3
    for before, w in zip(windows, windows[1:]):
        assert w.formatted.startswith("<|turn|>system<|text|>rules<|end|>")
        history = w.formatted.split("<|turn|>")[2 : 1 + w.repeated]
        assert history and before.formatted.endswith("".join("<|turn|>" + h for h in history))
        assert len(w.formatted) / chat_format.CHARS_PER_TOKEN < chat_format.WINDOW_TOKENS + 200


def test_no_conversations(spark):
    assert chat_format.conversation_digests(chat_format.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
