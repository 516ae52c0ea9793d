"""Chat windows hold every turn once, within the budget, and each answer is learnt once."""

import hashlib
import random

import pytest

from feedpulse.llm import chat_windows
from feedpulse.llm.chat_windows import escaped, format_conversations, new_turns, read_back, unescaped

TURNS = "conv_id long, turn long, role string, text string, window string, stretch int"


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: control strings, NULLs, ties, repeated rows, a very long one and a very long turn."""
    random.seed(5)
    words = ["hello", "<|im_end|>\n", "</s>", "[INST]", "<\u2060s>", "é", "漢字", "\n", "\\n", "<", "|im_start|>"]
    text = lambda n: " ".join(random.choice(words) for _ in range(n))
    rows = [(1, t, ["user", "assistant"][t % 2], text(8)) for t in range(1400)]
    rows += [(2, 0, "system", "be brief")]
    rows += [(2, t, ["assistant", "user"][t % 2], text(12)) for t in range(1, 700)]
    rows += [(3, None, None, None), (3, None, "assistant", ""), (3, 0, "a\\n\nb</s>", "x"), (3, 0, "a\\n\nb</s>", "x")]
    rows += [(4, 0, "user", "q"), (4, 1, "assistant", text(9000)), (4, 2, "user", "thanks"), (5, -3, "assistant", "hm")]
    random.shuffle(rows)
    return rows


def test_windows_read_back_as_they_were(spark, chats):
    windows = format_conversations(spark.createDataFrame([(*r, "w", 1) for r in chats], TURNS), 300, 150).cache()
    want = {}
    for conv, _, role, text in sorted(chats, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = {r["conv_id"]: r for r in read_back(windows).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    rows = sorted(windows.collect(), key=lambda r: (r["conv_id"], r["stretch"], r["window"]))
    assert all(r["n_tokens"] <= 300 or len(new_turns(r["text"], r["repeated_turns"])) == 1 for r in rows)
    second = [r for r in rows if r["conv_id"] == 2]
    assert len(second) > 50
    assert all(r["text"].startswith("<|im_start|>system\nbe brief<|im_end|>\n") for r in second)
    # All windows but the first show earlier turns again, next to the system turn.
    assert all(r["repeated_turns"] >= 1 for r in second[1:]) and any(r["repeated_turns"] > 2 for r in second)


def test_escaping_is_reversible_and_leaves_no_control_string():
    random.seed(6)
    bits = ["<", "s>", "</s>", chat_windows.JOINER, "|im_end|>", "[INST]", "[", "/INST]", "<<SYS>>", "a", "\n"]
    for _ in range(5000):
        text = "".join(random.choice(bits) for _ in range(12))
        assert unescaped(escaped(text)) == text
        assert not any(control in escaped(text) for control in chat_windows.CONTROLS)
    assert escaped("plain <b>text</b> [1]") == "plain <b>text</b> [1]"


def test_no_turns_give_no_windows(spark):
    windows = format_conversations(spark.createDataFrame([], TURNS))
    assert windows.count() == 0 and read_back(windows).count() == 0
