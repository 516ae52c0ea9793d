"""Chat conversations as training texts within a token budget.

A conversation is cut between turns into windows. Each starts with its system
turn and as many of the turns before it as the history allowance holds, so the
model sees what an answer refers to. Only assistant turns that no earlier window
had are marked as targets: each is learnt once.

Which turns a window holds follows from running sums of their token counts, so
a window is found by two searches. Conversations are cut into stretches of
:data:`STRETCH` turn numbers beforehand, which are worked on separately however long
a conversation is.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.vocabularies import byte_bpe

VOCABULARY = "byte_bpe_50k"
BUDGET = 2048
HISTORY = 512
HISTORY_TURNS = 8
STRETCH = 256
TARGET_ROLE = "assistant"

# Strings that common public chat templates give a meaning of their own.
CONTROLS = [
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
]
START, END = CONTROLS[:2]
# Word joiners after the first character keep a control string in a text from being read as one.
JOINER = "\u2060"
_ESCAPABLE = re.compile("|".join(f"{re.escape(c[0])}{JOINER}*{re.escape(c[1:])}" for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
    ("repeated_turns", pa.int32()), ("targets", pa.list_(pa.int32())), ("n_tokens", pa.int64()),
])
WINDOW_COLUMNS = (
    "conv_id long, stretch long, window int, text string, repeated_turns int, targets array<int>, n_tokens long"
)
READ_BACK = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
READ_BACK_COLUMNS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escaped(text: str) -> str:
    """``text`` with one more joiner in every control string, and in those that have joiners already."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + JOINER + m[0][1:], text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == JOINER else m[0], text)


def _header(role: str) -> str:
    return START + escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(header))


def _spans(tokens: list[int], context: int, system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """``(first repeated turn, first new turn, end)`` of each window.

    ``context`` turns at the start were new in an earlier stretch. The first ``system``
    turns open every window.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    start = context
    while start < len(tokens):
        back = max(int(np.searchsorted(sums, sums[start] - history)), min(system, start))
        opening = sums[min(system, start)]
        end = int(np.searchsorted(sums, sums[back] + budget - opening, side="right")) - 1
        end = min(max(end, start + 1), len(tokens))
        yield back, start, end
        start = end


def _format(
    tokenizer_dir: str | None, budget: int, history: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Windows of the stretches in a task, whose rows arrive in order."""
    bpe = byte_bpe(tokenizer_dir, VOCABULARY)
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out, held = [], 0
    for (conv_id, stretch), turns in itertools.groupby(rows, key=lambda r: r[:2]):
        context, system, parts, tokens = 0, 0, [], []
        for position, (_, _, is_context, role, text) in enumerate(turns):
            system += position == 0 and role == "system"
            context += is_context
            part = (_header(role), escaped(text), role == TARGET_ROLE)
            parts.append(part)
            tokens.append(len(bpe.encoding.encode_ordinary(part[0] + part[1] + END + "\n")))
        for number, (back, start, end) in enumerate(_spans(tokens, context, system, budget, history)):
            shown = [*range(min(system, start)), *range(back, end)]
            text, at, targets = [], 0, []
            for turn in shown:
                header, body, is_target = parts[turn]
                if is_target and turn >= start and body:
                    targets += [at + len(header), at + len(header) + len(body)]
                text.append(f"{header}{body}{END}\n")
                at += len(text[-1])
            repeated = len(shown) - (end - start)
            out.append((conv_id, stretch, number, "".join(text), repeated, targets, sum(tokens[t] for t in shown)))
            held += at
        if held > 4_000_000:
            yield _batch(out, WINDOWS)
            out, held = [], 0
    yield _batch(out, WINDOWS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def format_conversations(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokenizer_dir: str | None = None
) -> DataFrame:
    """Training windows of ``turns`` (``conv_id, turn, role, text``), each at most ``budget`` tokens long.

    A turn that alone exceeds the budget still gets a window, whole. ``targets`` holds
    start and end of each text to learn, in characters of ``text``, one after the
    other; the first ``repeated_turns`` turns of a window were new in an earlier one.
    ``stretch`` and ``window`` give the order within a conversation.

    Turns are taken by number, NULL first, and equal numbers by role and text; repeated rows
    are turns of their own. A NULL role or text is empty. Conversations without
    rows, and empty tables, give no window. Other columns are ignored.
    """
    at = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(0)).cast("long")
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), at.alias("stretch"), F.lit(0).alias("is_context"),
    )
    # What later stretches need from earlier ones: the turns just before, and the system turn.
    before = rows.where(F.col("turn") % STRETCH >= STRETCH - HISTORY_TURNS).withColumn("stretch", F.col("stretch") + 1)
    later = rows.where("stretch > 0").select("conv_id", "stretch").distinct()
    order = F.struct(F.col("turn").isNotNull(), "turn", "role", "text")
    opening = rows.where("stretch <= 0").join(later.select("conv_id").distinct(), "conv_id", "left_semi")
    opening = opening.groupBy("conv_id").agg(F.min_by(F.struct("role", "text"), order).alias("first"))
    opening = opening.where("first.role = 'system'").select(
        "conv_id", F.lit(None).cast("long").alias("turn"), "first.role", "first.text", F.lit(1).alias("is_context")
    )
    context = before.join(later, ["conv_id", "stretch"], "left_semi").withColumn("is_context", F.lit(1))
    rows = rows.unionByName(context).unionByName(opening.join(later, "conv_id"))
    placed = rows.repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", F.desc("is_context"), F.asc_nulls_first("turn"), "role", "text"
    )
    return placed.select("conv_id", "stretch", "is_context", "role", "text").mapInArrow(
        functools.partial(_format, tokenizer_dir, budget, history), WINDOW_COLUMNS
    )


def new_turns(text: str, repeated_turns: int) -> list[tuple[str, str]]:
    """Role and text of the turns that a window shows for the first time."""
    turns = [(_role(role), unescaped(body)) for role, body in _TURN.findall(text)]
    return turns[repeated_turns:]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out = []
    for conv_id, windows in itertools.groupby(rows, key=lambda r: r[0]):
        turns_hash, loss_hash, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, text, repeated, targets in windows:
            chars += len(text)
            for role, body in new_turns(text, repeated):
                n_turns += 1
                turns_hash.update(f"{role}\n{body}\n".encode())
            for start, end in zip(targets[::2], targets[1::2], strict=True):
                learnt = unescaped(text[start:end])
                loss_chars += len(learnt)
                loss_hash.update(learnt.encode())
        out.append((conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
        if len(out) == 5_000:
            yield _batch(out, READ_BACK)
            out = []
    yield _batch(out, READ_BACK)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold once read again: turns and learnt text with their digests.

    A check that formatting lost nothing and that no text is learnt twice. Windows pass one by one,
    so a conversation may have any number of them.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return ordered.select("conv_id", "text", "repeated_turns", "targets").mapInArrow(_read_back, READ_BACK_COLUMNS)
