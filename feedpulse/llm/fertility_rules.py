"""Quality rules: repetition and length checks, and how a public vocabulary copes with a text.

Text in a language that the vocabulary knows takes few tokens a word, rarely
falls back to raw bytes and uses many different tokens. Encoded data, broken
encodings and word salad leave these bands, which are set per script.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import text_arrays as ta
from feedpulse.llm.tables import read_table
from feedpulse.llm.vocabularies import word_pieces

VOCABULARY = "piece_bpe_32k"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


class Band(NamedTuple):
    """What a text of one script may show; outside of it the text is rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float  # bits per token


# By the number of UTF-8 bytes that most non-ASCII letters of the script take:
# Latin; Greek, Cyrillic, Hebrew, Arabic; Indic, Thai, CJK; rare scripts and emoji.
BANDS = {
    "latin": Band(1.2, 8.0, 0.10, 5.0),
    "two_byte": Band(0.8, 8.0, 0.50, 4.5),
    "three_byte": Band(0.3, 4.0, 0.95, 4.0),
    "four_byte": Band(0.2, 4.0, 1.00, 3.0),
}
SCRIPTS = list(BANDS)
# Script of each lead byte, -1 for ASCII and continuation bytes.
LEAD = np.full(256, -1)
LEAD[0xC2:0xCA], LEAD[0xCA:0xE0], LEAD[0xE0:0xF0], LEAD[0xF0:0xF8] = 0, 1, 2, 3

METRICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, byte_share double, entropy double, script string"
)


def _bytes_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _repeated_words(words: ta.Segments, n: int) -> np.ndarray:
    """Words per row that lie in a 3-word window found twice or more in the row."""
    value, first = ta.shingles(words, 3)
    _, which, count = np.unique(ta.spread(value, words.row[first]), return_inverse=True, return_counts=True)
    again = first[count[which] > 1]
    covered = np.zeros(len(words.row), dtype=bool)
    for i in range(3):
        covered[again + i] = True
    return ta.per_row(words.row[covered], n)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: ta.Segments, n: int) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    lines = ta.Segments(data, offsets, ta.IS_NEWLINE)
    line_of_word = np.searchsorted(lines.start, words.start, side="right") - 1
    used = np.unique(line_of_word)
    row = lines.row[used]
    _, first = np.unique(ta.spread(lines.hash[used], row), return_index=True)
    return ta.per_row(row, n) - ta.per_row(row[first], n)


def _token_metrics(vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, share of byte-fallback tokens and bits per token of each row."""
    n, raw = len(offsets) - 1, data.tobytes()
    ids = [b"".join(map(vocabulary.__getitem__, raw[offsets[i] : offsets[i + 1]].split())) for i in range(n)]
    length = np.array([len(x) // 2 for x in ids], dtype=np.int64)
    row = np.repeat(np.arange(n, dtype=np.uint32), length)
    token = np.frombuffer(b"".join(ids), dtype="<u2")
    total = np.maximum(length, 1)
    byte_share = ta.per_row(row[vocabulary.is_byte[token]], n) / total
    pair, count = np.unique((row << np.uint32(16)) | token, return_counts=True)
    row = pair >> np.uint32(16)
    share = count / total[row]
    return length, byte_share, np.abs(ta.per_row(row, n, -share * np.log2(share)))


def text_metrics(text: pa.Array, tokenizer_dir: str | None = None) -> pa.Array:
    """The ``METRICS`` of each text of a batch."""
    parts = []
    for _, data, offsets in ta.slices(text, ta.SHORT_SLICE_BYTES):
        n = len(offsets) - 1
        words = ta.Segments(data, offsets, ta.IS_SPACE)
        tokens, byte_share, entropy = _token_metrics(word_pieces(tokenizer_dir, VOCABULARY), data, offsets)
        lead = np.stack([_bytes_per_row(LEAD[data] == k, offsets) for k in range(1, 4)])
        letters = ta.per_row(words.row, n, words.length)
        script = np.where(lead.sum(0) * 4 > letters / 2, lead.argmax(0) + 1, 0)
        continued = _bytes_per_row((data & 0xC0) == 0x80, offsets)
        columns = [
            ta.per_row(words.row, n),
            letters.astype(np.int64) - continued,
            _bytes_per_row(SYMBOLS[data], offsets),
            _repeated_lines(data, offsets, words, n),
            _repeated_words(words, n),
            tokens,
        ]
        parts.append([*(c.astype(np.int64) for c in columns), byte_share, entropy, np.array(SCRIPTS, object)[script]])
    types = [pa.int64()] * 6 + [pa.float64()] * 2 + [pa.string()]
    names = [field.split()[0] for field in METRICS.split(", ")]
    columns = [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], t) for i, t in enumerate(types)]
    return pa.StructArray.from_arrays(columns, names)


def _metrics_udf(tokenizer_dir: str | None):
    def metrics(text: pa.Array) -> pa.Array:
        return text_metrics(text, tokenizer_dir)

    metrics.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(metrics, METRICS)


def _judged(docs: DataFrame, carried: list, bands: Mapping[str, Band], tokenizer_dir: str | None) -> DataFrame:
    """``carried`` columns of each document with its metrics, broken rules and verdict."""
    band = F.create_map(
        *[x for script, b in bands.items() for x in (F.lit(script), F.struct(*map(F.lit, b)))]
    )
    least_chars, most_chars, most_bytes, least_entropy = (F.col(f"band.col{i}") for i in range(1, 5))
    chars = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    reasons = F.array_compact(
        F.array(
            F.when(chars < least_chars, F.lit("short tokens")),
            F.when(chars > most_chars, F.lit("long tokens")),
            F.when(F.col("byte_share") > most_bytes, F.lit("byte fallback")),
            F.when(F.col("entropy") < least_entropy, F.lit("low entropy")),
        )
    )
    return (
        docs.select(F.struct(*carried).alias("carried"), _metrics_udf(tokenizer_dir)("text").alias("m"))
        .select("carried", "m.*", F.element_at(band, F.col("m.script")).alias("band"))
        .withColumns({"chars_per_token": chars, "base_failed": base_failed, "reasons": reasons})
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("band")
    )


def fertility_rules(
    docs: DataFrame, bands: Mapping[str, Band] = BANDS, tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per document: its metrics, ``base_failed``, the ``reasons`` of the bands it leaves, ``kept``.

    Words are runs of bytes other than ASCII white space. ``base_failed``: fewer
    than 50 words, or more than half of them in repeated 3-word windows. NULL and
    empty texts have no words and fail. Documents are judged one by one, so repeated
    rows give repeated results and an empty table an empty result; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    return _judged(docs, ["doc_id"], bands, tokenizer_dir).select("carried.*", "*").drop("carried")


def keep_good_documents(
    docs: DataFrame, bands: Mapping[str, Band] = BANDS, tokenizer_dir: str | None = None
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return _judged(docs, docs.columns, bands, tokenizer_dir).where("kept").select("carried.*")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return fertility_rules(read_table(spark, tables_dir, "documents"))
