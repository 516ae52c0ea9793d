"""Operators on texts against direct computation, on invented rows with every kind of oddity."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm import fertility_rules, line_crf, packing, suffix_dedup
from feedpulse.llm.vocabularies import byte_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_counts(odd_docs, odd_texts):
    found = {r["doc_id"]: r for r in fertility_rules.fertility_rules(odd_docs).collect()}
    for doc_id, text, *_ in odd_texts:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (len(repeated), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rules_reject_encoded_data(spark):
    prose = (
        "Early in spring the farmers open their barns and carry tools down to the fields. Snow still lies along "
        "the northern fence, but water already runs through every ditch. A neighbour brings bread, somebody else "
        "repairs an old pump, and before noon most of the seed has been sown. When evening comes they sit outside, "
        "talk about prices, weather and children, then walk home slowly under a pale moon."
    )
    encoded = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(80))
    docs = spark.createDataFrame([(1, prose), (2, encoded)], "doc_id long, text string")
    kept = {r["doc_id"]: r for r in fertility_rules.fertility_rules(docs).collect()}
    assert kept[1]["kept"] and not kept[2]["base_failed"]
    strict = {k: b._replace(min_chars_per_token=1.9) for k, b in fertility_rules.BANDS.items()}
    assert [r["doc_id"] for r in fertility_rules.keep_good_documents(docs, strict).collect()] == [1]


def removed_by_comparison(texts):
    first, result = {}, {}
    for doc_id, text, *_ in sorted(texts, key=lambda r: r[0]):
        data = (text or "").encode()
        gone, new = bytearray(len(data)), []
        for at in range(len(data) - 49):
            piece = data[at : at + 50]
            if first.get(piece, doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
            else:
                new.append(piece)
        for piece in new:
            first.setdefault(piece, doc_id)
        spans = sum(1 for i in range(len(data)) if gone[i] and not (i and gone[i - 1]))
        result[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_passages_removed(odd_docs, odd_texts):
    found = {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_dedup.remove_repeated_passages(odd_docs).collect()}
    assert found == removed_by_comparison(odd_texts)


def components_by_comparison(texts, size, percent):
    sets = {}
    for doc_id, text, *_ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def _peak(step):
    """What ``step`` returns, and the most bytes that it held at a time."""
    tracemalloc.start()
    try:
        return step(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _flat(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def test_packing_is_gapless_and_whole(odd_docs, odd_texts):
    rows = packing.pack_documents(odd_docs, window_sequences=2).collect()
    bpe = byte_bpe(None, packing.VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        pieces[r["doc_id"]].append(np.frombuffer(r["ids"], "<u4"))
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]].append(r["length"])
    for doc_id, text, *_ in odd_texts:
        assert np.concatenate(pieces[doc_id]).tolist() == [*bpe.ids(text).tolist(), 0]
    filled = [sum(sequences[i]) for i in range(len(sequences))]
    assert filled[:-1] == [1024] * (len(filled) - 1)


def test_packing_keeps_every_window_on_target():
    queues = {"a": 60_000, "b": 30_000, None: 10_000}
    schedule = packing.RoundRobin(queues, 2_000, {"a": 1, "b": 1, None: 1})
    served = [schedule.boundary(i) for i in range(schedule.windows + 1)]
    assert served[-1].tolist() == [60_000, 30_000, 10_000]
    early = [(b - a).tolist() for a, b in zip(served[:14], served[1:])]
    assert all(abs(n - 2_000 / 3) <= 1 for window in early for n in window)
    place = sorted(p + i for s, n in queues.items() for p, run in schedule.runs(s, 0, n) for i in (0, run - 1))
    assert place[0] == 0 and place[-1] == 99_999


def test_vocabulary_matches_its_json_form():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("two  spaces\n\n and\ttabs ", "don't 12,5 漢字 é", "marker <|endoftext|> inside"):
        assert byte_bpe(None, "byte_bpe_50k").ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_quality_is_learnt(spark):
    good = "The river runs past the old mill.\nPeople walk there on quiet days, and rest."
    bad = "buy | now | cheap\nclick | here | fast | deal\nbuy | now | cheap"  # made up for the test
    docs = spark.createDataFrame([(i, f"{(good, bad)[i % 2]} {i}") for i in range(60)] + [(90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(90, None), (None, 1)], "doc_id long, quality int")
    chain = line_crf.train(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", line_crf.quality_score(chain)).collect()}
    assert all(scores[i] > 0.7 if i % 2 == 0 else scores[i] < 0.3 for i in range(40, 60))
    assert scores[90] == scores[91] == pytest.approx(0.5)
    unlearnt = line_crf.train(docs, labels.where("false"))
    assert {round(r[0], 6) for r in docs.select(line_crf.quality_score(unlearnt)).collect()} == {0.5}


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    features, row = rng.normal(size=(5, line_crf.FEATURES)), np.array([0, 0, 0, 1, 1])
    chain = line_crf.Chain(rng.normal(size=line_crf.FEATURES) / 4, rng.normal(size=(2, 2)), 0, 1, 0.5)
    found, _ = chain.marginals(features, row)
    score = features @ chain.weights
    for lines in ([0, 1, 2], [3, 4]):
        total = np.zeros(len(lines) + 1)
        for labels in np.ndindex(*(2,) * len(lines)):
            weight = np.exp(sum(score[i] * y for i, y in zip(lines, labels)) + sum(chain.steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight * np.array([1, *labels])
        assert np.allclose(found[lines], total[1:] / total[0])
