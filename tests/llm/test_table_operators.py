"""Mixing, sharding, archives, rollups and vector search on small invented tables."""

import base64
import gzip
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import sharding, source_mixing, vector_search, warc
from feedpulse.llm.token_rollups import TokenRollups


def test_mix_meets_targets(spark):
    sizes = {"a": 300, "b": 300, None: 20}
    rows = [(i, s, 10) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("text", F.lit("x"))
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "source string, weight int")
    mixed = source_mixing.mix_sources(docs, weights, size=F.col("size"), carried=["source"]).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[r["document"]["source"]] += r["size"] * r["times"]
        target[r["document"]["source"]] = r["target"]
    # The small source stops at three times its size; the rest is shared 1 to 2.
    assert target == pytest.approx({None: 600, "a": (6200 - 600) / 3, "b": (6200 - 600) * 2 / 3})
    assert all(abs(taken[s] - target[s]) <= 10 for s in sizes)


def test_mix_of_odd_rows(odd_docs, no_docs):
    weights = source_mixing.cycling_weights(odd_docs)
    assert {r[0]: r[1] for r in weights.collect()} == {"": 1, "a": 2, "b": 3, None: 1}
    assert source_mixing.mixed_documents(odd_docs, weights).columns == odd_docs.columns
    assert source_mixing.mix_sources(odd_docs, weights).count() == odd_docs.count()
    assert source_mixing.mix_sources(no_docs, source_mixing.tempered_weights(no_docs)).count() == 0


def test_mix_of_a_table_without_words(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, None, None), (3, "a", " ")], "doc_id long, source string, text string")
    mixed = source_mixing.mix_sources(docs, source_mixing.cycling_weights(docs)).collect()
    assert sorted((r["document"]["doc_id"], r["size"], r["target"], r["times"]) for r in mixed) == [
        (1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1)]


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, i // 3 if i < 300 else None) for i in range(1001)] + [(i, -1) for i in range(2000, 2400)]
    docs = spark.createDataFrame(rows, "doc_id long, link long")
    placed = sharding.balanced_shards(docs, F.col("link"), carried=("doc_id", "link")).collect()
    count = Counter(r["shard"] for r in placed)
    assert len(count) == 8 and max(count.values()) - min(count.values()) <= 1
    for shard, n in count.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))
    homes = defaultdict(set)
    for r in placed:
        homes[r["link"]].add(r["shard"])
    assert all(len(homes[i]) == 1 for i in range(100))


@pytest.mark.parametrize(("hot", "alone"), [(1500, 300), (0, 0)])
def test_shards_cut_no_more_groups_than_needed(spark, hot, alone):
    rows = [(i, i // 3) for i in range(2700)] + [(i, -1) for i in range(3000, 3000 + hot)]
    rows += [(i, None) for i in range(5000, 5000 + alone)]
    docs = spark.createDataFrame(rows, "doc_id long, link long")
    homes, count = defaultdict(set), Counter()
    for r in sharding.balanced_shards(docs, F.col("link"), carried=("doc_id", "link")).collect():
        homes[r["link"]].add(r["shard"])
        count[r["shard"]] += 1
    assert sum(count.values()) == len(rows) and max(count.values()) - min(count.values()) <= 1
    assert len(homes[-1]) == -(-hot // max(count.values()))
    # Without single documents to fill gaps, a group may be left over for each shard but one.
    assert sum(len(homes[i]) > 1 for i in range(900)) <= (0 if alone else 7)


def test_shards_of_odd_rows(nameless_docs, no_docs):
    assert sharding.balanced_shards(nameless_docs, F.xxhash64("text")).count() == 5
    assert sharding.balanced_shards(no_docs, F.xxhash64("text")).count() == 0


def test_archive_round_trip(spark, out_dir):
    large = "ä" * 900
    pages = [(1, "u1", large), (2, "u\r\n2", large), (3, None, "small"), (4, "u4", "small"), (5, "u5", None)]
    pages += [(6, "u6", f"{large}\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (None, "u7", "x"), (2, "u\r\n2", large)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{out_dir}/warc")
    rows = warc.read_warc(spark, f"{out_dir}/warc").collect()
    assert {r["status"] for r in rows} == {"record"} and len(rows) == 8
    by_id = {r["record_id"]: r for r in rows}
    assert by_id["<urn:page:1>"]["record_type"] == "revisit" and by_id["<urn:page:1>"]["refers_to"] == "<urn:page:2>"
    assert by_id["<urn:page:1>"]["payload_bytes"] == 1800
    assert bytes(by_id["<urn:page:6>"]["payload"]).decode() == pages[5][2]


def test_very_long_and_damaged_pages_of_an_archive(spark, out_dir):
    html = ["x" * (1 << 24), "y" * 2_000, "z" * 3_000]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{out_dir}/warc")
    (name,) = [n for n in os.listdir(f"{out_dir}/warc") if n.startswith("part")]
    with open(f"{out_dir}/warc/{name}", "rb") as file:
        data = file.read()
    found = list(warc.salvage(data))
    assert sorted(len(b.partition(b"\r\n\r\n")[2]) for _, _, h, b in found) == sorted(map(len, html))
    at, length = next((at, n) for at, n, _, b in found if b"y" * 2_000 in b)
    torn = data[: at + length // 2] + data[at + length // 2 + 5 :]  # deliberately damaged
    found = list(warc.salvage(torn))
    assert [h is None for _, _, h, _ in found].count(True) == 1
    assert sorted(len(b.partition(b"\r\n\r\n")[2]) for _, _, h, b in found if h) == [3_000, 1 << 24]


def test_salvage_skips_damage():
    def record(i, body):
        digest = hashlib.sha1(body).hexdigest()
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    plain = [record(i, b"body %d" % i * 9) for i in range(4)]
    broken = plain[1].replace(b"body", b"b0dy", 1)  # deliberately corrupted
    found = list(warc.salvage(b"junk" + plain[0] + broken + plain[2]))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == [None, "<0>", None, "<2>"]
    assert [n for _, n, h, _ in found if h is None] == [4, len(broken)]
    members = [gzip.compress(r) for r in plain]
    torn = members[1][: len(members[1]) // 2]
    found = list(warc.salvage(members[0] + torn + members[2] + members[3][:-3]))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == ["<0>", None, "<2>", None]
    assert list(warc.salvage(b"")) == []


def test_salvage_reads_all_records_of_a_member_and_base32_digests():
    def record(i, body, digested=None, http=""):
        digest = base64.b32encode(hashlib.sha1(digested or body).digest()).decode()
        block = http.encode() + body
        kind = "Content-Type: application/http\r\n" if http else ""
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\n{kind}WARC-Payload-Digest: sha1:{digest}\r\n"
        return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    chunked = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    plain = [record(0, b"zero"), record(1, b"one"), record(2, b"3\r\ntwo\r\n0\r\n\r\n", b"two", chunked), record(3, b"three")]
    plain[1] = plain[1].replace(b"\r\n\r\none", b"\r\n\r\n0ne")  # deliberately corrupted
    whole = gzip.compress(b"".join(plain))
    for data in (b"".join(plain), whole):
        found = list(warc.salvage(data))
        assert [h and h["warc-record-id"] for _, _, h, _ in found] == ["<0>", None, "<2>", "<3>"]
    assert {(at, n) for at, n, _, _ in found} == {(0, len(whole))}
    found = list(warc.salvage(whole + b"junk" + gzip.compress(plain[3] + b"rest")))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == ["<0>", None, "<2>", "<3>", None, "<3>", None]


def test_rollups_count_each_batch_once(spark, out_dir):
    columns = "change string, source string, lang string, tokenizer string, text string"
    load = [("insert", s, None, "byte_bpe_50k", t) for s, t in (("a", "one two"), ("a", "three"), (None, None))]
    revise = [("update_preimage", "a", None, "byte_bpe_50k", "three"), ("update_postimage", "a", None, "byte_bpe_50k", "four five six")]
    takedown = [("delete", None, None, "byte_bpe_50k", None)]
    rollups = TokenRollups(spark, out_dir)
    assert rollups.totals().count() == 0
    batches = [("1", load), ("2", revise), ("2", revise), ("3", takedown), ("1", load)]
    applied = [rollups.apply(i, spark.createDataFrame(rows, columns)) for i, rows in batches]
    assert applied == [True, True, False, True, False]
    assert [tuple(r) for r in rollups.totals().collect()] == [("a", None, "byte_bpe_50k", 2, 5, 20)]


def test_rollups_without_a_tokenizer_and_with_unknown_changes(spark, out_dir):
    columns = "change string, source string, lang string, tokenizer string, text string"
    rollups = TokenRollups(spark, out_dir)
    assert rollups.apply("1", spark.createDataFrame([("insert", "a", None, None, "one two")], columns))
    for change in (None, "upsert"):
        with pytest.raises(Exception, match="unknown change"):
            rollups.apply("2", spark.createDataFrame([(change, "a", None, None, "x")], columns))
    assert [tuple(r) for r in rollups.totals().collect()] == [("a", None, None, 1, 0, 7)]


def test_search_is_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * 10 ** rng.integers(0, 4)).round().tolist()) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(20)]  # ties
    odd = [(600, None), (601, [1.0, None]), (602, [float("nan")]), (603, [float("inf")]), (None, [1.0]), (604, []), (605, [2.0**40] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in vector_search.top_products(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    sound = {i: [int(x) for x in v] for i, v in rows + [odd[5], odd[6]]}
    queries = [i for i in sound if i % 20 == 0]
    assert sorted(found) == sorted(queries)
    for q in queries:
        scores = sorted((-min(sum(a * b for a, b in zip(sound[q], v)), 2**63 - 1), i) for i, v in sound.items() if i != q)
        assert found[q] == [(i, -s) for s, i in scores[:5]]


def test_search_leaves_out_embeddings_that_are_not_finite(spark, out_dir):
    rows = [(0, [1.0, 0.5]), (1, [2.0, 0.0]), (2, [-1.0, 0.001]), (3, [float("inf"), 0.0]), (4, [float("nan"), 9.0])]
    rows += [(5, [0.0, float("-inf")]), (6, [None, 9.0]), (7, None), (50, [float("inf"), 1.0]), (100, [float("nan")])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{out_dir}/embeddings.parquet")
    found = vector_search.nearest_vectors(spark, out_dir).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 512 * 256), (0, 2, 2, -256 * 256)]
