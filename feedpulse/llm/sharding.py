"""Balanced label propagation: linked documents in one shard, shards of equal length.

Documents start in shards drawn from their ids. Groups of linked documents that fill
a good part of a shard are placed first, the largest before the others. In each round
that follows, every other group prefers the shard that holds most of it, among those
with room for all of it, and gathers there while the room lasts. Rounds go on until no
group can gather any more; fewer groups than shards are left then, and these are cut.
Unlinked documents fill what is free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.running_totals import bucket_count, with_running_total
from feedpulse.llm.tables import read_table, written

SHARDS = 8
# Groups with more than this part of a shard are placed first; there are at most 100 a shard.
LARGE = 0.01


def _draw(*parts) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / (1 << 30)


def _shares(members: int, room: list[int]) -> list[tuple[int, int]]:
    """Shards and counts for ``members`` documents, in few shards; takes the room they need."""
    shares = []
    while members:
        holding = [i for i, free in enumerate(room) if free >= members]
        shard = min(holding, key=room.__getitem__) if holding else max(range(len(room)), key=room.__getitem__)
        n = min(members, room[shard])
        room[shard] -= n
        members -= n
        shares.append((shard, n))
    return shares


def _propagate(groups: DataFrame, room: list[int], buckets: int) -> DataFrame:
    """One round: ``groups`` with the ``shard`` in which each gathers, NULL if there was no room."""
    choices = [
        F.when(F.col("members") <= free, F.struct(F.col("votes")[i], F.xxhash64("link", F.lit(i)), F.lit(i).alias("shard")))
        for i, free in enumerate(room)
    ]
    nowhere = len(room)
    wishes = groups.select("link", "members", "votes", F.coalesce(F.array_max(F.array(*choices))["shard"], F.lit(nowhere)).alias("wanted"))
    bucket = F.pmod(F.xxhash64("link"), F.lit(buckets))
    ranked = with_running_total(written(wishes, "wishes"), "wanted", bucket, ["link"], F.col("members"), "before")
    free = F.array(*[F.lit(n).cast("long") for n in (*room, 0)])[F.col("wanted")]
    shard = F.when(F.col("before") + F.col("members") <= free, F.col("wanted"))
    return written(ranked.select("link", "members", "votes", shard.alias("shard")), "gathered")


def _homes(groups: DataFrame, room: list[int]) -> tuple[DataFrame, dict[int, list[tuple[int, int]]]]:
    """``link`` and ``shard`` of each group that is kept whole, and the shares of the few that are cut.

    Takes the room they need from ``room``.
    """
    large = F.col("members") > LARGE * max(room)
    first = groups.where(large).select("link", "members").collect()
    shares = {r["link"]: _shares(r["members"], room) for r in sorted(first, key=lambda r: (-r["members"], r["link"]))}
    schema = T.StructType([groups.schema["link"], T.StructField("shard", T.IntegerType())])
    whole = [(link, parts[0][0]) for link, parts in shares.items() if len(parts) == 1]
    homes = groups.sparkSession.createDataFrame(whole, schema)
    waiting = groups.where(~large)
    buckets = bucket_count(waiting.count())
    while not waiting.isEmpty():
        gathered = _propagate(waiting, room, buckets)
        placed = gathered.where("shard IS NOT NULL")
        taken = placed.groupBy("shard").agg(F.sum("members").alias("n")).collect()
        waiting = gathered.where("shard IS NULL")
        if not taken:
            break
        for r in taken:
            room[r["shard"]] -= r["n"]
        homes = homes.union(placed.select("link", "shard"))
    # None of these fits into the room of any shard, so there are fewer of them than shards.
    for r in waiting.orderBy(F.desc("members"), "link").collect():
        shares[r["link"]] = _shares(r["members"], room)
    return homes, {link: parts for link, parts in shares.items() if len(parts) > 1}


def balanced_shards(docs: DataFrame, link: Column, shards: int = SHARDS, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns of each document with its ``shard`` and ``slot``.

    Documents with an equal ``link`` (a whole number) belong together; NULL links
    nothing. Document counts of any two shards differ by one at most, so a group larger
    than a shard is spread over several, but no more than it needs. At most as many
    groups as there are shards are cut. ``slot`` numbers a shard's documents from 0
    without gaps. Repeated rows are placed each, and an empty table gives no row.
    """
    rows = docs.select(
        "doc_id", F.struct(*carried).alias("document"),
        F.coalesce(link, F.xxhash64(F.lit("alone"), "doc_id")).alias("link"),
    )
    rows = written(rows, "links")
    total = rows.count()
    room = [total // shards + (i < total % shards) for i in range(shards)]
    start = F.floor(_draw(F.lit("start"), F.col("doc_id")) * shards)
    votes = F.array(*[F.count_if(start == i) for i in range(shards)])
    groups = rows.groupBy("link").agg(F.count("*").alias("members"), votes.alias("votes")).where("members > 1")
    homes, cut = _homes(written(groups, "groups"), room)

    # Documents of each cut group, and those without a group, are counted off into their shares.
    pools = [*cut.values(), [(i, n) for i, n in enumerate(room) if n]]
    pool = F.lit(len(cut))
    for i, one in enumerate(cut):
        pool = F.when(F.col("link") == one, i).otherwise(pool)
    state = rows.join(homes, "link", "left").withColumn("pool", F.when(F.col("shard").isNull(), pool).otherwise(-1))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(bucket_count(total)))
    state = with_running_total(written(state, "pools"), "pool", bucket, ["doc_id"], F.lit(1), "place")
    shard = F.col("shard")
    for i, parts in enumerate(pools):
        end = 0
        for one, n in parts:
            shard = F.when((F.col("pool") == i) & F.col("place").between(end, end + n - 1), one).otherwise(shard)
            end += n
    state = written(state.select("doc_id", "document", shard.alias("shard")), "shards")
    placed = with_running_total(state, "shard", bucket, ["doc_id"], F.lit(1), "slot")
    return placed.select("document.*", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal length, copies of one text together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.xxhash64(text).alias("same_text"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    return balanced_shards(docs, F.col("same_text"), carried=("doc_id", "size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
