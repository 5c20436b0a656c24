"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when their sets of 5-word shingles have a Jaccard
similarity of 0.8 or more.  In any fixed order of all shingles, different linked
sets share a shingle within their first fifth (the prefix).  They have 4/9 of
their joint size in common, all of it from their first shared shingle on, so the
places of that shingle in both sets tell most other pairs apart.  Shingles that
many texts hold come last, so text that many documents quote stays out of the
prefixes, and words of its own push a copy's shared shingles back.

Documents with equal prefix and size form one group, and only groups are
matched.  Each group is first tested against its closest hub (a hub is the group
that has a shared shingle foremost, mostly the text that the others were copied
from), then against hubs it is still apart from, which settles large families of
near copies in linear work.  Pairs that are still in
different components are then expanded to their members and tested one by one,
so no link between components is missed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.text import WORD, ship_package, stored

WIDTH = 5
#: Texts that make a shingle frequent, and the most shingles listed (2 MB).
OFTEN, LISTED = 4, 2**17
#: Shingles counted, or prefix entries packed, at a time.
BLOCK = 2**21
#: Marks of packed rows that hold no bucket of shingles.
MEMBERS, REPEATED = -1, -2
LOW = np.uint64(2**32 - 1)
#: Marks a member that its own block lists under ``REPEATED`` too.
LISTED_BIT = 2**31
#: Texts compared with one other text in a task.
PARTNERS = 512
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles; a shorter text is one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(WIDTH, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(31))) * MIX + h[i:len(h) - width + 1 + i]
    return np.unique(out)


def _count_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each shingle, block by block; shingles of a single text of the block are left out."""
    def count(found: list) -> pd.DataFrame:
        h, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"shingle": h[n > 1].view(np.int64), "n": n[n > 1]})

    found, held = [], 0
    for batch in batches:
        for t in batch["text"]:
            found.append(shingles(t))
            held += len(found[-1])
            if held >= BLOCK:
                yield count(found)
                found, held = [], 0
    if found:
        yield count(found)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that many texts hold, and how many do.

    All texts are counted.  A count may fall short by one for each block of
    ``BLOCK`` shingles, which can change the order of shingles but no result.
    """
    rows = (docs.select("text").mapInPandas(_count_blocks, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= OFTEN).orderBy(F.desc("n"), "shingle").limit(LISTED).toPandas())
    h, n = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(h)
    return h[order], n[order]


def prefix(s: np.ndarray, listed: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The first quarter or so of the set ``s``: unlisted shingles by hash, then listed ones from rare to frequent."""
    if not len(s):
        return s
    rank = np.zeros(len(s), np.int64)
    if len(listed):
        at = np.minimum(np.searchsorted(listed, s), len(listed) - 1)
        rank = np.where(listed[at] == s, often[at], 0)
    return s[np.lexsort((s, rank))[:len(s) - (4 * len(s) + 4) // 5 + needed(len(s))]]


def needed(n: int) -> int:
    """Shingles that the prefix of a set of ``n`` shares with that of any larger, different set linked with it."""
    return 2 + n // 20


def _sets(docs: DataFrame) -> DataFrame:
    """Per document: set size, set id ``cid``, prefix and its digest, where the text is, and a row number."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch.pop("text"):
                s = shingles(t)
                first = prefix(s, *frequent.value)
                digests = [np.uint64(xxhash.xxh3_64_intdigest(x.tobytes())).astype(np.int64) for x in (s, first)]
                rows.append((len(s), digests[0], digests[1], first.view(np.int64)))
            yield batch.reset_index(drop=True).join(pd.DataFrame(rows, columns=["n", "cid", "pid", "prefix"]))

    text = F.coalesce(F.col("text"), F.lit(""))
    located = docs.select("doc_id", F.xxhash64(text).alias("at"), text.alias("text"))
    kind = located.schema["doc_id"].dataType.simpleString()
    return stored(located.mapInPandas(
        describe, f"doc_id {kind}, at long, n long, cid long, pid long, prefix array<long>")
        .withColumn("nth", F.monotonically_increasing_id()), "sets")


def _plane(values: np.ndarray) -> bytes:
    """``values`` byte by byte of significance, which packs well when they are sorted or small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _values(plane: bytes) -> np.ndarray:
    return np.frombuffer(plane, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _pack(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Blocks of prefix entries, split by the first ``bits`` bits of the shingle.

    A row of bucket ``MEMBERS`` lists the groups and sizes of a block.  One of
    bucket ``REPEATED`` holds shingles that several groups of the block share, and
    the others hold each shingle of the block once, so that a very frequent
    shingle reaches its bucket once a block, not once a document.  ``places`` are
    those of the shingles in their prefixes.
    """
    def flush(gids: list, sizes: list, found: list) -> pd.DataFrame:
        block = uuid.uuid4().int >> 65
        h = np.concatenate(found).astype(np.int64).view(np.uint64) >> np.uint64(32 - bits)
        at = np.repeat(np.arange(len(found), dtype=np.uint32), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x), dtype=np.uint32) for x in found])
        order = np.argsort(h, kind="stable")
        h, at, place = h[order], at[order], place[order]
        again = h[1:] == h[:-1]
        shared, first = np.r_[False, again] | np.r_[again, False], np.r_[True, ~again]
        rows = [(MEMBERS, block, np.array(gids, np.int64).tobytes(), _plane(np.array(sizes)), _plane(np.zeros(len(gids))))]
        if shared.any():
            rows.append((REPEATED, block, h[shared].tobytes(), _plane(at[shared]), _plane(place[shared])))
        h, at, place = h[first], (at | np.where(shared, LISTED_BIT, 0).astype(np.uint32))[first], place[first]
        bucket = (h >> np.uint64(32)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(h)]
        rows += [(int(bucket[i]), block, _plane(h[i:j] & LOW), _plane(at[i:j]), _plane(place[i:j]))
                 for i, j in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(rows, columns=["bucket", "block", "shingles", "members", "places"])

    gids, sizes, found, held = [], [], [], 0
    for batch in batches:
        for gid, n, prefix in zip(batch["gid"], batch["n"], batch["prefix"]):
            gids.append(gid), sizes.append(n), found.append(prefix)
            held += len(prefix)
            if held >= BLOCK:
                yield flush(gids, sizes, found)
                gids, sizes, found, held = [], [], [], 0
    if found:
        yield flush(gids, sizes, found)


def _shared_by_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Entries of one bucket whose shingle more than one block holds."""
    h, at, place = [np.concatenate([_values(x) for x in rows[c]]) for c in ("shingles", "members", "places")]
    block = np.repeat(rows["block"].to_numpy(), rows["shingles"].str.len() // 4)
    order = np.argsort(h, kind="stable")
    again = h[order[1:]] == h[order[:-1]]
    keep = order[np.r_[False, again] | np.r_[again, False]]
    keep = keep[at[keep] < LISTED_BIT]
    high = np.int64(rows["bucket"].iloc[0]) << np.int64(32)
    return pd.DataFrame({"shingle": high | h[keep].astype(np.int64), "block": block[keep],
                         "member": at[keep].astype(np.int64), "place": place[keep].astype(np.int64)})


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row ``block, nth, value, other, place`` per entry of a packed row with 64-bit values."""
    for batch in batches:
        for block, wide, plane, places in zip(batch["block"], batch["shingles"], batch["members"], batch["places"]):
            values = np.frombuffer(wide, np.int64)
            yield pd.DataFrame({"block": block, "nth": np.arange(len(values)), "value": values,
                                "other": _values(plane).astype(np.int64), "place": _values(places).astype(np.int64)})


def shared_entries(leads: DataFrame) -> DataFrame:
    """``shingle, gid, n, place`` for each prefix shingle that more than one row of ``leads`` (``gid, n, prefix``) has.

    ``place`` counts the shingles before it in the prefix.
    Shingles are cut to 38 bits or more; two that fall together only add a pair to test.
    """
    total = leads.agg(F.sum(F.size("prefix"))).first()[0] or 0
    bits = min(30, max(6, (total // BLOCK).bit_length()))
    blocks = stored(leads.select("gid", "n", "prefix").mapInPandas(
        lambda batches: _pack(batches, bits), "bucket int, block long, shingles binary, members binary, places binary"), "blocks")
    wide = "block long, nth long, value long, other long, place long"
    groups = blocks.filter(F.col("bucket") == MEMBERS).mapInPandas(_unpack, wide).select(
        "block", F.col("nth").alias("member"), F.col("value").alias("gid"), F.col("other").alias("n"))
    within = blocks.filter(F.col("bucket") == REPEATED).mapInPandas(_unpack, wide).select(
        F.col("value").alias("shingle"), "block", F.col("other").alias("member"), "place")
    between = blocks.filter("bucket >= 0").groupBy("bucket").applyInPandas(
        _shared_by_blocks, "shingle long, block long, member long, place long")
    return within.unionByName(between).join(groups, ["block", "member"]).select("shingle", "gid", "n", "place")


def _within_reach(n: str, place: str, other_n: str, other_place: str) -> Column:
    """Whether sets can be linked that share a shingle at these places and at most one before it."""
    left = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return 9 * (left + 1) >= 4 * (F.col(n) + F.col(other_n))


def _verify(pairs: DataFrame, docs: DataFrame, places: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets are similar enough.

    ``places`` tells the row of ``docs`` that holds a set's text.  Each text of
    ``a`` travels once, to the text of ``b``; that of a ``b`` with many partners
    is sent to several tasks.
    """
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right = None
        for batch in batches:
            keep = []
            for own, t in zip(batch["own"], batch["text"]):
                s = shingles(t)
                if own:
                    right = s
                    keep.append(False)
                else:
                    both = len(np.intersect1d(s, right, assume_unique=True))
                    keep.append(100 * both >= 80 * (len(s) + len(right) - both))
            yield batch.loc[keep, ["a", "b"]]

    many = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts"))
    parts = pairs.join(many, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
    own = parts.select(F.col("b").alias("cid"), F.col("b").alias("a"), "b", "part", F.lit(True).alias("own")).distinct()
    # Stored, so that Spark knows its size and moves no texts to find the few wanted ones.
    wanted = stored(parts.select(F.col("a").alias("cid"), "a", "b", "part", F.lit(False).alias("own")).unionByName(own)
                    .join(places, "cid").drop("cid"), "wanted")
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select(F.col("doc_id").alias("_d"), F.xxhash64(text).alias("_at"), text.alias("text"))
    found = source.join(wanted, (F.col("_at") == F.col("at")) & F.col("_d").eqNullSafe(F.col("doc_id")))
    return stored(found.select("a", "b", "part", "own", "text").repartition("b", "part")
                  .sortWithinPartitions("b", "part", F.desc("own")).select("a", "b", "own", "text")
                  .mapInPandas(test, "a long, b long"), "links")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The ``pairs`` that ``links`` do not connect."""
    roots = components(links)
    x, y = [roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
    return (pairs.join(x, "a", "left").join(y, "b", "left")
            .filter(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"))


def _labelled(docs: DataFrame) -> DataFrame:
    """``doc_id, at, n, root, component`` per row: text hash, set size, and the component by root and smallest id."""
    ship_package(docs.sparkSession)
    sets = _sets(docs)
    members = stored(sets.filter("n > 0").groupBy("cid", "n", "pid").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.min("nth").alias("nth")), "distinct")
    members = stored(members.join(members.groupBy("pid", "n").agg(F.min("cid").alias("gid")), ["pid", "n"]), "members")
    leads = sets.join(members.filter("cid = gid").select("nth", "gid"), "nth").select(
        # The first two shingles that linked sets share lie here.
        "gid", "n", F.slice("prefix", F.lit(1), (F.col("n") / 5).cast("int") + 2).alias("prefix"))
    entries = stored(shared_entries(leads), "entries")
    # Hubs are joined back, so Spark can split the bucket of a frequent shingle.
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("place", "gid", "n")).alias("hub"))
    live = stored(entries.join(hubs, "shingle"), "buckets")
    places = members.select("cid", "first.*")
    hubbed = stored(live.filter("gid != hub.gid").filter(_within_reach("n", "place", "hub.n", "hub.place"))
                    .groupBy(F.col("gid").alias("a"), F.col("hub.gid").alias("b")).agg(F.count(F.lit(1)).alias("common"))
                    .filter("common > 1"), "pairs")
    # Most sets are settled by the hub they share most with; the other hubs test only what is left.
    closest = hubbed.groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
    inner = members.filter("cid != gid").select(F.col("cid").alias("a"), F.col("gid").alias("b"))
    links = _verify(stored(closest.unionByName(inner), "closest"), docs, places)
    links = links.unionByName(_verify(
        stored(_apart(hubbed.join(closest, ["a", "b"], "left_anti"), links), "pairs"), docs, places))
    first = hubbed.select("a", "b").unionByName(inner)

    settled = members.join(components(links), F.col("cid") == F.col("node"), "left").select(
        "cid", "gid", "n", F.coalesce("root", "cid").alias("comp"))
    settled = stored(settled, "settled")
    groups = settled.groupBy("gid").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi"))
    placed = stored(live.join(groups, "gid"), "placed")
    mixed = placed.groupBy("shingle").agg(F.min("lo").alias("main"), F.max("hi").alias("top")).filter("main != top")
    open_ = stored(placed.join(mixed.select("shingle"), "shingle").join(
        groups.select(F.col("gid").alias("hub_gid"), F.col("lo").alias("main")), F.col("hub.gid") == F.col("hub_gid"))
        .withColumn("odd", (F.col("lo") != F.col("main")) | (F.col("hi") != F.col("main"))), "open")
    x = open_.filter("odd").select("shingle", *[F.col(c).alias(f"x_{c}") for c in ("gid", "n", "place", "lo", "hi")])
    y = open_.select("shingle", *[F.col(c).alias(f"y_{c}") for c in ("gid", "n", "place", "lo", "hi", "odd")])
    apart = (F.col("x_lo") != F.col("y_lo")) | (F.col("x_hi") != F.col("y_hi")) | (F.col("x_lo") != F.col("x_hi"))
    matched = (x.join(y, "shingle").filter(apart & _within_reach("x_n", "x_place", "y_n", "y_place") & (~F.col("y_odd") | (F.col("x_gid") < F.col("y_gid"))))
               # Entries are counted, as two shingles may share one number.
               .groupBy(F.least("x_gid", "y_gid").alias("x_gid"), F.greatest("x_gid", "y_gid").alias("y_gid"))
               .agg(F.count(F.lit(1)).alias("common")).filter("common > 1").select("x_gid", "y_gid")
               .unionByName(groups.filter("lo != hi").select(F.col("gid").alias("x_gid"), F.col("gid").alias("y_gid"))).distinct())
    left = settled.select(F.col("gid").alias("x_gid"), F.col("cid").alias("p"), F.col("comp").alias("p_comp"))
    right = settled.select(F.col("gid").alias("y_gid"), F.col("cid").alias("q"), F.col("comp").alias("q_comp"))
    rest = (matched.join(left, "x_gid").join(right, "y_gid").filter("p_comp != q_comp")
            .select(F.greatest("p", "q").alias("a"), F.least("p", "q").alias("b")).distinct()
            .join(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"))
    roots = components(links.unionByName(_verify(stored(rest, "pairs"), docs, places)))

    classes = members.join(roots, F.col("cid") == F.col("node"), "left").select(
        "cid", F.coalesce("root", "cid").alias("root"), F.col("first.doc_id").alias("doc_id"))
    # Null ids sort first in a struct, so the smallest real id comes from all rows.
    least = sets.filter("n > 0").groupBy("cid").agg(F.min("doc_id").alias("low"))
    classes = classes.join(least, "cid")
    lowest = classes.groupBy("root").agg(F.min("low").alias("component"))
    named = classes.join(lowest, "root").select("cid", "root", "component")
    return sets.select("doc_id", "at", "n", F.when(F.col("n") > 0, F.col("cid")).alias("cid")).join(
        named, "cid", "left").select("doc_id", "at", "n", "root", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links.  Texts
    without words link with nothing; null ids are never the smallest; rows
    that repeat are linked; an empty table gives no rows.
    """
    return _labelled(docs).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest ``doc_id`` (nulls last).

    Rows are told apart by id and text, so an id may be used twice.  Texts
    without words all stay.
    """
    best = _labelled(docs).filter("n > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "at")).alias("b")).select(
        F.col("b.doc_id").alias("_id"), F.col("b.at").alias("_hash"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_d"), F.xxhash64(text).alias("_at"),
                       text.rlike(WORD).alias("_said"))
    one = rows.filter("_said").join(best, F.col("_d").eqNullSafe(F.col("_id")) & (F.col("_at") == F.col("_hash")), "left_semi")
    return one.dropDuplicates(["_d", "_at"]).unionByName(rows.filter("not _said")).select("row.*")
