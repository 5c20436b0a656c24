"""Near-repeated passages found through the rarest shingles of every span.

Two 50-word spans repeat each other when the sets of their 5-word shingles have
a Jaccard similarity of 0.8 or more.  Such spans have 41 of 46 shingles in
common, so in any fixed order of all shingles they share one of their first six
(the prefix).  A span that repeats some of its own shingles has a smaller set;
the prefix of a full span reaches up to ten shingles to meet it, and that of a
small set is shorter.  Shingles are counted exactly and rare ones come first, so
a span with six shingles of its own meets no other text, and a passage that many
texts quote is in the prefix only of spans that lie almost wholly inside it.

Texts with a common prefix shingle are first compared with one of them, which
settles widely copied passages in linear work.  Spans that this leaves without
a match are then compared with all other texts that share their shingle, and
so are texts that the matches found so far do not connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.similarity_join import _plane, _values
from aerolake.llm.text import ship_package, stored

SPAN = 50
WIDTH = 5
#: Shingles in a span.
LENGTH = SPAN - WIDTH + 1
#: Spans of 46 shingles each are alike from 41 common ones on.
PREFIX = LENGTH - 41 + 1
#: Against a span of so few distinct shingles, 37 common ones can do, so more of the prefix counts.
SMALL, DEEP = 44, LENGTH - 37 + 1
#: Shingles packed at a time, and bytes of text whose shingles are looked up together.
ENTRIES, BLOCK_BYTES = 2**21, 2**22
#: Bits that tell the block of a packed shingle.
TAG, TAGS = np.uint64(18), np.uint64(2**18 - 1)
LOW = np.uint64(2**32 - 1)
#: Texts compared with one other text in a task.
PARTNERS = 512
MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = np.uint64(2**64 - 1)
#: Spans ranked at a time, which bounds memory for long texts.
CHUNK = 16_384


def shingle_hashes(text: str | None) -> np.ndarray:
    """Hash of the 5-word shingle that starts at each word; none for shorter texts."""
    found = (text or "").encode().lower().split()
    if len(found) < WIDTH:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    out = np.full(len(h) - WIDTH + 1, WIDTH, np.uint64)
    for i in range(WIDTH):
        out = (out ^ (out >> np.uint64(31))) * MIX + h[i:len(h) - WIDTH + 1 + i]
    return out


def _pack(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """The distinct shingles of each text, by bucket (their first ``bits`` bits) and sorted, which packs well.

    ``tags`` hold the block of the text, doubled, plus 1 if a span of at most
    ``SMALL`` shingles holds the shingle; ``counts`` say how many texts do.
    """
    def flush(found: list) -> pd.DataFrame:
        key, n = np.unique(np.concatenate(found), return_counts=True)
        h = key >> TAG
        bucket = (h >> np.uint64(32)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(h)]
        return pd.DataFrame([(int(bucket[i]), _plane(h[i:j] & LOW), _plane(key[i:j] & TAGS), _plane(n[i:j]))
                             for i, j in zip(cuts[:-1], cuts[1:])], columns=["bucket", "shingles", "tags", "counts"])

    found, held = [], 0
    for batch in batches:
        for block, t in zip(batch["block"], batch["text"]):
            h = shingle_hashes(t)
            if len(h) < LENGTH:
                continue
            distinct = np.unique(h)
            tag = np.full(len(distinct), 2 * block, np.uint64)
            if len(h) - len(distinct) >= LENGTH - SMALL:
                starts = np.flatnonzero(_holders(h)[3] <= SMALL)
                inside = _covering(starts, starts + LENGTH - 1, len(h)) > 0
                tag[np.searchsorted(distinct, np.unique(h[inside]))] += np.uint64(1)
            found.append(distinct >> np.uint64(32 - bits) << TAG | tag)
            held += len(distinct)
            if held >= ENTRIES:
                yield flush(found)
                found, held = [], 0
    if found:
        yield flush(found)


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles of one bucket that several texts hold, for each block that has them."""
    h, tag, n = [np.concatenate([_values(x) for x in rows[c]]) for c in ("shingles", "tags", "counts")]
    order = np.argsort(h, kind="stable")
    h, tag, n = h[order], tag[order], n[order]
    first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    total = np.minimum(np.add.reduceat(n.astype(np.int64), first), 2**24 - 2)
    facts = np.repeat(2 * total + np.maximum.reduceat(tag & 1, first), np.diff(np.r_[first, len(h)]))
    several = facts >= 4
    key, at = np.unique((tag[several] >> 1).astype(np.uint64) << np.uint64(32) | h[several], return_index=True)
    block, facts = (key >> np.uint64(32)).astype(np.int64), facts[several][at]
    cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(key)] if len(key) else np.zeros(1, np.int64)
    return pd.DataFrame([(int(block[i]), int(rows["bucket"].iloc[0]), _plane(key[i:j] & LOW), _plane(facts[i:j]))
                         for i, j in zip(cuts[:-1], cuts[1:])], columns=["block", "bucket", "shingles", "facts"])


def prefixes(h: np.ndarray, often: np.ndarray, small: np.ndarray) -> tuple[np.ndarray, ...]:
    """``sig, lo, hi``: each shared shingle in the prefix of some span, and the first and last start of such spans.

    For each shingle of ``h``, ``often`` tells how many texts hold it (0 if no
    other does) and ``small`` whether a span of at most ``SMALL`` shingles does.
    """
    n = len(h) - LENGTH + 1
    if n <= 0 or not often.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    rank = (often.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24))
    order = np.argsort(h, kind="stable")
    before = np.full(len(h), -LENGTH - 1)
    again = np.flatnonzero(h[order[1:]] == h[order[:-1]])
    before[order[again + 1]] = order[again]
    # Spans with a whole prefix of shingles that no other text holds are passed over.
    own = np.r_[0, np.cumsum((often == 0) & (before < np.arange(len(h)) - LENGTH))]
    open_ = np.flatnonzero(own[LENGTH:] - own[:-LENGTH] < DEEP)
    lo, hi = np.full(len(h), -1), np.full(len(h), -1)
    for at in range(0, len(open_), CHUNK):
        starts = open_[at:at + CHUNK, None]
        inside = starts + np.arange(LENGTH)
        ranks = rank[inside]
        if len(again):  # a shingle counts once in a span
            ranks = np.where(before[inside] >= starts, LAST, ranks)
        spots = np.argpartition(ranks, (PREFIX - 1, DEEP - 1), axis=1)[:, :DEEP]
        firsts = np.take_along_axis(ranks, spots, 1)
        real = firsts != LAST
        if len(again):  # a smaller set has a shorter prefix
            size = (ranks != LAST).sum(axis=1)[:, None]
            real &= np.argsort(np.argsort(firsts, axis=1), axis=1) <= size - (4 * size + 4) // 5
        real[:, PREFIX:] &= small[(spots + starts)[:, PREFIX:]]
        spots, starts = (spots + starts)[real], np.broadcast_to(starts, spots.shape)[real]
        hi[spots] = starts  # of repeated indices the last one is written
        first = np.full(len(h), -1)
        first[spots[::-1]] = starts[::-1]
        lo = np.where(lo < 0, first, lo)
    used = np.flatnonzero((lo >= 0) & (often > 0))
    return h[used].view(np.int64), lo[used], hi[used]


def _holders(h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shingles in order, each with a run ``lo`` to ``hi`` of starts whose spans hold it, and all spans' set sizes."""
    order = np.argsort(h, kind="stable")
    s = h[order]
    new = (s[1:] != s[:-1]) | (np.diff(order) > LENGTH)
    first, last = np.flatnonzero(np.r_[True, new]), np.flatnonzero(np.r_[new, True])
    n = len(h) - LENGTH + 1
    lo, hi = np.maximum(order[first] - LENGTH + 1, 0), np.minimum(order[last], n - 1)
    return s[first], order[first] - LENGTH + 1, order[last], _covering(lo, hi, n)


def _covering(lo: np.ndarray, hi: np.ndarray, n: int) -> np.ndarray:
    """How many of the ranges ``lo`` to ``hi`` cover each of ``n`` places."""
    return np.cumsum(np.bincount(lo, minlength=n + 1) - np.bincount(hi + 1, minlength=n + 1))[:n]


def matching_stretches(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> list[tuple[int, int, int]]:
    """First and last start, in ``left``, of each run of spans that ``right`` repeats, and where in ``right``.

    Both are texts as :func:`_holders` describes them.  Spans are compared as sets of shingles at every shift that can give the most
    common shingles, so words may be inserted, left out or moved.
    """
    (s, a, b, sizes), (r, c, d, others) = left, right
    low, high = np.searchsorted(r, s), np.searchsorted(r, s, "right")
    times = high - low
    i = np.repeat(np.arange(len(s)), times)
    j = np.arange(len(i)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    need = -(-4 * int(sizes.min()) // 5)
    if len(i) < need:
        return []
    a, b, c, d = a[i], b[i], c[j], d[j]
    # The best shift lies between the shifts of the shingles that both spans hold.
    spots = np.unique(np.concatenate([a - c, b - d]))
    near = np.diff(spots) <= 2 * LENGTH
    shifts = np.unique(np.concatenate([spots, *[np.arange(x, y) for x, y in zip(spots[:-1][near], spots[1:][near])]]))
    base = int((a - d).min())
    common = _covering(a - d - base, b - c - base, int((b - c).max()) - base + 1)
    most, shift = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for t in shifts[common[shifts - base] >= need].tolist():
        first, end = max(t, 0), min(len(sizes), len(others) + t)
        lo, hi = np.maximum(np.maximum(a, c + t), first), np.minimum(np.minimum(b, d + t), end - 1)
        ok = lo <= hi
        if ok.any():
            both = _covering(lo[ok] - first, hi[ok] - first, end - first)
            alike = 100 * both >= 80 * (sizes[first:end] + others[first - t:end - t] - both)
            better = first + np.flatnonzero(alike & (both > most[first:end]))
            most[better], shift[better] = both[better - first], t
    good = np.flatnonzero(most)
    if not len(good):
        return []
    cut = np.flatnonzero((np.diff(good) > 1) | (np.abs(np.diff(shift[good])) >= SPAN)) + 1
    return [(int(x[0]), int(x[-1]), int(x[0] - shift[x[0]])) for x in np.split(good, cut)]


def _prefix_rows(docs: DataFrame, kind: str) -> DataFrame:
    """``doc_id, at, sig, lo, hi`` per shingle of :func:`prefixes`.

    Texts are dealt to blocks.  All their shingles are counted by bucket, and
    each block gets back those of its own that several texts hold.
    """
    docs = docs.filter(F.octet_length("text") >= 2 * SPAN - 1)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = min(14, max(6, (size // (4 * ENTRIES)).bit_length()))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "at"), F.lit(min(2**17, size // BLOCK_BYTES + 1))))
    packed = docs.select("block", "text").mapInPandas(
        lambda batches: _pack(batches, bits), "bucket int, shingles binary, tags binary, counts binary")
    shared = packed.groupBy("bucket").applyInPandas(_repeated, "block long, bucket int, shingles binary, facts binary")

    def run(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        known = [np.uint64(b) << np.uint64(32) | _values(x) for b, x in zip(rows["bucket"], rows["shingles"])]
        known = np.concatenate([*known, np.array([LAST])])
        facts = np.concatenate([*map(_values, rows["facts"]), np.zeros(1, np.uint32)])
        found = []
        for t in texts.pop("text"):
            h = shingle_hashes(t)
            short = h >> np.uint64(32 - bits)
            at = np.searchsorted(known, short)
            own = np.where(known[at] == short, facts[at], 0)
            found.append(prefixes(h, own >> 1, (own & 1).astype(bool)))
        out = texts[["doc_id", "at"]].loc[texts.index.repeat([len(f[0]) for f in found])].reset_index(drop=True)
        return out.assign(**{n: np.concatenate([np.empty(0, np.int64), *x]) for n, x in zip(("sig", "lo", "hi"), zip(*found))})

    return docs.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        run, f"doc_id {kind}, at int, sig long, lo int, hi int")


def _compare(pairs: DataFrame, located: DataFrame, kind: str) -> DataFrame:
    """``doc, like, start, last, like_start`` per run of spans of ``doc`` that ``like`` repeats.

    Each text of ``doc`` travels once, to the text of ``like``; that of a ``like``
    with many partners is sent to several tasks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right = None
        for batch in batches:
            found = []
            for own, t in zip(batch.pop("own"), batch.pop("text")):
                held = _holders(shingle_hashes(t))
                if own:
                    right = held
                found.append([] if own else matching_stretches(held, right))
            rows = batch.loc[batch.index.repeat([len(f) for f in found])].reset_index(drop=True)
            spans = np.array([x for f in found for x in f], np.int64).reshape(-1, 3)
            yield rows.assign(start=spans[:, 0], last=spans[:, 1], like_start=spans[:, 2])

    many = pairs.groupBy("like").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts"))
    parts = pairs.join(many, "like").withColumn("part", F.pmod(F.xxhash64("doc"), "parts"))
    own = parts.select(F.col("like").alias("doc"), "like", "part", F.lit(True).alias("own")).distinct()
    # Stored, so that Spark knows its size and moves no texts to find the few wanted ones.
    wanted = stored(parts.select("doc", "like", "part", F.lit(False).alias("own")).unionByName(own), "wanted")
    texts = located.select(F.struct("doc_id", "at").alias("doc"), "text")
    found = (texts.join(wanted, "doc").repartition("like", "part").sortWithinPartitions("like", "part", F.desc("own"))
             .select("doc.doc_id", "doc.at", F.col("like.doc_id").alias("like_id"), F.col("like.at").alias("like_at"), "own", "text")
             .mapInPandas(run, f"doc_id {kind}, at int, like_id {kind}, like_at int, start int, last int, like_start int"))
    like = F.struct(F.col("like_id").alias("doc_id"), F.col("like_at").alias("at")).alias("like")
    # Rows that repeat a document find the same passages.
    return stored(found.select(F.struct("doc_id", "at").alias("doc"), like, "start", "last", "like_start").distinct(), "passages")


def _unconnected(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs ``doc, like`` of texts that share a shingle but that no chain of ``found`` passages connects."""
    roots = components(found.select(F.xxhash64("doc").alias("a"), F.xxhash64("like").alias("b")))
    placed = stored(shared.select("sig", "doc", F.xxhash64("doc").alias("node")).join(roots, "node", "left")
                    .select("sig", "doc", F.coalesce("root", "node").alias("part")), "parts")
    mixed = placed.groupBy("sig").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).filter("lo != hi")
    placed = placed.join(mixed, "sig", "left_semi")
    others = placed.select("sig", F.col("doc").alias("like"), F.col("part").alias("like_part"))
    return placed.join(others, "sig").filter("part < like_part").select("doc", "like").distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, like_doc_id, like_start`` per passage that another text holds too.

    ``start`` and ``end`` (exclusive) count words.  Every passage is listed with
    at least one text that repeats it, not with all of them, but the rows connect
    any two texts that repeat each other.  Texts under 50 words and nulls hold no passage; rows with equal ``doc_id`` and text are one
    document; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    located = docs.select("doc_id", F.xxhash64(text).bitwiseAND(2**31 - 1).cast("int").alias("at"), text.alias("text"))
    rows = stored(_prefix_rows(located, kind), "prefixes").withColumn("doc", F.struct("doc_id", "at")).drop("doc_id", "at")
    hubs = rows.groupBy("sig").agg(F.min("doc").alias("hub"), F.max("doc").alias("top"), F.count(F.lit(1)).alias("size"))
    shared = stored(rows.join(hubs.filter("hub != top"), "sig"), "shared")
    first = stored(shared.select("doc", F.when(F.col("doc") == F.col("hub"), F.col("top")).otherwise(F.col("hub")).alias("like"))
                   .distinct(), "pairs")
    found = _compare(first, located, kind)
    # With two rows a shingle has no other text to offer.
    more = shared.filter("size > 2")
    done = found.select(F.col("doc").alias("d"), "start", "last").distinct()
    alone = more.join(done, (F.col("doc") == F.col("d")) & (F.col("start") <= F.col("lo")) & (F.col("last") >= F.col("hi")), "left_anti")
    # A text that repeats itself holds a shingle at many places.
    held = stored(more.select("sig", "doc").distinct(), "held")
    rest = (alone.select("sig", "doc").distinct().join(held.select("sig", F.col("doc").alias("like")), "sig").filter("doc != like")
            .select("doc", "like").distinct().join(first, ["doc", "like"], "left_anti"))
    rest = stored(rest, "pairs")
    found = found.unionByName(_compare(rest, located, kind))
    compared = first.unionByName(rest)
    compared = compared.unionByName(compared.select(F.col("like").alias("doc"), F.col("doc").alias("like")))
    apart = _unconnected(held, found).join(compared, ["doc", "like"], "left_anti")
    found = found.unionByName(_compare(stored(apart, "pairs"), located, kind))
    return found.select("doc.doc_id", "start", (F.col("last") + SPAN).alias("end"),
                        F.col("like.doc_id").alias("like_doc_id"), "like_start")
