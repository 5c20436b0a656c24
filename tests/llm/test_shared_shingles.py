"""The packed exchange of prefix entries and the rule on shared shingles, against plain Python."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm import similarity_join


def test_linked_sets_share_enough_of_their_prefixes():
    rng = random.Random(5)
    listed = np.sort(np.array(rng.sample(range(1, 4000), 300), np.uint64))
    often = np.array([rng.randrange(4, 50) for _ in listed])
    linked = 0
    for _ in range(4000):
        x = set(rng.sample(range(1, 4000), rng.choice([2, 5, 9, 20, 41, 150, 400])))
        y = set(rng.sample(sorted(x), len(x) - rng.randrange(len(x) // 6 + 1)))
        y |= set(rng.sample(range(1, 4000), rng.randrange(len(x) // 9 + 1)))
        if x != y and 100 * len(x & y) >= 80 * len(x | y):
            linked += 1
            p, q = [set(similarity_join.prefix(np.sort(np.array(list(s), np.uint64)), listed, often).tolist()) for s in (x, y)]
            assert len(p & q) >= similarity_join.needed(min(len(x), len(y)))
    assert linked > 500


def test_frequent_shingles_are_counted_in_all_texts(spark):
    similarity_join.ship_package(spark)
    number = F.format_string("this stands in text %d", F.col("id") % 4000)
    listed, often = similarity_join.frequent_shingles(spark.range(20_000, numPartitions=1).select(number.alias("text")))
    assert len(listed) == 4000 and set(often.tolist()) == {5}


def test_shared_entries_match_a_plain_count(spark):
    similarity_join.ship_package(spark)
    rng = random.Random(8)
    pool = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    rows = [(gid, 30 + gid, rng.sample(pool, rng.randrange(1, 12)) + [pool[0]]) for gid in range(300)]
    rows = [(gid, n, sorted(set(prefix))) for gid, n, prefix in rows]
    count = Counter(h for _, _, prefix in rows for h in prefix)
    want = Counter((gid, n) for gid, n, prefix in rows for h in prefix if count[h] > 1)
    leads = spark.createDataFrame(rows, "gid long, n long, prefix array<long>").repartition(7)
    got = similarity_join.shared_entries(leads).collect()
    assert Counter((r.gid, r.n) for r in got) == want
    assert len({r.shingle for r in got}) == sum(c > 1 for c in count.values())
    assert similarity_join.shared_entries(leads.limit(0)).count() == 0


def test_copies_too_different_to_link_are_not_paired(spark, monkeypatch):
    """Made-up copies of two texts, which end in 16 words of their own (none is linked) or in one (all are)."""
    verify, compared = similarity_join._verify, []

    def counted(pairs, docs, places):
        compared.append(pairs.count())
        return verify(pairs, docs, places)

    monkeypatch.setattr(similarity_join, "_verify", counted)
    one, two = [" ".join(f"{name}{i}" for i in range(100)) for name in ("one", "two")]
    texts = [(i, f"{one} " + " ".join(f"own{i}x{j}" for j in range(16))) for i in range(60)]
    texts += [(100 + i, f"{two} tail{i}") for i in range(60)]
    got = similarity_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: min(i, 100) if i >= 100 else i for i, _ in texts}
    assert sum(compared) < 3 * len(texts)
