"""Language identification, ranked search and collocations against brute force.

All texts here are made up for the tests.
"""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from aerolake.llm import collocations, languages, queries, search

SCHEMA = "doc_id long, text string, lang string, rank string, term string, part string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _text(rng, size, words):
    marks = [" ", " ", " ", "  ", ", ", ".\n", "\t", "! "]
    return "".join(rng.choice(words) + rng.choice(marks) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Texts of two made-up vocabularies, with nulls, copies, repeated rows, signs and one long text."""
    rng = random.Random(5)
    words = {"aa": "of the House IN old Éire 42 river of the of tea".split(), "bb": "ñandú de la de la Casa lo zorro x_y :-) 日本".split()}
    out = [(i, _text(rng, rng.choice([3, 12, 60]), words[lang]), lang, "x", "y", None) for i in range(160) for lang in [("aa", "bb")[i % 2]]]
    out += [(200, None, "aa", None, None, None), (201, "", "bb", None, None, None), (202, " \t.!", None, None, None, None),
            (203, _text(rng, 30_000, words["aa"]), None, None, None, None), (None, "old tea house", "aa", None, None, None)]
    return out + [(300 + i, "the tea of the old river", "aa", None, None, None) for i in range(30)] + [out[4], out[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _ranked(rows, items, k=10):
    """The ranking formula, document by document."""
    bags = [(r[0], Counter(TERM.findall(_lower(r[1])))) for r in rows]
    bags = [(i, b, sum(b.values())) for i, b in bags if b]
    total, length = len(bags), sum(n for _, _, n in bags)
    df = Counter(t for _, b, _ in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for doc, bag, n in bags:
            m = 100 - 75 + 75 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in TERM.findall(_lower(text)) if t in bag)
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


ITEMS = [(1, "The old tea, the HOUSE"), (2, "zorro zorro lo 日本"), (3, "nowhere"), (4, None), (5, "of"), (6, "éire Éire x y")]


def test_corpus_size_is_counted_as_the_index_splits_texts(docs, nothing, rows):
    n = [len(TERM.findall(r[1] or "")) for r in rows]
    assert search.corpus_size(docs) == (sum(x > 0 for x in n), sum(n))
    assert search.corpus_size(nothing) == (0, 0)


@pytest.mark.parametrize("block, queries_at_once", [(search.BLOCK_BYTES, search.QUERIES), (2_000, 2)])
def test_search_matches_brute_force(spark, docs, rows, monkeypatch, block, queries_at_once):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "QUERIES", queries_at_once)
    items = spark.createDataFrame(ITEMS, "item_id int, text string").coalesce(1)
    got = search.search(search.build_index(docs), items)
    assert sorted(map(tuple, got.collect())) == _ranked(rows, ITEMS)


def test_search_of_nothing(spark, docs, nothing):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert search.search(search.build_index(nothing), items).count() == 0
    assert search.search(search.build_index(docs), items.limit(0)).count() == 0


def _collocations(rows, least, top=2000):
    """Every sequence of every piece counted in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        lang = r[2] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(r[1])):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for p, n in f.items():
            if len(p) == 3 and n >= least:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], n)
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and 100 * longest[p] >= 50 * a and longest[p]):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, span, top", [(collocations.SHARD, collocations.RANGE, 2000), (3_000, 5_000, 7)])
def test_collocations_match_brute_force(docs, rows, monkeypatch, shard, span, top):
    monkeypatch.setattr(collocations, "SHARD", shard)
    monkeypatch.setattr(collocations, "RANGE", span)
    got = sorted(map(tuple, collocations.collocations(docs, top=top).collect()))
    assert got == _collocations(rows, 10, top) and len(got) > 15


def test_collocations_of_nothing(nothing):
    assert collocations.collocations(nothing).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("aa", "x y", 2, 3 * 10**12), ("aa", "x", 1, 3 * 10**12 + 1), ("aa", "y", 1, 4 * 10**12), ("aa", "", 0, 7 * 10**12)],
                                   "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "frequent_sequences", lambda docs, least: counts)
    row = collocations.collocations(counts).first()
    assert row.score == 10**6 * 9 * 10**24 // ((3 * 10**12 + 1) * 4 * 10**12)


def test_held_out_languages_are_recognised(spark, data_dir, docs, nothing):
    folder = f"{data_dir}/sf0.01"
    truth = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.document_languages(spark, folder).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.held_out and truth[r.doc_id][0]]
    assert sum(r.lang_pred == truth[r.doc_id][0] for r in tested) >= 0.97 * len(tested)


def test_odd_texts_and_models(spark, docs, rows, nothing):
    model = languages.train(docs)
    got = languages.identify(docs, model)
    assert got.columns == [*docs.columns, "language"] and got.count() == len(rows)
    by_text = {r.text: r.language for r in got.collect()}
    assert {by_text[t].lang_pred for t in (None, "", " \t.!")} == {"und"}
    assert by_text["the tea of the old river"].lang_pred == "aa"
    assert {r.language.lang_pred for r in languages.identify(docs, languages.train(nothing)).collect()} == {"und"}
    assert languages.identify(nothing, model).count() == 0


def test_a_text_is_judged_alone():
    whole = [languages.ngram_buckets([t])[0] for t in ("Ab c", "--x", "", "é1é")]
    buckets, owner = languages.ngram_buckets(["Ab c", "--x", "", "é1é"])
    for i, alone in enumerate(whole):
        assert sorted(buckets[owner == i].tolist()) == sorted(alone.tolist())
