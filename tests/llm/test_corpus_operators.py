"""Corpus operators against brute force, exact round trips and held-out text.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolake.llm import bpe, chat, exact_dedup, language_model, mixing, packing, passages, quality, sharding, similarity_join

SCHEMA = "doc_id long, text string, lang string, source string, row string, shard string"


def _words(rng, n):
    return [rng.choice("alpha beta gamma delta omega sigma kappa theta zeta iota".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Near copies, exact copies, nulls, empty and long texts, repeated rows and clashing columns."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One two", "one TWO", "a b c d e f", "é x \U0001f600 #|<>$"]
    for _ in range(12):
        base = _words(rng, 120)
        for edits in (0, 0, 1, 3, 6):
            w = list(base)
            for _ in range(edits):
                w[rng.randrange(120)] = "edit%d" % rng.randrange(10**6)
            texts.append(" ".join(w))
    texts.append(" ".join(_words(rng, 20_000)))
    out = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return [*out, out[10], (None, texts[12], None, None, None, None), (5, "another text under a used id", "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, rows, nothing):
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    want = sorted(map(str, ((r[0], len(s), least.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group))))
    assert sorted(map(str, map(tuple, similarity_join.near_duplicates(docs).collect()))) == want
    assert similarity_join.near_duplicates(nothing).count() == 0
    best = {}
    for g, r, s in zip(group, rows, sets):
        if s:
            best[g] = min(best.get(g, (True, 0)), (r[0] is None, r[0] or 0))
    kept = similarity_join.drop_near_duplicates(docs)
    said = [(r.doc_id is None, r.doc_id or 0) for r in kept.collect() if (r.text or "").strip()]
    assert kept.columns == docs.columns and sorted(said) == sorted(best.values())


def test_exact_copies_keep_the_largest_id(docs, rows, nothing):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_bpe_equals_the_tokenizers_library(docs, rows, nothing):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(bpe.default_tokenizer())
    odd = ["a" * 999, " " * 50 + "x", "x<|endoftext|>y", "it's 12\r\n\n 漢字 ", "qzxjk" * 200]
    codec = bpe.load_codec(bpe.default_tokenizer())
    for t in [*odd, *(r[1] or "" for r in rows)]:
        ids = tokenizer.encode(t, add_special_tokens=False).ids
        assert codec.encode(t) == ids and codec.decode(ids) == t
    assert bpe.round_trip(docs).count() == len(rows) and bpe.encode_documents(nothing).count() == 0


def test_packing_loses_no_token(docs, rows, nothing):
    codec, pieces = bpe.load_codec(bpe.default_tokenizer()), []
    for r in packing.pack(docs, room=256).collect():
        assert len(r.input_ids) == 256
        for d, s, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert r.position_ids[a:b] == list(range(b - a))
            pieces.append((str(d), s, tuple(r.input_ids[a:b])))
    want = []
    for r in rows:
        ids = codec.encode(r[1] or "")
        want += [(str(r[0]), s, tuple(ids[s:s + 256])) for s in range(0, len(ids), 256)]
    assert sorted(pieces) == sorted(want) and packing.pack(nothing).count() == 0


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit([5, 7, 3, 2, 3], 10) == [[1, 2], [0, 4, 3]]


def test_quality_counts_match_brute_force(spark, docs, rows, nothing):
    extra = [(900, "a b c d e a b c d e\nx y\nx y\n\n#$ a b c d e", "en", "s", None, None)]
    labels = spark.createDataFrame([(i, 1) for i in range(50)] + [(None, 1)], "doc_id long, quality int")
    got = quality.judge(docs.unionByName(spark.createDataFrame(extra, SCHEMA)), labels, docs.columns).collect()

    def counts(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)} if len(w) < 500 else set()
        lines = [s for s in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)

    assert len(got) == len(rows) + 1
    for r in got:
        n = counts(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0]) and (r.kept != r.base_failed)
    assert quality.judge(nothing, labels, ["doc_id"]).count() == 0


def test_cutoffs_reject_few_good_documents(spark):
    good = spark.range(20_000).select(
        F.when(F.col("id") < 19_990, "large").otherwise("small").alias("stratum"), F.lit(100).alias("n_words"),
        F.lit(1000).alias("word_chars"), F.when(F.col("id") % 100 == 0, 90).otherwise(0).alias("n_symbols"),
        F.lit(10).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    cuts = {r.stratum: r for r in quality.fit_cutoffs(good, 0.01, 0.05).collect()}
    assert cuts["large"].cut_symbols == 100 and cuts["large"].cut_repeats == 20 and "small" not in cuts


def test_a_few_hundred_labels_a_language_reject_symbols(spark):
    plain = " ".join(f"word{i}" for i in range(30))
    docs = spark.range(4 * 350).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("l"), F.col("id") % 4).alias("lang"),
        F.when(F.col("id") < 40, plain + " " + " ".join(f"#{i}" for i in range(20))).otherwise(plain).alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 40, 0).otherwise(1).alias("quality"))
    got = quality.judge(docs, labels, ["doc_id"]).select("row.doc_id", "base_failed", "kept").collect()
    assert len(got) == 1400 and all(r.kept == (r.doc_id >= 40) and not r.base_failed for r in got)


def test_shards_are_even_and_slots_gapless(spark, nothing):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.col("id").alias("text_crc32"))
    got = sharding.shard_rows(df, 16).groupBy("shard").agg(
        F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("top"), F.count_distinct("slot").alias("d")).collect()
    mean = sum(r.b for r in got) / 16
    assert len(got) == 16 and all(abs(r.b - mean) < 0.005 * mean and r.d == r.n == r.top + 1 for r in got)
    assert sharding.shard_rows(df.limit(0), 16).count() == 0


def test_mix_reaches_its_margins(docs, rows, nothing):
    got = mixing.sample_to_mix(docs, docs.columns).collect()
    assert len(got) == len(rows) and all(0 < r.probability <= 1 <= r.weight for r in got)
    assert mixing.sample_to_mix(nothing, ["doc_id"]).count() == 0


def test_mixed_documents_have_the_target_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "small").otherwise("large").alias("source"),
        F.when(F.col("id") % 7 < 2, "de").otherwise("en").alias("lang"), F.lit("ten words of text " * 5).alias("text"))
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    for margin in ("source", "lang"):
        before, after = ({r[0]: r[1] for r in d.groupBy(margin).count().collect()} for d in (docs, out))
        goal = {k: n ** 0.7 for k, n in before.items()}
        for k in goal:
            assert abs(after[k] / sum(after.values()) - goal[k] / sum(goal.values())) < 0.02


def test_chat_examples_read_back_exactly(spark):
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<||b<|"), (1, 2, "user", None),
             (1, 3, "assistant", "<"), (1, 4, "us\ner", "tail"), (2, 0, None, "x"), (None, None, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_examples(df)).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.format_examples(df.limit(0))).count() == 0


def test_repeated_passage_is_found(spark, nothing):
    rng = random.Random(5)
    passage = _words(rng, 70)
    texts = [" ".join(_words(rng, 80) + passage + _words(rng, 30 * i)) for i in range(4)] + [" ".join(_words(rng, 300)), None, "x"]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3} and all(r.doc_id != r.like_doc_id for r in got)
    assert all(70 <= r.start <= 80 and 150 <= r.end <= 160 and r.like_start == r.start for r in got)
    assert passages.repeated_passages(nothing).count() == 0


def _alike_spans(a, b):
    """Starts of the 50-word spans of ``a`` that ``b`` repeats, by brute force."""
    def spans(text):
        w = text.split()
        return [{tuple(w[k:k + 5]) for k in range(i, i + 46)} for i in range(len(w) - 49)]

    others = spans(b)
    known = set().union(*others)
    return {i for i, x in enumerate(spans(a)) if len(x & known) > 0.8 * len(x) - 1 and any(100 * len(x & y) >= 80 * len(x | y) for y in others)}


def test_passages_match_brute_force(spark):
    """Copies with words changed, inserted and left out; a quote of part of them comes first and last."""
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        passage = _words(rng, 60)
        quote = passage[10:45]
        texts.append(" ".join(_words(rng, 40) + quote + _words(rng, 40)))
        for edit in ("change", "insert", "delete", "none"):
            w, at = list(passage), rng.randrange(20, 40)
            w[at:at + (edit in ("change", "delete"))] = ["new"] * (edit in ("change", "insert"))
            texts.append(" ".join(_words(rng, 30) + w + _words(rng, 30)))
    texts += texts[::5]
    texts += ["again and again " * 40, "again and again " * 30 + "x"]
    want = {(i, s) for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j for s in _alike_spans(a, b)}
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, s) for r in got for s in range(r.start, r.end - 49)} == want


def test_span_that_repeats_itself_is_found_in_a_full_one(spark):
    """The full span starts with six shingles that the other lacks, and those are the rarest."""
    w = [f"w{i}" for i in range(40)]
    texts = [" ".join(w + w[:4] + [f"new{i}" for i in range(6)]), " ".join(w + w[:10])]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.like_doc_id) for r in got} == {(0, 1), (1, 0)}


def test_common_shingle_is_in_the_prefix_only_of_spans_without_a_rarer_one():
    """One word said over and over, then another: five shingles hold both words, and fewer texts have those."""
    h = passages.shingle_hashes("a " * 60 + "b " * 60)
    often = np.where(h == h[0], 1000, 2)
    sig, lo, hi = passages.prefixes(h, often, np.ones(len(h), bool))
    common = sig.view(np.uint64) == h[0]
    assert common.any() and hi[common].max() == 56 - passages.LENGTH
    often[20:] = 0  # no other text holds the rest
    sig, _, hi = passages.prefixes(h, often, np.ones(len(h), bool))
    assert set(sig.view(np.uint64)) == {h[0]} and hi.max() == 56 - passages.LENGTH


def test_passages_connect_all_texts_that_repeat_each_other(spark):
    """Chains of texts in which each repeats only the one before and the one after."""
    rng = random.Random(4)
    texts, families = [], 30
    for family in range(families):
        w = [f"f{family}w{i}" for i in range(50)]
        for step in range(8):
            texts.append((family, " ".join(w)))
            w[5 + 5 * step] = f"f{family}s{step}"
    rng.shuffle(texts)
    got = passages.repeated_passages(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    group = list(range(len(texts)))
    for r in got:
        old, new = group[r.doc_id], group[r.like_doc_id]
        group = [new if g == old else g for g in group]
    assert len(set(group)) == families and len({(g, family) for g, (family, _) in zip(group, texts)}) == families


def test_language_model_beats_single_words_on_held_out_text(spark, docs, rows, nothing):
    rng = random.Random(8)
    chain = {w: [rng.randrange(60) for _ in range(3)] for w in range(60)}

    def walk():
        w, out = 0, []
        for _ in range(100):
            w = rng.choice(chain[w])
            out.append(f"w{w}")
        return " ".join(out)

    df = spark.createDataFrame([(i, walk(), i % 7 == 2) for i in range(200)], "doc_id long, text string, held_out boolean")
    held = language_model.score(df).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.8 * held[1]
    assert language_model.score(docs.withColumn("held_out", F.lit(True))).count() == len(rows)
    assert language_model.score(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_model_probabilities_sum_to_one(spark):
    texts = [(0, "a b a c", False), (1, "a b b", False)]
    probes = [(i + 10, t, True) for i, t in enumerate(["", "a", "b", "c", "zz"])]
    got = {r.doc_id: r for r in language_model.score(spark.createDataFrame(texts + probes, "doc_id long, text string, held_out boolean")).collect()}
    assert got[0].train_tokens == 9 and got[14].n_known == 1 and all(r.score < 0 for r in got.values())
    assert got[11].base_score == pytest.approx(math.log10(4 / 14 * 3 / 14))  # "a" was seen 3 times, the end twice


def test_texts_are_scored_in_small_parts(monkeypatch):
    monkeypatch.setattr(language_model, "PART", 100)
    texts = ["a" * 60, None, "b" * 30, "c" * 30, "", "d" * 500, "e"]
    parts = list(language_model.small_parts(iter([pd.DataFrame({"text": texts}), pd.DataFrame({"text": []}), pd.DataFrame({"text": [None]})])))
    assert [t for p in parts for t in p["text"]] == [*texts, None]
    assert all(sum(len(t or "") for t in p["text"][1:]) < 100 for p in parts) and len(parts) > 3


def test_model_files_hold_every_row(spark, tmp_path):
    rng = random.Random(4)
    want = {rng.randrange(-2**63, 2**63): (rng.randrange(2**31), rng.random()) for _ in range(500)}
    table = spark.createDataFrame([(k, n, x) for k, (n, x) in want.items()], "key long, n long, x double").repartition(3)
    filled = language_model._write_arrays(table, "key", {"n": "int32", "x": "float64"}, str(tmp_path), 7)
    n, x = language_model.Arrays(str(tmp_path), "key", ["n", "x"], 7, filled)(np.array([*want]))
    assert filled == set(range(7)) and list(zip(n.tolist(), x.tolist())) == [*want.values()]


def test_a_lost_file_of_the_model_is_an_error(tmp_path):
    keys = np.array([3, 5])
    assert language_model.Arrays(str(tmp_path), "word", ["seen"], 1, set())(keys)[0].tolist() == [0, 0]
    with pytest.raises(FileNotFoundError):
        language_model.Arrays(str(tmp_path), "word", ["seen"], 1, {0})(keys)
