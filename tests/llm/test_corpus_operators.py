"""Corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pensionlake.llm import (boilerplate, decontamination, language_model, near_duplicates, packing, search,
                             token_ledger, tokens, url_lists)
from pensionlake.llm.storage import new_path

WORDS = ["river", "stone", "light", "house", "green", "quiet", "paper", "north", "field", "glass", "cloud", "winter"]
ODD = [(None, "a b"), (901, None), (902, ""), (903, " \n\t "), (904, "word"), (904, "word"), (905, "x" * 50_000), (906, "é ß 日本 😀 " * 900)]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicate_groups_match_all_pairs(spark, documents):
    rng = random.Random(3)
    rows = list(ODD)
    for n in (3, 5, 7, 9, 14, 20, 25, 33, 60, 64, 90, 130, 300):
        base = text_of(rng, n)
        rows += [(len(rows) * 7 % 1000 + 1000 * len(rows), t) for t in (base, base.upper(), *(changed(rng, base, k) for k in range(1, 5)), text_of(rng, n))]
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest label along links until nothing changes
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    got = near_duplicates.near_duplicate_groups(documents(rows).repartition(4)).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=key)


def test_sets_at_the_limit_meet_in_some_segments():
    rng = np.random.default_rng(2)
    for size in [*range(3, 50), 63, 64, 84, 85, 96, 127, 128, 170, 250, 300]:
        for _ in range(300):
            other = int(rng.integers(-(-3 * size // 4), size + 1))  # the smaller set's size
            common = -(-3 * (size + other) // 7)  # the fewest members in common at 0.75
            members = rng.integers(0, 2**64, size + other - common, np.uint64)
            pair = np.sort(members[:size]), np.sort(members[size - common :])
            (left, left_short), (right, right_short) = map(near_duplicates.segment_hashes, pair)
            met = len(np.intersect1d(left, right))
            assert left_short or met >= near_duplicates.least_signals(size)
            assert right_short or met >= near_duplicates.least_signals(other)


def test_one_text_of_each_group_stays(spark, documents):
    rng = random.Random(4)
    base = text_of(rng, 100)
    docs = documents([(5, base), (3, changed(rng, base, 1)), (9, text_of(rng, 50)), (3, changed(rng, base, 1)), (11, None), (12, "")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 11, 12] and kept.columns == docs.columns


def test_packing_gives_back_every_id(spark, documents, vocabulary):
    rng = random.Random(5)
    rows = [*ODD, *((i, text_of(rng, rng.choice([1, 30, 900, 5000]))) for i in range(60))]
    pieces = packing.pack_texts(documents(rows).repartition(3), vocabulary).collect()
    encode = Tokenizer.from_file(vocabulary).encode
    want = sorted(b"".join(int(i).to_bytes(4, "little") for i in [*encode(t or "", add_special_tokens=False).ids, 2]) for _, t in rows)
    texts, sequences = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 904:
            texts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    once = [b"".join(ids for _, ids in sorted(parts)) for parts in texts.values()]
    twice = [bytes(p.ids) for p in pieces if p.doc_id == 904]
    assert sorted(once + twice) == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 4096 or at & (at - 1) == 0


def test_packing_keeps_every_limit():
    packer, rng = packing.Packer(packing.Limits(100, 3, 40), cut=False), np.random.default_rng(0)
    examples = {i: rng.random(rng.integers(1, 60)) < 0.4 for i in range(300)}
    full = [s for i, loss in examples.items() for s in packer.add(i, len(loss), loss)] + list(packer.finish())
    assert sorted(key for s in full for key, *_ in s) == list(examples)
    for s in full:
        assert len(s) <= 3 and sum(n for _, _, n, _ in s) <= 100 and sum(examples[k].sum() for k, *_ in s) <= 40


def test_short_texts_fill_their_sequences(spark, documents, vocabulary):
    docs = documents([(i, WORDS[i % 12]) for i in range(3000)]).coalesce(1)
    pieces = packing.pack_texts(docs, vocabulary).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    padded = sum(row["n"] if row["n"] & (row["n"] - 1) == 0 else 4096 for row in pieces)
    assert padded <= 1.01 * sum(row["n"] for row in pieces)


def test_encoder_equals_the_tokenizer(vocabulary):
    odd = ["Café don’t 12½ ² İ ΟΔΟΣ. it's <|endoftext|>a", "a\x1cb c\u0085d 　e", "", "ﬁ ß ẞ é 😀", "\x00\x7f"]
    encode = Tokenizer.from_file(vocabulary).encode
    for text in odd:
        assert np.frombuffer(tokens.encoder(vocabulary)(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_leaks_match_a_plain_search(spark, documents):
    rng = random.Random(6)
    items = [(i, text_of(rng, n)) for i, n in enumerate((4, 9, 10, 11, 30, 40))] + [(7, ""), (8, None), (3, "?!")]
    rows = [*ODD, *((i, f"{text_of(rng, 20)}, {t.upper()[: rng.choice([60, 900])]}! {text_of(rng, 5)}") for i, (_, t) in enumerate(items) if t)]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower() if (text or "").isascii() else (text or ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = []
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            of = split(passage)
            size = min(10, len(of))
            for window in {tuple(of[k : k + size]) for k in range(len(of) - size + 1)} if of else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        want.append((-1 if i is None else i, len(words), len(hit), sorted(found)))
    got = [(-1 if r[0] is None else r[0], *r[1:]) for r in decontamination.find_leaks(documents(rows), benchmark).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    cleaned = decontamination.remove_leaks(documents(rows), benchmark, max_coverage=0.9)
    assert decontamination.find_leaks(cleaned, benchmark).filter("n_hit > 0").count() == 0


def test_lines_are_judged_by_site(spark, documents):
    common = documents([(i, f"menu\nown line {i}\n\nmenu") for i in range(20)], "a")
    other = documents([(100 + i, "menu" if i == 0 else f"text {i}") for i in range(200)] + ODD, "b")
    out = {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(common.union(other)).collect()}
    assert out[3] == "own line 3\n" and out[100] == "menu" and out[901] is None and out[905] == "x" * 50_000


def test_recurring_passages_go_from_large_and_small_sites(spark, documents):
    passage = " ".join(f"notice{i}" for i in range(60))
    large = [(i, f"page {i}\n{passage}" if i % 100 == 0 else f"page {i}\nshared by two {i // 2}") for i in range(2000)]
    small = [(5000 + i, f"{passage}\nnews {i}") for i in range(3)]
    copies = [(6000 + i, "one page\ncopied often") for i in range(50)] + [(6100 + i, f"other {i}") for i in range(50)]
    usual = [documents([(10_000 + 200 * k + i, f"item {i}") for i in range(200)], f"site {k}") for k in range(20)]
    docs = documents(large, "large").union(documents(small, "small")).union(documents(copies, "copies"))
    for site in usual:
        docs = docs.union(site)
    out = {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(docs).collect()}
    clean = {r["doc_id"]: r["text"].replace(f"\n{passage}", "").replace(f"{passage}\n", "") for r in docs.collect()}
    assert out == clean


def test_captures_are_judged_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame([("example.org", "l", "add", day(5)), ("example.org", "l", "remove", day(9)), (None, "l", "add", day(1)),
                                     ("example.org", "l", "add", day(6))], "entry string, list_name string, action string, changed_at timestamp")
    rows = [(1, "http://www.Example.org/a", day(4)), (2, "http://www.Example.org/a", day(5)), (3, "http://example.org:80", day(8)),
            (4, "http://example.org", day(9)), (5, "http://notexample.org", day(6)), (6, None, day(6)), (7, "http://example.org", None), (7, "http://example.org", None)]
    out = url_lists.judge_captures(spark.createDataFrame(rows, "id long, url string, fetched_at timestamp"), changes).collect()
    assert sorted(r["id"] for r in out if r["verdict"]["blocked"]) == [2, 3] and len(out) == len(rows)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(300, 8)) * rng.random((300, 1)) * 4, 2)
    x[50:90] = x[0]  # ties
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(300, None), (350, [1.0, None] * 4), (400, [float("nan")] * 8), (None, [9.0] * 8)]
    got = search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * x)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == want


def test_ledger_counts_each_batch_once(spark):
    schema = "action string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"
    ledger = token_ledger.TokenLedger(spark, new_path(spark, "ledger"))
    first = spark.createDataFrame([("insert", "s", None, "t", 10, None), ("insert", "s", None, "t", 5, None), ("insert", "r", "en", "t", 7, None)], schema)
    second = spark.createDataFrame([("delete", "r", "en", "t", 7, None), ("revise", "s", None, "t", 12, 10), ("other", "s", None, "t", 99, 1)], schema)
    assert ledger.totals().count() == 0
    assert [ledger.commit("1", first), ledger.commit("2", second), ledger.commit("2", second)] == [True, True, False]
    assert [tuple(r) for r in ledger.totals().collect()] == [("s", None, "t", 2, 17)]


def test_language_model_beats_word_counts(spark, documents):
    rng = random.Random(9)
    tongues = [[f"{a}{b}" for b in WORDS] for a in ("ka", "mo")]
    rows = [*ODD, *((i, " ".join(rng.choice(tongues[i % 2]) for _ in range(200))) for i in range(1000, 1400))]
    scores = language_model.score_texts(documents(rows), F.coalesce(F.col("doc_id") % 10 != 0, F.lit(True)))
    out = scores.filter("doc_id >= 1000 and doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert out[0] > out[1] and scores.count() == len(rows)
    one = language_model.LogBilinear.start(np.ones(language_model.CLASSES))
    every = np.arange(language_model.CLASSES)
    before = np.tile(np.arange(language_model.CONTEXT), (len(every), 1))
    assert abs(np.exp(one.log_probabilities(before, every)).sum() - 1) < 1e-4


@pytest.mark.parametrize("held", [3, 100_000])
def test_base_score_counts_every_token(spark, documents, monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    rng = random.Random(8)
    rows = [(i, text_of(rng, 30)) for i in range(60)] + [(60, "River river " * 100), (61, None), (62, "unseen")]
    tokens = [[*(text or "").lower().split(), "\n"] for _, text in rows]
    counts = {}
    for at, row in enumerate(tokens):
        for token in row if at % 3 else ():
            counts[token] = counts.get(token, 0) + 1
    size = sum(counts.values()) + 0.1 * (len(counts) + 1)
    scores = {r["doc_id"]: r for r in language_model.score_texts(documents(rows), F.col("doc_id") % 3 != 0).collect()}
    for at, row in enumerate(tokens):
        expected = sum(np.log10((counts.get(token, 0) + 0.1) / size) for token in row)
        assert scores[at]["base_score"] == pytest.approx(expected) and scores[at]["n_known"] == sum(token in counts for token in row)


def test_stages_get_few_texts_at_a_time(spark, documents, monkeypatch, tmp_path):
    def sizes(spark, docs, root):
        return docs.coalesce(1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [len(batch)]}) for batch in batches), "size long")

    documents([(i, "text") for i in range(2500)]).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [row["size"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 2500 and max(found) <= 1000
