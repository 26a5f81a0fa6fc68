"""Operators on texts against brute-force versions, with odd rows: null, empty
and repeated texts, an extra column, and empty tables. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiffin.llm import bpe, fingerprints, language, language_model, mixing, near_copies, quality
from tiffin.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, copies string"


def prose(seed, words=120, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}x" for _ in range(words))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"src{i % 3}", "theirs") for i, t in enumerate(texts)], SCHEMA)


def test_fingerprints_estimate_generalised_jaccard():
    a = prose(1, 600, 50)
    b = " ".join(a.split()[:400]) + " " + prose(2, 200)
    runs = [Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b)]
    exact = sum((runs[0] & runs[1]).values()) / sum((runs[0] | runs[1]).values())
    x, y, same, empty, null = fingerprints.signatures(pa.array([a, b, a.upper(), "", None]))
    assert abs((x == y).mean() - exact) < 0.2
    assert (x == same).all() and (empty == null).all() and not (x == empty).any()


def test_next_row_in_descending_order(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in (5, 9, 1, 7, 3)], "k long, v string")
    assert sorted(map(tuple, fingerprints.with_next(rows, "k", {"n": "v"}).collect())) == [
        (1, "1", "9"), (3, "3", "1"), (5, "5", "3"), (7, "7", "5"), (9, "9", "7")
    ]
    missing = rows.withColumn("k", F.expr("nullif(nullif(k, 9), 5)"))
    assert sorted(map(tuple, fingerprints.with_next(missing, "k", {"n": "v"}).where("k is not null").collect())) == [(1, "1", "9"), (3, "3", "1"), (7, "7", "3")]
    assert {r.n for r in fingerprints.with_next(missing.where("k is null"), "k", {"n": "v"}).collect()} == {"5", "9"}
    assert fingerprints.with_next(rows.limit(0), "k", {"n": "v"}).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_alignment_equals_full_alignment():
    r = random.Random(4)
    for _ in range(800):
        a = [r.randrange(5) for _ in range(r.randrange(30))]
        b = [x for x in a if r.random() > 0.1] + [r.randrange(5) for _ in range(r.randrange(3))]
        limit = r.randrange(8)
        assert near_copies.within_edits(np.array(a, int), np.array(b, int), limit) == (edit_distance(a, b) <= limit)


@pytest.mark.parametrize(("edited", "recall"), [(0.2, 0.85), (0.15, 0.95), (0.1, 0.99)])
def test_near_copies_share_a_sketch(edited, recall):
    r = random.Random(8)
    texts = [prose(i, 200, 5000).split() for i in range(300)]
    others = [[f"new{r.random()}" if i in places else w for i, w in enumerate(t)] for t in texts for places in [set(r.sample(range(200), int(edited * 200)))]]
    a, b = (near_copies.order_sketches(pa.array(map(" ".join, t))) for t in (texts, others))
    assert np.mean([(x == y).any() for x, y in zip(a, b)]) >= recall


def test_near_copies(spark):
    a = prose(1)
    edited = " ".join("new" if i % 20 == 3 else w for i, w in enumerate(a.split()))
    docs = table(spark, [a, prose(2), edited, a, "", None, None, "one", prose(3) + " " + " ".join(a.split()[:40])])
    got = dict(map(tuple, near_copies.near_copy_classes(docs).collect()))
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_near_copies_meet_behind_an_unrelated_first_document(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "sketches", lambda text: F.array(F.length(text).cast("long") * 0))
    docs = table(spark, [prose(1), prose(2), prose(2) + " more", prose(3)])
    assert dict(map(tuple, near_copies.near_copy_classes(docs).collect())) == {0: 0, 1: 1, 2: 1, 3: 3}


def test_blocks_link_what_all_pairs_link():
    r = random.Random(7)
    texts = [np.array([r.randrange(9) if r.random() < 0.12 else w for w in range(k, k + 30)], np.int32) for k in (0, 0, 0, 3, 3, 90) * 8]
    n = len(texts)
    apart = near_copies.link_apart(np.arange(n), np.zeros(n, int), texts, [{1}] * n, 1)
    near = [(i, j) for i in range(n) for j in range(i) if edit_distance(texts[i].tolist(), texts[j].tolist()) <= 6]

    def classes(links):
        labels = list(range(n))
        for i, j in links:
            labels = [labels[i] if x == labels[j] else x for x in labels]
        return {frozenset(i for i in range(n) if labels[i] == x) for x in labels}

    assert classes(apart) == classes(near) and 1 < len(classes(near)) < n


def test_exact_copies_with_a_missing_id_stay_one_class(spark):
    docs = table(spark, [prose(1)] * 4).withColumn("doc_id", F.expr("nullif(doc_id, 2)"))
    assert {r.class_id for r in near_copies.near_copy_classes(docs).collect()} == {0}


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.Tokenizer.load(path)
    r = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZ '.,!?19éüßñΣжл中😀\n\t"
    texts = ["", "don't WE'LL <|endoftext|>x", "x" * 500, "a\x1cb", "ΑΣ. Σ", *("".join(r.choices(letters, k=80)) for _ in range(300))]
    docs = table(spark, [*texts, None]).select("doc_id", own.encode(F.col("text")).alias("ids")).withColumn("back", own.decode(F.col("ids")))
    rows = sorted(docs.collect())
    assert rows[-1].ids == [] and rows[-1].back == ""
    for text, row in zip(texts, rows):
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.back == library.decode(row.ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark):
    words = {"xx": "ka mo ti ralu", "yy": "sche ung eich zwo"}
    r = random.Random(6)
    docs = [(i, " ".join(r.choices(words[k].split(), k=12)), k, "s", "") for i, k in enumerate(["xx", "yy"] * 30)]
    rows = spark.createDataFrame([*docs, (90, None, "xx", "s", ""), (91, "12 !?", "xx", "s", ""), (92, "ka mo", None, "s", "")], SCHEMA)
    model = language.fit(rows.where("doc_id < 40 or doc_id >= 90"))
    found = {r.doc_id: r.p for r in rows.select("doc_id", model.prediction(F.col("text")).alias("p")).collect()}
    assert all(found[i].lang == k for i, _, k, *_ in docs)
    assert [found[i].lang for i in (90, 91, 92)] == ["und", "und", "xx"]
    assert all(0 <= p.score <= 1 for p in found.values())
    assert language.fit(rows.limit(0)).languages == []


def test_quality_keeps_prose_and_rejects_junk(spark):
    good = [prose(i).replace("x w", "x, w", 5) + "." for i in range(60)]
    bad = [" ".join(w + "***" for w in prose(i).split()) for i in range(5)] + [" ".join([w] * 20) for w in ("spam", "again")]
    docs = table(spark, [*good, *bad, None, "", " "])
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.fit(docs).score(F.col("text"))).collect()]
    assert min(scores[:60]) >= 0.5 and max(scores[60:]) < 0.5 and scores[-3:] == [0, 0, 0]


def test_base_score_is_exact_and_the_model_beats_it(spark):
    texts = [prose(i, 60, 40) for i in range(30)] + ["", None, "Unseen WORDS", prose(1, 60, 40)]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0, run_dir(spark, "test")).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    assert all(r.score < 0 for r in got.values())


def seated_by_hand(lines, sweeps=400, seed=3):
    """Probabilities of words after words, with every customer seated one at a time."""
    r, pairs = random.Random(seed), Counter(p for t in lines for p in zip([None, *t], [*t, None]))
    words = Counter(w for _, w in pairs.elements())
    once, twice = (sum(c == n for c in pairs.values()) for n in (1, 2))
    first = Counter(w for _, w in pairs)
    d = min(max(once / (once + 2 * twice), 0.1), 0.95)
    lone, two = (sum(c == n for c in first.values()) for n in (1, 2))
    e = min(max(lone / (lone + 2 * two), 0.1), 0.95) if lone else 0.5

    def seat(customers, rate, discount):
        tables = 1
        for n in range(1, customers):
            tables += r.random() * (rate + n - discount * tables) < rate
        return tables

    tables, top, total = dict.fromkeys(pairs, 1), dict.fromkeys(words, 1), Counter()
    for sweep in range(sweeps + 1):
        opened, served = Counter(), Counter()
        for (u, w), t in tables.items():
            opened[u] += t
            served[w] += t
        if sweep:
            top = {w: seat(served[w], (1 + e * sum(top.values())) / (len(words) + 1), e) for w in words}
        shared = {w: (served[w] - e * top[w] + (1 + e * sum(top.values())) / (len(words) + 1)) / (1 + sum(served.values())) for w in words}
        if sweep:
            for u in words:
                for w in words:
                    total[u, w] += (pairs[u, w] - d * tables.get((u, w), 0) + (1 + d * opened[u]) * shared[w]) / (1 + words[u]) / sweeps
        tables = {(u, w): seat(c, (1 + d * opened[u]) * shared[w], d) for (u, w), c in pairs.items()}
    return total


def test_model_learns_what_follows_each_word(spark):
    r = random.Random(5)
    chain = {i: [r.randrange(25) for _ in range(3)] for i in range(25)}
    lines = []
    for _ in range(60):
        line = [r.randrange(25)]
        while len(line) < 30:
            line.append(r.choice(chain[line[-1]]))
        lines.append([f"w{i}" for i in line])
    docs = table(spark, [" ".join(t) for t in lines])
    got = {x.doc_id: x for x in language_model.score_texts(docs, F.col("doc_id") < 50, run_dir(spark, "test")).collect()}
    by_hand = seated_by_hand(lines[:50])
    for i, t in enumerate(lines):
        assert got[i].score == pytest.approx(sum(math.log10(by_hand[p]) for p in zip([None, *t], [*t, None])), rel=0.03)
    held_out = range(50, 60)
    assert sum(got[i].score - got[i].base_score for i in held_out) / sum(got[i].n_tokens for i in held_out) > 0.5


def test_scores_of_odd_tables(spark):
    def score(docs, train):
        return language_model.score_texts(docs, train, run_dir(spark, "test")).collect()

    docs = table(spark, ["a b", "", None, "a b"]).withColumn("doc_id", F.expr("nullif(doc_id % 3, 1)"))
    assert score(docs.limit(0), F.lit(True)) == []
    untrained = score(docs, F.lit(False))
    assert sorted((r.doc_id is None, r.n_tokens, r.n_known, r.score, r.base_score) for r in untrained) == [(False, 1, 0, 0, 0), (False, 3, 0, 0, 0), (False, 3, 0, 0, 0), (True, 1, 0, 0, 0)]


def test_budgets_give_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 90), ("b", "z", 100)], "d string, s string, capacity long")
    got = {(r.d, r.s): r.budget for r in mixing.budgets(leaves, ["d", "s"], {}, F.lit(100)).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}


def test_mixture_meets_weights_and_keeps_columns(spark):
    docs = table(spark, [*[prose(i, 10) for i in range(600)], None, ""])
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("src0",): 4, ("src1",): 1, ("src2",): 1}, share=0.5, epochs=3)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.tokens_of(F.col("text")) * F.col("copies")).alias("n")).collect()}
    assert tokens == pytest.approx({"src0": 2000, "src1": 500, "src2": 500}, abs=10)
    assert mixed.columns == docs.columns
    kept = mixing.mix(docs, {"source": F.col("source")}, counted="taken")
    assert {r.copies for r in kept.collect()} == {"theirs"} and kept.columns == [*docs.columns, "taken"]
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}).count() == 0
