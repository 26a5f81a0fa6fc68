"""Spelling variants against a brute-force comparison of all words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tiffin.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def texts(spark, rows):
    return spark.createDataFrame([(t, i) for i, t in enumerate(rows)], "text string, n long")


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "DEALT", 300)
    monkeypatch.setattr(spelling, "BLOCK", 7)
    r = random.Random(4)
    words = ["".join(r.choices("abé", k=r.randrange(5, 9))) for _ in range(150)] + ["z" * 300, "z" * 301, "x" + "z" * 300]
    told = [w for w in words for _ in range(r.choice((1, 3, 4, 9, 20, 45)))] + ["aaaa"] * 9
    r.shuffle(told)
    counts = Counter(told)
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    rows = ["  ".join(told[i : i + 40]) for i in range(0, len(told), 40)]
    got = spelling.group_variants(texts(spark, [*rows, None, "", "12 - 34"]))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == expected(counts)


def test_only_ascii_letters_are_lower_cased(spark):
    got = spelling.group_variants(texts(spark, ["ÉCOLE école École éCOLE-Écoles ECOLE1ecole"] * 3))
    assert {(r.word, r.n, r.n_near) for r in got.collect()} == {("École".replace("É", "É"), 6, 2 + 1), ("école", 6, 2), ("Écoles", 3, 1), ("ecole", 6, 2)}


def test_no_words(spark):
    assert spelling.group_variants(texts(spark, [])).count() == 0
    assert spelling.group_variants(texts(spark, [None, "", "1 2"])).count() == 0


def test_chains_are_followed_to_their_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {tuple(r) for r in spelling.last_forms(chain).collect()} == {(f"w{i}", "w11") for i in range(11)}
