"""Chats, licences and embeddings, with odd rows. All rows are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tiffin.llm import chat, licenses, near_vectors


def test_cheapest_repairs():
    steps = lambda *roles: [s[0] for s in min(chat.repair(roles).values())[1]]
    assert steps("system", "user", "assistant") == ["keep"] * 3
    assert steps("user", "user", "assistant") == ["keep", "merge", "keep"]
    assert chat.repair(("assistant",))["assistant"] == (chat.INSERT, (("keep", "user", "assistant"),))


def test_long_conversations_are_repaired_in_parts(spark, monkeypatch):
    turns = [(1, 0, "User ", "a"), (1, 1, "user", "b"), (1, 2, None, None), (1, 3, "assistant", "<|im_end|>"), (1, 3, "assistant", "<|im_end|>"), (None, 0, "system", "c")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.chat for r in chat.format_chats(rows).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 1)
    parts = sorted(chat.format_chats(rows).where("conv_id = 1").collect(), key=lambda r: r.part)
    assert len(parts) == 4 and "".join(r.chat for r in parts) == whole[1]
    assert whole[1].startswith("<|im_start|>user\na\nb\n<|im_end|>\n<|im_start|>assistant\n") and "<| im_end|>" in whole[1]
    assert whole[None].endswith("<|im_start|>assistant\n<|im_end|>\n")


def test_turns_without_numbers_are_cut_by_their_order(spark, monkeypatch):
    turns = [(c, None, role, f"{role}{i}") for c in (1, None) for i in range(7) for role in ("user", "assistant")]
    rows = spark.createDataFrame([*turns, *turns, (2, 5, "user", "x")], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.chat for r in chat.format_chats(rows).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 4)
    parts = sorted(chat.format_chats(rows).collect(), key=lambda r: r.part)
    assert [r.n_turns for r in parts if r.conv_id == 1] == [4, 4, 4, 2]
    assert {c: "".join(r.chat for r in parts if r.conv_id == c) for c in (1, 2, None)} == whole


def test_licences_are_inherited_from_the_nearest_directory(spark):
    pages = [
        (1, "http://h/a/LICENSE", "<p>Released under the MIT License.</p>"), (2, "http://h/a/b/c.txt", "x"), (3, "http://h/d.txt", None),
        (4, None, "Licensed under CC BY-NC 4.0."), (5, "http://h/a/b/index.html", "<b>Apache License 2.0</b>"), (6, None, None),
        (7, "http://h/a/z", "my license plate is blue today"), (7, "http://h/a/z", "my license plate is blue today"),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.license, r.found, r.directory) for r in licenses.scan(rows).collect()}
    assert got == {
        1: ("MIT", "own", None), 2: ("Apache-2.0", "inherited", "h/a/b"), 3: (None, "none", None), 4: ("CC-BY-NC-4.0", "own", None),
        5: ("Apache-2.0", "own", None), 6: (None, "none", None), 7: ("MIT", "inherited", "h/a"),
    }
    assert licenses.scan(rows.limit(0)).count() == 0


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: {}"""


def test_statements_of_every_shape(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    pages = [
        ("a/LICENSE", MIT_TEXT.replace("\n", " ")), ("b/LICENSE", MIT_TEXT), ("a/1", "All rights reserved."), ("a/2", "No license is granted"),
        ("a/3", f"{filler}. Released under the Apache License, Version 2.0. {filler}"), ("a/4", "Licensed under the Orchard Licence, version 9"),
        ("a/5", "All rights reserved. Released under the BSD 3-Clause License"), ("a/6", "Home\nReleased under the <a href='x'>MPL 2.0 Mozilla Public License</a>\nContact"),
        ("a/7", "you need a license to fish here"), ("b/8", filler), ("c/9", f"{filler} {MIT_TEXT} {filler}"),
    ]
    rows = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.url: (r.license, r.found) for r in licenses.scan(rows).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "own"), "b/LICENSE": ("MIT", "own"), "a/1": (licenses.RESERVED, "own"), "a/2": (licenses.RESERVED, "own"),
        "a/3": ("Apache-2.0", "own"), "a/4": (None, "own"), "a/5": ("BSD-3-Clause", "own"), "a/6": ("MPL-2.0", "own"),
        "a/7": ("MIT", "inherited"), "b/8": ("MIT", "inherited"), "c/9": ("MIT", "own"),
    }


def test_cosines_equal_brute_force(spark):
    terms = lambda t: Counter(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", t.lower()))
    templates = [(name, terms(t)) for name, texts in licenses.NOTICES.items() for t in texts]
    holds = Counter(term for _, t in templates for term in t)
    idf = lambda term: math.log((len(templates) + 1) / (holds[term] + 1)) + 1 if holds[term] else licenses.UNKNOWN_IDF

    def cosine(a, b):
        dot, *lengths = (sum(x[t] * y[t] * idf(t) ** 2 for t in x) for x, y in ((a, b), (a, a), (b, b)))
        return dot / math.sqrt(lengths[0] * lengths[1])

    notices = ["This page is under the MIT license", "GNU public license", "Creative Commons CC BY 4.0 text", "a licence to thrill"]
    got = {r.notice: (r.license, r.cosine) for r in licenses.match_notices(spark.createDataFrame([(n,) for n in notices], "notice string")).collect()}
    for n in notices:
        best = min((-round(cosine(terms(n), t), 9), name) for name, t in templates)
        assert got.get(n) == ((best[1], pytest.approx(-best[0])) if -best[0] >= licenses.LEAST_COSINE else None)


def test_links_equal_brute_force(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(300, 16))
    x[100:140] = x[0] + r.normal(size=(40, 16)) * 0.15
    x[200] = x[201] = x[5]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], []]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300 and len(got) == 306
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 306))
    assert got[200].component_id == got[201].component_id == 5
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0


def unit_vectors(r, *size):
    x = r.normal(size=size)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def around(r, centre, count, cosine):
    """Vectors with this cosine to the centre."""
    side = unit_vectors(r, count, len(centre))
    side -= np.outer(side @ centre, centre)
    return cosine * centre + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)


def brute_force_links(x):
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    return linked


def test_close_groups_beside_a_large_cluster_are_linked(spark):
    r = np.random.default_rng(3)
    a, b = (c for c in around(r, unit_vectors(r, 64), 2, 0.992))
    x = np.concatenate([around(r, a, 60, 0.999), around(r, b, 60, 0.999), around(r, unit_vectors(r, 64), 700, 0.99)])
    linked = brute_force_links(x)
    assert linked[:60, 60:120].all()
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(rows).collect()}
    assert [got[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert {got[i].component_id for i in range(120)} == {0}


def test_the_graph_of_a_shard_misses_no_link():
    r = np.random.default_rng(4)
    x = np.concatenate([unit_vectors(r, 200, 8), *(around(r, c, 40, k) for c, k in zip(unit_vectors(r, 8, 8), np.linspace(0.9, 0.999, 8)))])
    found = near_vectors.search(x, np.arange(len(x)), near_vectors.build_graph(x)) >= 0.95
    np.fill_diagonal(found, False)
    assert (found == brute_force_links(x)).all() and found.sum() > 1000


def test_evenly_spread_vectors_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 20)
    r = np.random.default_rng(5)
    x = unit_vectors(r, 2000, 64)
    x = np.concatenate([x, *(around(r, v, 1, 0.953) for v in x)])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    odd = spark.createDataFrame([(9001, [1.0, 2.0]), (9002, [1.01, 2.0]), (9003, [2.0, -1.0])], rows.schema)
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(rows.union(odd)).collect()}
    assert sum(got[i] for i in range(len(x))) >= 0.97 * brute_force_links(x).sum() >= 3800
    assert [got[i] for i in (9001, 9002, 9003)] == [1, 1, 0]


def test_shards_overlap_more_until_the_audit_finds_the_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 10)
    monkeypatch.setattr(near_vectors, "MARGIN", 0.001)
    r = np.random.default_rng(6)
    x = unit_vectors(r, 300, 16)
    x = np.concatenate([x, *(around(r, v, 1, 0.953) for v in x)])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in near_vectors.near_vectors(rows).collect())
    assert found >= 0.98 * brute_force_links(x).sum()
