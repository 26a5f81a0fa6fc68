"""Merkle proofs against a tree that is built row by row. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tiffin.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and the siblings of each node from the bottom to the top."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "b": 1, "é": 300, "z": 16}, {f"s{i:02}": i % 3 + 1 for i in range(20)}])
def test_proofs_equal_a_tree_built_row_by_row(spark, sizes):
    # Some rows are repeated, and one group has a row without a key.
    rows = [(g, None if i == 5 else i // 2, digest(str(g), str(i // 2)), digest("other") if i % 7 == 3 else None) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, id long, leaf string, copy string").withColumn("place", F.lit("theirs"))
    got = manifest.prove(table, "source", "id", "leaf", "copy")
    folded = manifest.folded(F.coalesce("copy", "leaf"), F.col("path"))
    got = sorted(map(repr, map(tuple, got.select("id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")), folded).collect())))

    groups = sorted(sizes, key=lambda g: (g is not None, g or ""))
    leaves = {g: sorted((r[1:] for r in rows if r[0] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for g in groups}
    trees = {g: tree([r[1] for r in leaves[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    expected, tampered = [], 0
    for g, upper in zip(groups, above):
        for (key, leaf, copy), lower in zip(leaves[g], trees[g][1]):
            fold = copy or leaf
            for before, after in lower + upper:
                fold = digest(before, fold, after)
            assert (fold == root) == (copy is None)
            expected.append((key, leaf, trees[g][0], root, digest(*(b + a for b, a in lower + upper)), fold))
    assert got == sorted(map(repr, expected))


def test_moved_text_and_null_change_a_digest(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest([F.col("x"), F.col("y")])).collect()]
    assert len(set(found)) == 5 and found[4] == digest("2:é0:")


def test_no_rows(spark):
    none = spark.createDataFrame([], "source string, id long, leaf string, copy string")
    assert manifest.prove(none, "source", "id", "leaf", "copy").count() == 0
