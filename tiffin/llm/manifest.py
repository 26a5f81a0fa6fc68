"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row is a leaf with a digest. Within a group, leaves are ordered, and every
`FANOUT` digests in a row are hashed into one until a single one remains; the
groups' digests are joined in the same way to the root of the dataset. What is
stored is one record for each digest: those that it was made of.

A proof needs the siblings of a leaf and of every digest above it. They are
found from the root downwards: the digits of a leaf's place in its group say
which child to take, and the others are collected. Leaves with the same parent
go the same way, so they share one request.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.places import placed

FANOUT = 16


def hashed(*parts: Column) -> Column:
    """The digest of texts in a row, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's values. The length of each is hashed with it, so moving
    text from one column to the next changes the digest; null is unlike any text."""
    texts = [c.cast("string") for c in columns]
    return hashed(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _children(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `digest` that is left of each `tree`, with its `height`, and a record of
    the `children` of every digest that was made on the way."""
    level, tops, records = leaves.select("tree", "place", "width", "digest"), [], []
    while True:
        tops.append(level.where("width = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        open_ = level.where("width > 1")
        if open_.isEmpty():
            break
        made = open_.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children")
        )
        made = made.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).checkpoint()
        records.append(made.select("digest", "children"))
        level = made.select("tree", "place", "width", "digest")
    none = leaves.select("digest", F.array("digest").alias("children")).limit(0)
    return reduce(DataFrame.union, tops), reduce(DataFrame.union, records, none).distinct()


def _siblings(children: Column, digit: Column) -> Column:
    """The digests before and after a child, each joined to one text."""
    before, after = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _descend(requests: DataFrame, records: DataFrame, down_to: int, steps: int) -> DataFrame:
    """Follow all requests until they are `down_to` levels above the leaves."""
    for _ in range(steps):
        arrived, onward = requests.where(F.col("height") <= down_to), requests.where(F.col("height") > down_to)
        opened = onward.join(records, "digest").select("tree", "place", "height", "path", "children", F.posexplode("children").alias("digit", "digest"))
        requests = arrived.unionByName(opened.select(
            "tree", "digest", (F.col("height") - 1).alias("height"), (F.col("place") * FANOUT + F.col("digit")).alias("place"),
            F.array_append("path", _siblings(F.col("children"), F.col("digit"))).alias("path"),
        )).checkpoint()
    return requests


def prove(rows: DataFrame, group: str, key: str, leaf: str, claimed: str) -> DataFrame:
    """Prove every row against the manifest of all rows.

    `leaf` is a row's digest, and `claimed` that of a copy to be verified, or null
    if the copy is the same. Groups and rows are ordered by their values, null
    first; rows of equal keys by their leaves. Returns `key`, `claimed` and
    `leaf`; `subroot`, the digest of the group; `root`; and `path`, the digests
    `before` and `after` the leaf and each digest above it, from the leaf to the
    root. Without rows, nothing is returned.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.col(claimed).alias("claimed")).checkpoint()
    leaves = placed(leaves, ["key", "digest"]).checkpoint()
    groups, records = _children(leaves)

    # The groups are the leaves of one more tree.
    listed = groups.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest", F.col("height").alias("below"))
    listed = placed(listed, ["group"]).checkpoint()
    top, top_records = _children(listed)
    height = top.agg(F.max("height"), F.max("digest")).first()
    start = top.select("tree", "digest", "height", F.lit(0).cast("long").alias("place"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    found = _descend(start, top_records, 0, height[0] or 0)

    # From each group's digest to the parents of its leaves.
    below = found.select("place", "path").join(listed, "place")
    start = below.select(F.col("group").alias("tree"), "digest", F.col("below").alias("height"), F.lit(0).cast("long").alias("place"), "path")
    most = listed.agg(F.max("below")).first()[0] or 0
    parents = _descend(start, records, 1, max(most - 1, 0)).join(records, "digest", "left")
    parents = parents.join(listed.select("group", F.col("digest").alias("subroot")), F.expr("tree <=> group"))

    parents = parents.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "path", "children", "subroot")
    digit = F.col("place") % FANOUT
    own = F.array(_siblings(F.col("children"), digit.cast("int")))
    joined = leaves.join(parents, F.expr(f"tree <=> _tree and place div {FANOUT} = _place"))
    return joined.select(
        F.col("key").alias(key), F.col("digest").alias(leaf), F.col("claimed").alias(claimed), "subroot", F.lit(height[1]).alias("root"),
        F.reverse(F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", own))).alias("path"),
    )


def siblings_digest(path: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(path, leaf, lambda digest, s: hashed(s["before"], digest, s["after"]))
