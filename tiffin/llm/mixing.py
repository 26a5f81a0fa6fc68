"""Mix sources to target weights, by budgets that flow down a tree.

The levels of the tree are columns, such as domain, language and source. A
node divides its token budget among its children by their weights. A child that
has too few tokens gives what it can't use to its siblings; only a shortage of
the whole family reaches the siblings of the parent. A leaf may be read in
several epochs, each in a seeded order of its own; it gives whole epochs first
and then the beginning of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A leaf's documents are ordered through this many ranges of their hashes, so
#: that no task ever sorts a whole leaf.
RANGES = 4096
#: The plan of so many leaves at most is sent to every executor; a larger one is shuffled.
BROADCAST_LEAVES = 50_000


def tokens_of(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(node: Sequence[Column], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight that is given for a node, named by its path from the root; else 1."""
    own = {path: w for path, w in weights.items() if len(path) == len(node)}
    if not own:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for path, w in own.items() for x in ("\0".join(path), float(w))))
    return F.coalesce(F.try_element_at(listed, F.concat_ws("\0", *node)), F.lit(1.0))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: Column) -> DataFrame:
    """Divide `budget` among leaves, which have their levels and a `capacity`.

    Among siblings in order of capacity by weight, those come first that are used
    up. The rest share what is left by weight, so one pass over running sums
    finds the division.
    """
    divided = leaves.agg(F.least(F.sum("capacity"), budget).cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        parent, node = list(levels[: depth - 1]), list(levels[:depth])
        children = leaves.groupBy(*node).agg(F.sum("capacity").cast("double").alias("capacity"))
        children = children.withColumn("weight", _weight([F.col(c) for c in node], weights))
        children = children.join(divided, parent) if parent else children.crossJoin(divided)  # one row of budget
        family = Window.partitionBy(*parent)
        poorest = family.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")), *node)
        before = poorest.rowsBetween(Window.unboundedPreceding, -1)
        rest = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        used = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        children = children.withColumn("full", (F.col("weight") > 0) & (F.col("capacity") * rest <= (F.col("budget") - used) * F.col("weight")))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0.0))
        share = F.when(F.col("full"), F.col("capacity")).when(F.col("weight") > 0, F.least("capacity", left * F.col("weight") / open_weight))
        divided = children.select(*node, F.coalesce(share, F.lit(0.0)).alias("budget"))
    return divided


def _order(seed: int, key: str, epoch: Column) -> Column:
    """Where a document stands in an epoch's order, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col(key).cast("string")), 2)


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float] | None = None,
    share: float = 0.5,
    epochs: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    counted: str = "copies",
) -> DataFrame:
    """The chosen documents with all their columns and, named by `counted`, the
    number of epochs that take them; a column of that name is replaced.

    `levels` gives the tree's levels from the top, `weights` the weight of a node
    among its siblings by its path (1 if it isn't given), and `share` the budget
    as a part of all tokens. A leaf's last epoch ends with the document that brings it nearest to its
    budget. A null level is a node named by the empty text, documents without
    tokens are taken with the part of the order they stand in, and rows of equal
    keys are taken together.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    placed = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values(), strict=True)}
    narrow = docs.select(F.col(key).alias("_key"), *(c.alias(n) for n, c in placed.items()), tokens_of(F.col(text)).alias("tokens")).checkpoint()

    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    leaves = leaves.withColumn("capacity", F.col("supply") * epochs).checkpoint()
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    plan = budgets(leaves, names, weights or {}, F.lit(total * share)).join(leaves, names)
    plan = plan.select(
        *names,
        F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0).cast("int").alias("whole"),
        (F.col("budget") - F.col("supply") * F.floor(F.col("budget") / F.greatest("supply", F.lit(1)) + 1e-9)).alias("part"),
    )
    plan = _sent_everywhere(plan.checkpoint())

    ordered = narrow.join(plan, names).withColumn("at", _order(seed, "_key", F.col("whole")))
    ordered = ordered.withColumn("range", F.floor(F.col("at") / (2**62 / RANGES)))
    sizes = ordered.groupBy(*names, "range", "part").agg(F.sum("tokens").alias("size"))
    upto = F.sum("size").over(Window.partitionBy(*names).orderBy("range"))
    crossed = sizes.withColumn("upto", upto).where((F.col("upto") > F.col("part")) & (F.col("upto") - F.col("size") <= F.col("part")))
    crossed = crossed.select(*names, "range", (F.col("part") - F.col("upto") + F.col("size")).alias("room"))
    within = F.sum("tokens").over(Window.partitionBy(*names, "range").orderBy("at"))
    near = ordered.join(_sent_everywhere(crossed.checkpoint()), [*names, "range"]).withColumn("within", within)
    over = F.min(F.when(F.col("within") - F.col("tokens") / 2 > F.col("room"), F.col("at")))
    cuts = near.groupBy(*names).agg(F.coalesce(over, (F.max("range") + 1) * F.lit(2**62 // RANGES)).alias("cut"))

    plan = _sent_everywhere(plan.join(cuts, names, "left").select(*names, "whole", "cut").checkpoint())
    row = F.struct(*(c for c in docs.columns if c != counted)).alias("row")
    taken = docs.select(row, F.col(key).alias("key"), *(c.alias(n) for n, c in placed.items())).join(plan, names)
    partly = (_order(seed, "key", F.col("whole")) < F.coalesce("cut", F.lit(0))).cast("int")
    taken = taken.select("row", (F.col("whole") + partly).alias("taken")).where("taken > 0")
    return taken.select("row.*", F.col("taken").alias(counted))


def _sent_everywhere(plan: DataFrame) -> DataFrame:
    """Broadcast a plan of few leaves, which saves a shuffle of the documents."""
    return F.broadcast(plan) if plan.limit(BROADCAST_LEAVES + 1).count() <= BROADCAST_LEAVES else plan


def domain() -> Column:
    """A source's number names its domain: five sources in a row belong to one."""
    return F.concat(F.lit("domain"), F.floor(F.regexp_extract(F.col("source"), r"(\d+)$", 1).try_cast("int") / 5))


def document_levels() -> dict[str, Column]:
    return {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}


WEIGHTS = {("domain0",): 4, ("domain1",): 3, ("domain2",): 2, ("domain3",): 1} | {
    (f"domain{i}", lang): w for i in range(4) for lang, w in (("en", 4), ("de", 2), ("fr", 2), ("es", 1))
}


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Choose documents for half as many tokens as there are, in up to four
    epochs, by the target weights of domains and languages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mix(docs.select("doc_id", "text", "lang", "source"), document_levels(), WEIGHTS, share=0.5, epochs=4)
    return mixed.select("doc_id", domain().alias("domain"), "lang", "source", tokens_of(F.col("text")).alias("n_tokens"), "copies")
