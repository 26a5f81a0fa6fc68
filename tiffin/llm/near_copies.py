"""Near-duplicate documents by order MinHash.

A sketch of a text samples the two least of its runs of five words under some
hash, and keeps them in the order of the text. Runs are labelled by their
occurrence, so repetitions count. Texts that are similar in edit distance agree
in some of 72 sketches; those that do are aligned word by word, within the band
that the least similarity allows. All documents of a sketch are first compared
with its first one, then those that are still apart with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType

from tiffin.llm import wordhash
from tiffin.llm.components import connected_components

WORDS = 5
#: With a fifth of the words edited, nine in ten pairs still share a sketch.
SKETCHES = 72
#: Edits between near copies are at most a fifth of the longer text's words.
SIMILARITY = 0.8
#: Documents of one sketch are cut into pieces, and every two pieces are compared together.
PIECE_ROWS = 2048
#: Words fall into so many bins, which rule out most pairs before they are aligned.
BINS = 4096
_PLACE = np.uint64((1 << 26) - 1)
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _labelled(runs: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Hashes of the runs and of how many equal ones precede them in their text."""
    keys = wordhash.mix(runs + wordhash.mix(text_of.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    begin = np.flatnonzero(new)
    nth = np.empty(len(runs), np.uint64)
    nth[order] = np.arange(len(runs)) - np.repeat(begin, np.diff(np.append(begin, len(runs))))
    return np.where(nth == 0, runs, wordhash.mix(runs + nth))


def order_sketches(texts: pa.Array) -> list[np.ndarray | None]:
    """The sketches of each text; None for a text without words."""
    runs, start = wordhash.shingles(*wordhash.hash_words(texts), WORDS)
    counts = np.diff(start)
    if not len(runs):
        return [None] * len(texts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    labelled = _labelled(runs, text_of)
    place = (np.arange(len(runs)) - start[text_of]).astype(np.uint64) & _PLACE
    begin, sizes = start[:-1][counts > 0], counts[counts > 0]
    out = np.empty((len(begin), SKETCHES), np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        values = wordhash.mix(labelled * multiplier) & ~_PLACE | place
        first = np.minimum.reduceat(values, begin)
        values[values == np.repeat(first, sizes)] = ~np.uint64(0)
        second = np.minimum.reduceat(values, begin)
        earlier = (first & _PLACE) < (second & _PLACE)
        a, b = np.where(earlier, first, second) & ~_PLACE, np.where(earlier, second, first) & ~_PLACE
        out[:, k] = wordhash.mix(wordhash.mix(a + np.uint64(k)) + b)
    rows = iter(out.view(np.int64))
    return [next(rows) if n else None for n in counts]


@F.arrow_udf(ArrayType(LongType()))
def sketches(texts: pa.Array) -> pa.Array:
    return pa.array([row for part in wordhash.slices(texts, 1 << 19) for row in order_sketches(part)], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(IntegerType()))
def word_numbers(texts: pa.Array) -> pa.Array:
    """A 32-bit hash for each word of a text, in order."""
    parts = [wordhash.hash_words(part) for part in wordhash.slices(texts)]
    words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in parts)])
    sizes = np.concatenate([[0], *(np.diff(first) for _, first in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array((words >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def within_edits(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Whether at most `limit` words must be put in, left out or replaced.

    Aligns along a band of 2 * limit + 1 cells around the diagonal. The band's
    differences between neighbouring cells are the bits of two integers, and
    a column of the alignment takes a few operations on them.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit or len(a) <= limit:
        return len(a) <= limit
    same = np.flatnonzero(a[: len(b)] != b)
    ahead = int(same[0]) if len(same) else len(b)
    a, b = a[ahead:], b[ahead:]
    same = np.flatnonzero(a[len(a) - len(b) :] != b)
    behind = len(b) - 1 - int(same[-1]) if len(same) else len(b)
    a, b = a[: len(a) - behind], b[: len(b) - behind]
    if len(a) <= limit:
        return True
    at: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        at[word] = at.get(word, 0) | 1 << i + limit
    full = (1 << 2 * limit + 1) - 1
    up, down = full >> limit << limit, 0
    edits, corner = limit, len(a) - limit
    for j, word in enumerate(b.tolist()):
        equal = at.get(word, 0) >> j & full
        free = (((equal & up) + up) ^ up | equal | down) & full
        right_up, right_down = down | full & ~(free | up), free & up
        if j < corner:  # along the lower edge of the band
            edits += not free >> 2 * limit & 1
        else:  # along the last word of the longer text
            bit = 2 * limit - (j - corner) - 1
            edits += (right_up >> bit & 1) - (right_down >> bit & 1)
        if edits > 2 * limit + len(b) - corner:
            return False
        free >>= 1
        up, down = right_down | full & ~(free | right_up), free & right_up
    return edits <= limit


def edit_limit(words: int) -> int:
    """The most edits between near copies, of which the longer has so many words."""
    return int((1 - SIMILARITY) * words + 1e-9)


def word_bag(words: np.ndarray) -> np.ndarray:
    """Sorted numbers for the words of a text, in which the nth of equal words has a number of its own."""
    words = np.sort(words).astype(np.int64)
    return (words << 32) + np.arange(len(words)) - np.searchsorted(words, words)


def link_apart(labels: np.ndarray, side: np.ndarray, words: list[np.ndarray], firsts: list[set[int]], first: int) -> list[tuple[int, int]]:
    """Near copies that join documents of different labels, as pairs of places.

    Documents of one label are known to be linked. If there are two sides, only
    pairs across them count, and only those that have `first` as the least of
    their common `firsts`. Bags of words fall into bins; an edit fills or empties
    two bins at most, so pairs that differ in more than the limit allows aren't
    aligned.
    """
    if (labels == labels[0]).all():
        return []
    sizes, labels, links = np.array([len(w) for w in words]), labels.copy(), []
    filled = np.zeros((len(words), BINS), np.float32)
    for row, w in zip(filled, words):
        row[wordhash.mix(word_bag(w).view(np.uint64)) % np.uint64(BINS)] = 1
    bins, limits = filled.sum(axis=1), np.array([edit_limit(n) for n in sizes.tolist()])
    across = side.min() != side.max()
    for begin in range(0, len(words), 256):
        rows = slice(begin, begin + 256)
        differ = bins[rows, None] + bins - 2 * (filled[rows] @ filled.T)
        close = differ + np.abs(sizes[rows, None] - sizes) <= 2 * np.maximum(limits[rows, None], limits)
        close &= (side[rows, None] != side) if across else True
        for i, others in enumerate(close, begin):
            for j in np.flatnonzero(others[:i] & (labels[:i] != labels[i])).tolist():
                if labels[j] == labels[i] or min(firsts[i] & firsts[j]) != first:
                    continue
                if within_edits(words[i], words[j], int(max(limits[i], limits[j]))):
                    links.append((j, i))
                    labels[labels == labels[i]] = labels[j]
    return links


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that follow each other and share first, i and j."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, labels, piece = (rows[c].to_numpy() for c in ("id", "label", "piece"))
        words, firsts = [w.values.to_numpy() for w in rows["words"]], [set(f) for f in rows["firsts"].to_pylist()]
        found = np.array(link_apart(labels, piece, words, firsts, rows["first"][0].as_py()), int).reshape(-1, 2)
        return pa.record_batch({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        keys = np.stack([rows[c].to_numpy() for c in ("first", "i", "j")])
        begin = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(begin, begin[1:]):
            yield links(rows.slice(a, b - a))
        rest = rows.slice(begin[-1])
    if rest:
        yield links(rest)


def _links_apart(members: DataFrame, words: DataFrame) -> DataFrame:
    """Links `a`, `b` between members of a group with different labels.

    `members` has `first`, which names the group, `id` and `label`; `words` has `id`
    and `words`.
    """
    groups = members.groupBy("first").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    groups = groups.where("low < high").select("first", F.ceil(F.col("n") / PIECE_ROWS).cast("int").alias("pieces"))
    pieced = members.join(groups, "first").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int"))
    paired = pieced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    paired = paired.withColumns({"i": F.least("piece", "other"), "j": F.greatest("piece", "other")})
    firsts = members.groupBy("id").agg(F.collect_set("first").alias("firsts"))
    rows = paired.join(firsts, "id").join(words, "id").select("first", "i", "j", "piece", "id", "label", "firsts", "words")
    return rows.repartition("first", "i", "j").sortWithinPartitions("first", "i", "j").mapInArrow(_link_groups, "a long, b long")


@F.arrow_udf(BooleanType())
def near(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts, given as word numbers, are near copies."""
    pairs = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b))
    return pa.array([within_edits(x, y, edit_limit(max(len(x), len(y)))) for x, y in pairs], pa.bool_())


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `class_id`, the smallest key of a document's class, for each row.

    Exact copies belong to one class, and so do near copies and what is linked
    through them. A null text, or one without words, has no near copies. Rows without
    a key never name a class that has a key.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    copies = docs.select("id", F.md5("text").alias("digest"))
    texts = docs.select("id", F.md5("text").alias("digest"), sketches("text").alias("sketches")).where("digest is not null")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "sketches")).alias("first")
    firsts = texts.groupBy("digest").agg(first).select("digest", "first.id", "first.sketches").checkpoint()

    marked = firsts.select("id", F.explode(F.array_distinct("sketches")).alias("sketch"))
    shared = marked.groupBy("sketch").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    pairs = marked.join(shared, "sketch").where("id <> a").select("a", F.col("id").alias("b")).distinct().checkpoint()

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    words = docs.join(wanted, "id", "left_semi").dropDuplicates(["id"]).select("id", word_numbers("text").alias("words")).checkpoint()
    both = pairs.join(words.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
    both = both.join(words.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
    links = both.where(near("words_a", "words_b")).select("a", "b").checkpoint()

    labels = links.groupBy("b").agg(F.min("a").alias("label"))
    members = pairs.join(labels, "b", "left").select(F.col("a").alias("first"), F.col("b").alias("id"), F.coalesce("label", "b").alias("label"))
    apart = _links_apart(members.checkpoint(), words)

    classes = connected_components(links.union(apart))
    named = firsts.join(classes, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    found = copies.join(named, "digest", "left")
    return found.select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document; the first of each class is kept."""
    classes = near_copy_classes(spark.read.parquet(f"{root}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
