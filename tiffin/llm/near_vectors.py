"""Near-duplicate embeddings, found on flat neighbour graphs.

Vectors go to the shards of all medoids that are about as close as the closest, so
shards overlap. In each shard, a graph joins every vector to few, well spread
neighbours: of two candidates in about the same direction, robust pruning keeps
the closer one. Hubs, which have every vector near one of them, are also joined
to all vectors around them and to each other, so that no group is cut off.
A search walks from the shard's medoid and from the vector's own neighbours
towards it, and widens as long as it meets hubs in range. The links of all
shards together are the adjacency of the whole table. An audit compares some
vectors with all others; if it misses links, shards are made to overlap more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tiffin.llm.components import connected_components
from tiffin.llm.sampling import bounded_sample

COSINE = 0.95
#: Every vector has a hub at this angle at most. Two linked vectors are at most as far
#: apart, so the hub of one is within twice the angle of the other, and two hubs of
#: linked vectors are within three times the angle.
ANGLE = np.arccos(COSINE) + 1e-6
HUB_RANGE, HUBS_APART = np.cos(2 * ANGLE), np.cos(3 * ANGLE)
#: Medoids come from a sample of this size and differ by this cosine at least; a
#: shard should have so many vectors that are closest to its medoid.
FIT_ROWS, MEDOIDS_APART, SHARD_ROWS, MOST_SHARDS = 4096, 0.8, 500, 1024
#: A vector also belongs to medoids whose cosine is less than the best by so much.
#: It is doubled until the audit finds this share of the links of so many vectors.
MARGIN, RECALL, AUDITED = 0.06, 0.98, 1024
#: A larger shard is cut into pieces, and every two pieces are searched together.
PIECE_ROWS = 2048
CANDIDATES, DEGREE, ALPHA, HOPS = 48, 12, 1.2, 6


def unit(rows: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def find_medoids(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Vectors of the sample in the middle of clusters by cosine."""
    centres = x[np.random.default_rng(1).permutation(len(x))[:count]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    medoids = x[np.unique((centres @ x.T).argmax(axis=1))]
    # A dense cluster has one medoid, so that it isn't copied to several shards.
    near, kept = medoids @ medoids.T >= MEDOIDS_APART, np.zeros(len(medoids), bool)
    for i in range(len(medoids)):
        kept[i] = not (near[i] & kept).any()
    return medoids[kept]


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of each vector in a row, where those of each begin, and which are hubs."""
    n, width = len(x), min(CANDIDATES, len(x) - 1)
    near = (x @ x.T).astype(np.float32)
    np.fill_diagonal(near, -2)
    found = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.zeros((n, 0), int)
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
    far = 1 - np.take_along_axis(near, found, 1)
    left, rows, edges = np.ones(found.shape, bool), np.arange(n), []
    for _ in range(min(DEGREE, width)):
        pick = left.argmax(axis=1)
        some = left[rows, pick]
        chosen = found[rows, pick]
        edges.append(np.stack([rows[some], chosen[some]]))
        left &= ALPHA * (1 - near[chosen[:, None], found]) > far
        left[rows, pick] = False
    hubs, covered = np.zeros(n, bool), np.zeros(n, bool)
    np.fill_diagonal(near, 1)
    for i in range(n):
        if not covered[i]:
            hubs[i] = True
            around = np.flatnonzero(near[i] >= np.cos(ANGLE))
            covered[around] = True
            edges.append(np.stack([np.full(len(around), i), around]))
    at = np.flatnonzero(hubs)
    edges.append(at[np.stack(np.nonzero(near[np.ix_(at, at)] >= HUBS_APART))])
    pairs = np.concatenate(edges, axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    source, target = np.divmod(np.unique(np.concatenate([pairs[0] * n + pairs[1], pairs[1] * n + pairs[0]])), n)
    return target, np.searchsorted(source, np.arange(n + 1)), hubs


def search(x: np.ndarray, queries: np.ndarray, graph: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Cosines of queries, given as row numbers, with the vectors met; -2 elsewhere."""
    targets, start, hubs = graph
    seen = np.full((len(queries), len(x)), -2.0)
    opened = np.zeros(seen.shape, bool)
    rows = np.arange(len(queries))
    seen[rows, queries] = 1
    medoid = int((x @ x.sum(axis=0)).argmax())
    seen[:, medoid] = x[queries] @ x[medoid]
    hop = 0
    while True:
        wide = ~opened & hubs & (seen >= HUB_RANGE)
        if hop < HOPS:
            best = np.where(opened, -3, seen).argmax(axis=1)
            wide[rows, best] |= ~opened[rows, best] & (seen[rows, best] > -2)
        query, node = np.nonzero(wide)
        if not len(query):
            return seen
        opened |= wide
        sizes = start[node + 1] - start[node]
        at = np.arange(sizes.sum()) + np.repeat(start[node] - np.cumsum(sizes) + sizes, sizes)
        reached = np.zeros(seen.shape, bool)
        reached[np.repeat(query, sizes), targets[at]] = True
        q, v = np.nonzero(reached & (seen == -2))
        for i in range(0, len(q), 1 << 16):
            a, b = q[i : i + (1 << 16)], v[i : i + (1 << 16)]
            seen[a, b] = np.einsum("ij,ij->i", x[queries[a]], x[b])
        hop += 1


def _smallest_reachable(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest label that it reaches along the links."""
    while True:
        new = labels.copy()
        np.minimum.at(new, a, labels[b])
        np.minimum.at(new, b, labels[a])
        if (new == labels).all():
            return labels
        labels = new


def _link_piece(group: pa.Table) -> pa.Table:
    """Links that this group answers for: pairs in several shards belong to the first."""
    group = group.sort_by("rep").combine_chunks()
    ids, copies, piece = (group[c].to_numpy() for c in ("rep", "copies", "piece"))
    x = unit(group["embedding"].combine_chunks())
    shard, across = group["shard"][0].as_py(), group["i"][0].as_py() != group["j"][0].as_py()
    lists = group["shards"].to_pylist()
    earlier = np.full((len(ids), max(map(len, lists))), -1)
    for row, shards in zip(earlier, lists):
        before = [s for s in shards if s < shard]
        row[: len(before)] = before
    earlier = earlier[:, : max(1, int((earlier >= 0).sum(axis=1).max()))]
    graph = build_graph(x)
    links, froms, tos = np.zeros(len(ids), np.int64), [], []
    for begin in range(0, len(ids), 512):
        queries = np.arange(begin, min(begin + 512, len(ids)))
        a, b = np.nonzero(search(x, queries, graph) >= COSINE)
        a = queries[a]
        own = (a != b) & ((piece[a] != piece[b]) == across)
        both = np.flatnonzero(own & (earlier[a, 0] >= 0) & (earlier[b, 0] >= 0))
        for at in np.array_split(both, len(both) // 100_000 + 1):
            first, second = earlier[a[at]][:, :, None], earlier[b[at]][:, None, :]
            own[at] = ~((first == second) & (first >= 0)).any(axis=(1, 2))
        np.add.at(links, a[own], copies[b[own]])
        froms.append(a[own]), tos.append(b[own])
    root = ids[_smallest_reachable(np.arange(len(ids)), np.concatenate(froms), np.concatenate(tos))]
    return pa.table({"a": ids, "b": root, "links": links}).filter(pa.array(links > 0))


def near_vectors(rows: DataFrame, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`key`, `n_links`, `component_id` and `kept` for each distinct row of key and vector.

    A vector that is null, zero, or holds a null or a number that isn't finite has
    no links. Vectors of different lengths aren't linked.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    rows = rows.select(F.col(key).alias("id"), F.col(embedding).alias("embedding")).distinct()
    distinct = rows.where(finite).groupBy("embedding").agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint()

    found = find_links(distinct)
    counted = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counted, F.col("rep") == F.col("a"), "left")
        .join(connected_components(found.select("a", "b")), F.col("rep") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    ids = rows.join(named, "embedding", "left")
    ids = ids.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return ids.withColumn("kept", F.col(key) == F.col("component_id"))


def find_links(vectors: DataFrame) -> DataFrame:
    """`a`, a vector's `rep`; `links`, how many other ones it is linked with; and `b`, the
    smallest one of its part of a shard. A vector has a row for each shard with links."""
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return vectors.select(F.col("rep").alias("a"), F.col("rep").alias("b"), F.lit(0).cast("long").alias("links"))
    usual = vectors.where(F.size("embedding") == lengths["n"])
    sample = bounded_sample(usual, "rep", FIT_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    medoids = find_medoids(unit(sample), max(1, min(MOST_SHARDS, lengths["count"] // SHARD_ROWS)))
    queries = bounded_sample(usual, "rep", AUDITED).select("rep", "embedding").toArrow()
    true = count_links(usual, queries)
    margin = MARGIN
    while True:
        found = _link_shards(vectors, medoids, margin)
        if margin >= 2 or recall(found, true) >= RECALL:
            return found
        margin *= 2


def count_links(vectors: DataFrame, queries: pa.Table) -> DataFrame:
    """`a` and `links` of each query that has links, by comparing it with all vectors.

    `queries` has `rep` and `embedding`, and is sent to all executors."""
    ids, x = queries["rep"].to_numpy(), unit(queries["embedding"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(ids), np.int64)
        for rows in batches:
            for i in range(0, len(rows), 4096):
                part = rows.slice(i, 4096)
                near = x @ unit(part.column("embedding")).T >= COSINE
                links += (near & (ids[:, None] != part.column("rep").to_numpy())) @ part.column("copies").to_numpy()
        yield pa.record_batch({"a": ids, "links": links})

    counted = vectors.select("rep", "copies", "embedding").mapInArrow(compare, "a long, links long")
    return counted.groupBy("a").agg(F.sum("links").alias("links")).where("links > 0").checkpoint()


def recall(found: DataFrame, true: DataFrame) -> float:
    """The share of the links counted in `true` that `found` has too; 1 if there are none."""
    counted = found.join(F.broadcast(true.select("a")), "a", "left_semi").groupBy("a").agg(F.sum("links").alias("found"))
    both = true.join(counted, "a", "left").agg(F.sum(F.coalesce("found", F.lit(0))), F.sum("links")).first()
    return both[0] / both[1] if both[1] else 1.0


def _link_shards(vectors: DataFrame, medoids: np.ndarray, margin: float) -> DataFrame:
    """Links within all shards. Vectors of another length than the medoids have a
    shard for each length."""
    length = medoids.shape[1]

    @F.arrow_udf(ArrayType(IntegerType()))
    def closest(column: pa.Array) -> pa.Array:
        sizes = [np.zeros(0, int)]
        shards = [np.zeros(0, int)]
        for i in range(0, len(column), 4096):
            near = unit(column[i : i + 4096]) @ medoids.T
            row, shard = np.nonzero(near >= near.max(axis=1, keepdims=True) - margin)
            sizes.append(np.bincount(row, minlength=len(near)))
            shards.append(shard)
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(shards), pa.int32()))

    size = F.size("embedding")
    placed = vectors.where(size == length).withColumn("shards", closest("embedding"))
    placed = placed.union(vectors.where(size != length).withColumn("shards", F.array(-size))).withColumn("shard", F.explode("shards")).checkpoint()
    pieces = placed.groupBy("shard").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    pieced = placed.join(pieces, "shard").withColumn("piece", F.pmod(F.xxhash64("rep"), "pieces").cast("int"))
    paired = pieced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    paired = paired.withColumns({"i": F.least("piece", "other"), "j": F.greatest("piece", "other")})
    columns = ["rep", "copies", "embedding", "shards", "shard", "piece", "i", "j"]
    return paired.select(columns).groupBy("shard", "i", "j").applyInArrow(_link_piece, "a long, b long, links long").checkpoint()


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
