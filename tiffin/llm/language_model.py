"""A hierarchical Pitman-Yor language model, and the probability of texts.

The words after each preceding word are customers of a restaurant of their own.
All these restaurants share one parent, whose own parent is uniform over the
vocabulary. How many tables serve a word is sampled by Gibbs sweeps through the
Chinese-restaurant process: a sweep seats all customers of a word anew, given the
tables of the sweep before. Probabilities are averaged over the samples.

Texts are read once, in blocks. A block sends each of its distinct words and pairs
of words once, in packed rows, to the range of hashes that adds them up, and gets
the totals back in the order sent. Ranges fill evenly, however common a word is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import wordhash
from tiffin.llm.language import held_out
from tiffin.session import run_dir

BLOCK_BYTES = 8 << 20
#: Samples that the probabilities are averaged over.
SWEEPS = 2
STRENGTH = 1.0
#: Ends every text, and so stands before the first word of each.
END = 0x5DEECE66D

_ROWS = "block long, kind string, part int, data binary, sums array<double>"
_ARROW_ROWS = pa.schema({"block": pa.int64(), "kind": pa.string(), "part": pa.int32(), "data": pa.binary(), "sums": pa.list_(pa.float64())})
_SENT = "part int, block long, keys binary, numbers binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
Arrays = dict[str, np.ndarray]


def _pack(rows: np.ndarray) -> bytes:
    """Whole numbers in rows of equal length, compressed byte by byte of their size."""
    rows = np.atleast_2d(rows).astype(np.int64)
    planes = np.ascontiguousarray(rows.reshape(-1, 1).view(np.uint8).T)
    return np.array(rows.shape, np.int64).tobytes() + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    shape = np.frombuffer(data[:16], np.int64)
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[16:], int(shape.prod()) * 8), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(shape)


def _row(block: int, kind: str, arrays: Arrays) -> dict:
    """One row that holds several arrays of a block."""
    table = pa.table({"name": list(arrays), "data": [_pack(a) for a in arrays.values()]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return {"block": block, "kind": kind, "part": 0, "data": sink.getvalue().to_pybytes(), "sums": None}


def _arrays(rows: pa.Table) -> Arrays:
    """All arrays of one block by name; those of ranges are joined in order and
    put from ascending hashes into the order of the block's words."""
    whole, parts = {}, {}
    for row in sorted(rows.select(["kind", "part", "data"]).to_pylist(), key=lambda r: r["part"]):
        if row["kind"] in ("texts", "owned"):
            for found in pa.ipc.open_stream(row["data"]).read_all().to_pylist():
                whole[found["name"]] = _unpack(found["data"])
        else:
            parts.setdefault(row["kind"], []).append(_unpack(row["data"]))
    place = np.argsort(np.argsort(whole["words"][0].view(np.uint64)))
    joined = {kind: np.hstack(found) for kind, found in parts.items()}
    return whole | {kind: a if kind == "pairs" else a[:, place] for kind, a in joined.items()}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a block as places in its list of distinct words, common ones first."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        _, offsets = wordhash.utf8(batch.column("text"))
        while done < batch.num_rows:
            stop = max(done + 1, int(np.searchsorted(offsets, offsets[done] + BLOCK_BYTES, "right")) - 1)
            part = batch.slice(done, min(stop, batch.num_rows) - done)
            hashed = [wordhash.hash_words(texts, wordhash.NOT_SPACE) for texts in wordhash.slices(part.column("text"))]
            tokens = np.concatenate([np.insert(hashes, first[1:], END) for hashes, first in hashed])
            sizes = np.concatenate([np.diff(first) + 1 for _, first in hashed])
            words, items, often = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            ids = part.column("id")
            texts = [ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), part.column("train").to_numpy(zero_copy_only=False), sizes]
            arrays = {"items": place[items], "words": words[order].view(np.int64), "texts": np.stack(texts)}
            yield pa.RecordBatch.from_pylist([_row(number, "texts", arrays)], _ARROW_ROWS)
            number, done = number + 1, done + part.num_rows


def _pair_keys(words: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return wordhash.mix(words[before] * np.uint64(0x9E3779B97F4A7C15) + words[word])


@dataclass(frozen=True)
class Pairs:
    """The distinct pairs of neighbours in a block, by ascending hash."""

    before: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    #: The pair of each token, and how often training texts of the block have it.
    items: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: Arrays) -> Pairs:
        items, words, sizes = block["items"][0], block["words"][0].view(np.uint64), block["texts"][3]
        before = np.empty_like(items)
        before[1:] = items[:-1]
        before[0] = items[-1]  # The last token is an end.
        codes, place = np.unique(before * len(words) + items, return_inverse=True)
        left, right = codes // len(words), codes % len(words)
        keys = _pair_keys(words, left, right)
        order = np.argsort(keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        counts = np.bincount(rank[place], np.repeat(block["texts"][2], sizes), len(order))
        return cls(left[order], right[order], keys[order], rank[place], counts)


@dataclass(frozen=True)
class Seating:
    """Totals over the whole corpus; those of each sweep are added when it ends."""

    tokens: int = 0
    vocabulary: int = 0
    discount: float = 0.5
    parent_discount: float = 0.5
    #: For each sweep, the parent's customers and tables.
    customers: tuple[float, ...] = ()
    tables: tuple[float, ...] = ()

    def shared(self, block: Arrays, sweep: int) -> np.ndarray:
        """The parent's probability of each word of the block."""
        _, customers, tables = block[f"tables {sweep}"]
        new = (STRENGTH + self.parent_discount * self.tables[sweep]) / (self.vocabulary + 1)
        return (customers - self.parent_discount * tables + new) / (STRENGTH + self.customers[sweep])

    def seat(self, block: Arrays, sweep: int, before: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The tables of pairs of words. Every block that has a pair samples the same number."""
        tables, many = np.minimum(counts, 1).astype(float), np.flatnonzero(counts > 1)
        if sweep:
            before, word = before[many], word[many]
            rate = (STRENGTH + self.discount * block[f"tables {sweep - 1}"][0][before]) * self.shared(block, sweep - 1)[word]
            keys = _pair_keys(block["words"][0].view(np.uint64), before, word)
            tables[many] = _tables(counts[many], rate, self.discount, wordhash.mix(keys + np.uint64(sweep)))
        return tables

    def seat_parent(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        if not self.tables:
            return np.minimum(customers, 1)
        rate = (STRENGTH + self.parent_discount * self.tables[-1]) / (self.vocabulary + 1)
        return _tables(customers, np.full(len(words), rate), self.parent_discount, wordhash.mix(words + np.uint64(len(self.tables))))


def _tables(customers: np.ndarray, rate: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """Sample how many tables a word gets, when its customers sit down in turn.
    With n seated at t tables, the next opens one in proportion to `rate`, or
    joins one in proportion to n - discount * t."""
    tables = np.minimum(customers, 1).astype(float)
    many = (rate > 2) & (customers > 256)
    # So many tables that their number is close to normal: solve for its mean.
    n, a = customers[many].astype(float), rate[many]
    free = n * 0.5
    for _ in range(40):
        inner = a * (1 - discount) + free
        free = np.clip(free - (free + a * discount * np.log(inner / (a * (1 - discount))) - n) * inner / (a + free), 1e-9, n)
    mean = (n - free) / discount
    noise = np.sqrt(-2 * np.log(_uniform(seed[many], 1))) * np.cos(2 * np.pi * _uniform(seed[many], 2))
    tables[many] = np.clip(np.round(mean + noise * np.sqrt(np.maximum(mean * (1 - mean / n), 0))), 1, n)

    at = np.flatnonzero(~many & (customers > 1))
    seated, step = np.ones(len(at)), 3
    while len(at):
        a, joined = rate[at], seated - discount * tables[at]
        u = _uniform(seed[at], step)
        # The chance that nobody opens a table before some customer is a ratio of gamma
        # functions, close to a power after the first few, who decide one by one.
        shift = (a - 1) / 2
        leap = np.ceil((joined + shift).clip(1e-9) * np.exp(np.minimum(-np.log(u) / np.maximum(a, 1e-12), 60)) - shift + discount * tables[at])
        single = (seated < 16) | (a > 2)
        opens = np.where(single, u * (a + joined) < a, leap <= customers[at])
        seated = np.where(single, seated + 1, np.maximum(leap, seated + 1))
        tables[at] += opens
        more = seated < customers[at]
        at, seated, step = at[more], seated[more], step + 1
    return tables


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    return ((wordhash.mix(seed + np.uint64(step * 0x9E3779B9)) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _send(block: int, keys: np.ndarray, numbers: np.ndarray, bits: int) -> pa.Table:
    """One row for each range of hashes in which the block has some; `keys` ascend."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = [(int(part[i]), block, _pack(np.diff(keys[i:j], prepend=np.uint64(0)).view(np.int64)), _pack(numbers[:, i:j])) for i, j in zip(cuts[:-1], cuts[1:])]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "block", "keys", "numbers"])


def _add_up(kind: str, seating: Seating) -> Callable[[pa.Table], pa.Table]:
    """Totals of each key of a range, given back to every block in the order sent."""

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block").to_pylist()
        sent = [np.cumsum(_unpack(r["keys"])[0].view(np.uint64), dtype=np.uint64) for r in rows]
        numbers = np.hstack([_unpack(r["numbers"]) for r in rows])
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.stack([np.bincount(place, n, len(keys)) for n in numbers])
        last, seats = totals[-1], np.zeros(len(keys))
        if kind.startswith("tables"):
            seats = seating.seat_parent(keys, last)
            given = np.vstack([totals, seats])[:, place]
        else:
            # The first block that counted a key is its owner, which sends its tables.
            counted = np.flatnonzero(numbers[0])
            owner = np.zeros(len(place))
            owner[counted[np.unique(place[counted], return_index=True)[1]]] = 1
            given = np.vstack([totals[:, place], owner])
        cuts = np.cumsum([len(s) for s in sent])[:-1]
        sums = [last.sum(), *(float((last == n).sum()) for n in (1, 2)), float((last > 0).sum()), seats.sum()]
        data = [_pack(g) for g in np.split(given, cuts, axis=1)]
        n = len(rows)
        return pa.table(
            {
                "block": [r["block"] for r in rows], "kind": [kind] * n, "part": pa.array([r["part"] for r in rows], pa.int32()),
                "data": data, "sums": pa.array([sums] + [None] * (n - 1), pa.list_(pa.float64())),
            }
        )

    return add_up


def _owned(rows: pa.Table) -> pa.Table:
    """The pairs that a block seats for the whole corpus. Those that occur once
    always have one table, so only their number is kept for each word."""
    block = _arrays(rows)
    pairs, (counts, owner) = Pairs.of(block), block["pairs"]
    once, more = (np.flatnonzero(owner * counts == 1), np.flatnonzero(owner * counts > 1))
    sides = (pairs.before, pairs.word)
    single = np.stack([np.bincount(side[once], minlength=block["words"].shape[1]) for side in sides])
    arrays = {"words": block["words"], "single": single, "repeated": np.stack([*(side[more] for side in sides), counts[more]])}
    return pa.Table.from_pylist([_row(rows.column("block")[0].as_py(), "owned", arrays)], _ARROW_ROWS)


def _message(kind: str, seating: Seating, bits: int) -> Callable[[pa.Table], pa.Table]:
    """What a block sends: its counts of words or of pairs, or the tables of its pairs."""

    def message(rows: pa.Table) -> pa.Table:
        block, number = _arrays(rows), rows.column("block")[0].as_py()
        if kind == "pairs":
            pairs = Pairs.of(block)
            return _send(number, pairs.keys, pairs.counts[None], bits)
        words = block["words"][0].view(np.uint64)
        order = np.argsort(words)
        if kind == "counts":
            numbers = np.bincount(block["items"][0], np.repeat(block["texts"][2], block["texts"][3]), len(words))[None]
        else:
            before, word, counts = block["repeated"]
            tables = seating.seat(block, len(seating.tables), before, word, counts)
            numbers = block["single"] + np.stack([np.bincount(side, tables, len(words)) for side in (before, word)])
        return _send(number, words[order], numbers[:, order], bits)

    return message


def _each(message: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same for blocks that need no totals, where they are read."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from message(pa.Table.from_batches([batch.slice(i, 1)])).to_batches()

    return each


def _score(seating: Seating) -> Callable[[pa.Table], pa.Table]:
    def score(rows: pa.Table) -> pa.Table:
        block = _arrays(rows)
        pairs, counts, items = Pairs.of(block), block["counts"][0], block["items"][0]
        chance = np.zeros(len(pairs.keys))
        for sweep in range(1, SWEEPS + 1):
            own = block["pairs"][0] - seating.discount * seating.seat(block, sweep, pairs.before, pairs.word, block["pairs"][0])
            new = STRENGTH + seating.discount * block[f"tables {sweep}"][0][pairs.before]
            chance += (own + new * seating.shared(block, sweep)[pairs.word]) / (STRENGTH + counts[pairs.before])
        ids, named, train, sizes = block["texts"]
        start = np.cumsum(sizes) - sizes
        base = np.log10((counts + 1) / (seating.tokens + seating.vocabulary + 1))
        known, base, model = (np.add.reduceat(x, start) for x in ((counts > 0).astype(np.int64)[items], base[items], np.log10(chance / SWEEPS)[pairs.items]))
        return pa.table({"doc_id": pa.array(ids, mask=named == 0), "held_out": train == 0, "n_tokens": sizes, "n_known": known, "base_score": base, "score": model})

    return score


def _discount(ones: float, twos: float) -> float:
    return min(max(ones / (ones + 2 * twos), 0.1), 0.95) if ones else 0.5


def score_texts(docs: DataFrame, train: Column, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The base-10 logarithm of the probability of every text, by a model of the
    texts for which `train` holds; `base_score` is that of counts plus one.

    The blocks and totals are stored in `folder`, which all executors must share.
    A null text is empty, and an empty text has one token, its end. Without
    training texts every token is equally unlikely. Missing and repeated keys are
    kept, one row for each text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(train, F.lit(True)).alias("train"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    stored: dict[str, DataFrame] = {}

    def store(kind: str, rows: DataFrame) -> None:
        path = f"{folder}/{kind.replace(' ', '_')}"
        rows.write.parquet(path)
        stored[kind] = spark.read.schema(_ROWS).parquet(path)

    store("texts", texts.mapInArrow(_blocks, _ROWS))
    n_blocks = max(stored["texts"].count(), 1)
    seating = Seating()

    def together(*kinds: str) -> GroupedData:
        rows = reduce(DataFrame.union, [stored[k] for k in kinds]).select("block", "kind", "part", "data")
        return rows.repartition(n_blocks, "block").groupBy("block")

    def exchange(kind: str, ranges: int, *kinds: str) -> list[float]:
        bits = (ranges - 1).bit_length()
        message = _message(kind, seating, bits)
        sent = together(*kinds).applyInArrow(message, _SENT) if len(kinds) > 1 else stored[kinds[0]].mapInArrow(_each(message), _SENT)
        store(kind, sent.repartition(1 << bits, "part").groupBy("part").applyInArrow(_add_up(kind, seating), _ROWS))
        return [x or 0.0 for x in stored[kind].agg(*(F.sum(F.col("sums")[i]) for i in range(5))).first()]

    few = -(-n_blocks // 4)
    tokens, _, _, vocabulary, _ = exchange("counts", few, "texts")
    _, ones, twos, _, _ = exchange("pairs", n_blocks, "texts")
    store("owned", together("texts", "pairs").applyInArrow(_owned, _ROWS))
    seating = Seating(int(tokens), int(vocabulary), _discount(ones, twos))
    for sweep in range(SWEEPS + 1):
        customers, ones, twos, _, tables = exchange(f"tables {sweep}", few, "owned", *([f"tables {sweep - 1}"] if sweep else []))
        if not sweep:
            seating = replace(seating, parent_discount=_discount(ones, twos))
        seating = replace(seating, customers=(*seating.customers, customers), tables=(*seating.tables, tables))
    scores = together(*(k for k in stored if k != "owned")).applyInArrow(_score(seating), _SCORES)
    return scores.withColumn("train_tokens", F.lit(seating.tokens).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model that learns from six sevenths of them; the
    rest is marked `held_out`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = score_texts(docs, ~held_out(F.col("doc_id"), 7), run_dir(spark, "language_model"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
