"""A quality classifier that needs no labels.

Several simple heuristics each call a text good or bad, or abstain. Their
accuracies are unknown and they overlap, so expectation-maximisation estimates
them from how the heuristics agree over the whole corpus, and gives every
combination of votes a probability of being good. A linear scorer over hashed
word features then learns these probabilities, and also judges texts on which
the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType

from tiffin.llm import wordhash
from tiffin.llm.sampling import bounded_sample

#: Hashed features, and the number of texts that the scorer is fitted on at most.
PLACES = 1024
FIT_ROWS = 8192
GOOD, BAD, ABSTAIN = "g", "b", "-"
#: For each heuristic: the measured share from which a text is bad, and the
#: share under which it is good (None: it never calls a text good).
HEURISTICS = {
    "symbols": (0.12, 0.04),        # bytes that are ASCII symbols other than . , ; : ' " - ( )
    "odd_endings": (0.4, 0.1),      # words that end in such a symbol, or consist of it
    "capitals": (0.6, 0.2),         # letters that are capitals
    "shouting": (0.4, None),        # words without a small letter, of two bytes or more
    "repeated_words": (0.3, 0.05),  # words equal to the one before
    "few_words": (0.75, None),      # words that occurred before among the last 200 words
}
_CAPITAL = wordhash.byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = wordhash.byte_table(b"abcdefghijklmnopqrstuvwxyz")
_SYMBOL = wordhash.byte_table(b"!#$%&*+/<=>@[\\]^_`{|}~")


def _share(flags: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The share of flags that are set between each start and the next."""
    sums = np.concatenate([[0], np.cumsum(flags)])[start]
    return np.diff(sums) / np.maximum(np.diff(start), 1)


def _measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The share that each heuristic judges, and hashed word features in
    proportion to how often they occur, with a row for each text."""
    data, offsets = wordhash.utf8(texts)
    begin, end, first = wordhash.spans(data, offsets, wordhash.NOT_SPACE)
    words = wordhash.hash_spans(data, begin, end)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))

    symbol, capital, small = (t[data] for t in (_SYMBOL, _CAPITAL, _SMALL))
    smalls = np.concatenate([[0], np.cumsum(small)])
    length = end - begin
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    odd = symbol[end - 1] if len(end) else same
    loud = (smalls[end] == smalls[begin]) & (length > 1) & (capital[begin] if len(begin) else same)

    window = (text_of.astype(np.uint64) << np.uint64(44)) + ((np.arange(len(words)) - first[text_of]) // 200).astype(np.uint64)
    order = np.argsort(wordhash.mix(window) ^ words, kind="stable")
    keyed = (wordhash.mix(window) ^ words)[order]
    seen = np.zeros(len(words), bool)
    seen[order[1:]] = keyed[1:] == keyed[:-1]

    letters = (capital | small).astype(float)
    sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (capital, letters)]
    shares = np.stack([_share(symbol, offsets), _share(odd, first), sums[0] / np.maximum(sums[1], 1), _share(loud, first), _share(same, first), _share(seen, first)], axis=1)

    last = data[end - 1].astype(np.int64) if len(end) else np.zeros(0, np.int64)
    before = np.where(length > 1, data[np.maximum(end - 2, 0)], 0) if len(end) else last
    kinds = (last * 257 + before, 70_000 + np.minimum(length, 20) * 4 + loud * 2 + same, 80_000 + np.minimum(length, 20) * 2 + seen)
    features = np.zeros(len(texts) * PLACES, np.float32)
    for kind in kinds:
        place = (wordhash.mix(kind.astype(np.uint64)) % np.uint64(PLACES)).astype(np.int64)
        features += np.bincount(text_of * PLACES + place, minlength=len(features))
    return shares, features.reshape(-1, PLACES) / np.maximum(np.diff(first), 1)[:, None]


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(_measure, wordhash.slices(texts, 1 << 19, 512))


@F.arrow_udf(StringType())
def votes(texts: pa.Array) -> pa.Array:
    """One letter for each heuristic: g for good, b for bad, - to abstain."""
    out: list[str] = []
    for shares, _ in _parts(texts):
        letters = np.full(shares.shape, ABSTAIN)
        for k, (bad, good) in enumerate(HEURISTICS.values()):
            letters[shares[:, k] >= bad, k] = BAD
            if good is not None:
                letters[shares[:, k] < good, k] = GOOD
        out += map("".join, letters)
    return pa.array(out, pa.string())


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for _, features in _parts(texts) for row in features.astype(np.float16)], pa.binary())


def estimate(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a text with some combination of votes is good.

    Expectation-maximisation with one accuracy for good and one for bad texts
    for each heuristic. Weak priors keep every heuristic better than chance:
    good texts are rarely called bad, while a bad text may pass most heuristics,
    since each of them knows one kind of fault.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    cast = np.array([list(p) for p in patterns])
    bad, good = (cast == BAD).astype(float), (cast == GOOD).astype(float)
    prior, wrong, caught = 0.85, np.full(cast.shape[1], 0.01), np.full(cast.shape[1], 0.4)
    weight = 0.05 * n.sum()
    for _ in range(rounds):
        ratio = np.log(prior / (1 - prior)) + bad @ np.log(wrong / caught) + good @ np.log((1 - wrong) / (1 - caught))
        p = 1 / (1 + np.exp(-ratio.clip(-50, 50)))
        prior = (p @ n + 0.85 * weight) / (n.sum() + weight)
        wrong = ((p * n) @ bad + 0.01 * weight) / ((p * n) @ (bad + good) + weight)
        caught = (((1 - p) * n) @ bad + 0.4 * weight) / (((1 - p) * n) @ (bad + good) + weight)
    return dict(zip(patterns, p.tolist(), strict=True))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the probability for each combination of votes."""

    weights: np.ndarray
    bias: float
    by_votes: dict[str, float]

    def score(self, text: Column) -> Column:
        """From 0 (bad) to 1 (good). A null text or one without words gets 0."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf(DoubleType())
        def scored(texts: pa.Array) -> pa.Array:
            parts = [1 / (1 + np.exp(-(features @ weights + bias).clip(-30, 30))) for _, features in _parts(texts)]
            return pa.array(np.concatenate([np.zeros(0), *parts]).astype(float), pa.float64())

        return F.when(F.coalesce(text.rlike(r"\S"), F.lit(False)), scored(text)).otherwise(0.0)


def _learn(x: np.ndarray, target: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient steps."""
    x, target = np.hstack([x, np.ones((len(x), 1), np.float32)]), target.astype(np.float32)
    step = np.float32(4 / np.linalg.eigvalsh(x.T @ x / len(x))[-1])
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        p = 1 / (1 + np.exp(-(x @ ahead).clip(-30, 30)))
        new = ahead - step * (x.T @ (p - target) / np.float32(len(x)) + np.float32(1e-5) * ahead)
        w, ahead = new, new + np.float32(i / (i + 3)) * (new - w)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Count the combinations of votes over all texts, and fit the scorer on
    `FIT_ROWS` texts at most. Without any text, every score is 0.5."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(r"\S"))
    tally = docs.groupBy(votes("text").alias("votes")).count().collect()
    by_votes = estimate({r["votes"]: r["count"] for r in tally})
    rows = bounded_sample(docs, "key", FIT_ROWS).select(votes("text").alias("votes"), _features("text").alias("features")).collect()
    if not rows:
        return QualityModel(np.zeros(PLACES, np.float32), 0.0, by_votes)
    x = np.stack([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float32)
    return QualityModel(*_learn(x, np.array([by_votes.get(r.votes, 0.5) for r in rows])), by_votes)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, and keep those more likely good than not."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", fit(docs).score(F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
