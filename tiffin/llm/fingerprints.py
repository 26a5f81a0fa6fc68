"""Document fingerprints by consistent weighted sampling.

The terms of a text are its runs of five words, weighted by how often they
occur. For each of 64 samples, every term draws two gamma variables and one
uniform variable from its own hash, and the term with the least sampled value
gives the sample. Two texts agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tiffin.llm import wordhash

SAMPLES = 64
WORDS = 5
_DRAWS = 1 << 16


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Gamma and uniform variables that a term picks from by its hash, the
    sampled value for a weight of one, and a multiplier for each sample."""
    random = np.random.default_rng(11)
    r, c = random.gamma(2, size=(2, _DRAWS))
    beta = random.random(_DRAWS)
    return r, np.log(c), beta, _rank(np.log(c) + r * beta - r), random.integers(1, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def _rank(value: np.ndarray) -> np.ndarray:
    """The value as the upper half of an unsigned number that sorts as it does."""
    bits = value.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of 16-bit samples for each text; zeros for a text without words."""
    terms, start = wordhash.shingles(*wordhash.hash_words(texts), WORDS)
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    if not len(terms):
        return out
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(start))
    keys = np.sort(text_of << np.uint64(48) | terms >> np.uint64(16))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    weights = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    texts_with, begin = np.unique(keys >> np.uint64(48), return_index=True)
    terms = wordhash.mix(keys & np.uint64((1 << 48) - 1))
    heavy = np.flatnonzero(weights > 1)
    log_weights = np.log(weights[heavy])
    r, log_c, beta, rank, multipliers = _draws()
    for k, multiplier in enumerate(multipliers):
        drawn = terms * multiplier
        at = (drawn >> np.uint64(48)).astype(np.int64)
        value = rank[at] | (drawn >> np.uint64(8)) & np.uint64(0xFFFFFFFF)
        if len(heavy):
            h = at[heavy]
            t = np.floor(log_weights / r[h] + beta[h])
            level = wordhash.mix(drawn[heavy] + t.astype(np.uint64)) >> np.uint64(32)
            value[heavy] = np.where(t > 0, _rank(log_c[h] - r[h] * (t - beta[h]) - r[h]) | level, value[heavy])
        out[texts_with.astype(np.int64), k] = wordhash.mix(np.minimum.reduceat(value, begin)) & np.uint64(0xFFFF)
    return out


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The samples of a text as 256 hexadecimal digits. Case and punctuation
    don't count. Null, empty texts and texts without words share one value."""
    return pa.array([row.tobytes().hex() for part in wordhash.slices(texts, 1 << 19) for row in signatures(part)], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of samples in which two fingerprints agree: an estimate of
    the generalised Jaccard similarity with a standard error of 0.0625 at most."""
    x, y = (wordhash.utf8(c)[0].view(np.uint32).reshape(len(a), SAMPLES) for c in (a, b))
    return pa.array((x == y).mean(axis=1), pa.float64())


def with_next(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in descending order of `key`; the last row
    takes them from the first. `columns` maps new names to existing ones.

    The key's range is cut into as many parts as there are shuffle partitions,
    each part is sorted on its own, and the first row of each part is sent to
    the part before it too. Equal keys are ordered by the values taken, and rows
    without a key come last.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col(key).cast("double").alias("key")).approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    spread = Bucketizer(splits=splits, inputCol="_key", outputCol="_part", handleInvalid="keep")
    rows = spread.transform(rows.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(-float("inf"))))).drop("_key")

    heads = rows.groupBy("_part").agg(F.max(F.col(key)).alias("head")).orderBy(F.desc("_part")).collect()
    if not heads:
        return rows.drop("_part").withColumns({n: F.lit(None).cast(rows.schema[c].dataType) for n, c in columns.items()})
    before = F.create_map(*(F.lit(x) for i, h in enumerate(heads) for x in (h["_part"], heads[i - 1]["_part"])))
    taken = list(dict.fromkeys([key, *columns.values()]))
    firsts = (
        rows.where(F.array_contains(F.array(*(F.lit(h["head"]) for h in heads if h["head"] is not None)), F.col(key)) | F.col(key).isNull())
        .groupBy("_part").agg(F.max(F.struct(*taken)).alias("first"))
        .select(before[F.col("_part")].alias("_part"), "first.*", F.lit(True).alias("_extra"))
    )
    order = Window.partitionBy("_part").orderBy("_extra", *(F.desc(c) for c in taken))
    both = rows.withColumn("_extra", F.lit(False)).unionByName(firsts, allowMissingColumns=True)
    return both.withColumns({n: F.lead(c).over(order) for n, c in columns.items()}).where(~F.col("_extra")).drop("_part", "_extra")


def _edited(text: Column, following: Column) -> Column:
    """The text with its last half replaced by the beginning of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last half is the
    beginning of the next document, and compare both and the next document.
    A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", text.alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint("text"))
    docs = with_next(docs, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    docs = docs.withColumn("edited", _edited(F.col("text"), F.col("next_text")))
    return docs.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
