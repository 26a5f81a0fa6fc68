"""Language identification with a string kernel.

The kernel of two texts is the number of runs of one to three bytes that both
contain, divided by the geometric mean of the numbers that each contains.
Nyström landmarks turn it into features, and a ridge regression for each
language, against all others, is fitted on them. Since the kernel is an inner
product of presence vectors, the fitted model folds into one matrix, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from tiffin.llm import wordhash
from tiffin.llm.sampling import bounded_sample

UNKNOWN = "und"
#: Presence vectors have so many places, which runs of bytes are hashed to.
PLACES = 1 << 15
#: The model is fitted on at most so many texts, of which so many are landmarks.
FIT_ROWS = 4096
#: Texts of a learned language score more than this; other languages and random letters don't.
LEAST_SCORE = 0.15
LANDMARKS = 256
RIDGE = 1e-3
_DIGITS = np.array([48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)[wordhash.LOWER]


def presence(texts: pa.Array) -> np.ndarray:
    """A row for each text, with 1 at the places of the runs that it contains."""
    data, offsets = wordhash.utf8(texts)
    out = np.zeros((len(texts), PLACES), np.float32)
    flat = out.reshape(-1)
    for begin in range(0, len(data), 1 << 20):
        # Two bytes more, so that runs across the cut are seen too.
        codes = _DIGITS[data[begin : begin + (1 << 20) + 2]].astype(np.uint32)
        row = (np.searchsorted(offsets, np.arange(begin, begin + len(codes)), "right") - 1) * PLACES
        grams = codes
        for n in range(1, 4):
            if n > 1:
                grams = grams[:-1] | codes[n - 1 :] << np.uint32(8 * (n - 1))
            place = (grams * np.uint32(2654435761) + np.uint32(n * 40503 << 15)) >> np.uint32(17)
            within = row[: len(grams)] == row[n - 1 :]
            flat[(row[: len(grams)] + place)[within]] = 1
    return out


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@F.arrow_udf(BinaryType())
def _packed_presence(texts: pa.Array) -> pa.Array:
    return pa.array([np.packbits(row > 0).tobytes() for part in wordhash.slices(texts, 1 << 18, 128) for row in presence(part)], pa.binary())


def _unpacked(rows: list) -> np.ndarray:
    return _normalised(np.stack([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows]).astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One column for each language, one row for each place.
    weights: np.ndarray

    def prediction(self, text: Column) -> Column:
        """A struct of `lang` and `score`, from 0 to 1. A text that is null or has
        no letter, and every text if nothing was learned, is `und` with score 0."""
        languages, weights = np.array([*self.languages, UNKNOWN]), self.weights
        kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

        @F.arrow_udf(kind)
        def predict(texts: pa.Array) -> pa.Array:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for part in wordhash.slices(texts, 1 << 18, 128):
                scores = _normalised(presence(part)) @ weights
                best.append(scores.argmax(axis=1))
                score.append(scores.max(axis=1).clip(0, 1))
            return pa.StructArray.from_arrays(
                [pa.array(languages[np.concatenate(best)].astype(object), pa.string()), pa.array(np.concatenate(score).astype(float))], ["lang", "score"]
            )

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        # Spark repeats a deterministic function for every column and filter that uses its result.
        return F.when(readable, predict.asNondeterministic()(text)).otherwise(unknown)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on at most `FIT_ROWS` rows that have a text and a language."""
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = bounded_sample(known, "key", FIT_ROWS).select("lang", _packed_presence("text").alias("bits")).collect()
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    rows.sort(key=lambda r: (r.bits, r.lang))
    rows = [rows[i] for i in np.random.default_rng(3).permutation(len(rows))]
    y = np.array([[r.lang == name for name in languages] for r in rows], float)
    landmarks = _unpacked(rows[:LANDMARKS])
    kernel = np.concatenate([_unpacked(rows[i : i + 256]) @ landmarks.T for i in range(0, len(rows), 256)])
    values, vectors = np.linalg.eigh(kernel[:LANDMARKS].astype(float))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ to_features
    ridge = features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1])
    return LanguageModel(languages, (landmarks.T @ (to_features @ np.linalg.solve(ridge, features.T @ y))).astype(np.float32))


def held_out(key: Column, parts: int, part: int = 2) -> Column:
    """Whether the key's checksum puts a row in the part kept for evaluation."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, by a model that learns from three
    quarters of them; the rest is marked `held_out`."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4))
    model = fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", model.prediction(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
