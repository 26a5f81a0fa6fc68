"""Find credentials in texts.

Patterns find values that a name announces, access keys and long hexadecimal
digests. Other unbroken runs of characters are judged by two Markov models of
characters, one of random strings and one of ordinary identifiers: where the
first explains a run far better, it is a secret too. Both models are trained
from labelled samples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tiffin.llm import wordhash
from tiffin.llm.sampling import bounded_sample

#: What each pattern finds must have so many characters, those of its last group if it has one.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]+"), 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
#: Runs that the models judge: long, unbroken, and with a letter and a digit.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
#: A secret is so many times likelier as a random string, as a logarithm for each character.
LEAST_RATIO = 2.0
#: The chances at any place count as so many characters after each one.
PRIOR = 10
#: Ordinary identifiers are learned from so many texts.
FIT_ROWS = 2048
_CLASS = np.full(128, 64, np.uint8)
_CLASS[[ord(c) for c in string.ascii_letters + string.digits + "+/"]] = np.arange(64)
_CODES = 65
FOUND = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def _codes(run: str) -> np.ndarray:
    return _CLASS[np.frombuffer(run.encode("ascii"), np.uint8)]


def _log_chances(samples: Iterable[str]) -> np.ndarray:
    """Logarithms of the chance of each character after each other one. After a
    rare character, the chances are nearly those at any place."""
    counts = np.zeros((_CODES, _CODES))
    for sample in samples:
        codes = _codes(sample)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    anywhere = (counts.sum(axis=0) + 1) / (counts.sum() + _CODES)
    counts += PRIOR * anywhere
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_strings(count: int = 4000, seed: int = 5) -> list[str]:
    """Samples of keys as services deal them: hexadecimal digits, capitals with
    digits, letters with digits, and Base64."""
    draw = random.Random(seed)
    alphabets = ["0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"]
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=40)) for i in range(count)]


@dataclass(frozen=True)
class SecretModel:
    #: By how much likelier a character is after another in a random string, as logarithms.
    ratios: np.ndarray

    @classmethod
    def fit(cls, secret: Iterable[str], ordinary: Iterable[str]) -> SecretModel:
        """Train on ASCII strings with known labels."""
        return cls(_log_chances(secret) - _log_chances(ordinary))

    def ratio(self, run: str) -> float:
        """The mean log-likelihood ratio of a run's characters; 0 for a single one."""
        codes = _codes(run)
        return float(self.ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of all secrets in order, in code points. What the
        patterns found stays; a run that overlaps it isn't judged."""
        found = pattern_spans(text)
        more, at, reach = [], 0, 0
        for run in RUN.finditer(text):
            start, end = run.span()
            while at < len(found) and found[at][0] < end:
                reach = max(reach, found[at][1])
                at += 1
            if reach <= start and _LETTER.search(run[0]) and _DIGIT.search(run[0]) and self.ratio(run[0]) >= LEAST_RATIO:
                more.append((start, end, RANDOM))
        return sorted(found + more, key=_in_order)

    def find(self, text: Column) -> Column:
        """All secrets of a text, as an array of `kind`, `start` and `end`. A null or
        empty text has none."""
        model = self

        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            spans, ends = [], [0]
            for part in wordhash.slices(texts):
                for t in part.to_pylist():
                    spans += model.spans(t or "")
                    ends.append(len(spans))
            starts, stops, kinds = zip(*spans) if spans else ((), (), ())
            rows = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["kind", "start", "end"])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

        # Spark repeats a deterministic function for every column that uses its result.
        return found.asNondeterministic()(text)


def _in_order(span: tuple[int, int, str]) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """What the patterns find, in order. Matches of one kind don't overlap."""
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end() - m.start(m.lastindex or 0) >= least]
    return sorted(found, key=_in_order)


def fit(texts: DataFrame, key: str, text: str) -> SecretModel:
    """Train on random strings, and on the runs of letters, digits and signs in at
    most `FIT_ROWS` texts that no pattern calls a secret, each different run once."""
    known = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    ordinary = set()
    for (row,) in bounded_sample(known, "key", FIT_ROWS).select("text").toLocalIterator():
        secret = pattern_spans(row)
        for run in re.finditer(r"[A-Za-z0-9+/_=-]{4,}", row):
            if not any(start < run.end() and run.start() < end for start, end, _ in secret):
                ordinary.add(run[0])
    return SecretModel.fit(random_strings(), sorted(ordinary))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the secrets of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", fit(docs, "doc_id", "text").find(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
