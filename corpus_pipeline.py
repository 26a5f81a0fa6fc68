"""From raw documents to token ids for training a language model.

Each stage works on what the one before it kept. `run` applies all of them and
stores what each returns in the shared folder, so that a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import bpe, language, mixing, near_copies, quality
from tiffin.session import run_dir

#: The mixture takes this part of the tokens, so that scarce sources can be weighed up.
MIXED_SHARE = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely good than not; those without words go."""
    return docs.where(quality.fit(docs).score(F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the table names. Those in another one, in none, or
    without a letter go. A missing `lang` is filled in."""
    found = docs.select(F.struct("*").alias("row"), language.fit(docs).prediction(F.col("text")).alias("found"))
    known = found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= language.LEAST_SCORE))
    return known.select(*(F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies, that with the smallest id.
    Repeated ids count once, and documents without an id stay."""
    classes = near_copies.near_copy_classes(docs)
    first = classes.where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents by the target weights of domains and languages, each at most once.
    Those without a language or source are mixed as a kind of their own."""
    return mixing.mix(docs, mixing.document_levels(), mixing.WEIGHTS, share=MIXED_SHARE, counted="_epochs").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document. A null or empty text has none."""
    encoded = docs.select("doc_id", "lang", "source", bpe.Tokenizer.load().encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near copies", keep_first_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents table."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
