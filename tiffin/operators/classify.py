"""Feedback classification by exact phrase lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.cleaning import collapse_spaces, strip_any_space
from tiffin.functions.lexicon import FIXED_LEXICON, feedback_category, feedback_sentiment
from tiffin.schema import UNCLASSIFIED


def classify_feedback(stg: DataFrame, lexicon=FIXED_LEXICON) -> DataFrame:
    """Appends category and feedback_sentiment to every staged order.

    The lexicon is a literal map inside the expression, so classification
    is a projection: no join, no shuffle, no row added or dropped.
    """
    return stg.withColumns(
        {
            "category": feedback_category(F.col("feedback"), lexicon),
            "feedback_sentiment": feedback_sentiment(F.col("feedback"), lexicon),
        }
    )


def lexicon_winners(lexicon: DataFrame) -> DataFrame:
    """One active row per exact phrase: the latest updated_at wins, then
    the larger phrase_id."""
    w = Window.partitionBy("phrase").orderBy(F.desc("updated_at"), F.desc("phrase_id"))
    return (
        lexicon.where(F.col("active"))
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("phrase", "phrase_id", "category", F.col("sentiment").alias("sentiment"))
    )


def classify_with_lexicon(stg: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Classifies staged feedback with a maintained lexicon table.

    The resolved lexicon has one row per phrase of the lexicon table, which
    is maintained by hand; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    win = lexicon_winners(lexicon)
    joined = stg.select("order_id", "feedback").join(win, stg["feedback"] == win["phrase"], "left")
    return joined.select(
        "order_id",
        "feedback",
        "phrase_id",
        F.coalesce("category", F.lit(UNCLASSIFIED)).alias("category"),
        F.coalesce("sentiment", F.lit(UNCLASSIFIED)).alias("feedback_sentiment"),
    )


def unmatched_feedback(classified: DataFrame, lexicon=FIXED_LEXICON) -> DataFrame:
    """Feedback texts left Unclassified with their counts and the lexicon
    phrase each equals after lower-casing and stripping outer white space.

    Texts are counted before matching, so the near-phrase lookup runs once
    per distinct text.
    """
    counts = (
        classified.where(F.col("category") == UNCLASSIFIED)
        .groupBy("feedback")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    pairs = []
    for phrase, _, _ in lexicon:
        pairs += [F.lit(phrase.lower().strip()), F.lit(phrase)]
    near = F.element_at(F.create_map(*pairs), F.coalesce(strip_any_space(F.lower("feedback")), F.lit("\u0000")))
    return counts.select("feedback", "order_count", near.alias("near_phrase"))


def lexicon_conflicts(lexicon: DataFrame) -> DataFrame:
    """Phrases whose active lexicon rows disagree, or differ only by case or
    outer white space."""
    active = lexicon.where(F.col("active")).withColumn("key_phrase", strip_any_space(F.lower("phrase")))
    variant = F.struct(
        F.col("phrase"),
        F.coalesce(F.col("category"), F.lit("\u0000")).alias("c"),
        F.coalesce(F.col("sentiment"), F.lit("\u0000")).alias("s"),
        F.col("category").isNull().alias("cn"),
        F.col("sentiment").isNull().alias("sn"),
    )
    grouped = active.groupBy("key_phrase").agg(
        F.array_sort(F.collect_set("phrase")).alias("phrases"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(variant).alias("_variants"),
    )
    return grouped.where((F.col("rows") >= 2) & (F.col("_variants") >= 2)).select("key_phrase", "phrases", "rows")


def normalized_name(c):
    """Restaurant name compared without case or spacing differences."""
    return collapse_spaces(c)
