"""Everything that a comment praises or criticises, learned from labelled comments.

Phrases of up to three words are the evidence: a phrase that nearly always comes
with a topic and a sentiment tells of both, wherever it stands. One comment may hold
several such phrases, so it needs no cutting into sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.schema import CATEGORIES, SENTIMENTS

PHRASE_WORDS = 3
#: The share of a phrase's comments that must have a label for the phrase to tell of it.
LEAST_SHARE = 0.8
#: Comments without the label that every phrase counts as having, so that rare phrases tell nothing.
DOUBT = 2

_PAIRS = [(topic, sentiment) for topic in CATEGORIES for sentiment in SENTIMENTS]


def phrases(comment: Column) -> Column:
    """The distinct phrases of a comment in lower case; all numbers are alike."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(comment), r"\d+", "0"), F.lit(r"[\p{L}\p{M}0]+"), F.lit(0))

    def runs(length: int) -> Column:
        # Near the end they are cut short, and equal shorter phrases.
        return F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, length), " "))

    return F.array_distinct(F.flatten(F.array(*map(runs, range(1, PHRASE_WORDS + 1)))))


def comment_topics(comments: DataFrame) -> DataFrame:
    """One row per comment, topic and sentiment found in it.

    A comment is labelled if neither `praised` nor `criticised` is null. Its own
    labels are taken out of the counts before it is judged, so they have no part in
    its answer. `comment_id` is unique. Null and empty comments have no rows.
    """
    labelled = F.col("praised").isNotNull() & F.col("criticised").isNotNull()
    own = [F.coalesce(F.array_contains("praised" if s == "Positive" else "criticised", t), F.lit(False)) & labelled for t, s in _PAIRS]
    said = comments.select("comment_id", labelled.cast("int").alias("labelled"), F.array(*own).alias("own"), F.explode(phrases(F.col("comment"))).alias("phrase"))

    counts = said.where("labelled = 1").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("seen"), F.array(*(F.count_if(F.col("own")[i]) for i in range(len(_PAIRS)))).alias("with_label")
    )
    # Phrases that can't reach the share even in a comment of their own, such as common words, are left out here.
    telling = counts.select("phrase", "seen", F.posexplode("with_label").alias("pair", "hits")).where(F.col("hits") >= LEAST_SHARE * (F.col("seen") - 1 + DOUBT))
    others = F.col("seen") - F.col("labelled") + DOUBT
    hits = F.col("hits") - F.get("own", F.col("pair")).cast("int")
    # Spark takes the phrases of all comments to be as few as the comments, and would broadcast them.
    found = said.join(telling.hint("merge"), "phrase").where(hits >= LEAST_SHARE * others).select("comment_id", "pair").distinct()
    names = F.array(*(F.struct(F.lit(t).alias("category"), F.lit(s).alias("feedback_sentiment")) for t, s in _PAIRS))
    return found.select("comment_id", F.get(names, F.col("pair")).alias("name")).select("comment_id", "name.*")
