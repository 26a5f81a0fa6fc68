"""Long feedback that mixes several complaints and praises, sentence by sentence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import ANY_SPACE, strip_any_space
from tiffin.operators import topics
from tiffin.schema import UNCLASSIFIED


def split_sentences(text: Column) -> Column:
    """The sentences of a text without the marks that end them. A sentence ends at a
    run of '.', '!' or '?' before white space or the text's end; empty ones are left out."""
    parts = F.transform(F.split(text, f"[.!?]+(?={ANY_SPACE}|$)"), strip_any_space)
    return F.filter(parts, lambda s: s != "")


def mixed_feedback_topics(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Topic and sentiment of every sentence of unclassified feedback that has two or
    more. They are learned from the labelled texts of one sentence, since a longer
    text's label says nothing about each of its sentences; if no text is that short,
    from all labelled texts."""
    cut = labels.withColumn("_cut", split_sentences(F.col("feedback")))
    single = cut.where(F.size("_cut") == 1).withColumn("feedback", F.col("_cut")[0])
    model = topics.train(labels if topics.majority_labels(single).isEmpty() else single)
    mixed = classified.where(F.col("category") == UNCLASSIFIED).select("order_id", split_sentences(F.col("feedback")).alias("_cut")).where(F.size("_cut") > 1)
    rows = mixed.select("order_id", F.posexplode("_cut").alias("_at", "feedback")).withColumn("sentence_no", F.col("_at") + 1)
    found = topics.predict(model, rows, keep=["order_id", "sentence_no"])
    return found.select("order_id", "sentence_no", F.col("feedback").alias("sentence"), "category", "feedback_sentiment")
