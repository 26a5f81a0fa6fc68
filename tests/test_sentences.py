"""Feedback of several sentences, and forecasts, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.operators import insights, sentences
from tiffin.operators.topics import majority_labels
from tiffin.plans import jobs
from tiffin.sources import tables


def test_split_sentences(spark):
    texts = ["One. Two!  Three?!", "v1.2 is out... fine", " . ! ", "no end", "", None, "a. b.\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = [r.s for r in rows.orderBy("id").select(sentences.split_sentences(F.col("t")).alias("s")).collect()]
    assert got == [["One", "Two", "Three"], ["v1.2 is out", "fine"], [], ["no end"], [], None, ["a", "b"]]


def test_sentences_get_the_labels_of_equal_texts(spark):
    root = data_dir("sf0.1")
    found = jobs.mixed_feedback_topics(spark, root).checkpoint()
    assert found.groupBy("order_id", "sentence_no").count().where("count > 1").isEmpty()
    labels = tables.feedback_labels(spark, root).withColumn("cut", sentences.split_sentences(F.col("feedback"))).where("size(cut) = 1").withColumn("feedback", F.col("cut")[0])
    known = majority_labels(labels).select(F.col("feedback").alias("sentence"), F.col("category").alias("c"), "sentiment")
    right = found.select("sentence", "category", "feedback_sentiment").distinct().join(known, "sentence")
    n, topic, sentiment = right.agg(F.count("*"), F.avg((F.col("category") == F.col("c")).cast("int")), F.avg((F.col("feedback_sentiment") == F.col("sentiment")).cast("int"))).first()
    assert n >= 50 and topic >= 0.85 and sentiment >= 0.9


def test_rating_gain(spark):
    schema = "ratings int, feedback_sentiment string, category string, feedback string"
    rows = [(1, "Negative", "Pricing", "dear"), (2, "Negative", "Pricing", "dear"), (1, "Negative", "Overall", "bad"), (None, "Negative", "Overall", "rude"), (3, "Unclassified", "Unclassified", "x")]
    without = insights.rating_gain_if_fixed(spark.createDataFrame(rows, schema)).collect()
    assert {(r.feedback, r.rated_count, r.avg_rating, r.current_rating, r.rating_if_fixed) for r in without} == {("dear", 2, 1.5, 1.75, None), ("bad", 1, 1.0, 1.75, None)}
    positive = [(5, "Positive", "Overall", "good"), (4, "Positive", "Pricing", "cheap"), (None, "Positive", "Pricing", "cheap")]
    gain = {r.feedback: r.rating_if_fixed for r in insights.rating_gain_if_fixed(spark.createDataFrame(rows + positive, schema)).collect()}
    assert gain == {"dear": pytest.approx((16 - 3 + 9) / 6), "bad": pytest.approx((16 - 1 + 4.5) / 6)}
