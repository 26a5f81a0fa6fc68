"""The rating to be expected of each order, rated or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.deliveries import any_amount_id

#: How many ratings the broader group's mean weighs against a group's own ratings.
WEIGHT = 10.0
#: Expected where nothing is rated: the middle of the scale.
MIDDLE = 3.0


def rating_facts(classified: DataFrame) -> DataFrame:
    """What expected ratings rest on. An order resent with another amount repeats its
    rating, so `versions` counts the rows that share one."""
    versions = F.count(F.lit(1)).over(Window.partitionBy(any_amount_id()))
    return classified.select("order_id", "ratings", "feedback", "category", "feedback_sentiment", versions.alias("versions"))


def expected_ratings(facts: DataFrame) -> DataFrame:
    """The mean rating of orders with the same feedback, drawn towards that of the same
    topic and sentiment, and this towards that of all orders: the fewer ratings a
    group has, the more the broader one counts. The order's own rating is left out of
    all three, in every version of the order.
    """
    topic = ["category", "feedback_sentiment"]
    texts = facts.groupBy("feedback", *topic).agg(F.count("ratings").alias("text_n"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("text_sum"))
    topics = texts.groupBy(*topic).agg(F.sum("text_n").alias("topic_n"), F.sum("text_sum").alias("topic_sum"))
    # Topics and sentiments are few, however many orders there are.
    everything = Window.partitionBy()
    topics = topics.select("*", F.sum("topic_n").over(everything).alias("all_n"), F.sum("topic_sum").over(everything).alias("all_sum"))

    own_n = F.when(F.col("ratings").isNull(), 0).otherwise(F.col("versions"))
    own_sum = own_n * F.coalesce("ratings", F.lit(0))

    def drawn(group: str, broader: Column) -> Column:
        return (F.col(f"{group}_sum") - own_sum + WEIGHT * broader) / (F.col(f"{group}_n") - own_n + WEIGHT)

    expected = drawn("text", drawn("topic", drawn("all", F.lit(MIDDLE))))
    orders = facts.join(texts.drop(*topic), "feedback").join(F.broadcast(topics), topic)
    return orders.select("order_id", "ratings", expected.alias("expected_rating"))
