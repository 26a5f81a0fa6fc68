"""Latest versions of orders, the riders' deliveries of each, and what delays do
to ratings and complaints.

Lines carry the same order when all staged columns but the amount agree; an order
resent with a corrected amount is a new version of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.cleaning import trim_spaces
from tiffin.functions.keys import ORDER_ID_FIELDS, content_order_id
from tiffin.schema import STAGED_COLUMNS


def any_amount_id() -> Column:
    """One id for all versions of an order."""
    return F.unhex(content_order_id([field for field in ORDER_ID_FIELDS if field[0] != "amount"]))


def current_orders(good: DataFrame, drop_files: DataFrame) -> DataFrame:
    """The latest version of each order among the staged good lines, by drop date,
    landing time, file and line, with the number of amounts it ever had."""
    sent = good.join(drop_files.select("file_id", "landed_at"), "file_id", "left")
    # All versions of an order meet in one shuffle, before they are told apart.
    dealt = sent.withColumn("_order", any_amount_id()).repartition("_order")
    versions = dealt.groupBy("_order", *STAGED_COLUMNS).agg(
        F.max(F.struct("ds", "landed_at", "file_id", "src_line")).alias("latest"), F.min("ds").alias("first_ds")
    )
    orders = versions.groupBy("_order").agg(
        F.max_by(F.struct(*STAGED_COLUMNS), "latest").alias("order"),
        F.min("first_ds").alias("first_ds"),
        F.max("latest.ds").alias("last_ds"),
        F.count(F.lit(1)).alias("amount_count"),
    )
    return orders.select("order.*", "first_ds", "last_ds", "amount_count")


def fct_deliveries(good: DataFrame, current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order that riders tried to deliver. `good` carries the sender's
    order number of each line as `order_no`; any version's number finds the order."""
    number = trim_spaces(F.col("order_no"))
    numbers = good.select(any_amount_id().alias("_order"), number.alias("order_no")).where("order_no != ''").repartition("order_no").distinct()
    tried = deliveries.withColumns({"order_no": number, "area": F.lower(trim_spaces(F.col("area")))}).where("order_no != ''")
    turn = F.struct("attempt", "delivery_id")
    facts = numbers.join(tried, "order_no").groupBy("_order").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.coalesce(F.min_by("area", F.when(F.col("area") != "", turn)), F.lit("")).alias("area"),
        F.min_by("promised_at", F.when(F.col("promised_at").isNotNull(), turn)).alias("promised_at"),
        F.min("delivered_at").alias("delivered_at"),
    )
    late = F.floor(F.timestamp_diff("MICROSECOND", F.col("promised_at"), F.col("delivered_at")) / 60_000_000)
    return current.select("order_id", any_amount_id().alias("_order")).join(facts, "_order").drop("_order").withColumn("minutes_late", late)


def _with_ratings(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Delivered orders with their rating, and whether they complain about logistics."""
    complaint = F.expr("category = 'Platform(Logistics)' and feedback_sentiment = 'Negative'")
    return fact.join(classified.select("order_id", "ratings", complaint.alias("complaint")), "order_id")


def area_scorecard(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Ratings, logistics complaints and delays by part of town ('' if unknown)."""
    scores = _with_ratings(fact, classified).groupBy("area").agg(
        F.count(F.lit(1)).alias("order_count"), F.count("ratings").alias("rated_count"), F.avg("ratings").alias("avg_rating"),
        F.count_if("complaint").alias("complaint_count"), F.avg("minutes_late").alias("avg_minutes_late"),
    )
    share = F.col("complaint_count") / F.col("order_count")
    return scores.select("area", "order_count", "rated_count", "avg_rating", "complaint_count", share.alias("complaint_share"), "avg_minutes_late")


def late_delivery_complaints(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Logistics complaints and ratings by minute of delay, and the share of
    complaints among all orders at least that late."""
    minutes = _with_ratings(fact.where("minutes_late is not null"), classified).groupBy("minutes_late").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if("complaint").alias("complaint_count"), F.avg("ratings").alias("avg_rating")
    )
    # One row per minute is left, however many orders there are.
    later = Window.orderBy(F.desc("minutes_late"))
    return minutes.select(
        "minutes_late", "order_count", "complaint_count", (F.col("complaint_count") / F.col("order_count")).alias("complaint_share"),
        "avg_rating", (F.sum("complaint_count").over(later) / F.sum("order_count").over(later)).alias("share_from_here"),
    )
