"""Analyses over the marts and the fact: where are the problems, who is
affected, and how do they move over time.

Aggregations run before joins wherever a join only adds labels, so the
joins see one row per group instead of one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.cleaning import collapse_spaces
from tiffin.functions.keys import surrogate_key
from tiffin.operators.marts import rank_top_k
from tiffin.schema import STAGED_COLUMNS


def _is(sentiment: str):
    return F.col("feedback_sentiment") == sentiment


def _rating_stats():
    return [
        F.count("ratings").alias("rated_count"),
        F.avg("ratings").alias("avg_rating"),
    ]


def category_summary(detail: DataFrame) -> DataFrame:
    """Order count, rated count and mean rating per category."""
    return detail.groupBy("category").agg(F.count(F.lit(1)).alias("order_count"), *_rating_stats())


def rating_share(detail: DataFrame) -> DataFrame:
    """Each rating's share of all orders, unrated included.  The total is a
    window over the grouped rows (one per rating value), not over orders."""
    counts = detail.groupBy("ratings").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.select("ratings", "order_count", (F.col("order_count") / total).alias("share"))


def category_sentiment_split(detail: DataFrame) -> DataFrame:
    """Negative, positive and unclassified order counts per category."""
    return detail.groupBy("category").agg(
        F.count_if(_is("Negative")).alias("negative_count"),
        F.count_if(_is("Positive")).alias("positive_count"),
        F.count_if(_is("Unclassified")).alias("unclassified_count"),
    )


def rating_gain_if_fixed(detail: DataFrame) -> DataFrame:
    """For each complaint, the overall mean rating now, and what it would be if its
    orders had the mean rating of positive feedback. Both follow from sums and
    counts, so orders are read for the totals and for the complaints only once each."""
    rated = detail.where(F.col("ratings").isNotNull())
    positive = F.when(_is("Positive"), F.col("ratings"))
    totals = rated.agg(F.struct(F.sum("ratings").alias("sum"), F.count(F.lit(1)).alias("n"), F.avg(positive).alias("positive")).alias("all")).scalar()
    pairs = rated.where(_is("Negative")).groupBy("category", "feedback").agg(F.count(F.lit(1)).alias("rated_count"), F.sum("ratings").alias("_sum"))
    fixed = (totals["sum"] - F.col("_sum") + F.col("rated_count") * totals["positive"]) / totals["n"]
    return pairs.select(
        "category", "feedback", "rated_count", (F.col("_sum") / F.col("rated_count")).alias("avg_rating"),
        (totals["sum"] / totals["n"]).alias("current_rating"), fixed.alias("rating_if_fixed"),
    )


def low_rating_share_by_category(detail: DataFrame, low: int = 2) -> DataFrame:
    """Share of rated orders with a rating of at most `low`, per category."""
    g = detail.groupBy("category").agg(
        F.count("ratings").alias("rated_count"), F.count_if(F.col("ratings") <= low).alias("low_count")
    )
    share = F.when(F.col("rated_count") > 0, F.col("low_count") / F.col("rated_count"))
    return g.select("category", "rated_count", "low_count", share.alias("low_share"))


def priority_issues(detail: DataFrame, k: int = 5, low: int = 2) -> DataFrame:
    """The category with the most negative feedback (ties to the first in
    ascending order), its top-k complaints and the ratings they gave."""
    neg = detail.where(_is("Negative"))
    per_cat = neg.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    pick = rank_top_k(per_cat, [], 1, count_col="_n", tie_col="category").select("category")
    # The pick is a single row, so the broadcast is bounded.
    rows = neg.join(F.broadcast(pick), "category", "left_semi")
    g = rows.groupBy("category", "feedback").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("ratings").alias("rated_count"),
        F.avg("ratings").alias("avg_rating"),
        F.count_if(F.col("ratings") <= low).alias("_low"),
    )
    ranked = rank_top_k(g, ["category"], k)
    low_share = F.when(F.col("rated_count") > 0, F.col("_low") / F.col("rated_count"))
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "feedback",
        "order_count",
        "rated_count",
        "avg_rating",
        low_share.alias("low_share"),
    )


def restaurant_scorecard(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Per restaurant: orders, ratings, sentiment counts, delivered orders
    and revenue.  The fact is aggregated by key first (partial aggregation
    absorbs a dominant restaurant), then labelled."""
    delivered = F.col("order_status_id") == surrogate_key(F.lit("Delivered"))
    g = fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        *_rating_stats(),
        F.count_if(_is("Negative")).alias("negative_count"),
        F.count_if(_is("Positive")).alias("positive_count"),
        F.count_if(delivered).alias("delivered_count"),
        F.sum("amount").cast("long").alias("total_amount"),
    )
    out = dim_restaurant.join(g, "restaurant_id", "left")
    zero = ["order_count", "rated_count", "negative_count", "positive_count", "delivered_count", "total_amount"]
    return out.select(
        "restaurant_id",
        "restaurant_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in zero else F.col(c) for c in
          ["order_count", "rated_count", "avg_rating", "negative_count", "positive_count", "delivered_count", "total_amount"]],
    )


def restaurant_top_complaints(fact: DataFrame, dim_restaurant: DataFrame, k: int = 3) -> DataFrame:
    """Top-k negative feedback phrases of every restaurant."""
    g = fact.where(_is("Negative")).groupBy("restaurant_id", "feedback").agg(F.count(F.lit(1)).alias("order_count"))
    ranked = rank_top_k(g, ["restaurant_id"], k)
    named = ranked.join(dim_restaurant, "restaurant_id")
    return named.select("restaurant_name", F.col("rank").cast("int").alias("rank"), "feedback", "order_count")


def daily_order_trend(fact: DataFrame) -> DataFrame:
    """Orders, ratings, negative feedback and revenue per order date."""
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        *_rating_stats(),
        F.count_if(_is("Negative")).alias("negative_count"),
        F.sum("amount").cast("long").alias("total_amount"),
    )


def payment_mode_summary(fact: DataFrame, dim_payment_mode: DataFrame) -> DataFrame:
    """Orders, mean rating and mean amount per payment mode."""
    g = fact.groupBy("mode_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("ratings").alias("avg_rating"), F.avg("amount").alias("avg_amount")
    )
    return g.join(dim_payment_mode, "mode_id").select("mode", "order_count", "avg_rating", "avg_amount")


def status_by_category(fact: DataFrame, dim_order_status: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Order counts per (order status, category, sentiment)."""
    g = fact.groupBy("order_status_id", "category_id", "feedback_sentiment").agg(F.count(F.lit(1)).alias("order_count"))
    out = g.join(dim_order_status, "order_status_id").join(dim_category, "category_id")
    return out.select("order_status", "category", "feedback_sentiment", "order_count")


def item_counts(stg: DataFrame) -> DataFrame:
    """Occurrences of each cleaned item and the orders that contain it.

    Each order contributes one (item, 1, 0) per element and one (item, 0, 1)
    per distinct element, so a single aggregation yields both counts in
    time linear in the list length."""
    tagged = F.concat(
        F.transform("items", lambda x: F.struct(x.alias("item"), F.lit(1).alias("occ"), F.lit(0).alias("first"))),
        F.transform(F.array_distinct("items"), lambda x: F.struct(x.alias("item"), F.lit(0).alias("occ"), F.lit(1).alias("first"))),
    )
    rows = stg.select(F.inline(tagged))
    return rows.groupBy("item").agg(
        F.sum("occ").cast("long").alias("item_count"), F.sum("first").cast("long").alias("order_count")
    )


def item_rating_impact(classified: DataFrame, low: int = 2) -> DataFrame:
    """Per cleaned item: the orders containing it, their mean rating, and the
    shares of rated orders rated at most `low` and of orders with negative
    feedback.

    An item listed twice in one order counts once for that order.  The
    aggregation is a plain grouped sum, combined map-side, so a very popular
    item never gathers its orders in one task."""
    rows = classified.select(
        F.explode(F.array_distinct("items")).alias("item"), "ratings", "feedback_sentiment"
    )
    g = rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("ratings").alias("rated_count"),
        F.avg("ratings").alias("avg_rating"),
        F.count_if(F.col("ratings") <= low).alias("low_count"),
        F.count_if(_is("Negative")).alias("negative_count"),
    )
    low_share = F.when(F.col("rated_count") > 0, F.col("low_count") / F.col("rated_count"))
    return g.select(
        "item",
        "order_count",
        "rated_count",
        "avg_rating",
        low_share.alias("low_share"),
        (F.col("negative_count") / F.col("order_count")).alias("negative_share"),
    )


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Orders, mean rating and mean amount per hour of the day."""
    hour = F.substring("order_time", 1, 2).cast("int").alias("hour")
    return fact.groupBy(hour).agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("ratings").alias("avg_rating"), F.avg("amount").alias("avg_amount")
    )


def customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, ratings, spend."""
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        *_rating_stats(),
        F.sum("amount").cast("long").alias("total_amount"),
    )


def restaurant_name_variants(dim_restaurant: DataFrame, fact: DataFrame) -> DataFrame:
    """Restaurant names that split one restaurant into several dimension
    rows by case or spacing, with each name's order count."""
    d = dim_restaurant.withColumn("normalized_name", collapse_spaces(F.col("restaurant_name")))
    shared = d.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    variants = d.join(shared, "normalized_name", "left_semi")
    counts = fact.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_count"))
    out = variants.join(counts, "restaurant_id", "left")
    return out.select("restaurant_name", "normalized_name", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))


def restaurant_weekly_rating(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Orders, mean rating and negative feedback per (week, restaurant);
    weeks start on Monday.

    The fact is aggregated by restaurant key first, so a restaurant with a
    large share of all orders is combined map-side and the join to the
    dimension sees one row per week and restaurant.  The restaurant
    dimension grows with the data, so the join is left to the planner."""
    week = F.date_sub("order_date", (F.dayofweek("order_date") + 5) % 7).alias("week_start")
    g = fact.groupBy(week, "restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        *_rating_stats(),
        F.count_if(_is("Negative")).alias("negative_count"),
    )
    out = g.join(dim_restaurant, "restaurant_id", "left")
    return out.select(
        "week_start",
        "restaurant_name",
        "order_count",
        "rated_count",
        "avg_rating",
        "negative_count",
        (F.col("negative_count") / F.col("order_count")).alias("negative_share"),
    )


def weekly_category_sentiment(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Orders and negative feedback per (week, category); weeks start on
    Monday.

    The detail mart is the fact with its category label, so reading the
    order date straight from the fact equals joining the mart back to the
    fact by order id, without that shuffle join."""
    week = F.date_sub("order_date", (F.dayofweek("order_date") + 5) % 7).alias("week_start")
    g = fact.groupBy(week, "category_id").agg(F.count(F.lit(1)).alias("order_count"), F.count_if(_is("Negative")).alias("negative_count"))
    # The category dimension is a closed list of six labels.
    out = g.join(F.broadcast(dim_category), "category_id", "left")
    return out.select(
        "week_start", "category", "order_count", "negative_count", (F.col("negative_count") / F.col("order_count")).alias("negative_share")
    )


def repeat_customer_rate(fact: DataFrame, dim_restaurant: DataFrame, days: int = 30) -> DataFrame:
    """Share of each restaurant's customers who order from it again on a later
    day, at most `days` after. If any two orders are that close, then so are two
    that follow each other, so each day is compared with the one before."""
    visits = fact.where("customer_id <> ''").select("restaurant_id", "customer_id", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("restaurant_id", "customer_id").orderBy("order_date"))
    back = F.coalesce(F.datediff("order_date", before) <= days, F.lit(False))
    customers = visits.withColumn("back", back).groupBy("restaurant_id", "customer_id").agg(F.max("back").alias("back"))
    counts = customers.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("customers"), F.count_if("back").alias("repeat_customers"))
    ratings = fact.groupBy("restaurant_id").agg(F.avg("ratings").alias("avg_rating"))
    known = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("customers", "repeat_customers")]
    out = dim_restaurant.join(ratings, "restaurant_id", "left").join(counts, "restaurant_id", "left")
    return out.select("restaurant_id", "restaurant_name", *known, (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"), "avg_rating")


def cancellation_reasons(fact: DataFrame, dim_order_status: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Feedback topics and sentiments of cancelled and undelivered orders beside
    those of delivered ones, as counts and as shares of each status."""
    statuses = {"cancelled": "Cancelled", "not_delivered": "Not delivered", "delivered": "Delivered"}
    counts = fact.groupBy("order_status_id", "category_id", "feedback_sentiment").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(dim_order_status, "order_status_id").join(dim_category, "category_id").where(F.col("order_status").isin([*statuses.values()]))
    of_status = [F.sum(F.when(F.col("order_status") == s, F.col("n")).otherwise(0)).cast("long").alias(f"{k}_count") for k, s in statuses.items()]
    pairs = named.groupBy("category", "feedback_sentiment").agg(*of_status)
    # One row per topic and sentiment is left, so the totals are a small window.
    totals = {k: F.sum(f"{k}_count").over(Window.partitionBy()) for k in statuses}
    shares = [F.when(t > 0, F.col(f"{k}_count") / t).alias(f"{k}_share") for k, t in totals.items()]
    return pairs.select("category", "feedback_sentiment", *(f"{k}_count" for k in statuses), *shares)


def resend_amount_changes(good: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Orders that a later file sends with another amount than the file before.

    `good` has the staged good lines. Lines are the same order if all staged
    columns but the amount agree; the last line of a file counts for it.
    """
    same = [c for c in STAGED_COLUMNS if c not in ("amount", "order_id")]
    sent = good.groupBy(*same, "file_id").agg(F.max(F.struct("src_line", "ds", "order_id", "amount")).alias("sent"))
    sent = sent.join(drop_files.select("file_id", "landed_at"), "file_id")
    before = F.lag("sent").over(Window.partitionBy(*same).orderBy("sent.ds", "landed_at", "file_id"))
    changed = sent.withColumn("before", before).where(F.col("before.amount") != F.col("sent.amount"))
    return changed.select(
        "sent.order_id", "file_id", F.col("before.order_id").alias("old_order_id"), F.col("before.amount").alias("old_amount"),
        F.col("sent.amount").alias("new_amount"), F.col("before.ds").alias("old_ds"), F.col("sent.ds").alias("new_ds"),
    )
