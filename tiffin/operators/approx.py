"""Estimates with stated error bounds, computed with mergeable sketches so
that no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_customers_by_restaurant(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Order count and distinct customers per restaurant.

    Orders are first counted per (restaurant, customer), which also splits a
    dominant restaurant over many tasks; the pairs are then counted per
    restaurant. The count is exact, whatever the restaurant's size.
    """
    pairs = fact.groupBy("restaurant_id", "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    out = pairs.groupBy("restaurant_id").agg(
        F.sum("orders").cast("long").alias("order_count"), F.count("customer_id").alias("approx_customers")
    )
    return out.join(dim_restaurant, "restaurant_id").select("restaurant_name", "order_count", "approx_customers")


def amount_quantiles(fact: DataFrame, dim_restaurant: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per restaurant.

    Greenwald-Khanna summaries with rank error at most n / `accuracy` are
    merged across tasks; the value returned for quantile q is an amount
    whose rank is within that error of ceil(q n).
    """
    g = fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    out = g.join(dim_restaurant, "restaurant_id")
    return out.select(
        "restaurant_name",
        "order_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def feedback_heavy_hitters(stg: DataFrame, support: float = 0.001, tolerance: float = 0.0005) -> DataFrame:
    """Feedback texts on at least `support` of staged orders.

    A frequent-items sketch (Karp, Schenker and Papadimitriou) proposes at
    most 1 / s candidates, every text above s among them; the candidates
    are then counted exactly in a second pass.  Texts are kept from the
    midpoint between the two bounds, so every text at `support` is reported
    and none below `support - tolerance`.
    """
    fb = stg.select("feedback")
    cands = fb.freqItems(["feedback"], support - tolerance / 2).select(
        F.explode("feedback_freqItems").alias("feedback")
    )
    # At most 1 / (support - tolerance / 2) candidate texts: a bounded broadcast.
    counts = fb.join(F.broadcast(cands), "feedback", "left_semi").groupBy("feedback").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    n = fb.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= (support - tolerance / 2) * n)
