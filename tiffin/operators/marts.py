"""The three published marts and their generalisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mart_ratings_distribution(fact: DataFrame) -> DataFrame:
    """Rating histogram over all orders: one row per ratings value (null is
    its own group, counted 0), ascending with null last."""
    return (
        fact.groupBy("ratings")
        .agg(F.count("ratings").alias("order_ratings"))
        .orderBy(F.asc_nulls_last("ratings"))
    )


def _with_category(fact: DataFrame, dim_category: DataFrame, how: str) -> DataFrame:
    # The category dimension holds the labels classification can produce, a
    # closed list of six, so broadcasting it is bounded by construction.
    return fact.join(F.broadcast(dim_category), "category_id", how)


def rank_top_k(counts: DataFrame, group_cols, k: int, count_col: str = "order_count", tie_col: str = "feedback") -> DataFrame:
    """Numbers rows within each group by count descending, ties by text
    ascending, and keeps ranks 1..k.  Spark plans the filter as a
    WindowGroupLimit, so each group keeps only k rows before the window."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc(count_col), F.asc(tie_col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def mart_feedback_top_app(fact: DataFrame, dim_category: DataFrame, category: str = "App & System", k: int = 5) -> DataFrame:
    """Most frequent feedback per sentiment within one category."""
    rows = _with_category(fact, dim_category.where(F.col("category") == category), "inner")
    counts = rows.groupBy("feedback_sentiment", "feedback").agg(F.count("order_id").alias("order_count"))
    ranked = rank_top_k(counts, ["feedback_sentiment"], k)
    return ranked.orderBy("feedback_sentiment", "rank").select("feedback_sentiment", "feedback", "order_count")


def mart_order_feedback_detail(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """One drill-down row per order: rating, sentiment, category, feedback, id."""
    rows = _with_category(fact, dim_category, "left")
    return rows.select("ratings", "feedback_sentiment", "category", "feedback", "order_id")


def top_feedback_by_category(detail: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent feedback per (category, sentiment), every category."""
    counts = detail.groupBy("category", "feedback_sentiment", "feedback").agg(F.count(F.lit(1)).alias("order_count"))
    ranked = rank_top_k(counts, ["category", "feedback_sentiment"], k)
    return ranked.select("category", "feedback_sentiment", F.col("rank").cast("int").alias("rank"), "feedback", "order_count")
