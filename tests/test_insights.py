"""Analyses on small hand-written orders with the expected rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiffin.operators import insights, marts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(n):
    return dt.date(2026, 8, 1) + dt.timedelta(days=n)


def test_repeat_customer_rate(spark):
    fact = spark.createDataFrame(
        [
            (1, "a", day(0), 4), (1, "a", day(40), 2), (1, "a", day(70), None),  # back after 30 days
            (1, "b", day(0), None), (1, "b", day(0), None),  # twice on one day
            (1, "c", day(0), None), (1, "c", day(31), None),  # a day too late
            (1, "", day(0), 3), (1, "", day(1), None),  # nobody
            (2, "", day(0), None),
        ],
        "restaurant_id long, customer_id string, order_date date, ratings int",
    )
    names = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "No orders")], "restaurant_id long, restaurant_name string")
    got = rows(insights.repeat_customer_rate(fact, names))
    assert got == [(1, "One", 3, 1, 1 / 3, 3.0), (2, "Two", 0, 0, None, None), (3, "No orders", 0, 0, None, None)]


def test_cancellation_reasons(spark):
    fact = spark.createDataFrame([(1, 1, "Negative"), (1, 1, "Negative"), (1, 2, "Positive"), (3, 2, "Positive"), (4, 1, "Positive")], "order_status_id int, category_id int, feedback_sentiment string")
    status = spark.createDataFrame([(1, "Cancelled"), (2, "Not delivered"), (3, "Delivered"), (4, "On Hold")], "order_status_id int, order_status string")
    topic = spark.createDataFrame([(1, "Pricing"), (2, "Overall")], "category_id int, category string")
    assert rows(insights.cancellation_reasons(fact, status, topic)) == [
        ("Overall", "Positive", 1, 0, 1, 1 / 3, None, 1.0), ("Pricing", "Negative", 2, 0, 0, 2 / 3, None, 0.0)
    ]


def test_resend_amount_changes(spark):
    order = {"customer_id": "c", "order_date": day(0), "order_time": None, "items": ["x"], "mode": "Cash", "restaurant": "r", "order_status": "Delivered", "ratings": None, "feedback": ""}
    lines = [(1, 2, day(1), 10), (1, 3, day(1), 11), (2, 2, day(2), 11), (3, 2, day(2), 12), (4, 2, day(3), 10)]
    good = spark.createDataFrame(lines, "file_id long, src_line long, ds date, amount int").withColumn("order_id", F.concat(F.lit("id"), "amount"))
    kinds = {"order_date": "date", "items": "array<string>", "ratings": "int"}
    good = good.withColumns({k: F.lit(v).cast(kinds.get(k, "string")) if k != "items" else F.array(F.lit("x")) for k, v in order.items()})
    # File 3 landed before file 2 on the same date.
    files = spark.createDataFrame([(1, dt.datetime(2026, 8, 2)), (2, dt.datetime(2026, 8, 3, 9)), (3, dt.datetime(2026, 8, 3, 8)), (4, dt.datetime(2026, 8, 4))], "file_id long, landed_at timestamp")
    assert rows(insights.resend_amount_changes(good, files)) == [
        ("id10", 4, "id11", 11, 10, day(2), day(3)), ("id11", 2, "id12", 12, 11, day(2), day(2)), ("id12", 3, "id11", 11, 12, day(1), day(2))
    ]


@pytest.fixture(scope="module")
def detail(spark):
    """Eight orders of three topics; one has a topic that no dimension row names."""
    fact = spark.createDataFrame(
        [
            ("o1", 1, 1, "Negative", "slow"), ("o2", 1, 2, "Negative", "slow"), ("o3", 1, None, "Negative", "cold"), ("o4", 1, 5, "Positive", "tasty"),
            ("o5", 2, 3, "Negative", "dear"), ("o6", 2, 4, "Positive", "cheap"), ("o7", 3, None, "Unclassified", ""), ("o8", 9, 3, "Unclassified", "hm"),
        ],
        "order_id string, category_id long, ratings int, feedback_sentiment string, feedback string",
    )
    topics = spark.createDataFrame([(1, "Food"), (2, "Price"), (3, "None")], "category_id long, category string")
    return marts.mart_order_feedback_detail(fact, topics)


def test_order_detail_keeps_orders_without_a_topic(detail):
    assert detail.columns == ["ratings", "feedback_sentiment", "category", "feedback", "order_id"]
    assert {r.order_id: r.category for r in detail.collect()} == {**dict.fromkeys(["o1", "o2", "o3", "o4"], "Food"), "o5": "Price", "o6": "Price", "o7": "None", "o8": None}


def test_category_summary(detail):
    assert rows(insights.category_summary(detail)) == [("Food", 4, 3, 8 / 3), ("None", 1, 0, None), ("Price", 2, 2, 3.5), (None, 1, 1, 3.0)]


def test_rating_share_counts_unrated_orders(detail):
    assert rows(insights.rating_share(detail)) == [(1, 1, 0.125), (2, 1, 0.125), (3, 2, 0.25), (4, 1, 0.125), (5, 1, 0.125), (None, 2, 0.25)]


def test_category_sentiment_split(detail):
    assert rows(insights.category_sentiment_split(detail)) == [("Food", 3, 1, 0), ("None", 0, 0, 1), ("Price", 1, 1, 0), (None, 0, 0, 1)]


def test_priority_issues_come_from_the_worst_topic(detail):
    assert rows(insights.priority_issues(detail)) == [("Food", 1, "slow", 2, 2, 1.5, 1.0), ("Food", 2, "cold", 1, 0, None, None)]
    tied = detail.where("order_id in ('o1', 'o5')")
    assert [r.category for r in insights.priority_issues(tied).collect()] == ["Food"]


def test_rating_gain_if_fixed(detail):
    now = 18 / 6  # and 4.5 is the mean rating of positive feedback
    assert rows(insights.rating_gain_if_fixed(detail)) == [("Food", "slow", 2, 1.5, now, 4.0), ("Price", "dear", 1, 3.0, now, 3.25)]
    without = insights.rating_gain_if_fixed(detail.where("feedback_sentiment = 'Negative'"))
    assert {r.rating_if_fixed for r in without.collect()} == {None}
