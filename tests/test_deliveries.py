"""Deliveries of orders on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiffin.operators import deliveries


def at(minute, second=0):
    return dt.datetime(2026, 8, 1, 12, minute, second)


def test_deliveries_follow_an_order_through_its_versions(spark):
    # One order, sent twice with different amounts and numbers; the other has an empty number.
    sent = [(1, 2, dt.date(2026, 8, 1), "c1", 10, " N1 "), (2, 2, dt.date(2026, 8, 2), "c1", 12, "N2"), (1, 3, dt.date(2026, 8, 1), "c2", 5, " ")]
    good = spark.createDataFrame(sent, "file_id long, src_line long, ds date, customer_id string, amount int, order_no string").select(
        "*", F.concat_ws("-", "customer_id", "amount").alias("order_id"), F.lit(dt.date(2026, 8, 1)).alias("order_date"), F.lit("12:00").alias("order_time"),
        F.array(F.lit("soup")).alias("items"), F.lit("Cash").alias("mode"), F.lit("r").alias("restaurant"), F.lit("Delivered").alias("order_status"),
        F.lit(None).cast("int").alias("ratings"), F.lit("").alias("feedback"),
    )
    files = spark.createDataFrame([(1, at(0)), (2, at(1))], "file_id long, landed_at timestamp_ntz")
    current = deliveries.current_orders(good, files)
    found = current.select("order_id", "amount", "amount_count", F.datediff("last_ds", "first_ds").alias("days"))
    assert sorted(map(tuple, found.collect())) == [("c1-12", 12, 2, 1), ("c2-5", 5, 1, 0)]

    tried = spark.createDataFrame(
        [(1, "N2", 2, " North ", at(50), at(9, 59)), (2, "N1", 1, " ", at(10), at(20)), (3, "n1", 1, "South", at(1), at(2)), (4, "", 1, "South", at(1), at(2)), (5, None, 1, "South", at(1), at(2))],
        "delivery_id long, order_no string, attempt int, area string, promised_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    # One second early is a minute early, rounded down.
    assert list(map(tuple, deliveries.fct_deliveries(good, current, tried).collect())) == [("c1-12", 2, "north", at(10), at(9, 59), -1)]


def test_share_of_complaints_from_each_delay_on(spark):
    fact = spark.createDataFrame([("a", -1), ("b", 5), ("c", 5), ("d", 9), ("e", None)], "order_id string, minutes_late long")
    labels = spark.createDataFrame(
        [("a", 5, "Overall", "Positive"), ("b", None, "Platform(Logistics)", "Negative"), ("c", 3, "Platform(Logistics)", "Positive"), ("d", 1, "Platform(Logistics)", "Negative"), ("e", 1, "Overall", "Negative")],
        "order_id string, ratings int, category string, feedback_sentiment string",
    )
    got = sorted(map(tuple, deliveries.late_delivery_complaints(fact, labels).collect()))
    assert got == [(-1, 1, 0, 0, 5, 2 / 4), (5, 2, 1, 0.5, 3, 2 / 3), (9, 1, 1, 1, 1, 1)]
