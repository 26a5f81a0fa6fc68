"""Cleaning rules on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiffin.functions import cleaning, keys, lexicon
from tiffin.sources.headers import require_columns
import pytest


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, fn, values, type_="string"):
    return [r[0] for r in one_col(spark, values, type_).select(fn(F.col("v"))).collect()]


def test_parse_date_formats(spark):
    got = apply(spark, cleaning.parse_date, ["2023-11-10", "10/11/2023", "20231110", "10 Nov 2023", "2023-11-10 08:00:00"])
    assert got == [dt.date(2023, 11, 10)] * 5


def test_parse_date_month_first_fallback_and_invalid(spark):
    assert apply(spark, cleaning.parse_date, ["11/25/2023", "31/02/2023", "x", "", "2026-13-01", "unknown"]) == [
        dt.date(2023, 11, 25), None, None, None, None, None,
    ]


def test_parse_time(spark):
    assert apply(spark, cleaning.parse_time, ["8.31.21", "08:31:21", "25.00.00", "8.31", "12:61:00", ""]) == [
        "08:31:21", "08:31:21", None, None, None, None,
    ]


def test_clean_items(spark):
    got = apply(spark, cleaning.clean_items, ["PiZza:Marga?ritA:", "Burger:Fries 2", "Café:Tea:tea", "1 2", "::?", "", None])
    assert got == [["pizza", "margarita"], ["burger", "fries "], ["caf", "tea", "tea"], [" "], [], [], []]


def test_normalize_mode(spark):
    assert apply(spark, cleaning.normalize_mode, ["cASH", "Cash ", " cash", "ONLINE", ""]) == ["Cash", "Cash", "Cash", "Online", ""]


def test_normalize_status(spark):
    assert apply(spark, cleaning.normalize_status, [" ON HOLD ", "Not Delivered", " Lost ", "delivered"]) == [
        "On Hold", "Not delivered", " Lost ", "Delivered",
    ]


def test_clamp_rating_keeps_null(spark):
    assert apply(spark, cleaning.clamp_rating, [-1, 0, 3, 7, None], "int") == [1, 1, 3, 5, None]


def test_truncated_int(spark):
    got = apply(spark, cleaning.truncated_int, ["4.0", "350", "-2.7", "NA", "", None, "abc", "1e30", "2.9"])
    assert got == [4, 350, -2, None, None, None, None, None, 2]


def test_missing_to_empty(spark):
    got = apply(spark, cleaning.missing_to_empty, ["NA", "N/A", "null", "NaN", "None", "", None, "na", " x "])
    assert got == ["", "", "", "", "", "", "", "na", " x "]


def test_surrogate_key_of_cash(spark):
    assert apply(spark, keys.surrogate_key, ["Cash"]) == [29751743930500218]


def test_lexicon_exact_match(spark):
    vals = ["Coupon applied", "late delivery", "", "Nice ", None]
    assert apply(spark, lexicon.feedback_category, vals) == ["App & System"] + ["Unclassified"] * 4
    assert apply(spark, lexicon.feedback_sentiment, vals) == ["Negative"] + ["Unclassified"] * 4


def _staged_row(spark, **over):
    row = dict(customer_id="C1", order_date=dt.date(2026, 8, 1), order_time="08:00:00", amount=100, items=["tea"],
               restaurant="R", mode="Cash", order_status="Delivered", ratings=3, feedback="Nice")
    row.update(over)
    schema = ("customer_id string, order_date date, order_time string, amount int, items array<string>, restaurant string, "
              "mode string, order_status string, ratings int, feedback string")
    return spark.createDataFrame([tuple(row[k] for k in row)], schema)


def test_content_id_with_null_rating(spark):
    df = _staged_row(spark, ratings=None)
    full, short = df.select(keys.content_order_id(), keys.short_order_id()).first()
    assert len(full) == 32 and full == full.upper()
    assert short is None


def test_content_id_is_injective_across_field_boundaries(spark):
    a = _staged_row(spark, customer_id="C1", restaurant="AB", mode="Cash")
    b = _staged_row(spark, customer_id="C1A", restaurant="B", mode="Cash")
    ida = a.select(keys.content_order_id()).first()[0]
    idb = b.select(keys.content_order_id()).first()[0]
    assert ida != idb


def test_require_columns():
    require_columns(["﻿Customer_id", "date", "time", "order_id", "items", "amount", "mode", "restaurnt", "Status", "ratings",
                     "feedback", "promo_code"])
    with pytest.raises(ValueError, match="Customer_id"):
        require_columns(["customer_id", "date", "time", "order_id", "items", "amount", "mode", "restaurnt", "Status", "ratings", "feedback"])
    with pytest.raises(ValueError, match="ratings"):
        require_columns(["Customer_id", "date", "time", "order_id", "items", "amount", "mode", "restaurnt", "Status", "feedback"])


def test_numbers_with_a_type_suffix_are_unreadable(spark):
    from tiffin.functions.cleaning import truncated_int

    texts = ["350d", "12f", "350.0", " 7 ", "1e2", "-3.9", ".5", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(truncated_int(F.col("t"))).collect()] == [None, None, 350, 7, 100, -3, 0, None, None]
