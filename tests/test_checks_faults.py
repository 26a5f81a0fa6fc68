"""Each data-quality check passes on correct models and catches a planted
fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.operators import marts, quality, star
from tiffin.plans import jobs


@pytest.fixture(scope="module")
def m(spark):
    return jobs.models(spark, data_dir("sf0.001"))


def test_not_null_staged(m):
    assert all(r.null_count == 0 for r in quality.check_not_null_staged(m.stg_orders).collect())
    broken = m.stg_orders.withColumn("customer_id", F.when(F.col("amount") % 2 == 0, None).otherwise(F.col("customer_id")))
    counts = {r.column_name: r.null_count for r in quality.check_not_null_staged(broken).collect()}
    assert counts["customer_id"] > 0 and counts["order_id"] == 0


def test_duplicate_orders(m):
    assert quality.check_duplicate_orders(m.stg_orders).count() == 0
    undeduplicated = m.stg_orders.unionByName(m.stg_orders.limit(3))
    assert quality.check_duplicate_orders(undeduplicated).count() == 3


def test_accepted_modes_and_statuses(spark):
    typed = spark.createDataFrame(
        [("Cheque", " Lost "), (" cash", "delivered"), ("cheque", "Returned"), ("", "On Hold")], "mode string, Status string"
    )
    modes = {r.mode: r.line_count for r in quality.check_accepted_modes(typed).collect()}
    assert modes == {"Cheque": 2, "": 1}
    statuses = {r.order_status: r.line_count for r in quality.check_accepted_statuses(typed).collect()}
    assert statuses == {" Lost ": 1, "Returned": 1}


def test_rating_range_before_clamp(spark, m):
    assert quality.check_rating_range(m.fct_orders).count() == 0
    raw = spark.createDataFrame([("a", 7), ("b", 0), ("c", None), ("d", 3)], "order_id string, ratings int")
    assert sorted(r.order_id for r in quality.check_rating_range(raw).collect()) == ["a", "b"]
    assert {r.ratings: r.line_count for r in quality.check_raw_rating_range(raw).collect()} == {7: 1, 0: 1}


def test_amount_positive_and_items_in_feed(m):
    bad = quality.check_amount_positive(m.fct_orders).collect()
    assert all(r.amount <= 0 for r in bad)
    assert all(r["items"] == "" for r in quality.check_items_not_empty(m.stg_orders).collect())


def test_rows_preserved(m):
    assert quality.check_rows_preserved(m.stg_orders, m.classified).count() == 0
    dropped = m.classified.where(F.col("category") != "Unclassified")
    row = quality.check_rows_preserved(m.stg_orders, dropped).collect()
    assert len(row) == 1 and row[0].staging_rows > row[0].intermediate_rows


def test_no_fanout_with_duplicated_dimension_row(m):
    assert quality.check_no_fanout(m.fct_orders, m.classified).count() == 0
    dims = dict(m.dims)
    dims["dim_payment_mode"] = dims["dim_payment_mode"].unionByName(dims["dim_payment_mode"].where(F.col("mode") == "Cash"))
    fanned = star.fct_orders_by_lookup(m.classified, dims)
    row = quality.check_no_fanout(fanned, m.classified).collect()
    assert len(row) == 1 and row[0].fct_rows > row[0].source_rows


def test_lookup_fact_equals_computed_fact(m):
    a = star.fct_orders_by_lookup(m.classified, m.dims)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, m.fct_orders.collect()))


@pytest.mark.parametrize("listed", [1000, 0])
def test_fact_relationships_with_missing_dimension_row(m, monkeypatch, listed):
    monkeypatch.setattr(quality, "LISTED_ORPHANS", listed)
    assert quality.check_fact_relationships(m.fct_orders, m.dims).count() == 0
    dims = dict(m.dims)
    dims["dim_order_status"] = dims["dim_order_status"].where(F.col("order_status") != "Delivered")
    orphans = quality.check_fact_relationships(m.fct_orders, dims)
    delivered = m.classified.where(F.col("order_status") == "Delivered").count()
    assert orphans.where(F.col("column_name") == "order_status_id").count() == orphans.count() == delivered > 0


def test_duplicate_orders_are_found_by_id_and_content(m):
    narrow = m.orders_with("amount")
    assert narrow.columns == ["order_id", "amount"] and narrow.count() == m.stg_orders.count()
    assert quality.check_duplicate_orders(narrow).isEmpty()
    changed = narrow.union(narrow.limit(1).withColumn("amount", F.lit(-1)))
    assert [r.row_count for r in quality.check_duplicate_orders(changed).collect()] == [2]


def test_histogram_total(spark, m):
    hist = m.mart_ratings_distribution
    assert quality.check_histogram_total(hist, m.fct_orders).count() == 0
    short = hist.where(F.col("ratings") != 3)
    assert quality.check_histogram_total(short, m.fct_orders).count() == 1
    empty = hist.where(F.lit(False))
    row = quality.check_histogram_total(empty, m.fct_orders).collect()
    assert len(row) == 1 and row[0].histogram_total == 0


def test_top_feedback_checks(m):
    top = m.mart_feedback_top_app
    assert quality.check_max_per_sentiment(top).count() == 0
    assert quality.check_top_feedback_pairs_unique(top).count() == 0
    assert quality.check_top_feedback_pairs_unique(top.unionByName(top)).count() == top.count()
    assert quality.check_max_per_sentiment(top, n=2).count() >= 1


def test_top_k_limit(m):
    top2 = marts.mart_feedback_top_app(m.fct_orders, m.dim_category, k=2)
    counts = {r.feedback_sentiment: r["count"] for r in top2.groupBy("feedback_sentiment").count().collect()}
    assert counts and all(v <= 2 for v in counts.values())


def test_dimension_keys_unique(m):
    assert quality.check_dimension_keys_unique(m.dims).count() == 0
    dims = dict(m.dims)
    dims["dim_category"] = dims["dim_category"].unionByName(dims["dim_category"].limit(1))
    assert quality.check_dimension_keys_unique(dims).where(F.col("dimension") == "dim_category").count() == 2


def test_category_values(m):
    assert quality.check_category_values(m.classified).count() == 0
    bad = m.classified.withColumn("category", F.lit("Delivery"))
    rows = quality.check_category_values(bad).collect()
    assert [(r.column_name, r.value) for r in rows] == [("category", "Delivery")]


def test_mart_ranges_report_the_unrated_row(m):
    rows = {(r.model, r.column_name): r.failures for r in quality.check_mart_ranges(
        m.stg_orders, m.mart_ratings_distribution, m.mart_feedback_top_app, m.mart_order_feedback_detail).collect()}
    assert len(rows) == 5
    assert rows[("mart_ratings_distribution", "ratings")] == 1
    assert rows[("mart_ratings_distribution", "order_ratings")] == 1
    assert rows[("mart_order_feedback_detail", "ratings")] == 0


def test_mart_row_order(m):
    ratings = [r.ratings for r in m.mart_ratings_distribution.collect()]
    assert ratings[-1] is None and ratings[:-1] == sorted(ratings[:-1])
    top = m.mart_feedback_top_app.collect()
    sents = [r.feedback_sentiment for r in top]
    assert sents == sorted(sents)
    for s in set(sents):
        counts = [r.order_count for r in top if r.feedback_sentiment == s]
        assert counts == sorted(counts, reverse=True)
