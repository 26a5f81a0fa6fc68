"""Orders are dealt to tasks by their id, once for all the steps that need it."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.operators import deliveries, staging
from tiffin.plans import jobs, merge
from tiffin.plans.models import StoredModels
from tiffin.sources import lines, tables


@pytest.fixture
def models(spark):
    return jobs.models(spark, data_dir("sf0.001"))


def keys(df):
    """The columns by which each shuffle of a query deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", k) for k in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]


def test_merged_orders_are_dealt_by_id(models):
    dates = [r.ds for r in models.drop_files.select("ds").distinct().collect()]
    assert keys(merge.staged_for_dates(models.drop_files, models.order_drops, dates)) == [["order_id"]]


def test_versions_of_an_order_meet_in_one_shuffle(models):
    assert keys(deliveries.current_orders(staging.good_lines(models.staged_lines), models.drop_files)) == [["_order"]]


def test_order_numbers_are_dealt_once(spark, models):
    good = staging.good_lines(models.staged_lines).withColumn("order_no", F.col("order_id"))
    found = keys(deliveries.fct_deliveries(good, models.stg_orders, tables.deliveries(spark, data_dir("sf0.001"))))
    assert ["_order", "order_no"] not in found


def test_staged_orders_are_dealt_by_id(models):
    assert keys(models.stg_orders) == [["order_id"]]


@pytest.mark.parametrize("job", [
    "cancellation_reasons",
    "rating_gain_if_fixed",
    "category_sentiment_split",
    "category_summary",
    "check_max_per_sentiment",
    "check_no_fanout",
    "check_not_null_staged",
    "check_rows_preserved",
    "check_top_feedback_pairs_unique",
    "classify_feedback",
    "classify_feedback_with_lexicon",
    "daily_order_trend",
])
def test_more_lines_go_to_more_tasks(spark, monkeypatch, job):
    root = data_dir("sf0.001")
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    tasks = -(-tables.order_drops(spark, root).count() // 100)
    plan = getattr(jobs, job)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", plan)} == {tasks}


def test_stored_orders_come_from_more_tasks(models, monkeypatch, tmp_path):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 500)
    stored = StoredModels(models.drop_files, models.order_drops, str(tmp_path)).classified
    assert len(stored.inputFiles()) == -(-models.order_drops.count() // 500)


def test_delivered_orders_are_joined_by_short_ids(spark):
    plan = jobs.late_delivery_complaints(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("unhex(order_id#") >= 2
