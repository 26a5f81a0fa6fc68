"""Runnable jobs: each takes a session and the folder holding the landed
tables (`drop_files`, `order_drops`, `feedback_lexicon`, `feedback_labels`)
and returns the job's result as a DataFrame.

Jobs that store results write under a fresh folder of the session's shared
checkpoint folder (`spark.checkpoint.dir`) and return what they stored,
read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.keys import packed_ids, text_ids
from tiffin.operators import approx, classify, declared, deliveries, insights, marts, quality, staging
from tiffin.plans import published
from tiffin.plans.models import Models
from tiffin.plans.refresh import model_row_counts, publish_star, refresh_models as _refresh
from tiffin.schema import STAGED_COLUMNS
from tiffin.session import run_dir
from tiffin.sources import headers, lines, tables


def models(spark: SparkSession, root: str) -> Models:
    return Models(tables.drop_files(spark, root), tables.order_drops(spark, root))


# --- the ten models -------------------------------------------------------


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_orders


def classify_feedback(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).classified


def dim_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_restaurant


def dim_order_status(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_order_status


def dim_payment_mode(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_payment_mode


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_category


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The fact is stored together with the four dimensions, all built from
    one stored copy of the classified orders; the stored fact is returned."""
    published = publish_star(tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "fct_orders"))
    return published["fct_orders"][0]


def mart_ratings_distribution(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_ratings_distribution


def mart_feedback_top_app(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_feedback_top_app


def mart_order_feedback_detail(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_order_feedback_detail


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    published = _refresh(tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "refresh_models"))
    return model_row_counts(spark, published)


def query_marts(spark: SparkSession, root: str, statement: str = published.TOP_APP) -> DataFrame:
    """Publishes all models, then answers the statement as a later session would."""
    folder = run_dir(spark, "query_marts")
    published.publish_models(tables.drop_files(spark, root), tables.order_drops(spark, root), folder)
    return published.query_marts(spark, folder, statement)


# --- landing and staging diagnostics --------------------------------------


def validate_drop_headers(spark: SparkSession, root: str) -> DataFrame:
    return headers.validate_headers(tables.drop_files(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines with their reasons, written to a quarantine table and read
    back."""
    from tiffin.plans.publish import write_table

    path = f"{run_dir(spark, 'quarantine_bad_rows')}/quarantine"
    write_table(models(spark, root).quarantine, path)
    return spark.read.parquet(path)


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return staging.loaded_row_counts(m.drop_files, m.accepted_rows)


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return staging.raw_column_profile(lines.distinct_lines(models(spark, root).accepted_rows))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return staging.late_arrivals(models(spark, root).staged_lines)


def duplicate_resends(spark: SparkSession, root: str) -> DataFrame:
    return staging.duplicate_resends(models(spark, root).staged_lines)


def drop_file_summary(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return staging.drop_file_summary(m.drop_files, m.order_drops, m.quarantine)


def order_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return staging.order_id_collisions(models(spark, root).stg_orders)


# --- data-quality checks ---------------------------------------------------


def check_not_null_staged(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null_staged(models(spark, root).stg_orders)


def check_accepted_modes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_modes(models(spark, root).typed_lines)


def check_accepted_statuses(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_statuses(models(spark, root).typed_lines)


def check_amount_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_amount_positive(models(spark, root).fct_orders)


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rating_range(models(spark, root).fct_orders)


def check_raw_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_raw_rating_range(models(spark, root).typed_lines)


def check_items_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_items_not_empty(models(spark, root).orders_with("items"))


def check_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    # A second hash of the content tells apart different orders that share an id.
    content = F.xxhash64(*(c for c in STAGED_COLUMNS if c != "order_id")).alias("content")
    return quality.check_duplicate_orders(models(spark, root).orders_with(content))


def check_rows_preserved(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.check_rows_preserved(m.stg_orders, m.classified)


def check_no_fanout(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.check_no_fanout(m.fct_orders, m.classified)


def check_histogram_total(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.check_histogram_total(m.mart_ratings_distribution, m.fct_orders)


def check_max_per_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_max_per_sentiment(models(spark, root).mart_feedback_top_app)


def check_top_feedback_pairs_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_top_feedback_pairs_unique(models(spark, root).mart_feedback_top_app)


def check_fact_relationships(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.check_fact_relationships(m.fct_orders, m.dims)


def check_dimension_keys_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_dimension_keys_unique(models(spark, root).dims)


def check_category_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_category_values(models(spark, root).classified)


def check_mart_ranges(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return quality.check_mart_ranges(m.stg_orders, m.mart_ratings_distribution, m.mart_feedback_top_app, m.mart_order_feedback_detail)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Builds and publishes all models, then runs every data test on them."""
    built = published.publish_models(tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "quality_report"))
    return declared.quality_report(built)


# --- analyses --------------------------------------------------------------


def top_feedback_by_category(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_feedback_by_category(models(spark, root).mart_order_feedback_detail)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_summary(models(spark, root).mart_order_feedback_detail)


def rating_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.rating_share(models(spark, root).mart_order_feedback_detail)


def category_sentiment_split(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_sentiment_split(models(spark, root).mart_order_feedback_detail)


def priority_issues(spark: SparkSession, root: str) -> DataFrame:
    return insights.priority_issues(models(spark, root).mart_order_feedback_detail)


def rating_gain_if_fixed(spark: SparkSession, root: str) -> DataFrame:
    return insights.rating_gain_if_fixed(models(spark, root).mart_order_feedback_detail)


def low_rating_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return insights.low_rating_share_by_category(models(spark, root).mart_order_feedback_detail)


def classify_feedback_with_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_with_lexicon(models(spark, root).stg_orders, tables.feedback_lexicon(spark, root))


def unmatched_feedback(spark: SparkSession, root: str) -> DataFrame:
    return classify.unmatched_feedback(models(spark, root).classified)


def lexicon_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return classify.lexicon_conflicts(tables.feedback_lexicon(spark, root))


def restaurant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.restaurant_scorecard(m.fct_orders, m.dim_restaurant)


def restaurant_top_complaints(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.restaurant_top_complaints(m.fct_orders, m.dim_restaurant)


def daily_order_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.daily_order_trend(models(spark, root).fct_orders)


def payment_mode_summary(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.payment_mode_summary(m.fct_orders, m.dim_payment_mode)


def status_by_category(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.status_by_category(m.fct_orders, m.dim_order_status, m.dim_category)


def item_counts(spark: SparkSession, root: str) -> DataFrame:
    return insights.item_counts(models(spark, root).orders_with("items"))


def item_rating_impact(spark: SparkSession, root: str) -> DataFrame:
    return insights.item_rating_impact(models(spark, root).classified)


def hourly_order_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.hourly_order_profile(models(spark, root).fct_orders)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_activity(models(spark, root).fct_orders)


def restaurant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.restaurant_name_variants(m.dim_restaurant, m.fct_orders)


def restaurant_weekly_rating(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.restaurant_weekly_rating(m.fct_orders, m.dim_restaurant)


def weekly_category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.weekly_category_sentiment(m.fct_orders, m.dim_category)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.repeat_customer_rate(m.fct_orders, m.dim_restaurant)


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.cancellation_reasons(m.fct_orders, m.dim_order_status, m.dim_category)


def resend_amount_changes(spark: SparkSession, root: str) -> DataFrame:
    good = staging.good_lines(models(spark, root).staged_lines)
    return insights.resend_amount_changes(good, tables.drop_files(spark, root))


# --- deliveries -----------------------------------------------------------


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return text_ids(deliveries.current_orders(packed_ids(staging.good_lines(m.staged_lines)), m.drop_files))


def _deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored delivery fact, and the latest version of each order."""
    from tiffin.plans.publish import write_table

    m, folder = models(spark, root), run_dir(spark, "fct_deliveries")
    write_table(current_orders(spark, root), f"{folder}/current_orders")
    current = spark.read.parquet(f"{folder}/current_orders")
    numbered = lines.type_lines(m.accepted_rows.withColumn("order_no", F.col("order_id")), keep=(*lines.LINE_KEY, "order_no"))
    good = staging.good_lines(staging.stage_lines(numbered, (*staging.LINEAGE, "order_no")))
    fact = deliveries.fct_deliveries(good, packed_ids(current), tables.deliveries(spark, root))
    write_table(text_ids(fact), f"{folder}/fct_deliveries")
    return spark.read.parquet(f"{folder}/fct_deliveries"), current


def fct_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _deliveries(spark, root)[0]


def area_scorecard(spark: SparkSession, root: str) -> DataFrame:
    fact, current = _deliveries(spark, root)
    return deliveries.area_scorecard(packed_ids(fact), packed_ids(classify.classify_feedback(current)))


def late_delivery_complaints(spark: SparkSession, root: str) -> DataFrame:
    fact, current = _deliveries(spark, root)
    return deliveries.late_delivery_complaints(packed_ids(fact), packed_ids(classify.classify_feedback(current)))


# --- estimates ----------------------------------------------------------------


def approx_distinct_customers_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return approx.distinct_customers_by_restaurant(m.fct_orders, m.dim_restaurant)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return approx.amount_quantiles(m.fct_orders, m.dim_restaurant)


def approx_feedback_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return approx.feedback_heavy_hitters(models(spark, root).orders_with("feedback"))


# --- ingest -------------------------------------------------------------------


def daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the latest drop date into a fresh warehouse and returns the
    replaced raw table; the number of rows loaded is logged."""
    from tiffin.sources.ingest import daily_ingest as ingest

    raw, loaded = ingest(spark, tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "daily_ingest"))
    logging.getLogger(__name__).info("daily_ingest loaded %d rows", loaded)
    return raw


def backfill_ingest(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.sources.ingest import backfill_ingest as backfill

    return backfill(spark, tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "backfill_ingest"))


def merge_staged_orders(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.plans.merge import merge_staged_orders as merge

    return merge(spark, tables.drop_files(spark, root), tables.order_drops(spark, root), run_dir(spark, "merge_staged_orders"))


# --- learned classification --------------------------------------------------


def feedback_topic_classifier(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators.topics import feedback_topic_classifier as classify_topics

    return classify_topics(models(spark, root).classified, tables.feedback_labels(spark, root))


def mixed_feedback_topics(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators.sentences import mixed_feedback_topics as by_sentence

    return by_sentence(models(spark, root).classified, tables.feedback_labels(spark, root))


def comment_topics(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators.comments import comment_topics as find_topics

    return find_topics(tables.survey_comments(spark, root))


def expected_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The orders are stored first, since they are read twice."""
    from tiffin.operators import ratings
    from tiffin.plans.publish import write_table

    folder = run_dir(spark, "expected_ratings")
    write_table(ratings.rating_facts(models(spark, root).classified), folder)
    return ratings.expected_ratings(spark.read.parquet(folder))
