"""Readers for the landed input tables.

The landing zone holds one Parquet table per name under a root folder:
`order_drops` (one row per landed CSV line), `drop_files` (one row per
landed file with its header), `feedback_lexicon`, `feedback_labels`,
`deliveries` (one row per attempt of a rider) and `survey_comments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_DROPS = "order_drops"
DROP_FILES = "drop_files"
FEEDBACK_LEXICON = "feedback_lexicon"
FEEDBACK_LABELS = "feedback_labels"
DELIVERIES = "deliveries"
SURVEY_COMMENTS = "survey_comments"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one input table; Catalyst prunes its columns and pushes filters
    into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def order_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_DROPS)


def drop_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DROP_FILES)


def feedback_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEEDBACK_LEXICON)


def feedback_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEEDBACK_LABELS)


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELIVERIES)


def survey_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SURVEY_COMMENTS)
