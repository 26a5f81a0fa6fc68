"""Incremental upsert of staged orders into a stored staged table.

The stored table is partitioned by `first_ds`, a drop date whose lines produce
the row. Merging dates inserts the staged rows whose content id isn't stored
for the same or an earlier date, and leaves stored rows untouched. An older
drop that arrives late thus adds a row with the earlier date, and reading takes
the earliest. Merged files are recorded in `_merged/`: a restart resumes at the
first unmerged date, and a date that gains a file is merged again, which adds
only what is new.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import staging
from tiffin.plans.publish import write_table
from tiffin.schema import STAGED_COLUMNS
from tiffin.sources.ingest import date_groups, new_files, read_or_none
from tiffin.sources.lines import accepted_rows, type_lines


def staged_for_dates(drop_files: DataFrame, order_drops: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Staged orders of the dates' lines, each with the earliest of the dates."""
    files = drop_files.where(F.col("ds").isin(list(dates)))
    rows = order_drops.where(F.col("ds").isin(list(dates)))
    good = staging.good_lines(staging.stage_lines(type_lines(accepted_rows(rows, files))))
    # Dealt by id, rows are grouped and then compared with the stored ids without another shuffle.
    return good.repartition("order_id").groupBy(*STAGED_COLUMNS).agg(F.min("ds").alias("first_ds"))


def earliest(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """Each stored order once, with its earliest date. Only orders that late drops
    stored again are grouped; their ids are kept in `folder`, so that Spark knows how few they are."""
    write_table(stored.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id"), folder)
    again = spark.read.parquet(folder)
    grouped = stored.join(again, "order_id", "left_semi").groupBy(*STAGED_COLUMNS).agg(F.min("first_ds").alias("first_ds"))
    return stored.join(again, "order_id", "left_anti").select(*STAGED_COLUMNS, "first_ds").union(grouped)


def merge_dates(spark: SparkSession, drop_files: DataFrame, order_drops: DataFrame, table: str, dates: Sequence[dt.date]) -> None:
    """Inserts the dates' staged rows that the table lacks."""
    new = staged_for_dates(drop_files, order_drops, dates)
    stored = read_or_none(spark, table)
    if stored is not None:
        known = stored.where(F.col("first_ds") <= max(dates)).select(F.col("order_id").alias("known_id"), F.col("first_ds").alias("known_ds"))
        new = new.join(known, (F.col("order_id") == F.col("known_id")) & (F.col("known_ds") <= F.col("first_ds")), "left_anti")
    new.select(*STAGED_COLUMNS, "first_ds").write.mode("append").partitionBy("first_ds").parquet(table)


def merge_staged_orders(
    spark: SparkSession, drop_files: DataFrame, order_drops: DataFrame, warehouse: str, dates_per_job: int = 16
) -> DataFrame:
    """Merges every date with unmerged files in ascending order, some dates at a
    time, and returns the stored staged table."""
    warehouse = warehouse.rstrip("/")
    table, log = f"{warehouse}/stg_orders", f"{warehouse}/_merged"
    for group in date_groups(new_files(spark, drop_files, log), dates_per_job):
        files = drop_files.where(F.col("ds").isin(group)).select("file_id", "ds")
        merge_dates(spark, drop_files, order_drops, table, group)
        files.write.mode("append").parquet(log)
    stored = read_or_none(spark, table)
    if stored is None:
        return spark.createDataFrame([], staging_schema_with_first_ds())
    return earliest(spark, stored, f"{warehouse}/_again/{uuid.uuid4().hex}")


def staging_schema_with_first_ds() -> str:
    return (
        "customer_id string, order_date date, order_time string, order_id string, items array<string>, "
        "mode string, restaurant string, amount int, order_status string, ratings int, feedback string, first_ds date"
    )
