"""Staging: rename, clean, type, re-key by content and deduplicate orders.

`stage_lines` cleans every typed raw line and records why it cannot be
staged; good lines become staged orders and bad ones go to quarantine, so
one pass over the raw data serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import (
    clamp_rating,
    clean_items,
    in_domain,
    is_decimal,
    is_missing,
    normalize_mode,
    normalize_status,
    parse_date,
    parse_time,
    trim_spaces,
)
from tiffin.functions.keys import content_order_id, short_order_id
from tiffin.schema import ORDER_STATUSES, PAYMENT_MODES, REQUIRED_COLUMNS, STAGED_COLUMNS
from tiffin.sources.lines import dealt

LINEAGE = ("file_id", "src_line", "ds")


def clean_columns(typed: DataFrame, carry=LINEAGE) -> DataFrame:
    """Typed raw rows renamed and cleaned into staged columns (no id yet).

    Unparseable dates and times become null here; `reasons` says why.
    """
    item_text = F.element_at(F.col("items"), 1)
    return typed.select(
        *carry,
        trim_spaces(F.col("Customer_id")).alias("customer_id"),
        parse_date(F.col("date")).alias("order_date"),
        parse_time(F.col("time")).alias("order_time"),
        clean_items(item_text).alias("items"),
        normalize_mode(F.col("mode")).alias("mode"),
        trim_spaces(F.col("restaurnt")).alias("restaurant"),
        F.col("amount"),
        normalize_status(F.col("Status")).alias("order_status"),
        clamp_rating(F.col("ratings")).alias("ratings"),
        trim_spaces(F.col("feedback")).alias("feedback"),
    )


def with_reasons(cleaned: DataFrame) -> DataFrame:
    """Adds `reasons`: the failing checks among date, time, mode and status,
    in that order (empty for a good line)."""
    return cleaned.withColumn(
        "reasons",
        F.array_compact(
            F.array(
                F.when(F.col("order_date").isNull(), F.lit("date")),
                F.when(F.col("order_time").isNull(), F.lit("time")),
                F.when(~in_domain(F.col("mode"), PAYMENT_MODES), F.lit("mode")),
                F.when(~in_domain(F.col("order_status"), ORDER_STATUSES), F.lit("status")),
            )
        ),
    )


def stage_lines(typed: DataFrame, carry=LINEAGE) -> DataFrame:
    """Every typed line cleaned, with `reasons` and its content `order_id`.

    The id is only meaningful for good lines (empty `reasons`).
    """
    staged = with_reasons(clean_columns(typed, carry))
    return staged.select(*carry, *[content_order_id().alias("order_id") if c == "order_id" else c for c in STAGED_COLUMNS], "reasons")


def good_lines(staged_lines: DataFrame) -> DataFrame:
    return staged_lines.where(F.size("reasons") == 0)


def bad_lines(staged_lines: DataFrame) -> DataFrame:
    return staged_lines.where(F.size("reasons") > 0)


def quarantine(staged_lines: DataFrame) -> DataFrame:
    """One row per bad line: file_id, src_line, ds, reasons.

    Only the (few) bad rows are deduplicated by line, so the shuffle is
    proportional to the quarantine, not to the raw data.
    """
    return bad_lines(staged_lines).select("file_id", "src_line", "ds", "reasons").dropDuplicates(["file_id", "src_line"])


def dedup_orders(good: DataFrame, *columns: str | Column, tasks: int | None = None) -> DataFrame:
    """Identical staged rows collapse to one.

    The id stands for all other columns, so a reader that names the few it needs
    gets the same rows, and nothing else is shuffled.

    All columns are grouping keys, so Spark plans hash aggregates and no sort.
    Rows are dealt by id first: most are different, and to look for copies in
    the tasks that read the lines would keep nearly all their rows in memory.
    Copies stream through one task, which keeps one of them. A task holds all its
    different rows in memory, so `tasks` should grow with the lines; without it,
    the session's number of shuffle partitions holds.
    """
    rows = good.select(*(("order_id", *columns) if columns else STAGED_COLUMNS))
    return dealt(rows, "order_id", tasks).distinct()


def stg_orders(staged_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Staged orders: every good line, cleaned, re-keyed and deduplicated."""
    return dedup_orders(good_lines(staged_lines), tasks=tasks)


def raw_column_profile(lines: DataFrame) -> DataFrame:
    """Per drop date and raw column: lines, missing and unreadable values, and
    different texts.

    Columns become rows, and equal values of a date are counted together first, so
    all columns share one shuffle and each different text is judged once.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in REQUIRED_COLUMNS))
    counted = lines.select("ds", F.explode(values).alias("v")).groupBy("ds", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    name, value = F.col("column_name"), F.col("value")
    readable = (
        F.when(name == "date", parse_date(value).isNotNull())
        .when(name == "time", parse_time(value).isNotNull())
        .when(name == "mode", in_domain(normalize_mode(value), PAYMENT_MODES))
        .when(name == "Status", in_domain(normalize_status(value), ORDER_STATUSES))
        .when(name.isin("amount", "ratings"), is_decimal(value))
        .otherwise(True)
    )
    judged = counted.withColumns({"missing": is_missing(value), "readable": readable})
    return judged.groupBy("ds", "column_name").agg(
        F.sum("n").alias("line_count"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing_count"),
        F.sum(F.when(~F.col("missing") & ~F.col("readable"), F.col("n")).otherwise(0)).alias("unreadable_count"),
        F.count_if(~F.col("missing")).alias("distinct_count"),
    )


def late_arrivals(staged_lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Lines whose parsed order date is at least `min_days` before the drop
    date that delivered them."""
    late = staged_lines.where(F.col("order_date").isNotNull()).select(
        "file_id", "src_line", "ds", "order_date", F.datediff("ds", "order_date").alias("days_late")
    )
    return late.where(F.col("days_late") >= min_days).dropDuplicates(["file_id", "src_line"])


def duplicate_resends(staged_lines: DataFrame) -> DataFrame:
    """Orders produced by two or more distinct lines, with their spread.

    Lines are counted distinct per order with a two-level aggregation: first
    per (order, line), which collapses transfer repeats map-side, then per
    order.
    """
    per_line = good_lines(staged_lines).groupBy("order_id", "file_id", "src_line").agg(F.min("ds").alias("ds"))
    per_file = per_line.groupBy("order_id", "file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )
    out = per_file.groupBy("order_id").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
    )
    return out.where(F.col("line_count") >= 2)


def order_id_collisions(stg: DataFrame, digits: int = 5) -> DataFrame:
    """Where the legacy five-digit id would merge distinct staged orders:
    each non-null short id shared by two or more rows, with the row count."""
    short = stg.select(short_order_id(digits=digits).alias("short_id")).where(F.col("short_id").isNotNull())
    return short.groupBy("short_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= 2)


def loaded_row_counts(drop_files: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Distinct lines loaded per drop date, 0 for a date without accepted
    lines.

    Lines are counted distinct per file first (a fine-grained key, so a
    large file spreads over many tasks), then summed per date through the
    one-row-per-file table.
    """
    per_file = (
        accepted_rows.select("file_id", "src_line")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    dated = drop_files.select("file_id", "ds").join(per_file, "file_id", "left")
    return dated.groupBy("ds").agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("row_count"))


def drop_file_summary(drop_files: DataFrame, order_drops: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per landed file: acceptance, distinct lines, repeated copies, lines
    set aside and whether it arrived after its drop date."""
    from tiffin.sources.headers import validate_headers

    per_line = order_drops.groupBy("file_id", "src_line").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_copies").alias("_rows")
    )
    bad = quarantined.groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_lines"))
    files = validate_headers(drop_files).select("file_id", "ds", "accepted").join(
        drop_files.select("file_id", "landed_at"), "file_id"
    )
    out = files.join(per_file, "file_id", "left").join(bad, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return out.select(
        "file_id",
        "ds",
        "accepted",
        lines.alias("lines"),
        (F.coalesce(F.col("_rows"), F.lit(0)).cast("long") - lines).alias("repeated_lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long").alias("bad_lines"),
        (F.to_date("landed_at") > F.col("ds")).alias("landed_late"),
    )
