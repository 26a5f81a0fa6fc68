"""Landed lines of accepted files and their typing into raw order rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import missing_to_empty, one_element_array, truncated_int
from tiffin.schema import MISSING_TOKENS, REQUIRED_COLUMNS
from tiffin.sources.headers import accepted_files

LINE_KEY = ("file_id", "src_line")
#: About as many lines go to each task that sorts them or looks for copies.
LINES_PER_TASK = 200_000
_TEXT_COLUMNS = ("Customer_id", "date", "time", "order_id", "items", "mode", "restaurnt", "Status", "feedback")


def tasks_for(landed: DataFrame) -> int | None:
    """Among how many tasks to deal landed lines: more for more lines, so that the
    memory of one task doesn't grow. None if one would do, and the session's number
    is fine. Parquet files know their number of rows, so counting reads no column."""
    tasks = -(-landed.count() // LINES_PER_TASK)
    return tasks if tasks > 1 else None


def dealt(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Rows with equal `key` in one of `tasks` tasks, or of the session's number."""
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def accepted_rows(order_drops: DataFrame, drop_files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """order_drops rows of accepted files, exact transfer repeats included.

    The semi join against one row per file lets Spark broadcast the file list
    when its measured size is under the broadcast threshold and fall back to
    a shuffle join beyond it.
    """
    ok = accepted_files(drop_files, required).select("file_id")
    return order_drops.join(ok, "file_id", "left_semi")


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_id, src_line): transfer retries repeat a line
    exactly, so any copy stands for the line."""
    return rows.dropDuplicates(list(LINE_KEY))


def type_lines(rows: DataFrame, tokens: Sequence[str] = MISSING_TOKENS, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Types raw text into the raw order row.

    Missing values (null or one of the tokens) become '' for text; amount
    and ratings are read as decimals truncated toward zero, a missing or
    unreadable amount giving 0 and a rating null; items becomes a
    one-element array.  Other text is kept unchanged.  The `keep` columns
    and ds are carried in front.
    """
    text = {c: missing_to_empty(F.col(c), tokens) for c in _TEXT_COLUMNS}
    return rows.select(
        *keep,
        "ds",
        text["Customer_id"].alias("Customer_id"),
        text["date"].alias("date"),
        text["time"].alias("time"),
        text["order_id"].alias("order_id"),
        one_element_array(text["items"]).alias("items"),
        F.coalesce(truncated_int(F.col("amount"), tokens), F.lit(0)).alias("amount"),
        text["mode"].alias("mode"),
        text["restaurnt"].alias("restaurnt"),
        text["Status"].alias("Status"),
        truncated_int(F.col("ratings"), tokens).alias("ratings"),
        text["feedback"].alias("feedback"),
    )


def typed_lines(order_drops: DataFrame, drop_files: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed rows of the lines of accepted files, with file_id and src_line.

    With `dedupe` each line appears once; without it transfer repeats stay,
    which is harmless wherever a later step deduplicates by content anyway.
    """
    rows = accepted_rows(order_drops, drop_files)
    if dedupe:
        rows = distinct_lines(rows)
    return type_lines(rows)
