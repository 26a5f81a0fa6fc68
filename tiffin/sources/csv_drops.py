"""Ingest of drops that arrive as CSV files, `<folder>/ds=<date>/<file id>.csv`.

Every file has a header of its own. Columns are found by its names, so their
order, their number and a byte-order mark don't matter. Fields with commas,
quotes or line breaks are quoted, and quotes inside them are doubled. A quoted
line break keeps Spark from splitting a file, so one task reads one file.

Layout under a warehouse folder:

    rejected/ds=<date>/file_id=<id>/   files whose header failed, with the missing names
    raw/ds=<date>/file_id=<id>/        the file's text, unchanged; one folder for each
                                       block of a large file, named by where it begins
    parquet/ds=<date>/file_id=<id>/    the file's records, with all columns that it holds
    raw_orders/                        typed rows of the newest date

Each file has a folder of its own, so that reading it again replaces its rows,
and a file that is late for its date adds to what is there.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.publish import write_table
from tiffin.schema import RAW_TYPED_COLUMNS, REQUIRED_COLUMNS
from tiffin.sources.headers import strip_bom, validate_headers
from tiffin.sources.ingest import read_or_none
from tiffin.sources.lines import type_lines

#: Where the date and the number of a file stand in its path. A file may be a folder with one part.
PATH = r"/ds=([^/]+)/(?:[^/=]+=)?(\d+)\.csv(?:/|$)"
SNAPSHOT_SCHEMA = ", ".join(f"`{c}` string" for c in REQUIRED_COLUMNS) + ", ds date, file_id bigint"

log = logging.getLogger(__name__)


def _of_file(path: Column) -> list[Column]:
    """`ds` and `file_id` of a file, from its path."""
    return [F.regexp_extract(path, PATH, 1).cast("date").alias("ds"), F.regexp_extract(path, PATH, 2).cast("long").alias("file_id")]


def text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of files as they are: `value`, with the file's `path`, the `block` of
    the file that the line is in, and `line`, which orders the lines of a block."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text([*paths])
    metadata = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")
    return lines.select("value", *metadata, F.monotonically_increasing_id().alias("line"))


def read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """`ds`, `file_id`, `path` and `header` of each file that isn't empty. Each task
    sends one line of a file at most."""
    first = text_lines(spark, paths).where("block = 0").groupBy("path").agg(F.min_by("value", "line").alias("value"))
    # A name ends at a comma or at the end of the line, unless it is quoted.
    names = F.regexp_extract_all(F.concat(F.regexp_replace("value", "\r$", ""), F.lit(",")), F.lit(r'("(?:[^"]|"")*"|[^,]*),'), F.lit(1))
    unquoted = F.transform(names, lambda n: F.when(n.startswith('"'), F.replace(F.substring(n, F.lit(2), F.length(n) - 2), F.lit('""'), F.lit('"'))).otherwise(n))
    return first.select(*_of_file(F.col("path")), "path", strip_bom(unquoted).alias("header"))


def stored_names(header: Sequence[str]) -> list[str]:
    """A name for each column of a file. Required names stay; another one that is
    empty, or equals an earlier or required name but for case, gets its place."""
    taken, names = {c.lower() for c in (*REQUIRED_COLUMNS, "ds", "file_id")}, []
    for i, name in enumerate(header):
        if name not in REQUIRED_COLUMNS or name in names:
            name = f"{name}_{i + 1}" if not name or name.lower() in taken else name
            taken.add(name.lower())
        names.append(name)
    return names


def read_files(spark: SparkSession, header: Sequence[str], paths: Sequence[str]) -> DataFrame:
    """One row for each record of files that all have this header."""
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in stored_names(header))
    records = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"', recursiveFileLookup=True).csv([*paths])
    return records.select("*", *_of_file(F.col("_metadata.file_path")))


def ingest_files(spark: SparkSession, paths: Sequence[str], warehouse: str) -> dt.date | None:
    """Validate, land and snapshot CSV files, or folders of them, and return the
    newest date that got records. Rejected files are stored with the columns they
    lack, and the number of records is logged. Files with equal headers are read by
    one job."""
    headers = read_headers(spark, paths).checkpoint()
    checked = validate_headers(headers)
    rejected = write_table(checked.where("not accepted").select("missing", "ds", "file_id"), f"{warehouse}/rejected", partition_by=["ds", "file_id"], keep_others=True)

    # The lines of a block are read by one task, and are in order already.
    text = text_lines(spark, paths).select("value", *_of_file(F.col("path")), "block", "line").sortWithinPartitions("ds", "file_id", "block", "line")
    raw = text.select("value", "ds", "file_id", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    raw.option("lineSep", "\n").partitionBy("ds", "file_id", "block").text(f"{warehouse}/raw")

    accepted = headers.join(checked.where("accepted").select("file_id", "ds"), ["file_id", "ds"], "left_semi")
    loaded, dates = 0, []
    for header, files in accepted.groupBy("header").agg(F.collect_list("path")).collect():
        newest = Observation("newest")
        records = read_files(spark, header, files).observe(newest, F.max("ds").alias("ds"))
        loaded += write_table(records, f"{warehouse}/parquet", partition_by=["ds", "file_id"], keep_others=True)
        dates.append(newest.get["ds"])
    log.info("loaded %d records, rejected %d files", loaded, rejected)
    return max(filter(None, dates), default=None)


def typed_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """`file_id` and the typed raw order row of each record that was ingested."""
    found = read_or_none(spark, f"{warehouse}/parquet", SNAPSHOT_SCHEMA)
    if found is None:
        found = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return type_lines(found, keep=("file_id",)).select("file_id", *RAW_TYPED_COLUMNS)


def reload_raw_table(spark: SparkSession, warehouse: str, ds: dt.date) -> None:
    """Replaces the raw table with the typed rows of one date, unless it holds a newer one."""
    table = read_or_none(spark, f"{warehouse}/raw_orders")
    held = table and table.select("ds").first()
    if not held or ds >= held[0]:
        rows = typed_records(spark, warehouse).where(F.col("ds") == F.lit(ds)).select(*RAW_TYPED_COLUMNS)
        write_table(rows, f"{warehouse}/raw_orders", sort_within=["Customer_id"])


def ingest_csv_drops(spark: SparkSession, paths: Sequence[str], warehouse: str) -> DataFrame:
    """Ingests CSV files, or folders of them, reloads the raw table if they are the
    newest, and returns the typed records of all files so far."""
    newest = ingest_files(spark, paths, warehouse)
    if newest is not None:
        reload_raw_table(spark, warehouse, newest)
    return typed_records(spark, warehouse)
