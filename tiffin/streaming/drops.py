"""Structured Streaming over a landing folder of drop files.

Each landed drop file is one Parquet file of `order_drops` rows in the
landing folder; the file source picks files up in modification-time order,
up to `files_per_batch` of them per micro-batch, and its checkpoint records the
files already read, so a restart neither skips nor repeats a file. A batch costs
much the same for one file as for many.

Three streams are offered:

* `ingest_new_drops` keeps the dated snapshots current: each batch's lines
  are kept under their batch id, and every drop date the batch touches is
  re-landed from all lines of that date seen so far, so a date split across
  batches is replaced whole.  The raw table is then reloaded from the newest
  date.
* `rating_histogram_stream` and `top_feedback_stream` stage each line,
  keep every content order id once in checkpointed state (so a resent order
  counts once however many batches deliver it), aggregate in complete mode
  and rewrite a result table after every batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators import classify, marts, staging
from tiffin.sources.headers import accepted_files
from tiffin.sources.ingest import land_dates, replace_raw_table, snapshot, typed_snapshot
from tiffin.sources.lines import type_lines

ORDER_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("ds", T.DateType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in ("Customer_id", "date", "time", "order_id", "items", "amount", "mode", "restaurnt", "Status", "ratings", "feedback")
    ]
)


FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start meanwhile keep their state in RocksDB, so that executors
    need not hold every order id in memory. A store that the session names stays,
    and so does that of a checkpoint."""
    named = spark.conf.get(STATE_STORE, None)
    if named is not None:
        yield
        return
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def drop_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of newly landed drop files, oldest file first."""
    return (
        spark.readStream.schema(ORDER_DROPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(query_builder, available_now: bool = True):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_new_drops(
    spark: SparkSession, landing: str, drop_files: DataFrame, warehouse: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Converts every newly landed file once and returns the typed rows of
    all snapshots."""
    warehouse = warehouse.rstrip("/")
    arrived = f"{warehouse}/arrived"

    def convert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites its own folder, so it is kept exactly once.
        batch.write.mode("overwrite").partitionBy("ds").parquet(f"{arrived}/batch={batch_id}")
        touched = [r[0] for r in batch.select("ds").distinct().collect()]
        if not touched:
            return
        # Only the folders of the touched dates are read again.
        seen = spark.read.schema(ORDER_DROPS_SCHEMA).parquet(arrived).drop("batch")
        land_dates(drop_files, seen, warehouse, touched)
        newest = snapshot(spark, warehouse).agg(F.max("ds")).first()[0]
        if newest is not None:
            replace_raw_table(spark, warehouse, newest)

    _run(drop_stream(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(convert))
    return typed_snapshot(spark, warehouse)


def staged_stream(stream: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Good staged lines of accepted files, each content order once.

    Acceptance is a stream-static semi join against one row per file; the
    deduplication keeps the ids seen so far in the checkpointed state store.
    """
    rows = stream.join(accepted_files(drop_files).select("file_id"), "file_id", "left_semi")
    good = staging.good_lines(staging.stage_lines(type_lines(rows)))
    return good.dropDuplicates(["order_id"])


def _result_sink(spark: SparkSession, aggregated: DataFrame, result: str, checkpoint: str, finish) -> DataFrame:
    def publish(batch: DataFrame, batch_id: int) -> None:
        # The finished result is a small, bounded aggregate; one sorted file
        # keeps its presentation order when read back.
        finish(batch).coalesce(1).write.mode("overwrite").parquet(result)

    with state_on_disk(spark):
        _run(aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))
    return spark.read.parquet(result)


def rating_histogram_stream(
    spark: SparkSession, landing: str, drop_files: DataFrame, result: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keeps the rating histogram of all orders seen so far in `result`."""
    orders = staged_stream(drop_stream(spark, landing, files_per_batch), drop_files)
    hist = orders.groupBy("ratings").agg(F.count("ratings").alias("order_ratings"))
    out = _result_sink(spark, hist, result, checkpoint, lambda b: b.orderBy(F.asc_nulls_last("ratings")))
    return out.orderBy(F.asc_nulls_last("ratings"))


def top_feedback_stream(
    spark: SparkSession,
    landing: str,
    drop_files: DataFrame,
    result: str,
    checkpoint: str,
    category: str = "App & System",
    k: int = 5,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keeps the top-k feedback per sentiment of one category, over all
    orders seen so far, in `result`.  The state holds one count per
    (sentiment, phrase) of the category; ranking runs on that small
    aggregate after each batch."""
    orders = classify.classify_feedback(staged_stream(drop_stream(spark, landing, files_per_batch), drop_files))
    counts = (
        orders.where(F.col("category") == category)
        .groupBy("feedback_sentiment", "feedback")
        .agg(F.count("order_id").alias("order_count"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        ranked = marts.rank_top_k(batch, ["feedback_sentiment"], k)
        return ranked.orderBy("feedback_sentiment", "rank").select("feedback_sentiment", "feedback", "order_count")

    return _result_sink(spark, counts, result, checkpoint, finish)
