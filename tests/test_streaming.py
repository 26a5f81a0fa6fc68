"""Streams over a landing folder equal the batch results, also across a
restart from the checkpoint."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.plans import jobs
from tiffin.sources import tables
from tiffin.streaming import drops


def rows(df):
    return sorted(map(lambda r: tuple(tuple(x) if isinstance(x, list) else x for x in r), df.collect()), key=repr)


def land(order_drops, ids, landing, start):
    for seq, fid in enumerate(ids, start):
        order_drops.where(F.col("file_id") == F.lit(fid)).coalesce(1).write.parquet(f"{landing}/{seq:05d}-{fid}")


def two_runs(spark, run):
    root = data_dir("sf0.001")
    files, od = tables.drop_files(spark, root), tables.order_drops(spark, root)
    ids = [r[0] for r in files.orderBy("landed_at", "file_id").select("file_id").collect()]
    base = tempfile.mkdtemp(prefix="tiffin-stream-")
    half = len(ids) // 2
    land(od, ids[:half], f"{base}/landing", 0)
    run(f"{base}/landing", files, base, f"{base}/ckpt")
    land(od, ids[half:], f"{base}/landing", half)
    return root, run(f"{base}/landing", files, base, f"{base}/ckpt")


def test_histogram_stream_equals_mart(spark):
    root, out = two_runs(spark, lambda l, f, b, c: drops.rating_histogram_stream(spark, l, f, f"{b}/result", c))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in jobs.mart_ratings_distribution(spark, root).collect()]


def test_top_feedback_stream_equals_mart(spark):
    root, out = two_runs(spark, lambda l, f, b, c: drops.top_feedback_stream(spark, l, f, f"{b}/result", c))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in jobs.mart_feedback_top_app(spark, root).collect()]


def test_ingest_stream_equals_backfill(spark):
    root, out = two_runs(spark, lambda l, f, b, c: drops.ingest_new_drops(spark, l, f, f"{b}/wh", c))
    assert rows(out) == rows(jobs.backfill_ingest(spark, root))


def batches(spark, run):
    """Micro-batches that a stream takes for three files that wait for it."""
    root = data_dir("sf0.001")
    files, base = tables.drop_files(spark, root), tempfile.mkdtemp(prefix="tiffin-stream-")
    land(tables.order_drops(spark, root), [r.file_id for r in files.limit(3).collect()], f"{base}/landing", 0)
    run(f"{base}/landing", files, base, f"{base}/ckpt")
    return sum(p.name.isdigit() for p in Path(base, "ckpt/commits").iterdir())


def test_waiting_files_are_ingested_together(spark):
    assert batches(spark, lambda l, f, b, c: drops.ingest_new_drops(spark, l, f, f"{b}/wh", c)) == 1


def test_histogram_counts_waiting_files_together(spark):
    assert batches(spark, lambda l, f, b, c: drops.rating_histogram_stream(spark, l, f, f"{b}/result", c)) == 1


def test_top_feedback_counts_waiting_files_together(spark):
    assert batches(spark, lambda l, f, b, c: drops.top_feedback_stream(spark, l, f, f"{b}/result", c)) == 1


def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark):
    with drops.state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(drops.STATE_STORE)
        with drops.state_on_disk(spark):
            pass
        assert "RocksDB" in spark.conf.get(drops.STATE_STORE)
    assert spark.conf.get(drops.STATE_STORE, None) is None
