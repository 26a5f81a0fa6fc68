"""CSV drops with headers in any order, quoted fields and late files, read in
one batch and as a stream. All orders are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from tiffin.schema import REQUIRED_COLUMNS
from tiffin.sources import csv_drops
from tiffin.streaming.csv_drops import stream_csv_drops

VALUES = dict(zip(REQUIRED_COLUMNS, ["C1", "2026-08-01", "9.05.00", "A-1", "Ramen:Tea", "350.9", "Cash", " Lotus, Corner ", "Delivered", "NA", 'said "hot"\nthen \\ left']))
TYPED = ("C1", "2026-08-01", "9.05.00", "A-1", ["Ramen:Tea"], 350, "Cash", " Lotus, Corner ", "Delivered", None, 'said "hot"\nthen \\ left')


def quoted(v):
    return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v


def drop(folder, ds, file_id, names, *changes, end="\n"):
    """One record for each of `changes`, which replace some of the usual values."""
    path = Path(folder, f"ds={ds}", f"{file_id}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [[quoted(({n: "extra" for n in names} | VALUES | c)[n.removeprefix("﻿")]) for n in names] for c in changes]
    path.write_text("".join(",".join(r) + end for r in [names, *records]), encoding="utf-8", newline="")
    return path


@pytest.fixture
def folders():
    return [tempfile.mkdtemp(prefix="tiffin-csv-") for _ in range(2)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_columns_are_found_by_name(spark, folders):
    drops, warehouse = folders
    names = [*REQUIRED_COLUMNS]
    first = drop(drops, "2026-08-01", 1, ["﻿" + names[0], *names[1:]], {}, {})
    drop(drops, "2026-08-01", 2, ["promo_code", *names[::-1], "amount", "CUSTOMER_ID", ""], {"CUSTOMER_ID": "x", "": "y"})
    drop(drops, "2026-08-02", 3, names, {}, end="\r\n")
    drop(drops, "2026-08-02", 4, names)
    drop(drops, "2026-08-03", 5, ["customer_id", *names[1:-1]], {"customer_id": "C1"})
    found = rows(csv_drops.ingest_csv_drops(spark, [drops], warehouse))
    day = dt.date(2026, 8, 1)
    assert found == [(1, day, *TYPED), (1, day, *TYPED), (2, day, *TYPED), (3, dt.date(2026, 8, 2), *TYPED)]
    rejected = spark.read.parquet(f"{warehouse}/rejected").collect()
    assert [(r.file_id, r.missing) for r in rejected] == [(5, ["Customer_id", "feedback"])]
    kept = spark.read.parquet(f"{warehouse}/parquet/ds=2026-08-01/file_id=2")
    assert "promo_code" in kept.columns and kept.first().promo_code == "extra"
    assert set(spark.read.parquet(f"{warehouse}/parquet/ds=2026-08-01/file_id=1").columns) == {*names}
    (landed,) = Path(warehouse, "raw/ds=2026-08-01/file_id=1/block=0").glob("*.txt")
    # Spark leaves out a byte-order mark when it reads text.
    assert landed.read_text(encoding="utf-8") == first.read_text(encoding="utf-8-sig")
    assert {r.ds for r in spark.read.parquet(f"{warehouse}/raw_orders").collect()} == {dt.date(2026, 8, 2)}
    assert rows(csv_drops.ingest_csv_drops(spark, [drops], warehouse)) == found


def test_stream_reads_each_file_once(spark, folders):
    drops, warehouse = folders
    run = lambda: stream_csv_drops(spark, drops, warehouse, f"{warehouse}/checkpoint")
    drop(drops, "2026-08-02", 1, [*REQUIRED_COLUMNS], {}, {"amount": "7"})
    assert run().count() == 2
    assert run().count() == 2
    drop(drops, "2026-08-02", 2, [*REQUIRED_COLUMNS[::-1]], {})
    drop(drops, "2026-08-01", 3, [*REQUIRED_COLUMNS], {})
    drop(drops, "2026-08-04", 4, ["nothing"], {})
    assert sorted((r.file_id, r.amount) for r in run().collect()) == [(1, 7), (1, 350), (2, 350), (3, 350)]
    assert spark.read.parquet(f"{warehouse}/raw_orders").count() == 3
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(f"{warehouse}/parquet").inputFiles())
