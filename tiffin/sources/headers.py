"""Header validation of landed drop files.

A file is accepted when its header holds all eleven required names, exact
and case-sensitive, after removing one leading byte-order mark from the
first name.  Column order and extra names never cause rejection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.schema import REQUIRED_COLUMNS

BOM = "\ufeff"


def strip_bom(header: Column) -> Column:
    """The header array with one leading byte-order mark removed from its
    first name."""
    return F.transform(
        header,
        lambda name, i: F.when((i == 0) & name.startswith(BOM), F.substr(name, F.lit(2))).otherwise(name),
    )


def missing_names(header: Column, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Required names absent from the header, in required order."""
    req = F.array(*[F.lit(r) for r in required])
    return F.filter(req, lambda r: ~F.exists(header, lambda h: F.coalesce(h == r, F.lit(False))))


def extra_names(header: Column, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Header names that are not required, in header order."""
    req = F.array(*[F.lit(r) for r in required])
    return F.filter(header, lambda h: ~F.coalesce(F.array_contains(req, h), F.lit(False)))


def validate_headers(drop_files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per landed file: file_id, ds, missing, extra, accepted."""
    clean = strip_bom(F.coalesce(F.col("header"), F.array().cast("array<string>")))
    return (
        drop_files.select("file_id", "ds", clean.alias("_h"))
        .select(
            "file_id",
            "ds",
            missing_names(F.col("_h"), required).alias("missing"),
            extra_names(F.col("_h"), required).alias("extra"),
        )
        .withColumn("accepted", F.size("missing") == 0)
    )


def accepted_files(drop_files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """file_id and ds of every accepted file."""
    return validate_headers(drop_files, required).where("accepted").select("file_id", "ds")


def require_columns(names: Iterable[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Raises ValueError naming the required columns a header lacks.

    `names` is a plain header (for example `df.columns` of a CSV read); one
    leading byte-order mark on the first name is ignored.
    """
    names = list(names)
    if names and names[0].startswith(BOM):
        names[0] = names[0][1:]
    present = set(names)
    missing = [r for r in required if r not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return names
