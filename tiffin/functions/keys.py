"""Content-derived order ids and dimension surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field_text(c: Column, kind: str) -> Column:
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if kind == "items":
        return F.array_join(c, ":")
    return c.cast("string")


# The ten staged fields an order id hashes, in hashing order.
ORDER_ID_FIELDS = (
    ("customer_id", "text"),
    ("order_date", "date"),
    ("order_time", "text"),
    ("amount", "number"),
    ("items", "items"),
    ("restaurant", "text"),
    ("mode", "text"),
    ("order_status", "text"),
    ("ratings", "number"),
    ("feedback", "text"),
)


def content_order_id(fields=ORDER_ID_FIELDS) -> Column:
    """Upper-case hex MD5 over the staged fields, each written
    `<length>:<text>` (null as `~`) and concatenated.

    The length prefix makes the encoding injective, so two staged rows get
    the same id exactly when their fields are equal.
    """
    parts = []
    for name, kind in fields:
        t = _field_text(F.col(name), kind)
        parts.append(F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("~")))
    return F.upper(F.md5(F.concat(*parts)))


def packed_ids(orders: DataFrame) -> DataFrame:
    """Orders with their content ids as 16 bytes, for steps that shuffle them."""
    return orders.withColumn("order_id", F.unhex("order_id"))


def text_ids(orders: DataFrame) -> DataFrame:
    """Undoes `packed_ids`."""
    return orders.withColumn("order_id", F.hex("order_id"))


def short_order_id(fields=ORDER_ID_FIELDS, digits: int = 5) -> Column:
    """The legacy five-hex-digit id: MD5 of the fields concatenated with no
    separator; null when any field (in practice the rating) is null."""
    parts = [_field_text(F.col(name), kind) for name, kind in fields]
    return F.substring(F.upper(F.md5(F.concat(*parts))), 1, digits)


def surrogate_key(c: Column) -> Column:
    """Stable 60-bit key of a label: the integer whose hex digits are the
    first 15 of the lower-case MD5 of its UTF-8 bytes ('Cash' gives
    29751743930500218)."""
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("long")
