"""Star schema: four hash-keyed dimensions and the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.keys import surrogate_key

# (dimension name, label column in classified orders, key column, label column in the dimension)
DIMENSIONS = (
    ("dim_restaurant", "restaurant", "restaurant_id", "restaurant_name"),
    ("dim_order_status", "order_status", "order_status_id", "order_status"),
    ("dim_payment_mode", "mode", "mode_id", "mode"),
    ("dim_category", "category", "category_id", "category"),
)


def dimension(classified: DataFrame, source: str, key: str, label: str) -> DataFrame:
    """One keyed row per distinct label value (exact: case and spacing
    matter, '' is a value).  The distinct runs as a partial aggregation, so
    each map task ships at most one row per label."""
    return classified.select(F.col(source).alias(label)).distinct().select(surrogate_key(F.col(label)).alias(key), label)


def dim_restaurant(classified: DataFrame) -> DataFrame:
    return dimension(classified, "restaurant", "restaurant_id", "restaurant_name")


def dim_order_status(classified: DataFrame) -> DataFrame:
    return dimension(classified, "order_status", "order_status_id", "order_status")


def dim_payment_mode(classified: DataFrame) -> DataFrame:
    return dimension(classified, "mode", "mode_id", "mode")


def dim_category(classified: DataFrame) -> DataFrame:
    return dimension(classified, "category", "category_id", "category")


def dimensions(classified: DataFrame) -> dict[str, DataFrame]:
    return {name: dimension(classified, src, key, label) for name, src, key, label in DIMENSIONS}


def fct_orders(classified: DataFrame) -> DataFrame:
    """The order fact: dimension keys in place of labels, items dropped.

    A dimension key is a pure function of its label and every label of the
    fact is in its dimension (both come from the same classified orders), so
    the key is computed in place instead of looked up: the same result as
    the four left joins, without shuffling the fact.
    """
    return classified.select(
        "order_id",
        "customer_id",
        surrogate_key(F.col("restaurant")).alias("restaurant_id"),
        surrogate_key(F.col("order_status")).alias("order_status_id"),
        surrogate_key(F.col("mode")).alias("mode_id"),
        surrogate_key(F.col("category")).alias("category_id"),
        "order_date",
        "order_time",
        "amount",
        "ratings",
        "feedback",
        "feedback_sentiment",
    )


def fct_orders_by_lookup(classified: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The order fact built with four left joins against the dimension
    tables, for dimensions that are not derived from the same rows.

    The status, mode and category dimensions have at most a handful of rows
    (closed domains), so they are broadcast; the restaurant dimension grows
    with the data and is left to Spark's size-based join choice.
    """
    f = classified
    for name, src, key, label in DIMENSIONS:
        d = dims[name].withColumnRenamed(label, "_label")
        if name != "dim_restaurant":
            d = F.broadcast(d)
        f = f.join(d, f[src].eqNullSafe(d["_label"]), "left").drop("_label")
    return f.select(
        "order_id", "customer_id", "restaurant_id", "order_status_id", "mode_id", "category_id",
        "order_date", "order_time", "amount", "ratings", "feedback", "feedback_sentiment",
    )
