"""Rebuild and publish the models in one run.

Classified orders are computed once and stored; the four dimensions and the
fact are built from that stored table, and the marts from the stored fact
and category dimension, so every model of a run agrees with every other.
Each model replaces its earlier folder entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import classify, marts, star
from tiffin.plans.models import MODEL_ORDER, Models
from tiffin.plans.publish import publish
from tiffin.schema import STAGED_COLUMNS

Published = dict[str, tuple[DataFrame, int]]


def publish_star(drop_files: DataFrame, order_drops: DataFrame, root: str) -> Published:
    """Stores classified orders once, then the four dimensions and the fact
    from that stored copy; returns {model: (stored DataFrame, row count)}."""
    root = root.rstrip("/")
    lazy = Models(drop_files, order_drops)
    out: Published = {}
    classified, n_cls = publish(classify.classify_feedback(lazy.stg_orders), f"{root}/classify_feedback", "classify_feedback")
    stg = classified.select(*STAGED_COLUMNS)
    stg.createOrReplaceTempView("stg_orders")
    out["stg_orders"] = (stg, n_cls)
    out["classify_feedback"] = (classified, n_cls)
    for name, src, key, label in star.DIMENSIONS:
        out[name] = publish(star.dimension(classified, src, key, label), f"{root}/{name}", name)
    out["fct_orders"] = publish(star.fct_orders(classified), f"{root}/fct_orders", "fct_orders")
    return out


def refresh_models(drop_files: DataFrame, order_drops: DataFrame, root: str) -> Published:
    """Builds every model in dependency order under `root` and publishes it
    under its name."""
    root = root.rstrip("/")
    out = publish_star(drop_files, order_drops, root)
    fact = out["fct_orders"][0]
    dim_cat = out["dim_category"][0]
    built = {
        "mart_ratings_distribution": marts.mart_ratings_distribution(fact),
        "mart_feedback_top_app": marts.mart_feedback_top_app(fact, dim_cat),
        "mart_order_feedback_detail": marts.mart_order_feedback_detail(fact, dim_cat),
    }
    for name, df in built.items():
        out[name] = publish(df, f"{root}/{name}", name)
    return {k: out[k] for k in MODEL_ORDER}


def model_row_counts(spark: SparkSession, published: Published) -> DataFrame:
    """One row per model: its name and row count, in build order."""
    return spark.createDataFrame([(k, int(v[1])) for k, v in published.items()], "model string, row_count bigint")
