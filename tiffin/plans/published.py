"""Models that stay published after the session that built them.

Each run stores all models in a folder of its own and then adds one row for the
run to a list. A reader takes the newest run of the list, so it sees either all
models of a run or none, also while another one is being published. Earlier runs
stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.refresh import refresh_models
from tiffin.sources.ingest import read_or_none

RUNS = "_runs"
TOP_APP = "SELECT * FROM mart_feedback_top_app"


def publish_models(drop_files: DataFrame, order_drops: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Builds and stores the ten models and makes them the newest ones in `folder`."""
    run = uuid.uuid4().hex
    models = {name: df for name, (df, _) in refresh_models(drop_files, order_drops, f"{folder}/{run}").items()}
    # Staged orders are columns of the classified ones, which are stored once.
    stored = [(name, f"{run}/{'classify_feedback' if name == 'stg_orders' else name}", df.columns) for name, df in models.items()]
    listed = drop_files.sparkSession.createDataFrame([(stored,)], "models array<struct<name string, path string, columns array<string>>>")
    listed.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/{RUNS}")
    return models


def published_session(spark: SparkSession, folder: str) -> SparkSession:
    """A new session in which the newest published models, and no other views, have
    their names. Nothing is built again."""
    runs = read_or_none(spark, f"{folder}/{RUNS}")
    if runs is None:
        raise ValueError(f"no models are published in {folder}")
    session = spark.newSession()
    for name, path, columns in runs.agg(F.max_by("models", "published_at")).first()[0]:
        session.read.parquet(f"{folder}/{path}").select(*columns).createOrReplaceTempView(name)
    return session


def query_marts(spark: SparkSession, folder: str, statement: str = TOP_APP) -> DataFrame:
    """Answers an SQL statement over the published models. It fails if it names a
    model that isn't published."""
    return published_session(spark, folder).sql(statement)
