"""The model graph: staged, classified, star schema and marts, built lazily
from the two landed tables.

Each model is a DataFrame derived from the one before, so Catalyst sees the
whole lineage: filters and projections reach the Parquet scan, and when two
models that share an input meet in one plan Spark reuses the shuffle that
feeds both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from tiffin.operators import classify, marts, staging, star
from tiffin.sources import lines


class Models:
    """Lazy models over `drop_files` and `order_drops` DataFrames."""

    def __init__(self, drop_files: DataFrame, order_drops: DataFrame):
        self.drop_files = drop_files
        self.order_drops = order_drops

    @cached_property
    def accepted_rows(self) -> DataFrame:
        """Rows of accepted files, transfer repeats included."""
        return lines.accepted_rows(self.order_drops, self.drop_files)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """One typed row per distinct line of an accepted file."""
        return lines.type_lines(lines.distinct_lines(self.accepted_rows))

    @cached_property
    def staged_lines(self) -> DataFrame:
        """Every accepted row cleaned and keyed, with its reasons.

        Transfer repeats are not removed here: they give identical staged
        rows, which content deduplication collapses anyway, so staging needs
        no separate shuffle by line.
        """
        return staging.stage_lines(lines.type_lines(self.accepted_rows))

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine(self.staged_lines)

    @cached_property
    def tasks(self) -> int | None:
        """Among how many tasks copies of orders are removed."""
        return lines.tasks_for(self.order_drops)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.staged_lines, self.tasks)

    def orders_with(self, *columns: str | Column) -> DataFrame:
        """The id and some columns of every staged order, for readers that need few."""
        return staging.dedup_orders(staging.good_lines(self.staged_lines), *columns, tasks=self.tasks)

    @cached_property
    def classified(self) -> DataFrame:
        return classify.classify_feedback(self.stg_orders)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return star.dimensions(self.classified)

    @property
    def dim_restaurant(self) -> DataFrame:
        return self.dims["dim_restaurant"]

    @property
    def dim_order_status(self) -> DataFrame:
        return self.dims["dim_order_status"]

    @property
    def dim_payment_mode(self) -> DataFrame:
        return self.dims["dim_payment_mode"]

    @property
    def dim_category(self) -> DataFrame:
        return self.dims["dim_category"]

    @cached_property
    def fct_orders(self) -> DataFrame:
        return star.fct_orders(self.classified)

    @cached_property
    def mart_ratings_distribution(self) -> DataFrame:
        return marts.mart_ratings_distribution(self.fct_orders)

    @cached_property
    def mart_feedback_top_app(self) -> DataFrame:
        return marts.mart_feedback_top_app(self.fct_orders, self.dim_category)

    @cached_property
    def mart_order_feedback_detail(self) -> DataFrame:
        return marts.mart_order_feedback_detail(self.fct_orders, self.dim_category)


MODEL_ORDER = (
    "stg_orders",
    "classify_feedback",
    "dim_restaurant",
    "dim_order_status",
    "dim_payment_mode",
    "dim_category",
    "fct_orders",
    "mart_ratings_distribution",
    "mart_feedback_top_app",
    "mart_order_feedback_detail",
)


class StoredModels(Models):
    """Models whose classified orders are written once and read back.

    Fact and dimensions are then built from the same stored rows, which
    also cuts the lineage: losing an executor later re-reads the table
    instead of re-running staging.
    """

    def __init__(self, drop_files: DataFrame, order_drops: DataFrame, root: str):
        super().__init__(drop_files, order_drops)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def classified(self) -> DataFrame:
        base = classify.classify_feedback(super().stg_orders)
        p = self.path("classify_feedback")
        base.write.mode("overwrite").parquet(p)
        return base.sparkSession.read.parquet(p)

    @cached_property
    def stg_orders(self) -> DataFrame:
        # Staged orders are the classified rows without the two labels.
        from tiffin.schema import STAGED_COLUMNS

        return self.classified.select(*STAGED_COLUMNS)
