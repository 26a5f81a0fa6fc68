"""Data tests that are declared in a table and run together.

Each declared test finds values that break its rule. One pass over a model emits
such values for all of its tests, besides the keys of tests that need to see
every row; values are counted once for all models, and a test's failures follow
from the counts. So the number of Spark jobs doesn't grow with that of tests.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators import quality
from tiffin.operators.star import DIMENSIONS
from tiffin.schema import CATEGORIES, FACT_COLUMNS, ORDER_STATUSES, PAYMENT_MODES, SENTIMENTS, UNCLASSIFIED

RESULT_SCHEMA = "model string, column_name string, test string, failures bigint"


@dataclass(frozen=True)
class DataTest:
    """A rule for one model. Null breaks only `not_null`.

    not_null, accepted_range (`least` to `most`): failures are rows;
    unique (of a column or of `columns` together): values that are repeated;
    accepted_values (`values`): different values outside the list;
    relationships (`parent` and its column `parent_key`): rows without a parent.
    `where` is a condition for the rows that are tested.
    """

    model: str
    column: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    least: int | None = None
    most: int | None = None
    parent: str = ""
    parent_key: str = ""
    where: str = "true"

    def emitted(self) -> Column:
        """The value that a row contributes to the test, as text, or null if none.
        Broken rules about rows all contribute the same text."""
        value, tested = F.col(self.column) if self.column else None, F.expr(self.where)
        if self.kind == "not_null":
            return F.when(tested & value.isNull(), F.lit(""))
        if self.kind == "accepted_range":
            low = value < self.least if self.least is not None else F.lit(False)
            high = value > self.most if self.most is not None else F.lit(False)
            return F.when(tested & (low | high), F.lit(""))
        if self.kind == "accepted_values":
            return F.when(tested & ~value.isin(*self.values), value.cast("string"))
        if self.kind == "unique_combination":
            full = reduce(Column.__and__, (F.col(c).isNotNull() for c in self.columns))
            return F.when(tested & full, F.to_json(F.struct(*self.columns)))
        return F.when(tested & value.isNotNull(), value.cast("string"))


_LABELS = {"dim_order_status": ORDER_STATUSES, "dim_payment_mode": PAYMENT_MODES, "dim_category": (*CATEGORIES, UNCLASSIFIED)}
_SENTIMENTS = (*SENTIMENTS, UNCLASSIFIED)


def model_tests() -> list[DataTest]:
    """The tests that the ten published models must pass."""
    dimensions = {name: (key, label) for name, _, key, label in DIMENSIONS}
    keys = {key: name for name, (key, _) in dimensions.items()}
    classified = ("order_id", "category", "feedback_sentiment")
    filled = {
        "stg_orders": quality.STAGED_NOT_NULL,
        "classify_feedback": classified,
        **dimensions,
        "fct_orders": [c for c in FACT_COLUMNS if c in keys or c in ("order_id", "customer_id", "feedback_sentiment")],
        "mart_ratings_distribution": ("ratings", "order_ratings"),
        "mart_feedback_top_app": ("feedback_sentiment", "feedback", "order_count"),
        "mart_order_feedback_detail": classified,
    }
    unique = {m: ["order_id"] for m in ("stg_orders", "classify_feedback", "fct_orders", "mart_order_feedback_detail")} | dimensions | {"mart_ratings_distribution": ["ratings"]}
    accepted = [
        ("stg_orders", "mode", PAYMENT_MODES), ("stg_orders", "order_status", ORDER_STATUSES), ("stg_orders", "ratings", (1, 2, 3, 4, 5)),
        ("classify_feedback", "category", _LABELS["dim_category"]),
        *((name, dimensions[name][1], values) for name, values in _LABELS.items()),
        *((m, "feedback_sentiment", _SENTIMENTS) for m in ("classify_feedback", "fct_orders", "mart_feedback_top_app", "mart_order_feedback_detail")),
    ]
    ranges = [
        ("stg_orders", "amount", 1, None), ("mart_ratings_distribution", "ratings", 1, 5), ("mart_order_feedback_detail", "ratings", 1, 5),
        ("mart_ratings_distribution", "order_ratings", 1, None), ("mart_feedback_top_app", "order_count", 1, None),
    ]
    return [
        *(DataTest(m, c, "not_null") for m, columns in filled.items() for c in columns),
        *(DataTest(m, c, "unique") for m, columns in unique.items() for c in columns),
        *(DataTest(m, c, "accepted_values", values=tuple(v)) for m, c, v in accepted),
        *(DataTest(m, c, "accepted_range", least=low, most=high) for m, c, low, high in ranges),
        *(DataTest("fct_orders", key, "relationships", parent=name, parent_key=key) for key, name in keys.items()),
        DataTest("mart_feedback_top_app", "", "unique_combination", columns=("feedback_sentiment", "feedback")),
    ]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def run_tests(models: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """One row for each test with its `failures`, 0 for one that passes."""
    numbered = [*enumerate(tests)]

    def values(model: str) -> DataFrame:
        found = F.array(*(F.struct(F.lit(i).alias("test"), t.emitted().alias("value")) for i, t in numbered if t.model == model))
        return models[model].select(F.explode(found).alias("f")).select("f.test", "f.value").where("value is not null")

    counts = _union(values(m) for m in dict.fromkeys(t.model for t in tests)).groupBy("test", "value").agg(F.count(F.lit(1)).alias("n"))
    parents = [
        models[t.parent].select(F.lit(i).alias("test"), F.col(t.parent_key).cast("string").alias("value")).distinct() for i, t in numbered if t.kind == "relationships"
    ]
    if parents:
        counts = counts.join(_union(parents).withColumn("has_parent", F.lit(True)), ["test", "value"], "left")
    else:
        counts = counts.withColumn("has_parent", F.lit(False))
    listed = counts.sparkSession.createDataFrame([(i, t.model, t.column, t.kind) for i, t in numbered], "test int, model string, column_name string, kind string")
    failures = (
        F.when(F.col("kind").isin("unique", "unique_combination"), (F.col("n") > 1).cast("long"))
        .when(F.col("kind") == "accepted_values", 1)
        .when(F.col("kind") == "relationships", F.when(F.col("has_parent"), 0).otherwise(F.col("n")))
        .otherwise(F.col("n"))
    )
    # There are as many rows in this list as tests, so it may be sent everywhere.
    counted = counts.join(F.broadcast(listed.select("test", "kind")), "test").groupBy("test").agg(F.sum(failures).alias("failures"))
    joined = listed.join(counted, "test", "left")
    return joined.select("model", "column_name", F.col("kind").alias("test"), F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All declared tests of the ten models, and the checks that compare models or
    look at whole rows: one row each, with the rows that fail."""
    stg, classified, fact = (models[m] for m in ("stg_orders", "classify_feedback", "fct_orders"))
    checks = {
        "check_amount_positive": quality.check_amount_positive(fact),
        "check_rating_range": quality.check_rating_range(fact),
        "check_items_not_empty": quality.check_items_not_empty(stg),
        "check_duplicate_orders": quality.check_duplicate_orders(stg),
        "check_rows_preserved": quality.check_rows_preserved(stg, classified),
        "check_no_fanout": quality.check_no_fanout(fact, classified),
        "check_histogram_total": quality.check_histogram_total(models["mart_ratings_distribution"], fact),
        "check_max_per_sentiment": quality.check_max_per_sentiment(models["mart_feedback_top_app"]),
    }
    counted = (
        failing.agg(F.count(F.lit(1)).alias("failures")).select(F.lit("").alias("model"), F.lit("").alias("column_name"), F.lit(name).alias("test"), "failures")
        for name, failing in checks.items()
    )
    return _union([run_tests(models, model_tests()), *counted])
