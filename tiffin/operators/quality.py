"""Data-quality checks.  Each returns the rows that violate it; no rows is
a pass.  They run over the models as product features, not only as tests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import normalize_mode, normalize_status
from tiffin.operators.star import DIMENSIONS
from tiffin.schema import CATEGORIES, ORDER_STATUSES, PAYMENT_MODES, SENTIMENTS, UNCLASSIFIED

#: So many orphan keys are looked for by a filter; beyond, by a join.
LISTED_ORPHANS = 1000
SPREAD = 64


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with its null count, from a single aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_count)")


STAGED_NOT_NULL = ("customer_id", "order_id", "order_date", "order_time", "restaurant", "amount", "mode", "order_status")


def check_not_null_staged(stg: DataFrame) -> DataFrame:
    """Null counts of the staged columns that must never be null."""
    return null_counts(stg, STAGED_NOT_NULL)


def groups_over(df: DataFrame, keys: Sequence[str], n: int, count_name: str = "n") -> DataFrame:
    """Groups (null forming its own group) with more than n rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > n)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return groups_over(df.where(F.col(col).isNotNull()), [col], 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], count_name: str = "n") -> DataFrame:
    """Non-null values outside a list, with the rows carrying each."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def check_accepted_modes(typed_lines: DataFrame) -> DataFrame:
    """Normalised payment modes staging cannot accept, with line counts."""
    m = typed_lines.select(normalize_mode(F.col("mode")).alias("mode"))
    return m.where(~F.coalesce(F.col("mode").isin(list(PAYMENT_MODES)), F.lit(False))).groupBy("mode").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def check_accepted_statuses(typed_lines: DataFrame) -> DataFrame:
    """Normalised order statuses staging cannot accept, with line counts."""
    s = typed_lines.select(normalize_status(F.col("Status")).alias("order_status"))
    return s.where(~F.coalesce(F.col("order_status").isin(list(ORDER_STATUSES)), F.lit(False))).groupBy(
        "order_status"
    ).agg(F.count(F.lit(1)).alias("line_count"))


def check_amount_positive(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("amount") <= 0).select("order_id", "amount")


def check_rating_range(fact: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    r = F.col("ratings")
    return fact.where(r.isNotNull() & ((r < lo) | (r > hi))).select("order_id", "ratings")


def check_raw_rating_range(typed_lines: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    r = F.col("ratings")
    return typed_lines.where(r.isNotNull() & ((r < lo) | (r > hi))).groupBy("ratings").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def check_items_not_empty(stg: DataFrame) -> DataFrame:
    return stg.where(F.size("items") == 0).select("order_id", F.array_join("items", ":").alias("items"))


def check_duplicate_orders(stg: DataFrame) -> DataFrame:
    return groups_over(stg, ["order_id"], 1, "row_count")


def compare_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Puts two one-row aggregates side by side and keeps the row when they
    differ.  The second total enters as a scalar subquery, so no join is
    planned."""
    (ca,), (cb,) = a.columns, b.columns
    both = a.select(F.col(ca), b.scalar().alias(cb))
    return both.where(~F.col(ca).eqNullSafe(F.col(cb)))


def row_total(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def check_rows_preserved(stg: DataFrame, classified: DataFrame) -> DataFrame:
    return compare_totals(row_total(stg, "staging_rows"), row_total(classified, "intermediate_rows"))


def check_no_fanout(fact: DataFrame, classified: DataFrame) -> DataFrame:
    return compare_totals(row_total(fact, "fct_rows"), row_total(classified, "source_rows"))


def check_histogram_total(histogram: DataFrame, fact: DataFrame) -> DataFrame:
    total = histogram.agg(F.coalesce(F.sum("order_ratings"), F.lit(0)).cast("long").alias("histogram_total"))
    rated = fact.agg(F.count("ratings").alias("rated_orders"))
    return compare_totals(total, rated)


def check_max_per_sentiment(top: DataFrame, n: int = 5) -> DataFrame:
    return groups_over(top, ["feedback_sentiment"], n)


def check_top_feedback_pairs_unique(top: DataFrame) -> DataFrame:
    return groups_over(top, ["feedback_sentiment", "feedback"], 1)


def orphan_keys(keys: DataFrame, parents: DataFrame) -> DataFrame:
    """Different non-null `key_value`s of each `column_name` that no parent has."""
    used = keys.select("column_name", "key_value").where("key_value is not null").distinct()
    return used.join(parents, ["column_name", "key_value"], "left_anti")


def check_fact_relationships(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that point to no dimension row, one row per (column, order).

    Only different keys are looked up. The fact is read again for the orders of
    orphans: by a filter if these are few, else by a join in which the orders of one
    key are spread over `SPREAD` tasks.
    """
    keys = [key for _name, _src, key, _label in DIMENSIONS]
    listed = F.array(*(F.struct(F.lit(k).alias("column_name"), F.col(k).alias("key_value")) for k in keys))
    rows = fact.select("order_id", F.inline(listed)).select("column_name", "order_id", "key_value")
    parents = reduce(DataFrame.unionByName, (dims[name].select(F.lit(key).alias("column_name"), F.col(key).alias("key_value")) for name, _src, key, _label in DIMENSIONS))
    orphans = orphan_keys(rows, parents)
    few = orphans.limit(LISTED_ORPHANS + 1).collect()
    if len(few) <= LISTED_ORPHANS:
        by_column = ((F.col("column_name") == k) & F.col("key_value").isin([r.key_value for r in few if r.column_name == k]) for k in keys)
        return rows.where(reduce(Column.__or__, by_column))
    spread = orphans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(SPREAD)).cast("int"))
    return rows.join(spread, ["column_name", "key_value", "part"], "left_semi").select("column_name", "order_id", "key_value")


def check_dimension_keys_unique(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension values that are null or occur more than once."""
    parts = []
    for name, _src, key, label in DIMENSIONS:
        d = dims[name]
        for col in (key, label):
            v = F.col(col).cast("string").alias("value")
            g = d.groupBy(v).agg(F.count(F.lit(1)).alias("n")).where(F.col("value").isNull() | (F.col("n") > 1))
            parts.append(g.select(F.lit(name).alias("dimension"), F.lit(col).alias("column_name"), "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_category_values(classified: DataFrame) -> DataFrame:
    """Classified rows whose non-null category or sentiment is outside the
    known labels, counted per (column, value)."""
    known = {
        "category": list(CATEGORIES) + [UNCLASSIFIED],
        "feedback_sentiment": list(SENTIMENTS) + [UNCLASSIFIED],
    }
    parts = []
    for col, values in known.items():
        c = F.col(col)
        g = classified.where(c.isNotNull() & ~c.isin(values)).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(g.select(F.lit(col).alias("column_name"), "value", "n"))
    return parts[0].unionByName(parts[1])


def _range_failures(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("failures"))


def check_mart_ranges(stg: DataFrame, histogram: DataFrame, top: DataFrame, detail: DataFrame) -> DataFrame:
    """Failure counts of the declared range and not-null checks of the
    marts and staged amounts; the unrated histogram row (null, 0) fails two
    of them by design."""
    r = F.col("ratings")
    checks = [
        ("stg_orders", "amount", stg, F.coalesce(F.col("amount") <= 0, F.lit(False))),
        ("mart_ratings_distribution", "ratings", histogram, r.isNull() | (r < 1) | (r > 5)),
        ("mart_ratings_distribution", "order_ratings", histogram, F.coalesce(F.col("order_ratings") < 1, F.lit(False))),
        ("mart_feedback_top_app", "order_count", top, F.coalesce(F.col("order_count") < 1, F.lit(False))),
        ("mart_order_feedback_detail", "ratings", detail, r.isNotNull() & ((r < 1) | (r > 5))),
    ]
    parts = [
        _range_failures(df, cond).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col("failures").cast("long"))
        for m, c, df, cond in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
