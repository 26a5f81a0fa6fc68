"""The declared data tests each find a fault, and published models outlast their
session. The faulty rows are made up."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.operators import declared
from tiffin.operators.declared import DataTest
from tiffin.plans import published
from tiffin.sources import tables


@pytest.fixture(scope="module")
def source(spark):
    root = data_dir("sf0.001")
    return tables.drop_files(spark, root), tables.order_drops(spark, root)


@pytest.fixture(scope="module")
def stored(source):
    folder = tempfile.mkdtemp(prefix="tiffin-published-")
    return folder, published.publish_models(*source, folder)


def failures(df):
    return {(r.model, r.column_name, r.test): r.failures for r in df.collect()}


def with_faults(df):
    """The rows, and besides them: six equal rows of odd values, and one of nulls."""
    odd = {"bigint": -9, "int": -9, "string": "odd", "date": "1900-01-01"}
    values = [F.lit(odd[t]).cast(t).alias(c) if t in odd else F.array().cast(t).alias(c) for c, t in df.dtypes]
    nulls = [F.lit(None).cast(t).alias(c) for c, t in df.dtypes]
    one = df.sparkSession.range(6)
    return df.unionByName(one.select(*values)).unionByName(one.limit(1).select(*nulls))


def test_every_test_finds_a_fault(stored):
    _, models = stored
    before = failures(declared.quality_report(models))
    faulty = {name: with_faults(df) for name, df in models.items()}
    # Two models gain more rows than the others, and keys lose their parents.
    faulty["stg_orders"] = with_faults(faulty["stg_orders"])
    faulty["fct_orders"] = with_faults(with_faults(faulty["fct_orders"]))
    for name in ("dim_restaurant", "dim_order_status", "dim_payment_mode", "dim_category"):
        faulty[name] = faulty[name].where(f"{models[name].columns[0]} <> -9 or rand() < 0")
        faulty[name] = faulty[name].union(models[name]).union(models[name].sparkSession.range(1).select(*[F.lit(None).cast(t) for _, t in models[name].dtypes]))
        if name != "dim_restaurant":
            faulty[name] = faulty[name].union(models[name].sparkSession.range(1).select(F.lit(7).cast("bigint"), F.lit("odd")))
    after = failures(declared.quality_report(faulty))
    assert len(before) == len(after) == 76
    assert [k for k in before if after[k] <= before[k]] == []


def test_failures_are_rows_or_values(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", None), (2, "b", 9), (3, "b", 9), (None, "c", 0)], "id long, kind string, n int")
    parents = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    tests = [
        (DataTest("t", "id", "not_null"), 1), (DataTest("t", "id", "not_null", where="kind <> 'c'"), 0), (DataTest("t", "kind", "unique"), 2),
        (DataTest("t", "kind", "accepted_values", values=("a",)), 2), (DataTest("t", "n", "accepted_values", values=(5, 0), where="id > 2"), 1),
        (DataTest("t", "n", "accepted_range", least=1, most=8), 3), (DataTest("t", "id", "relationships", parent="p", parent_key="id"), 1),
        (DataTest("t", "", "unique_combination", columns=("id", "kind")), 1),
    ]
    for test, expected in tests:
        assert [r.failures for r in declared.run_tests({"t": rows, "p": parents}, [test]).collect()] == [expected], test
    assert [r.failures for r in declared.run_tests({"t": rows.limit(0)}, [tests[0][0]]).collect()] == [0]


def test_models_are_read_by_name_in_a_later_session(spark, source, stored):
    folder, models = stored
    later = spark.newSession()
    assert published.query_marts(later, folder).collect() == models["mart_feedback_top_app"].collect()
    total = published.query_marts(later, folder, "SELECT count(*) AS n FROM stg_orders JOIN fct_orders USING (order_id)").first().n
    assert total == models["fct_orders"].count()
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        published.query_marts(later, folder, "SELECT * FROM raw_orders")
    with pytest.raises(ValueError):
        published.query_marts(later, f"{folder}/nowhere")


def test_publishing_again_replaces_the_models(spark, source, stored):
    folder, _ = stored
    files, drops = source
    published.publish_models(files, drops.where("src_line < 20"), folder)
    fewer = published.query_marts(spark, folder, "SELECT count(*) AS n FROM fct_orders").first().n
    assert 0 < fewer < stored[1]["fct_orders"].count()
