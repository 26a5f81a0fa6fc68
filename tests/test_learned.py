"""Topics of comments and expected ratings, on made-up rows and on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tiffin.operators import comments, ratings
from tiffin.plans import jobs
from tiffin.sources import tables

COMMENTS = "comment_id long, comment string, praised array<string>, criticised array<string>"


def test_phrases(spark):
    texts = ["Late, 20 minutes LATE", "", None, "!?", "phở"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").orderBy("id")
    got = [r.p for r in rows.select(comments.phrases(F.col("t")).alias("p")).collect()]
    assert set(got[0]) == {"late", "0", "minutes", "late 0", "0 minutes", "minutes late", "late 0 minutes", "0 minutes late"}
    assert got[1:] == [[], None, [], ["phở"]]


def test_comments_are_judged_without_their_own_labels(spark):
    rider, price = "rider was late", "good price"
    rows = [(i, rider, [], ["Platform(Logistics)"]) for i in range(10)] + [(10 + i, price, ["Pricing"], []) for i in range(10)]
    # The last labelled one is labelled wrongly; one has a missing list and so counts as not labelled.
    rows += [(20, rider, ["Overall"], []), (21, f"{price}, but {rider}", None, None), (22, price, ["Overall"], None), (23, None, [], ["Overall"]), (24, "", None, None), (25, "new words", ["Overall", None], [])]
    found = {tuple(r) for r in comments.comment_topics(spark.createDataFrame(rows, COMMENTS)).collect()}
    late, cheap = ("Platform(Logistics)", "Negative"), ("Pricing", "Positive")
    # Without its own, each comment on the price has nine others: 9 of 9 + 2 is enough.
    # Each on the rider has 9 of 10 + 2, which is not; the wrongly labelled one has 10 of 10 + 2.
    assert found == {(i, *cheap) for i in range(10, 20)} | {(20, *late), (21, *cheap), (22, *cheap)}
    assert comments.comment_topics(spark.createDataFrame([], COMMENTS)).isEmpty()


def test_phrases_of_comments_are_not_broadcast(spark):
    found = comments.comment_topics(tables.survey_comments(spark, data_dir("sf0.001")))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_topics_agree_with_labels(spark, size):
    root = data_dir(size)
    labelled = tables.survey_comments(spark, root).where("praised is not null and criticised is not null").collect()
    given = {(r.comment_id, t, s) for r in labelled for s, topics in (("Positive", r.praised), ("Negative", r.criticised)) for t in topics}
    rows = [tuple(r) for r in jobs.comment_topics(spark, root).collect()]
    ids = {r.comment_id for r in labelled}
    found = {r for r in rows if r[0] in ids}
    assert len(set(rows)) == len(rows) and len(labelled) >= 500
    assert len(found & given) >= 0.95 * len(found) and len(found & given) >= 0.95 * len(given)


def test_expected_ratings_equal_a_plain_computation(spark):
    schema = "order_id string, ratings int, feedback string, category string, feedback_sentiment string, versions long"
    # "a2" and "a3" are two versions of one order.
    rows = [("a1", 1, "late", "L", "N", 1), ("a2", 5, "late", "L", "N", 2), ("a3", 5, "late", "L", "N", 2), ("a4", None, "late", "L", "N", 1), ("b", 2, "slow", "L", "N", 1), ("c", None, "", "U", "U", 1), ("d", 4, "fine", "O", "P", 1)]

    def expected(row):
        left = [r for r in rows if r[1] is not None and r[0] != row[0] and {r[0], row[0]} != {"a2", "a3"}]
        mean = 3.0
        for group in (left, [r for r in left if r[3:5] == row[3:5]], [r for r in left if r[2] == row[2]]):
            mean = (sum(r[1] for r in group) + ratings.WEIGHT * mean) / (len(group) + ratings.WEIGHT)
        return mean

    got = {r.order_id: r.expected_rating for r in ratings.expected_ratings(spark.createDataFrame(rows, schema)).collect()}
    assert got == {r[0]: pytest.approx(expected(r)) for r in rows}
    unrated = ratings.expected_ratings(spark.createDataFrame([("x", None, "", "U", "U", 1)], schema)).collect()
    assert [r.expected_rating for r in unrated] == [3.0]


def test_expected_ratings_explain_real_ones(spark):
    root = data_dir("sf0.01")
    found = jobs.expected_ratings(spark, root).checkpoint()
    miss = F.avg(F.pow(F.col("expected_rating") - F.col("ratings"), 2)) / F.var_pop("ratings")
    rated = found.where("ratings is not null").agg(F.count("*"), miss, F.avg("expected_rating") - F.avg("ratings")).first()
    assert rated[0] >= 10_000 and rated[1] <= 0.8 and abs(rated[2]) <= 0.05
    assert found.where("expected_rating is null or expected_rating not between 1 and 5").isEmpty()
    orders = jobs.stg_orders(spark, root).select("order_id", "ratings")
    assert found.count() == orders.count() and found.select("order_id", "ratings").exceptAll(orders).isEmpty()
