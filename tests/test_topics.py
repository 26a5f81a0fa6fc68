"""The learned feedback classifier: majority labels on odd label rows,
accuracy on texts held out of training, and the stated in-label accuracy of
the job over the labelled tables."""

from __future__ import annotations

from conftest import data_dir
from tiffin.operators import topics
from tiffin.plans import jobs
from tiffin.schema import UNCLASSIFIED

LABEL_COLS = ["feedback", "category", "sentiment"]

# Made-up feedback texts for the test: (category, sentiment, phrasings).
CLASSES = [
    ("App & System", "Negative", ["app crashed at checkout", "app keeps crashing on login", "payment page froze in the app",
                                  "login code never came", "the app froze again", "checkout button crashed the app"]),
    ("App & System", "Positive", ["app is smooth and easy", "checkout in the app was easy", "love the new app design",
                                  "easy app to order from", "app login was quick and easy", "smooth app checkout"]),
    ("Platform(Logistics)", "Negative", ["rider arrived very late", "delivery was two hours late", "courier never showed up",
                                         "late rider again", "rider cancelled the delivery", "delivery came late and cold"]),
    ("Platform(Logistics)", "Positive", ["rider was early", "super fast delivery", "courier arrived early and polite",
                                         "delivery was fast", "fast rider today", "early delivery thanks rider"]),
    ("Pricing", "Negative", ["prices are too high", "too expensive for the portion", "delivery fee is too high",
                             "expensive prices again", "high fee and high prices", "price went up too much"]),
    ("Merchant (Food Quality)", "Negative", ["food was stale and cold", "stale bread in the box", "food tasted bad and stale",
                                             "soggy stale fries", "the curry tasted bad", "cold and stale food"]),
]


def test_majority_labels_on_odd_rows(spark):
    rows = [
        ("t1", "Pricing", "Negative"),
        ("t1", "Pricing", "Negative"),
        ("t1", "Overall", "Positive"),
        ("t2", "Pricing", "Negative"),  # a tie goes to the smaller pair
        ("t2", "App & System", "Negative"),
        ("t3", None, "Negative"),  # rows missing a label are skipped
        ("t4", "Overall", None),
    ]
    got = {tuple(r) for r in topics.majority_labels(spark.createDataFrame(rows, LABEL_COLS)).collect()}
    assert got == {("t1", "Pricing", "Negative"), ("t2", "App & System", "Negative")}


def test_accuracy_on_held_out_texts(spark):
    train, held = [], []
    for cat, sent, texts in CLASSES:
        train += [(t, cat, sent) for t in texts[:-1]]
        held.append((texts[-1], cat, sent))
    labels = spark.createDataFrame(train + train[:3], LABEL_COLS)
    model = topics.train(labels)
    pred = {r.feedback: r for r in topics.predict(model, spark.createDataFrame([(t,) for t, _, _ in held], ["feedback"])).collect()}
    cat_ok = sum(pred[t].category == c for t, c, _ in held)
    sent_ok = sum(pred[t].feedback_sentiment == s for t, _, s in held)
    assert cat_ok >= len(held) - 1
    assert sent_ok >= len(held) - 1
    assert all(0.0 <= r.confidence <= 1.0 for r in pred.values())


def test_job_meets_stated_accuracy_on_labelled_texts(spark):
    root = data_dir("sf0.01")
    out = jobs.feedback_topic_classifier(spark, root)
    assert out.columns == ["feedback", "category", "feedback_sentiment", "confidence"]
    rows = out.collect()
    assert len({r.feedback for r in rows}) == len(rows)
    unclassified = {
        r.feedback
        for r in jobs.classify_feedback(spark, root).where(f"category = '{UNCLASSIFIED}' AND feedback <> ''").select("feedback").distinct().collect()
    }
    assert {r.feedback for r in rows} == unclassified
    majority = {r.feedback: r for r in topics.majority_labels(jobs.tables.feedback_labels(spark, root)).collect()}
    scored = [r for r in rows if r.feedback in majority]
    assert scored
    cat = sum(r.category == majority[r.feedback].category for r in scored) / len(scored)
    sent = sum(r.feedback_sentiment == majority[r.feedback].sentiment for r in scored) / len(scored)
    assert cat >= 0.85 and sent >= 0.90, (cat, sent, len(scored))
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
