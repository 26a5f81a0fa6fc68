"""The fixed feedback lexicon: exact phrases mapped to topic and sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import UNCLASSIFIED

# The sixteen stock feedback phrases with their topic and sentiment, matched
# exactly and case-sensitively ('didnt' has no apostrophe, 'Platform(Logistics)'
# no space, and 'Coupon applied' is a complaint).
FIXED_LEXICON = (
    ("Stale food", "Merchant (Food Quality)", "Negative"),
    ("Food not good", "Merchant (Food Quality)", "Negative"),
    ("Late delivery", "Platform(Logistics)", "Negative"),
    ("Delivery boy didnt come at doorstep", "Platform(Logistics)", "Negative"),
    ("Fast delivery", "Platform(Logistics)", "Positive"),
    ("Difficult to order", "App & System", "Negative"),
    ("Complicated procedure", "App & System", "Negative"),
    ("Coupon applied", "App & System", "Negative"),
    ("Easy to order", "App & System", "Positive"),
    ("Will order again", "App & System", "Positive"),
    ("High price", "Pricing", "Negative"),
    ("Cheap and best", "Pricing", "Positive"),
    ("Worth", "Pricing", "Positive"),
    ("Awesome experience", "Overall", "Positive"),
    ("Good service", "Overall", "Positive"),
    ("Nice", "Overall", "Positive"),
)


def _lookup(c: Column, lexicon, pos: int) -> Column:
    pairs = []
    for row in lexicon:
        pairs += [F.lit(row[0]), F.lit(row[pos])]
    return F.coalesce(F.element_at(F.create_map(*pairs), c), F.lit(UNCLASSIFIED)) if pairs else F.lit(UNCLASSIFIED)


def feedback_category(c: Column, lexicon=FIXED_LEXICON) -> Column:
    """Topic of an exact phrase, else 'Unclassified'."""
    return _lookup(F.coalesce(c, F.lit("\u0000null")), lexicon, 1)


def feedback_sentiment(c: Column, lexicon=FIXED_LEXICON) -> Column:
    """Sentiment of an exact phrase, else 'Unclassified'."""
    return _lookup(F.coalesce(c, F.lit("\u0000null")), lexicon, 2)
