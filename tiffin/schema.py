"""Names, domains and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw column names every drop file's header must carry, in the
# order they are reported when missing (case-sensitive; `restaurnt` is the
# senders' own spelling).
REQUIRED_COLUMNS = (
    "Customer_id",
    "date",
    "time",
    "order_id",
    "items",
    "amount",
    "mode",
    "restaurnt",
    "Status",
    "ratings",
    "feedback",
)

# Raw values that mean "no value" when typing a line.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "None")

# Order date formats, tried in this order; the first one that reads the whole
# text as a valid date wins.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "yyyyMMdd", "d MMM yyyy", "yyyy-M-d H:m:s")

# Closed domains of the staged payment mode and order status.
PAYMENT_MODES = ("Online", "Cash", "Wallet", "Card")
ORDER_STATUSES = ("Delivered", "Cancelled", "Not delivered", "On Hold")

# Feedback topics and sentiments, plus the label for text nobody classified.
CATEGORIES = (
    "Merchant (Food Quality)",
    "Platform(Logistics)",
    "App & System",
    "Pricing",
    "Overall",
)
SENTIMENTS = ("Negative", "Positive")
UNCLASSIFIED = "Unclassified"

# Reasons a line can be set aside, in the order they are reported.
QUARANTINE_REASONS = ("date", "time", "mode", "status")

# The typed raw order row, as loaded into the raw table (after `ds`).
RAW_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("Customer_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("amount", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("restaurnt", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("ratings", T.IntegerType()),
        T.StructField("feedback", T.StringType()),
    ]
)
RAW_TYPED_COLUMNS = tuple(f.name for f in RAW_TYPED_SCHEMA.fields)

# Staged order columns, in output order.
STAGED_COLUMNS = (
    "customer_id",
    "order_date",
    "order_time",
    "order_id",
    "items",
    "mode",
    "restaurant",
    "amount",
    "order_status",
    "ratings",
    "feedback",
)
CLASSIFIED_COLUMNS = STAGED_COLUMNS + ("category", "feedback_sentiment")

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "restaurant_id",
    "order_status_id",
    "mode_id",
    "category_id",
    "order_date",
    "order_time",
    "amount",
    "ratings",
    "feedback",
    "feedback_sentiment",
)
