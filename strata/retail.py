"""The retail preset: column names, formats and thresholds of the sales feed."""

from __future__ import annotations

# Business columns of a sale line, in file order after header normalisation.
REQUIRED_COLUMNS = (
    "transaction_id",
    "date",
    "gender",
    "age",
    "age_group",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
)
KEY = "transaction_id"
# The eight business fields other than the key.
BUSINESS_FIELDS = REQUIRED_COLUMNS[1:]
# Raw feed columns carried by txn_feed, in table order.
FEED_COLUMNS = ("transaction_id", "file_id") + BUSINESS_FIELDS + ("store_code",)
AUDIT_COLUMNS = ("ingestion_timestamp", "source_file")
BRONZE_COLUMNS = REQUIRED_COLUMNS + AUDIT_COLUMNS

# Cleaning rules.
TEXT_COLUMNS = ("gender", "age_group", "product_category")
INT_COLUMNS = ("age", "quantity", "price_per_unit", "total_amount")
FILL_ZERO_COLUMNS = ("quantity", "price_per_unit", "total_amount")
POSITIVE_COLUMNS = ("age", "quantity", "price_per_unit")

# Price bands on unit price: (lower bound, label), highest first; below all is LOW.
PRICE_BANDS = ((500, "HIGH"), (100, "MEDIUM"))
PRICE_BAND_DEFAULT = "LOW"
# Purchase type on the total amount.
BULK_THRESHOLD = 1000
BULK_LABEL = "BULK_PURCHASE"
REGULAR_LABEL = "REGULAR_PURCHASE"
# Age bands of the source: (upper bound exclusive, label); the rest is SENIOR.
AGE_BANDS = ((30, "ADOLESCENT"), (50, "ADULT"))
AGE_BAND_DEFAULT = "SENIOR"

SILVER_COLUMNS = (
    "transaction_id",
    "date",
    "gender",
    "age",
    "age_group",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
    "ingestion_timestamp",
    "source_file",
    "price_category",
    "purchase_type",
    "processing_date",
    "days_since_purchase",
)
# Columns whose change opens a new history version.
TRACKED_COLUMNS = ("product_category", "quantity", "price_per_unit", "total_amount")
HISTORY_COLUMNS = SILVER_COLUMNS + ("start_date", "end_date", "is_active")
