"""Cleaning and data quality checks for stored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from shoptrail.functions.numbers import finite_or_null, length_or_zero, sum_or_zero
from shoptrail.functions.text import ascii_lower, ascii_upper, page_path, strip_to_null
from shoptrail.functions.times import utc_date
from shoptrail.operators.events import deduplicate_messages, filter_events, is_usable
from shoptrail.operators.skew import join_lookup
from shoptrail.schemas import CART, FEATURES, PURCHASE, VIEW


def clean_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the normalized events with a `changed` flag, and the invalid events unmodified.

    Removes query strings from pages. Trims event names, ids, currencies and coupons, converting
    empty strings to null. Lowercases event names and uppercases currencies and coupons. An event
    is invalid if its name or user id is null after normalization. Cleaning is idempotent.
    """
    header_cols = {
        "event": ascii_lower(strip_to_null("event")),
        "user_id": strip_to_null("user_id"),
        "client_id": strip_to_null("client_id"),
        "page": strip_to_null(page_path("page")),
    }
    changed = lit(False)
    for name, normalized in header_cols.items():
        changed |= ~normalized.eqNullSafe(col(name))
    ecommerce = col("ecommerce")
    for name in ("purchase.currency", "purchase.coupon"):
        normalized = ascii_upper(strip_to_null(f"ecommerce.{name}"))
        changed |= ~normalized.eqNullSafe(col(f"ecommerce.{name}"))
        ecommerce = ecommerce.withField(name, normalized)

    is_valid = header_cols["event"].isNotNull() & header_cols["user_id"].isNotNull()
    cleaned_cols = {**header_cols, "ecommerce": ecommerce, "changed": changed}
    return events.filter(is_valid).withColumns(cleaned_cols), events.filter(~is_valid)


def daily_quality(events: DataFrame) -> DataFrame:
    """Count total rows, redelivered duplicates and failures of each check per UTC day."""
    checks = _failed_checks()
    flagged = events.select(
        "*", *(f"ecommerce.purchase.{name}" for name in FEATURES)
    ).select(
        "message_id",
        utc_date("event_datetime").alias("event_date"),
        *(failed.alias(name) for name, failed in checks.items()),
    )
    row_count = col("count")
    return (
        flagged.groupBy(*flagged.columns)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - 1).alias("copies"),
            *(sum_or_zero(when(col(name), row_count)).alias(name) for name in checks),
        )
    )


def _failed_checks() -> dict[str, Column]:
    event = col("event")
    return {
        "other_events": ~event.isin(VIEW, CART, PURCHASE),
        "empty_user": col("user_id") == "",
        "no_client": coalesce("client_id", lit("")) == "",
        "no_items": event.isin(VIEW, CART)
        & (length_or_zero("ecommerce.items.item_id") == 0),
        "unscorable": (event == PURCHASE) & ~is_usable(),
        "not_positive": (event == PURCHASE) & (finite_or_null("value") <= 0),
    }


def find_duplicate_orders(events: DataFrame) -> DataFrame:
    """Find transactions sent under multiple message ids and sum the value of the duplicates."""
    orders = (
        filter_events(events, PURCHASE)
        .select(
            "message_id",
            "user_id",
            "ecommerce.purchase.transaction_id",
            finite_or_null("ecommerce.purchase.value").alias("value"),
        )
        .filter("transaction_id <> ''")
    )
    duplicate_txns = (
        orders.groupBy("transaction_id")
        .agg(
            F.min("message_id").alias("first_id"), F.max("message_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    is_duplicate = col("message_id") > col("first_id")
    return (
        deduplicate_messages(
            join_lookup(orders, duplicate_txns, ["transaction_id"], "inner")
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
            min_by("user_id", "message_id").alias("user_id"),
            min_by("value", "message_id").alias("first_value"),
            sum_or_zero(when(is_duplicate, col("value"))).alias("repeated_value"),
            (F.min("value") < F.max("value")).eqNullSafe(True).alias("values_differ"),
        )
    )
