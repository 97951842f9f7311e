"""Cart additions and their conversion to purchases within a time window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, try_sum, when

from shoptrail.functions.times import HOUR, period_number, add_elapsed_time, utc_date
from shoptrail.operators.events import deduplicate_messages, filter_events, item_fields
from shoptrail.operators.skew import join_lookup
from shoptrail.schemas import CART, PURCHASE


def cart_activity(events: DataFrame) -> DataFrame:
    """Select timestamped cart additions and purchases, with item ids and quantities in `lines`."""
    event = col("event")
    fields = ("item_id", "quantity")
    line_items = when(event == CART, item_fields("ecommerce.items", fields)).otherwise(
        item_fields("ecommerce.purchase.items", fields)
    )
    return events.filter(
        event.isin(CART, PURCHASE) & isnotnull("event_datetime")
    ).select(
        "message_id", "event", "user_id", "event_datetime", line_items.alias("lines")
    )


def added_items(activity: DataFrame) -> DataFrame:
    """Return one row per add-to-cart message and product, with the total quantity."""
    return (
        deduplicate_messages(filter_events(activity, CART))
        .selectExpr(
            "message_id", "user_id", "event_datetime AS added_at", "inline(lines)"
        )
        .filter("item_id IS NOT NULL")
        .groupBy("message_id", "item_id", "user_id", "added_at")
        .agg(try_sum("quantity").alias("quantity"))
        .withColumn("added_on", utc_date("added_at"))
    )


def bought_items(activity: DataFrame) -> DataFrame:
    """Return one row per distinct user, product and purchase time."""
    line_items = filter_events(activity, PURCHASE).select(
        "user_id",
        explode("lines.item_id").alias("item_id"),
        col("event_datetime").alias("bought_at"),
    )
    purchases = line_items.filter("item_id IS NOT NULL").distinct()
    return purchases.withColumn("bought_on", utc_date("bought_at"))


def with_conversion_flag(
    additions: DataFrame, purchases: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Add `settled`: whether the user bought the product within `window` after adding it.

    To avoid a range join, timestamps are bucketed into periods of length `window`. Only two
    purchases then need checking: the last in the addition's period and the first in the next.
    """
    join_keys = ["user_id", "item_id", "period"]
    purchase_bounds = (
        purchases.withColumn("own_period", period_number("bought_at", window))
        .selectExpr("*", "explode(array(own_period, own_period - 1)) AS period")
        .groupBy(*join_keys)
        .agg(
            expr("max(bought_at) FILTER (WHERE period = own_period) AS last_here"),
            expr("min(bought_at) FILTER (WHERE period < own_period) AS first_after"),
        )
    )
    is_converted = (col("last_here") >= col("added_at")) | (
        col("first_after") <= add_elapsed_time("added_at", window)
    )
    bucketed_additions = additions.withColumn(
        "period", period_number("added_at", window)
    )
    return join_lookup(bucketed_additions, purchase_bounds, join_keys).select(
        *additions.columns, is_converted.eqNullSafe(True).alias("settled")
    )
