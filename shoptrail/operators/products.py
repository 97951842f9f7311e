"""Product analytics: conversion funnels, best sellers and list attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lit,
    struct,
    when,
)

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import period_number, add_elapsed_time
from shoptrail.operators.events import filter_events, first_item, order_lines
from shoptrail.operators.skew import join_lookup, top_n_per_group
from shoptrail.schemas import CART, PURCHASE, VIEW
from shoptrail.session import checkpointed


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then purchased it."""
    event = col("event")
    event_time = col("event_datetime")
    user_item_keys = ["user_id", "item_id"]
    timestamped = events.filter(event_time.isNotNull())
    item_ids = when(event == VIEW, array(first_item("item_id"))).otherwise(
        col("ecommerce.purchase.items.item_id")
    )
    funnel_bounds = checkpointed(
        timestamped.filter(event.isin(VIEW, PURCHASE))
        .withColumn("item_id", explode(item_ids))
        .groupBy(*user_item_keys)
        .agg(
            F.min(when(event == VIEW, event_time)).alias("first_view"),
            F.max(when(event == PURCHASE, event_time)).alias("last_purchase"),
        )
        .filter("item_id IS NOT NULL AND first_view IS NOT NULL")
    )
    cart_adds = filter_events(timestamped, CART).select(
        "user_id", event_time, explode("ecommerce.items.item_id").alias("item_id")
    )
    cart_users = (
        join_lookup(
            cart_adds.filter("item_id IS NOT NULL"),
            funnel_bounds,
            user_item_keys,
            "inner",
        )
        .filter(event_time >= col("first_view"))
        .groupBy(*user_item_keys)
        .agg(bool_or(event_time <= col("last_purchase")).alias("bought"))
        .select("item_id", lit(True).alias("carted"), "bought")
    )
    return (
        funnel_bounds.select(
            "item_id", lit(False).alias("carted"), lit(False).alias("bought")
        )
        .unionByName(cart_users)
        .groupBy("item_id")
        .agg(
            count_if(~col("carted")).alias("viewers"),
            count_if("carted").alias("carters"),
            count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per category by units sold, breaking ties by lowest item id.

    A unit total that overflows 64 bits is ranked correctly but returned as null.
    """
    sales = (
        order_lines(events, ("item_category", "item_id", "item_price", "quantity"))
        .filter("item_id IS NOT NULL")
        .groupBy("message_id", "item_category", "item_id")
        .agg(
            F.sum(col("quantity").cast("decimal(38, 0)")).alias("units"),
            F.sum(finite_or_null("item_price") * col("quantity")).alias("revenue"),
        )
        .groupBy("item_category", "item_id")
        .agg(
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
            count("*").alias("purchases"),
        )
    )
    ranked = top_n_per_group(sales, "item_category", [desc("units"), "item_id"], top_n)
    units = col("units").try_cast("bigint")
    return ranked.select(
        "item_category", "place", "item_id", units, "revenue", "purchases"
    )


def attribute_to_lists(
    events: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Attribute each order line to its buyer's last view of the product within `lookback`.

    Views and purchases are aggregated to one row per user, product and timestamp, then scanned in
    order within time buckets as long as the lookback. The bucket length bounds the window partition
    size even for hot user-product keys, and each line joins to at most one view.
    """
    join_keys = ["user_id", "item_id", "event_datetime"]
    lines = order_lines(
        events, ("item_id", "item_price", "quantity"), "user_id", "event_datetime"
    )
    period = period_number("event_datetime", lookback)
    view = struct("event_datetime", "message_id", first_item("item_list_id"))
    views = filter_events(events, VIEW).select(
        "user_id",
        first_item("item_id"),
        "event_datetime",
        explode(array(period, period + 1)).alias("period"),
        view.alias("view"),
    )
    purchases = filter_events(events, PURCHASE).select(
        "user_id",
        explode("ecommerce.purchase.items.item_id").alias("item_id"),
        "event_datetime",
        period.alias("period"),
    )
    window = Window.partitionBy("user_id", "item_id", "period").orderBy(
        "event_datetime"
    )
    within_lookback = col("event_datetime") <= add_elapsed_time(
        "view.event_datetime", lookback
    )
    attributions = (
        views.unionByName(purchases, allowMissingColumns=True)
        .filter("item_id IS NOT NULL AND event_datetime IS NOT NULL")
        .groupBy(*join_keys, "period")
        .agg(F.max("view").alias("view"), bool_or(col("view").isNull()).alias("bought"))
        .withColumn("view", last("view", ignorenulls=True).over(window))
        .filter(col("bought") & within_lookback)
        .select(
            *join_keys,
            col("view.message_id").alias("view_message_id"),
            "view.item_list_id"
        )
    )
    return join_lookup(lines, attributions, join_keys).select(
        "message_id",
        "position",
        "item_id",
        (col("item_price") * col("quantity")).alias("line_value"),
        "view_message_id",
        "item_list_id",
    )
