"""Row-level transformations of typed events, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
    when,
    zip_with,
)

from shoptrail.functions.numbers import (
    finite_or_null,
    is_finite,
    length_or_zero,
    format_plain_decimal,
)
from shoptrail.functions.times import to_utc_timestamp_ntz, utc_date, weekday_name
from shoptrail.schemas import (
    CART,
    EVENT_HEADER,
    FEATURES,
    PURCHASE,
    VIEW,
    VIEWED_ITEM_FIELDS,
)

_SHARED_ITEM_FIELDS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_category",
    "item_variant",
)


def filter_events(events: DataFrame, event_name: str) -> DataFrame:
    """Filter events by exact name; the match is case- and whitespace-sensitive."""
    return events.filter(col("event") == event_name)


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages in a batch DataFrame by `message_id`, ignoring content.

    Duplicates are combined before the shuffle. Select the needed columns first to keep it small.
    """
    return df.dropDuplicates(["message_id"])


def with_weekday(events: DataFrame) -> DataFrame:
    """Add the UTC `event_date` of each event and the English name of its `weekday`."""
    with_date = events.withColumn("event_date", utc_date("event_datetime"))
    return with_date.withColumn("weekday", weekday_name("event_date"))


def with_item_counts(events: DataFrame) -> DataFrame:
    """Add the number of listed items and order lines in each event."""
    # Taking the size of a single field's array allows nested column pruning.
    return events.withColumns(
        {
            "item_count": length_or_zero("ecommerce.items.item_id"),
            "bought_count": length_or_zero("ecommerce.purchase.items.item_id"),
        }
    )


def first_item(field: str) -> Column:
    """Return a field of an event's first listed item, which for a view is the viewed product."""
    return get(col(f"ecommerce.items.{field}"), 0).alias(field)


def item_fields(items_col: str, fields: tuple[str, ...]) -> Column:
    """Project an array of items to the given fields in a way that allows nested column pruning."""
    return arrays_zip(*(col(f"{items_col}.{name}").alias(name) for name in fields))


def item_views(events: DataFrame) -> DataFrame:
    """Flatten each product view into its header and its first item, with numbers as strings."""
    item_cols = {name: first_item(name).cast("string") for name in VIEWED_ITEM_FIELDS}
    item_cols["price"] = format_plain_decimal(first_item("price"))
    return filter_events(events, VIEW).select(
        "message_id",
        to_utc_timestamp_ntz("event_datetime").alias("event_datetime"),
        *EVENT_HEADER.names[1:],
        *(column.alias(name) for name, column in item_cols.items()),
    )


def cart_lines(events: DataFrame) -> DataFrame:
    """Explode add-to-cart events into item rows; an event with no items gets a row at position 0."""
    items = item_fields(
        "ecommerce.items", ("item_id", "item_name", "price", "quantity")
    )
    return (
        filter_events(events, CART)
        .select("*", posexplode_outer(items).alias("offset", "item"))
        .select(
            "message_id",
            coalesce(col("offset") + 1, lit(0)).alias("position"),
            "event_datetime",
            "user_id",
            "client_id",
            "item.item_id",
            "item.item_name",
            "item.price",
            "item.quantity",
            (col("item.price") * col("item.quantity")).alias("line_value"),
        )
    )


def item_lines(events: DataFrame) -> DataFrame:
    """Flatten the listed items and the order lines of every event into one table, in one pass."""
    shared_sql = ", ".join(f"item.{name} AS {name}" for name in _SHARED_ITEM_FIELDS)
    listed_sql = f"""transform(ecommerce.items, (item, offset) -> struct(
        'items' AS origin, offset + 1 AS position, item.index AS item_index, {shared_sql},
        item.item_list_id AS item_list_id, string(NULL) AS item_coupon,
        item.price AS unit_price, item.quantity AS quantity))"""
    order_sql = f"""transform(ecommerce.purchase.items, (item, offset) -> struct(
        'purchase' AS origin, offset + 1 AS position, bigint(NULL) AS item_index, {shared_sql},
        string(NULL) AS item_list_id, item.item_coupon AS item_coupon,
        item.item_price AS unit_price, item.quantity AS quantity))"""
    lines_sql = f"inline(concat(coalesce({listed_sql}, array()), coalesce({order_sql}, array())))"
    lines = events.selectExpr("message_id", "event", "user_id", lines_sql)
    key_cols = ["message_id", "origin", "position"]
    return lines.select(
        *key_cols, *(name for name in lines.columns if name not in key_cols)
    )


def purchase_values(events: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select `keep_cols` and `value` for each purchase with a finite value."""
    values = filter_events(events, PURCHASE).select(
        *keep_cols, "ecommerce.purchase.value"
    )
    return values.filter(is_finite("value"))


def purchase_features(events: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select `keep_cols` and the reported tax, shipping and value of each purchase."""
    features = (f"ecommerce.purchase.{name}" for name in FEATURES)
    return filter_events(events, PURCHASE).select(*keep_cols, *features)


def is_usable() -> Column:
    """Return a null-safe check that all features are finite, as the detectors require."""
    tax_finite, shipping_finite, value_finite = (is_finite(name) for name in FEATURES)
    return (tax_finite & shipping_finite & value_finite).eqNullSafe(True)


def usable_purchases(events: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return the features of the purchases that a detector can train on or score."""
    return purchase_features(events, *keep_cols).filter(is_usable())


def order_lines(
    events: DataFrame, fields: tuple[str, ...], *keep_cols: str
) -> DataFrame:
    """Explode deduplicated purchases into order lines with their `position` and given fields."""
    lines = item_fields("ecommerce.purchase.items", fields)
    orders = filter_events(events, PURCHASE).select(
        "message_id", *keep_cols, lines.alias("lines")
    )
    return (
        deduplicate_messages(orders)
        .select("message_id", *keep_cols, posexplode("lines").alias("offset", "line"))
        .select(
            "message_id", (col("offset") + 1).alias("position"), *keep_cols, "line.*"
        )
    )


def line_totals(events: DataFrame) -> DataFrame:
    """Compare each purchase's reported value with the sum of its priced lines."""
    amounts = zip_with(
        "item_price", "quantity", lambda price, units: finite_or_null(price) * units
    )
    total = aggregate("amounts", lit(0.0), lambda acc, amount: acc + amount)
    fields = ("items.item_price", "items.quantity", "value")
    return (
        filter_events(events, PURCHASE)
        .select("message_id", *(f"ecommerce.purchase.{name}" for name in fields))
        .withColumn("amounts", array_compact(amounts))
        .select(
            "message_id",
            length_or_zero("quantity").alias("line_count"),
            length_or_zero("amounts").alias("priced_lines"),
            when(array_size("amounts") > 0, total).alias("line_total"),
            finite_or_null("value").alias("value"),
        )
        .withColumn("value_ratio", try_divide("value", "line_total"))
    )
