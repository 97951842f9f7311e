"""Streaming consumers that maintain windowed aggregates for dashboards.

Device timestamps can lag by days or years, so these consumers set no event-time watermark. Late
rows update their original window, and the latest window is visible while still incomplete.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    period_start,
    add_elapsed_time,
)
from shoptrail.models.registry import Detector
from shoptrail.operators.events import (
    filter_events,
    first_item,
    purchase_values,
    usable_purchases,
)
from shoptrail.operators.skew import top_n_per_group
from shoptrail.operators.wire import valid_events
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)


def start_minute_traffic(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Upsert delivery counts and payload bytes per minute of publish time into `minute_traffic`."""
    payload_size = coalesce(octet_length("data"), lit(0)).cast("long")
    traffic = (
        messages.groupBy(period_start("publish_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("deliveries"),
            F.sum(payload_size).alias("payload_bytes"),
            F.max(payload_size).alias("largest_bytes"),
        )
        .withColumn("per_second", col("deliveries") / MINUTE.total_seconds())
    )
    upsert = warehouse.minute_traffic.upsert
    return start_foreach_batch(traffic, upsert, warehouse, "minute_traffic", options)


def start_minute_revenue(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Upsert purchase counts and revenue per minute of event time into `minute_revenue`."""
    minute = period_start("event_datetime", MINUTE).alias("minute_start")
    purchases = purchase_values(valid_events(messages, PURCHASE), "message_id", minute)
    revenue = _revenue_by(deduplicate_stream(purchases, options), "minute_start")
    upsert = warehouse.minute_revenue.upsert
    return start_foreach_batch(revenue, upsert, warehouse, "minute_revenue", options)


def start_hourly_revenue(
    messages: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    grace_period: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Aggregate on-time purchases into `hour_revenue`; append late ones to `revenue_corrections`.

    A purchase is late if it was published more than `grace_period` after its hour ended. This
    depends only on the message, so replays and backlogs never change how it is classified.
    """
    is_late = col("publish_time") > add_elapsed_time("hour_start", HOUR + grace_period)

    def write_batch(batch: DataFrame, label: str) -> None:
        warehouse.revenue_corrections.append(batch.filter(is_late), label)
        warehouse.hour_revenue.accumulate(
            _revenue_by(batch.filter(~is_late), "hour_start"), label
        )

    hour = period_start("event_datetime", HOUR).alias("hour_start")
    events = valid_events(messages, PURCHASE)
    deduped = deduplicate_stream(
        purchase_values(events, "message_id", "publish_time", hour), options
    )
    return start_foreach_batch(deduped, write_batch, warehouse, "hour_closing", options)


def hourly_revenue_with_corrections(warehouse: Warehouse) -> DataFrame:
    """Join each hour's on-time totals with its late-purchase totals."""
    on_time = warehouse.hour_revenue.read()
    on_time = on_time.toDF("hour_start", "on_time_purchases", "on_time_revenue")
    late = _revenue_by(warehouse.revenue_corrections.read(), "hour_start")
    late = late.toDF("hour_start", "late_purchases", "late_revenue")
    return on_time.join(late, "hour_start", "full").fillna(0)


def _revenue_by(purchases: DataFrame, window_col: str) -> DataFrame:
    return purchases.groupBy(window_col).agg(
        count("*").alias("purchases"), F.sum("value").alias("revenue")
    )


def start_hour_anomalies(
    messages: DataFrame,
    detector: Detector,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Upsert hourly anomaly rates, with normal and anomalous revenue, into `hour_anomalies`."""
    hour = period_start("event_datetime", HOUR).alias("hour_start")
    purchases = usable_purchases(valid_events(messages, PURCHASE), "message_id", hour)
    is_anomaly = col("anomaly")
    value = col("value")
    rates = (
        detector.score(deduplicate_stream(purchases, options))
        .groupBy("hour_start")
        .agg(
            count("*").alias("purchases"),
            count_if(is_anomaly).alias("anomalies"),
            sum_or_zero(when(~is_anomaly, value)).alias("normal_revenue"),
            sum_or_zero(when(is_anomaly, value)).alias("anomaly_revenue"),
        )
        .withColumn("anomaly_rate", col("anomalies") / col("purchases"))
    )
    upsert = warehouse.hour_anomalies.upsert
    return start_foreach_batch(rates, upsert, warehouse, "hour_anomalies", options)


def start_trending_items(
    events: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = CATCH_UP,
    top_n: int = 5,
    duration: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Upsert the `top_n` most viewed products per sliding window into `trending_items`."""
    table = warehouse.trending_items

    # Counts only increase, so it is enough to rank a window's previous top N and its updated items.
    def update_rankings(updated_counts: DataFrame, label: str) -> None:
        previous_top = table.matching(updated_counts, on=["window_start"]).drop("place")
        candidates = (
            previous_top.unionByName(updated_counts)
            .groupBy("window_start", "item_id")
            .agg(F.max("views").alias("views"))
        )
        order_by = [desc("views"), "item_id"]
        table.upsert(
            top_n_per_group(candidates, "window_start", order_by, top_n), label
        )

    views = filter_events(events, VIEW).select(
        "message_id", "event_datetime", first_item("item_id")
    )
    counts = (
        deduplicate_stream(views.dropna(), options)
        .groupBy(
            window("event_datetime", format_interval(duration), format_interval(slide)),
            "item_id",
        )
        .count()
        .selectExpr("window.start AS window_start", "item_id", "count AS views")
    )
    return start_foreach_batch(
        counts, update_rankings, warehouse, "trending_items", options
    )
