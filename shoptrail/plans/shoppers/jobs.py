"""Jobs that analyze shopper behavior: sessions, carts, products, pages and accounts."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audience, baskets, identity, products, sketches
from shoptrail.operators.events import cart_lines
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import dashboards, journeys
from shoptrail.streaming.consumer import CATCH_UP, StreamOptions, drain


def cart_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode add-to-cart events into one row per item."""
    return cart_lines(read_table(spark, data_dir, "click_events"))


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Report products that a user added to the cart but did not purchase within an hour."""
    warehouse = Warehouse(spark, work_dir)
    events = read_stream(spark, data_dir, "click_events")
    drain(journeys.start_abandoned_carts(events, warehouse, options))
    return warehouse.abandoned_additions.read().drop("added_on")


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Sessionize the event stream by user and device, splitting on gaps longer than 30 minutes."""
    warehouse = Warehouse(spark, work_dir)
    events = read_stream(spark, data_dir, "click_events")
    drain(journeys.start_sessions(events, warehouse, options))
    return warehouse.sessions.read().drop("filed_under")


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Track the five most viewed products in one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, work_dir)
    events = read_stream(spark, data_dir, "click_events")
    drain(dashboards.start_trending_items(events, warehouse, options))
    return warehouse.trending_items.read()


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the view, add-to-cart and purchase funnel, per product."""
    return products.conversion_funnel(read_table(spark, data_dir, "click_events"))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by units sold."""
    return products.best_sellers(read_table(spark, data_dir, "click_events"))


def list_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order line to the list where its buyer last viewed the item within a week."""
    return products.attribute_to_lists(read_table(spark, data_dir, "click_events"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    return baskets.frequent_item_pairs(read_table(spark, data_dir, "click_events"))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, purchases and users by weekday and hour."""
    return audience.activity_by_weekday_hour(
        read_table(spark, data_dir, "click_events")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and compute each one's share of its source page's exits."""
    return audience.count_page_transitions(read_table(spark, data_dir, "click_events"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning users and buyers per week, in cohorts defined by the week first seen."""
    return audience.cohort_retention(read_table(spark, data_dir, "click_events"))


def link_users_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts transitively through shared devices and aggregate spend per group."""
    return identity.device_groups(read_table(spark, data_dir, "click_events"))


def approx_active_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert daily user sketches and use them to estimate daily and weekly active users."""
    table = Warehouse(spark, work_dir).daily_users
    table.upsert(
        sketches.daily_user_sketches(read_table(spark, data_dir, "click_events"))
    )
    return sketches.active_users(table.read(), 7).withColumnRenamed(
        "period_users", "week_users"
    )
