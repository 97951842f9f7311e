"""Jobs that compute user spend and shop revenue.

A purchase is an event named exactly 'purchase'. Aggregations use its reported value when finite,
and ignore the currency unless they group by it.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import events, quality, spend
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import analytics, dashboards
from shoptrail.streaming.consumer import CATCH_UP, StreamOptions, drain


def purchase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and value of every stored purchase, the input to all spend totals."""
    stored_events = read_table(spark, data_dir, "click_events")
    return events.purchase_values(stored_events, "message_id", "user_id")


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each user's stored purchases, including redelivered duplicates."""
    return spend.spend_per_user(purchase_values(spark, data_dir))


def stream_running_spend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Log each user's cumulative spend after every tenth purchase consumed from the topic."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    drain(analytics.start_spend_log(messages, warehouse, options))
    return analytics.advance_spend_log(warehouse.spend).drop("message_id")


def backfill_running_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the log of every tenth purchase from stored events, appending only missing rows."""
    spend_log = Warehouse(spark, work_dir).history_spend_log
    milestones = spend.spend_milestones(purchase_values(spark, data_dir))
    spend_log.append(
        milestones.join(spend_log.read(), ["user_id", "purchase_count"], "left_anti")
    )
    return spend_log.read()


def resume_running_spend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Resume the spend log from the stored events' totals, skipping messages already stored."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    history = read_table(spark, data_dir, "click_events")
    drain(analytics.start_spend_log(messages, warehouse, options, history=history))
    return analytics.advance_spend_log(warehouse.resumed_spend)


def upsert_user_spend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Load each user's current spend from stored events, then upsert it from the topic.

    Messages are deduplicated across both sources. `outcome` indicates whether the stream inserted
    the user's row, updated it or left it unchanged.
    """
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    history = read_table(spark, data_dir, "click_events")
    drain(analytics.start_current_spend(messages, history, warehouse, options))
    return warehouse.current_spend.read().selectExpr(
        "* EXCEPT (streamed_count)",
        """CASE streamed_count WHEN 0 THEN 'unchanged' WHEN purchase_count THEN 'inserted'
            ELSE 'updated' END AS outcome""",
    )


def stream_revenue_per_minute(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain a per-minute revenue dashboard table, updating it for late-arriving purchases."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    drain(dashboards.start_minute_revenue(messages, warehouse, options))
    return warehouse.minute_revenue.read()


def stream_revenue_late_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Finalize revenue ten minutes after each hour ends, recording late purchases as corrections.

    Returns each hour's on-time and late purchases and revenue.
    """
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages")
    drain(dashboards.start_hourly_revenue(messages, warehouse, options))
    return dashboards.hourly_revenue_with_corrections(warehouse)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, buyers and amounts by currency, day and sales channel, with subtotals."""
    return spend.revenue_subtotals(read_table(spark, data_dir, "click_events"))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders sent under multiple message ids, and the resulting overcounted revenue."""
    return quality.find_duplicate_orders(read_table(spark, data_dir, "click_events"))


def purchase_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase's reported value with its line items, to explain suspicious amounts."""
    return events.deduplicate_messages(
        events.line_totals(read_table(spark, data_dir, "click_events"))
    )
