"""Jobs that monitor traffic, message delivery and data quality."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import census, deliveries, quality, sketches
from shoptrail.operators.wire import valid_events
from shoptrail.sources.inputs import read_stream, read_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import dashboards
from shoptrail.streaming.consumer import CATCH_UP, StreamOptions, drain


def stream_message_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Monitor topic throughput: deliveries, bytes and rate per minute."""
    warehouse = Warehouse(spark, work_dir)
    messages = read_stream(spark, data_dir, "topic_messages", spread=False)
    drain(dashboards.start_minute_traffic(messages, warehouse, options))
    return warehouse.minute_traffic.read()


def reconcile_topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hour's topic messages as stored, rejected or still pending."""
    messages = read_table(spark, data_dir, "topic_messages")
    return deliveries.hourly_backlog(
        messages, read_table(spark, data_dir, "click_events")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered push messages with their attempt counts and retry intervals."""
    return deliveries.summarize_redeliveries(
        read_table(spark, data_dir, "push_envelopes")
    )


def push_outcomes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily push deliveries by outcome, to show which error causes the most retries."""
    return deliveries.daily_outcomes(read_table(spark, data_dir, "push_envelopes"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: the JSON paths and types in the topic, and whether they are declared."""
    messages = read_table(spark, data_dir, "topic_messages", spread=False)
    return census.profile_fields(messages).drop("all_integers")


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, unknown events, missing fields and invalid purchases per day."""
    return quality.daily_quality(read_table(spark, data_dir, "click_events"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily event-to-publish delays, to help choose the allowed lateness for windows."""
    return sketches.arrival_delays(
        valid_events(read_table(spark, data_dir, "topic_messages"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, devices and pages that each account for at least 0.2% of traffic."""
    events = read_table(spark, data_dir, "click_events")
    return sketches.heavy_hitters(events, ("user_id", "client_id", "page"))
