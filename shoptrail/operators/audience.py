"""Audience analytics: activity by time, page transitions and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    try_divide,
)

from shoptrail.functions.text import page_path
from shoptrail.functions.times import utc_date, utc_hour, week_start, weekday_name
from shoptrail.operators.events import deduplicate_messages
from shoptrail.operators.skew import join_lookup
from shoptrail.schemas import CART, PURCHASE, VIEW
from shoptrail.session import checkpointed


def activity_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Count deduplicated events and distinct users by UTC weekday and hour."""
    event = col("event")
    timestamped_events = events.filter("event_datetime IS NOT NULL").select(
        "message_id", "user_id", "event", "event_datetime"
    )
    return (
        deduplicate_messages(timestamped_events)
        .groupBy(
            weekday_name(utc_date("event_datetime")).alias("weekday"),
            utc_hour("event_datetime").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("events"),
            count_if(event == VIEW).alias("views"),
            count_if(event == CART).alias("carts"),
            count_if(event == PURCHASE).alias("purchases"),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("purchases_per_view", try_divide("purchases", "views"))
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between different pages, with their share of the source page's exits."""
    transitions = events.select(
        "message_id",
        "user_id",
        page_path("page_previous").alias("from_page"),
        page_path("page").alias("to_page"),
    ).filter("from_page <> '' AND to_page <> '' AND from_page <> to_page")
    counts = checkpointed(
        deduplicate_messages(transitions)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    exits = counts.groupBy("from_page").agg(F.sum("moves").alias("exits"))
    share = col("moves") / col("exits")
    return join_lookup(counts, exits, ["from_page"]).select(
        *counts.columns, share.alias("share")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts defined by first-seen week.

    Both windows run over weekly aggregates, so partition size is bounded by the number of weeks.
    """
    user_weeks = (
        events.filter("event_datetime IS NOT NULL")
        .groupBy("user_id", week_start(utc_date("event_datetime")).alias("week"))
        .agg(bool_or(col("event") == PURCHASE).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_users",
            "active_users",
            "buyers",
            "active_users / cohort_users AS retention",
        )
    )
