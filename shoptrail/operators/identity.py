"""Identity resolution: group accounts that share devices, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.operators.skew import join_lookup
from shoptrail.schemas import PURCHASE
from shoptrail.session import checkpointed, materialize


def device_groups(events: DataFrame) -> DataFrame:
    """Return each user with the id (minimum user id), size and spend of their device-linked group.

    Events without a user are skipped, and a null or empty device id creates no links.
    """
    value = when(col("event") == PURCHASE, finite_or_null("ecommerce.purchase.value"))
    # Only rows with a purchase value need their message id for deduplication.
    usage = checkpointed(
        events.filter("user_id <> ''")
        .select(
            "user_id",
            "client_id",
            value.alias("value"),
            when(value.isNotNull(), col("message_id")).alias("message_id"),
        )
        .distinct()
        .groupBy("user_id", "client_id")
        .agg(F.sum("value").alias("spend"))
    )
    devices = usage.filter("client_id <> ''")
    min_user_ids = devices.groupBy("client_id").agg(F.min("user_id").alias("low"))
    edges = join_lookup(devices, min_user_ids, ["client_id"]).selectExpr(
        "user_id AS high", "low"
    )
    groups = connected_components(edges.filter("high > low")).toDF(
        "user_id", "group_id"
    )

    users = usage.groupBy("user_id").agg(F.sum("spend").alias("spend"))
    members = users.join(groups, "user_id", "left").withColumn(
        "group_id", coalesce("group_id", "user_id")
    )
    totals = members.groupBy("group_id").agg(
        count("*").alias("group_users"), sum_or_zero("spend").alias("group_spend")
    )
    return join_lookup(members.select("user_id", "group_id"), totals, ["group_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `(high, low)` edges to one edge from each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shorten geometrically, the edge count never grows, and
    a node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
