"""Market basket analysis: products frequently bought together.

This is an overlap join between the products' sets of baskets, using prefix filtering (Chaudhuri
et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each product is
excluded from its largest basket. Two products that share two baskets still co-occur in the
smaller one, so no pair is missed, and one lookup per candidate restores the exact count. A very
large order is therefore fully counted without generating all of its product pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    sort_array,
)

from shoptrail.operators.events import deduplicate_messages, filter_events
from shoptrail.operators.skew import join_lookup
from shoptrail.schemas import PURCHASE
from shoptrail.session import checkpointed, task_count

_TILE_ITEMS = 32


def frequent_item_pairs(events: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their counts and lift."""
    baskets = checkpointed(distinct_baskets(events))
    line_items = basket_lines(baskets)
    products = checkpointed(frequent_products(line_items))
    pairs = candidate_pairs(line_items, products)
    for side in "ab":
        product_stats = products.toDF(
            f"item_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs = join_lookup(pairs, product_stats, [f"item_{side}"])

    # Only the smaller of the two excluded baskets can contain both products.
    probes = pairs.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "CASE largest_a <= largest_b WHEN true THEN item_b WHEN false THEN item_a END AS item_id",
    )
    basket_lookup = line_items.selectExpr("basket", "item_id", "orders AS uncounted")
    total_orders = baskets.agg(F.sum("orders")).scalar()
    lift = col("together") / col("baskets_a") * (total_orders / col("baskets_b"))
    return (
        join_lookup(probes, basket_lookup, ["basket", "item_id"])
        .withColumn("together", expr("counted + coalesce(uncounted, 0)"))
        .filter("together >= 2")
        .select(
            "item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )


def distinct_baskets(events: DataFrame) -> DataFrame:
    """Return each distinct set of purchased `items` with a `basket` id and its `orders` count."""
    items = array_sort(
        array_distinct(array_compact("ecommerce.purchase.items.item_id"))
    )
    orders = filter_events(events, PURCHASE).select("message_id", items.alias("items"))
    return (
        deduplicate_messages(orders)
        .filter(array_size("items") > 0)
        .groupBy("items")
        .agg(F.min("message_id").alias("basket"), count("*").alias("orders"))
    )


def basket_lines(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per product, with the basket's `size`."""
    return baskets.selectExpr(
        "basket", "orders", "size(items) size", "explode(items) item_id"
    )


def frequent_products(line_items: DataFrame) -> DataFrame:
    """Return products in at least two orders, each with the `largest` basket to exclude it from.

    A basket ordered more than once is never excluded, since it alone makes its pairs frequent.
    """
    return (
        line_items.groupBy("item_id")
        .agg(
            F.sum("orders").alias("baskets"),
            expr("max(struct(size, basket)) FILTER (WHERE orders = 1) AS largest"),
        )
        .filter("baskets >= 2")
    )


def candidate_pairs(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Count orders per product pair after excluding each product from its largest basket.

    Filtered baskets are split into fixed-size tiles spread across tasks, which partially aggregate
    their counts before the shuffle. Each collected list is bounded by a single message's item list.
    """
    filtered_baskets = (
        join_lookup(line_items, products, ["item_id"], "inner")
        .filter("NOT basket <=> largest.basket")
        .groupBy("basket", "orders")
        .agg(sort_array(collect_list("item_id")).alias("items"))
        .filter(array_size("items") > 1)
    )
    tiles = (
        filtered_baskets.selectExpr(
            "*", f"explode(sequence(1, size(items), {_TILE_ITEMS})) AS a"
        )
        .selectExpr("*", f"explode(sequence(a, size(items), {_TILE_ITEMS})) AS b")
        .selectExpr(
            "xxhash64(basket, a, b) AS tile",
            "orders",
            f"slice(items, a, {_TILE_ITEMS}) AS lower_items",
            f"slice(items, b, {_TILE_ITEMS}) AS higher_items",
        )
        .repartition(task_count(line_items.sparkSession), "tile")
    )
    return (
        tiles.selectExpr("orders", "higher_items", "explode(lower_items) AS item_a")
        .selectExpr("orders", "item_a", "explode(higher_items) AS item_b")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("counted"))
    )
