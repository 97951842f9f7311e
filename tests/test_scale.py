"""Query plan properties that determine whether jobs scale to large, skewed data."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shoptrail.operators import baskets
from shoptrail.operators.identity import connected_components
from shoptrail.operators.skew import SLICE, join_lookup, top_n_per_group, with_slices
from shoptrail.operators.spend import spend_milestones
from shoptrail.operators.wire import valid_events
from shoptrail.plans.catalog import all_jobs, get_subject_jobs
from shoptrail.schemas import CLICK_EVENT
from shoptrail.session import scoped_settings
from shoptrail.sources.inputs import read_table
from tests.builders import make_df, purchase, stored
from tests.support import final_plan

REPORT_JOBS = {
    name: job
    for subject in ("ingestion", "revenue", "shoppers")
    for name, job in get_subject_jobs(subject).items()
    if "work_dir" not in inspect.signature(job).parameters
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_non_broadcast_lookup_join_splits_skewed_partition(spark):
    skew_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with scoped_settings(spark, skew_settings):
        assert "skew=true" in final_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_slices_are_balanced_for_skewed_ids(spark):
    ids_df = spark.range(64_000).selectExpr(
        "if(id % 2 = 0, id, id * id * id) AS message_id"
    )
    slice_counts_df = with_slices(ids_df, "message_id").groupBy(SLICE).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < 2_000


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(df, "side", ["id"], 3)
    )


def test_heavily_duplicated_purchase_emits_every_milestone(spark):
    purchases_df = spark.range(250_025).selectExpr(
        "'kiosk' AS user_id",
        "if(id BETWEEN 7 AND 250006, 7, id) AS message_id",
        "0.5D AS value",
    )
    milestones = spend_milestones(purchases_df).orderBy("purchase_count").collect()
    assert [row.purchase_count for row in milestones] == list(range(10, 250_025, 10))
    assert all(row.summed_value == row.purchase_count / 2 for row in milestones)
    assert [row.message_id for row in milestones[-3:]] == [7, 250_009, 250_019]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_df = spark.range(1, 2_000).selectExpr(
        "id * 7919 % 2003 AS a", "(id - 1) * 7919 % 2003 AS b"
    )
    star_df = spark.range(10_000, 15_000).selectExpr("id AS a", "20000 AS b")
    edges_df = chain_df.union(star_df).selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("low")
        .agg(count_distinct("high"), count("*"))
    )
    assert sorted(sizes_df.collect()) == [(0, 1_999, 1_999), (10_000, 5_000, 5_000)]


def test_large_basket_is_fully_counted_without_pair_explosion(spark):
    small_orders = [purchase(1.0, item, item + 1) for item in range(0, 20_000, 2)]
    events_df = make_df(
        spark, stored([purchase(1.0, *range(20_000)), *small_orders]), CLICK_EVENT
    )
    lines_df = baskets.basket_lines(baskets.distinct_baskets(events_df))
    assert baskets.candidate_pairs(
        lines_df, baskets.frequent_products(lines_df)
    ).count() == len(small_orders)
    pairs_df = baskets.frequent_item_pairs(events_df).select(
        "item_a", "item_b", "together"
    )
    assert sorted(pairs_df.collect()) == [
        (item, item + 1, 2) for item in range(0, 20_000, 2)
    ]


def test_event_filters_do_not_reparse_json(spark, shop_dir):
    events_df = valid_events(read_table(spark, shop_dir, "topic_messages"))
    filtered_df = events_df.filter(
        "ecommerce.purchase.value > 5 AND user_id <> 'kiosk'"
    )
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        events_df
    ).count("from_json")


def test_running_totals_scan_purchases_once_after_slicing(spark, shop_dir):
    plan = final_plan(spend_milestones(all_jobs()["purchase_values"](spark, shop_dir)))
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, shop_dir, name
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(REPORT_JOBS[name](spark, shop_dir))
    for operator in ("EvalPython", "MapInArrow", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan
    assert not re.search("ReadSchema: .*item_brand", plan)
