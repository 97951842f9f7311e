"""Tests for incremental reruns, multi-batch backlogs, and jobs that share a warehouse."""

import pytest

from shoptrail.operators.deliveries import ids_in_range
from shoptrail.plans.catalog import all_jobs, expected_sql
from shoptrail.sources import inputs
from tests.awkward import generate_edge_case_tables
from tests.builders import START, DataFolder, at, messages, model, purchase, stored
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()
EXPECTED_SQL = expected_sql()

LOADED_TABLES = {
    **dict.fromkeys(
        [
            "backfill_weekday",
            "scan_event_days",
            "merge_new_events",
            "compact_event_table",
            "evolve_event_schema",
        ],
        lambda warehouse: warehouse.events,
    ),
    "replay_events_as_messages": lambda warehouse: warehouse.replay_topic,
    "rescore_after_deploy": lambda warehouse: warehouse.history_scores("rescored"),
}
SHARED_WAREHOUSE_JOBS = [
    "rejected_deliveries",
    "ingest_push_events",
    "ingest_and_score_clusters",
    "backfill_running_spend",
    "stream_running_spend",
    "resume_running_spend",
    "stream_item_views",
    "merge_new_events",
    "run_three_consumers",
]


@pytest.mark.parametrize("name", LOADED_TABLES)
def test_rerun_loads_new_rows_exactly_once(
    spark, data, work_dir, warehouse, crashes, name
):
    def run_job():
        return JOBS[name](spark, data.path, work_dir)

    data.add(
        click_events=stored([purchase()] * 3),
        deployed_centroids=model(START, 1e6, 10.0),
    )
    run_job()
    data.add(click_events=stored([purchase()] * 4, first_id=4))
    assert crashes.run(work_dir, 1, run_job)
    run_job()
    rows = LOADED_TABLES[name](warehouse).read().select("message_id").collect()
    assert sorted(row.message_id for row in rows) == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("order", [1, -1], ids=["forwards", "backwards"])
def test_jobs_sharing_a_warehouse_do_not_interfere(
    spark, awkward_dir, work_dir, warehouse, order
):
    for name in SHARED_WAREHOUSE_JOBS[::order]:
        assert_same_rows(
            JOBS[name](spark, awkward_dir, work_dir),
            run_sql(awkward_dir, EXPECTED_SQL[name]),
        )
    sinks = (warehouse.pushed_events, warehouse.rejected_deliveries)
    assert sum(sink.read().count() for sink in sinks) == len(
        generate_edge_case_tables()["push_envelopes"]
    )


@pytest.mark.parametrize("name", ["stream_running_spend", "stream_centroid_updates"])
def test_out_of_order_micro_batches_match_single_batch_after_restart(
    spark, tmp_path, work_dir, warehouse, crashes, monkeypatch, name
):
    topic = [
        messages([purchase(1.0 * n * n)], n, at(hours=3 * n))[0] for n in range(1, 25)
    ]
    data = DataFolder(tmp_path / "data").add(
        deployed_centroids=model(START, 500.0, 10.0)
    )
    for start in (2, 1, 0):
        data.add(topic_messages=topic[start::3])
    single_batch_df = JOBS[name](spark, data.path)

    monkeypatch.setattr(inputs, "_BYTES_PER_BATCH", 1)
    staging_table = (
        warehouse.spend.purchases if "spend" in name else warehouse.published_purchases
    )
    assert crashes.run(work_dir, 3, lambda: JOBS[name](spark, data.path, work_dir))
    # Corrupt a completed batch's input file so the test fails if the restarted job rereads it.
    (tmp_path / "data/topic_messages.parquet/0001.parquet").write_text("spoilt")
    assert_same_rows(JOBS[name](spark, data.path, work_dir), single_batch_df)
    assert len(staging_table.writes()) == 4 and single_batch_df.count() >= 2


def test_compacted_table_is_readable_as_plain_parquet(spark, data, work_dir, warehouse):
    data.add(click_events=stored([purchase()] * 3) * 2)
    for _ in range(2):
        JOBS["compact_event_table"](spark, data.path, work_dir).collect()
        assert spark.read.parquet(warehouse.events.folder.path).count() == 3


def test_outlier_id_does_not_widen_history_scan(spark):
    history_df = spark.range(1_000_000).toDF("message_id")
    batch_df = history_df.filter("message_id = 7 OR message_id >= 999000")
    assert_same_rows(ids_in_range(history_df, batch_df), batch_df)
