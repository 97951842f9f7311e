"""Event table maintenance: data preservation, crash recovery and idempotent reruns."""

import random
from collections import Counter
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest

from shoptrail.operators import event_table
from shoptrail.operators.deliveries import filter_not_stored
from shoptrail.operators.events import with_weekday
from shoptrail.operators.quality import clean_events
from shoptrail.plans.storage import jobs
from shoptrail.schemas import CLICK_EVENT
from shoptrail.session import scoped_settings
from shoptrail.sources.inputs import read_table
from tests.builders import (
    at,
    event,
    make_df,
    item_event,
    messages,
    purchase,
    stored,
    serialize_event,
)
from tests.support import assert_same_rows, final_plan, to_records


def list_partition_files(work_dir: str, event_date: str = "*") -> set[Path]:
    return set(
        Path(work_dir).glob(f"tables/events/write=*/event_date={event_date}/*.parquet")
    )


def test_scan_range_prunes_partitions_and_rejects_naive_datetimes(spark, warehouse):
    events = stored(event(time=at(hours=hours)) for hours in (0, 2, 25, 26, 50))
    warehouse.events.append(with_weekday(make_df(spark, events, CLICK_EVENT)))
    scan_df = event_table.scan_range(
        warehouse.events, at(hours=2), at(hours=26)
    ).select("message_id")
    assert sorted(scan_df.collect()) == [(2,), (3,)]
    partition_filters = (
        final_plan(scan_df).partition("PartitionFilters: ")[2].partition("]")[0]
    )
    assert partition_filters.count("= 2024-03-10") == 2
    with pytest.raises(ValueError, match="zone"):
        event_table.scan_range(warehouse.events, datetime(2024, 3, 10), at(days=1))


def test_merge_writes_only_affected_partitions_and_recovers_from_crash(
    spark, data, work_dir, warehouse, crashes
):
    late_event = purchase(5.0, 7, time=at(days=-30))
    data.add(
        click_events=stored([event()]) * 2,
        topic_messages=messages(
            [event(), late_event, late_event, "deliberately not json"]
        )
        * 2,
    )
    jobs.backfill_weekday(spark, data.path, work_dir)
    unaffected_files = list_partition_files(work_dir, "2024-03-09")
    assert crashes.run(
        work_dir, 1, lambda: jobs.merge_new_events(spark, data.path, work_dir)
    )
    merged_files = list_partition_files(work_dir)
    rerun_df = jobs.merge_new_events(spark, data.path, work_dir)

    assert [row.inserted for row in rerun_df.collect()] == [0, 0]
    assert (
        list_partition_files(work_dir),
        list_partition_files(work_dir, "2024-03-09"),
    ) == (merged_files, unaffected_files)
    lines_df = warehouse.events.read().select(
        "message_id", "ecommerce.purchase.items.item_id"
    )
    assert lines_df.orderBy("message_id").collect() == [
        (1, None),
        (1, None),
        (2, [7]),
        (3, [7]),
    ]
    rejected_df = warehouse.rejected_messages.read().select(
        "message_id", "reject_reason"
    )
    assert rejected_df.collect() == [(4, "bad_json")]


def test_interrupted_compaction_loses_no_events_and_completes_on_rerun(
    spark, awkward_dir, work_dir, warehouse, crashes
):
    table = warehouse.events
    events_df = read_table(spark, awkward_dir, "click_events")
    events_by_id = {row["message_id"]: row for row in to_records(events_df)}
    table.append(with_weekday(events_df))

    assert crashes.run(work_dir, 1, lambda: event_table.compact(table, rows_per_step=1))
    ids_after_crash = [
        row.message_id for row in table.read().select("message_id").collect()
    ]
    assert set(ids_after_crash) == set(events_by_id)
    assert len(events_by_id) < len(ids_after_crash) < events_df.count()

    event_table.compact(table)
    assert_same_rows(
        table.read().select(*events_df.columns), list(events_by_id.values())
    )
    writes = table.writes()
    event_table.compact(table)
    assert table.writes() == writes


def test_clean_events_is_idempotent_and_loses_no_events(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "click_events")
    cleaned_df, invalid_df = clean_events(events_df)
    recleaned_df, newly_invalid_df = clean_events(cleaned_df)
    assert cleaned_df.count() + invalid_df.count() == events_df.count()
    assert recleaned_df.filter("changed").isEmpty() and newly_invalid_df.isEmpty()
    preserved_cols = [
        "message_id",
        "ecommerce.items",
        "ecommerce.purchase.items AS lines",
        "page_previous",
    ]
    assert_same_rows(
        cleaned_df.selectExpr(*preserved_cols),
        filter_not_stored(events_df, invalid_df).selectExpr(*preserved_cols),
    )


def test_recovery_is_idempotent_and_keeps_unrecoverable_messages_quarantined(
    spark, data, work_dir, warehouse
):
    timestamps = ["2024-03-10T23:30:00-01:00", "9999-12-31T23:30:00-01:00", "yesterday"]
    data.add(
        topic_messages=messages([*(event(time=ts) for ts in timestamps), "{", event()])
        * 2
    )
    for _ in range(2):
        jobs.recover_rejected_timestamps(spark, data.path, work_dir)
    events_df = warehouse.events.read()
    dates_df = events_df.selectExpr(
        "message_id", "weekday", "string(event_date)"
    ).orderBy("message_id")
    assert dates_df.collect() == [
        (1, "Monday", "2024-03-11"),
        (2, "Saturday", "+10000-01-01"),
    ]
    unrecovered_df = filter_not_stored(warehouse.rejected_messages.read(), events_df)
    assert sorted(row.message_id for row in unrecovered_df.collect()) == [3, 4]


def test_schema_evolution_adds_and_backfills_only_valid_fields(
    spark, data, work_dir, warehouse
):
    def make_extended_event(**fields) -> dict:
        payload = item_event(
            "view_item", 7, 8, page="/sent", User_ID="typo", data="taken", **fields
        )
        payload["ecommerce"]["items"][1]["in_stock"] = True
        return payload | {"consent": {"topics": ["mail"]}, "two words": 1, "write": 1}

    old_event = event(time=at(days=-5))
    data.add(
        click_events=stored([old_event, item_event("view_item", 7, 8, page="/stored")])
        * 2,
        topic_messages=messages(
            [
                old_event,
                make_extended_event(build=2**60 + 1, ratio=1, code=1, mixed=1, once=1),
                make_extended_event(build=2, ratio=0.5, code="x", mixed=[1]),
            ]
        ),
    )
    report = jobs.evolve_event_schema(spark, data.path, work_dir).collect()
    assert {row.path: row.data_type for row in report} == {
        "build": "bigint",
        "ratio": "double",
        "code": "string",
        "consent": "struct<topics:array<string>>",
        "consent.topics": "array<string>",
        "consent.topics[]": "string",
        "ecommerce.items[].in_stock": "boolean",
        "once": "bigint",
        **dict.fromkeys(["User_ID", "data", "write", "two words", "mixed", "mixed[]"]),
    }
    assert {row.path: row.held_back for row in report if row.held_back} == {
        **dict.fromkeys(["User_ID", "data", "write"], "name_taken"),
        "two words": "not_a_name",
        "mixed": "mixed_types",
        "mixed[]": "no_parent",
    }
    expected_counts = {row.path: 3 if row.data_type else 0 for row in report} | {
        "once": 2
    }
    assert {row.path: row.filled_rows for row in report} == expected_counts

    fields = [
        "message_id",
        "page",
        "build",
        "code",
        "consent.topics",
        "ecommerce.items.in_stock",
    ]
    assert warehouse.events.read().select(*fields).orderBy("message_id").collect() == [
        *[(1, None, None, None, None, None)] * 2,
        *[(2, "/stored", 2**60 + 1, "1", ["mail"], [None, True])] * 2,
        (3, "/sent", 2, "x", ["mail"], [None, True]),
    ]
    assert len(list_partition_files(work_dir, "2024-03-04")) == 1

    files = list_partition_files(work_dir)
    jobs.evolve_event_schema(spark, data.path, work_dir)
    assert list_partition_files(work_dir) == files


def test_schema_evolution_adds_all_valid_fields_despite_many_invalid_ones(
    spark, data, work_dir
):
    with_invalid_fields = event(**{f"utm-{i}": 1 for i in range(200)}, hollow={})
    with_valid_fields = event(**{f"field_{i}": i for i in range(250)})
    deeply_nested = (
        serialize_event(event())[:-1] + ',"deep":' + "[" * 100 + "1" + "]" * 100 + "}"
    )
    data.add(
        topic_messages=messages(
            [with_invalid_fields] * 3 + [with_valid_fields, deeply_nested]
        )
    )
    report = jobs.evolve_event_schema(spark, data.path, work_dir).collect()
    assert Counter(
        (row.data_type, row.held_back, row.filled_rows) for row in report
    ) == {
        ("bigint", None, 1): 250,
        (None, "not_a_name", 0): 200,
        (None, "no_content", 0): 1 + 32,
        (None, "too_deep", 0): 101 - 32,
    }


def test_schema_evolution_avoids_redundant_shuffles(spark, data, work_dir, warehouse):
    rng = random.Random(1)
    num_rows = 200
    name_bytes = 8000

    def make_view_event(**item_fields) -> dict:
        payload = item_event("view_item", 7)
        payload["ecommerce"]["items"][0] |= item_fields
        return payload

    def make_large_events() -> list[dict]:
        # Use long, random item names so they dominate the row size and do not compress.
        return [
            make_view_event(item_name=rng.randbytes(name_bytes // 2).hex())
            for _ in range(num_rows)
        ]

    def get_shuffle_file_sizes() -> dict[str, int]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        sizes = {}
        for local_dir in disk_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path.name] = path.stat().st_size
        return sizes

    topic_events = [make_view_event(in_stock=True)] * num_rows + make_large_events()
    data.add(
        click_events=stored(make_large_events()), topic_messages=messages(topic_events)
    )
    existing_files = get_shuffle_file_sizes()
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.evolve_event_schema(spark, data.path, work_dir)
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in existing_files
    )

    # Stored events shuffle twice (partition by date, backfill); topic events once more to deduplicate.
    assert 0 < shuffle_bytes / (num_rows * name_bytes) < 2 + 3 + 0.5
    items_df = warehouse.events.read().selectExpr(
        "message_id", "inline(ecommerce.items)"
    )
    actual = items_df.selectExpr(
        "message_id", "length(item_name)", "in_stock"
    ).collect()
    assert sorted(actual) == [
        (n, name_bytes, n <= num_rows or None) for n in range(1, 2 * num_rows + 1)
    ]


def test_backfill_updates_duplicates_across_files_and_partitions(
    spark, data, work_dir, warehouse
):
    data.add(click_events=stored([event()]), topic_messages=messages([event(build=7)]))
    jobs.backfill_weekday(spark, data.path, work_dir)
    original_df = warehouse.events.read()
    for date_expr in ("event_date", "date_add(event_date, 1)", "date(NULL)"):
        warehouse.events.append(
            original_df.selectExpr(
                "* EXCEPT (event_date)", f"{date_expr} AS event_date"
            )
        )
    jobs.evolve_event_schema(spark, data.path, work_dir)
    assert (
        warehouse.events.read().select("message_id", "build").collect() == [(1, 7)] * 4
    )
