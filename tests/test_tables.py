"""Tests for warehouse tables: atomic, idempotent writes and consistent reads."""

import random
import re

import pytest

from shoptrail.schemas import BIGINT, STRING, record
from shoptrail.sources.tables import AppendTable, KeyedTable
from tests.builders import make_df
from tests.support import final_plan

SCHEMA = record(key=STRING, amount=BIGINT)


@pytest.fixture
def folder(warehouse):
    return warehouse.folder / "tables" / "example"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, [dict(zip(SCHEMA.names, pair)) for pair in pairs], SCHEMA
    )


def content(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_missing_or_empty_table_returns_no_rows(folder, rows):
    table = AppendTable(folder, SCHEMA, "key")
    assert content(table) == content(KeyedTable(folder, SCHEMA, ["key"])) == []
    table.append(rows())
    assert (content(table), table.read().schema) == ([], SCHEMA)


def test_labeled_append_is_idempotent(folder, rows):
    table = AppendTable(folder, SCHEMA)
    for label in ("first", "first", None, None):
        table.append(rows(("a", 1)), label)
    assert content(table) == [("a", 1)] * 3


def test_interrupted_write_commits_no_rows(folder, rows, crashes, work_dir):
    table = AppendTable(folder, SCHEMA)
    assert crashes.run(work_dir, 0, lambda: table.append(rows(("a", 1)), "batch"))
    assert content(table) == []
    table.append(rows(("a", 1)), "batch")
    assert content(table) == [("a", 1)]


def test_create_raises_if_table_exists(folder, rows):
    table = AppendTable(folder, SCHEMA)
    table.create(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        table.create(rows(("b", 2)))
    assert content(table) == [("a", 1)]


def test_replace_partitions_preserves_other_partitions_and_concurrent_appends(
    folder, rows
):
    table = AppendTable(folder, SCHEMA, "key")
    table.append(rows(("a", 1), ("b", 2), (None, 3)))
    table.append(rows(("a", 4)))
    snapshot_df = table.read()
    version = table.version()
    table.append(rows(("a", 7)))
    table.replace_partitions(rows(("a", 5), (None, 6)), version)
    assert content(table) == [("a", 5), ("a", 7), ("b", 2), (None, 6)]
    assert sorted(row.amount for row in snapshot_df.collect()) == [1, 2, 3, 4]
    stale_df = folder.spark.read.option("recursiveFileLookup", True).parquet(
        *table.superseded()
    )
    assert sorted(row.amount for row in stale_df.collect()) == [1, 3, 4]


def test_evolved_schema_persists_across_table_instances(folder, rows):
    AppendTable(folder, SCHEMA).append(rows(("a", 1)))
    AppendTable(folder, SCHEMA).widen(record(SCHEMA, note=STRING))
    table = AppendTable(folder, SCHEMA)
    table.append(rows(("b", 2)).selectExpr("*", "'new' AS note"))
    table.append(rows(("c", 3)))
    assert content(table) == [("a", 1, None), ("b", 2, "new"), ("c", 3, None)]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_keyed_table_matches_dict_semantics_across_compactions(
    folder, rows, partition_by
):
    table = KeyedTable(folder, SCHEMA, ["key"], partition_by, fold_every=3)
    expected, rng = {}, random.Random(5)
    for step in range(8):
        delete_key, *upsert_keys = rng.sample(["a", "b", "c", "d", None], 3)
        changes = {key: rng.choice([step, None]) for key in upsert_keys}
        table.upsert(
            rows(*changes.items()),
            f"step-{step}",
            removed=rows((delete_key, 0), (upsert_keys[0], 0)),
        )
        table.upsert(rows(("replayed", 0)), f"step-{step}")
        expected.pop(delete_key, None)
        expected |= changes
        assert content(table) == sorted(expected.items(), key=repr)
    matched_df = table.matching(rows(("a", 0), ("a", 0), (None, 0)))
    assert dict(matched_df.collect()) == {
        key: expected[key] for key in ("a", None) if key in expected
    }
    assert [write.number for write in table.writes() if write.mode == "replace"] == [
        4,
        7,
    ]
    active_files = table.read().inputFiles()
    assert table.superseded()
    assert not [
        path for path in table.superseded() for file in active_files if path in file
    ]


def test_compaction_rewrites_only_changed_partitions(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"], "key", fold_every=2)
    table.upsert(rows(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(rows(("a", 2)))
    table.upsert(rows(), removed=rows(("b", 0)))
    assert (folder / table.writes()[-1].name).names() == ["key=a", "key=b"]
    assert content(table) == [("a", 2), ("c", 1)]
    table.upsert(rows(("a", 3)))
    pruned_df = table.matching(rows(("c", 0))).filter("key = 'c'")
    assert re.search(r"PartitionFilters: \[[^\]]*= c\)", final_plan(pruned_df))


def test_empty_upserts_can_be_read_and_compacted(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"], "key", fold_every=2)
    for _ in range(3):
        table.upsert(rows())
        assert content(table) == []


def test_cleanup_bounds_directory_count_and_preserves_writes_from_earlier_runs(
    folder, rows
):
    KeyedTable(folder, SCHEMA, ["key"]).upsert(rows(("b", 0)), "earlier")
    table = KeyedTable(folder, SCHEMA, ["key"], fold_every=5)
    for batch_id in range(50):
        table.upsert(rows(("a", batch_id)), f"batch-{batch_id}")
        assert len(table.writes()) <= 12
    assert table.has_write("earlier") and table.has_write("batch-49")
    assert content(table) == [("a", 49), ("b", 0)]


def test_create_views_exposes_current_rows_of_existing_tables(spark, warehouse):
    for count in (1, 2):
        warehouse.spend.totals.upsert(
            spark.sql(f"SELECT 'ann' user_id, {count} purchase_count")
        )
    assert warehouse.create_views() == ["spend_totals"]
    assert spark.sql("SELECT user_id, purchase_count FROM spend_totals").collect() == [
        ("ann", 2)
    ]


def test_accumulate_increments_existing_keys_and_inserts_new_keys(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"])
    table.accumulate(rows(("a", 1), ("b", 2)), "first")
    for _ in range(2):
        table.accumulate(rows(("b", 10), ("c", 20)), "second")
    assert content(table) == [("a", 1), ("b", 12), ("c", 20)]
