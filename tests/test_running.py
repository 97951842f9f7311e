"""The CLI, the checkpoint directory, and job behavior on empty input."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from shoptrail import session
from shoptrail.__main__ import main
from shoptrail.plans.catalog import all_jobs
from shoptrail.sources.warehouse import Warehouse
from tests.builders import START, messages, model, purchase, stored


def test_list_command_describes_every_job(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in all_jobs())


def test_run_command_writes_job_output(spark, data, tmp_path):
    data.add(click_events=stored([purchase(2.0), purchase(3.0)]))
    output_path = str(tmp_path / "result")
    with mock.patch("shoptrail.__main__.build_session", return_value=spark):
        main(["run", "user_spend", data.path, "--output", output_path])
    assert spark.read.parquet(output_path).collect() == [("ann", 2, 5.0)]
    with pytest.raises(SystemExit):
        main(["run", "user_spend", data.path, "--work-dir", output_path])


def test_periodic_job_ingests_new_messages(spark, data, work_dir, warehouse):
    pending_batches = [messages(["second"], 2), messages(["first"], 1)]

    def fake_sleep(seconds: float) -> None:
        if not pending_batches:
            raise KeyboardInterrupt
        data.add(topic_messages=pending_batches.pop())

    with (
        mock.patch("shoptrail.__main__.build_session", return_value=spark),
        mock.patch("shoptrail.plans.catalog.time", sleep=fake_sleep, monotonic=float),
        pytest.raises(KeyboardInterrupt),
    ):
        main(
            [
                "run",
                "land_raw_messages",
                data.path,
                "--work-dir",
                work_dir,
                "--every",
                "60",
            ]
        )
    raw_messages = warehouse.raw_messages.read().collect()
    assert sorted(row.data for row in raw_messages) == ["first", "second"]


def test_warehouse_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = Warehouse(spark).folder.path
    second_path = Warehouse(spark).folder.path
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_scoped_settings_are_restored_after_a_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(KeyError), session.scoped_settings(spark, settings):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings


def test_every_job_handles_empty_tables(spark, data):
    data.add(deployed_centroids=model(START, 1e6, 10.0))
    jobs = all_jobs()
    with ThreadPoolExecutor(5) as pool:
        counts = pool.map(
            lambda job: len(job(spark, data.path).collect()), jobs.values()
        )
    assert {name: count for name, count in zip(jobs, counts) if count} == {
        "run_three_consumers": 5,
        "collect_and_ingest": 7,
        "refine_centroids": 2,
        "tune_tree_depth": 20,
        "compare_classifiers": 4,
        "promotion_gate": 1,
        "profile_deployed_clusters": 2,
        "evaluate_deployed_models": 1,
    }
