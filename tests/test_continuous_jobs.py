"""Tests for long-running streaming jobs that process new data until stopped."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.streaming import StreamingQueryException

from shoptrail.__main__ import main
from shoptrail.models.registry import Service
from shoptrail.plans.ingestion.jobs import collect_and_ingest, run_three_consumers
from shoptrail.plans.scoring.jobs import ingest_train_and_serve
from shoptrail.streaming.consumer import StreamOptions
from tests.builders import deliveries, envelope, messages, purchase, requests

FAST_TRIGGER = StreamOptions(every=timedelta(milliseconds=200))


@contextmanager
def running(spark, job: Callable, *arguments) -> Iterator[Future]:
    """Run a job in a background thread and stop its streaming queries on exit."""
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(job, *arguments)
        try:
            yield future
        finally:
            queries = spark.streams.active
            while not future.done():
                for query in queries:
                    query.stop()
                wait([future], 60)
                queries = spark.streams.active


def wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_trigger_option_keeps_one_query_running_across_batches(
    spark, data, work_dir, warehouse
):
    command = [
        "run",
        "stream_running_spend",
        data.path,
        "--work-dir",
        work_dir,
        "--trigger",
        "0.2",
    ]
    with (
        mock.patch("shoptrail.__main__.build_session", return_value=spark),
        running(spark, main, command) as future,
    ):
        run_ids = set()
        for batch_count in (1, 2):
            data.add(topic_messages=messages([purchase(1.0)] * 10, 10 * batch_count))
            wait_until(lambda: warehouse.spend.log.read().count() == batch_count)
            run_ids |= {query.runId for query in spark.streams.active}
        spark.streams.active[0].processAllAvailable()
    assert (future.result(), len(run_ids)) == (None, 1)
    assert sorted(row.summed_value for row in warehouse.spend.log.read().collect()) == [
        10,
        20,
    ]
    with pytest.raises(SystemExit):
        main(["run", "backfill_running_spend", *command[2:]])


def test_serving_starts_once_training_data_is_available(
    spark, data, work_dir, warehouse
):
    with running(
        spark, ingest_train_and_serve, spark, data.path, work_dir, FAST_TRIGGER
    ) as future:
        wait_until(lambda: len(spark.streams.active) == 2)
        values = [10.0] * 80 + [1e3] * 20
        data.add(
            push_envelopes=deliveries(envelope(purchase(value)) for value in values)
        )
        wait_until(Service(warehouse).current)
        data.add(topic_messages=messages([purchase(10.0), purchase(1e3)]))
        for query in spark.streams.active:
            query.processAllAvailable()
    assert dict(future.result().select("value", "anomaly").collect()) == {
        10: False,
        1e3: True,
    }


def test_requests_flow_through_topic_to_all_sinks(spark, data, work_dir, warehouse):
    with running(
        spark, collect_and_ingest, spark, data.path, work_dir, FAST_TRIGGER
    ) as future:
        wait_until(lambda: len(spark.streams.active) == 4)
        data.add(tag_posts=requests([purchase()] * 10))
        wait_until(lambda: warehouse.analytics_spend.log.read().count())
        for query in spark.streams.active:
            query.processAllAvailable()
    counts = {row[0]: row[1] for row in future.result().collect() if row[1]}
    assert counts == {
        "topic": 10,
        "raw_messages": 10,
        "typed_events": 10,
        "user_spend": 1,
    }


def test_consumer_failure_stops_job_and_other_consumers(spark, data, work_dir):
    data.add(topic_messages=messages([purchase()]))
    failing_sink = mock.patch(
        "shoptrail.streaming.ingestion.store_parsed", side_effect=OSError("full")
    )
    with failing_sink, pytest.raises(StreamingQueryException, match="full"):
        run_three_consumers(spark, data.path, work_dir, FAST_TRIGGER)
    assert not spark.streams.active
