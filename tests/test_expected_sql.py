"""Check job output against the DuckDB reference queries on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.plans.catalog import all_jobs, expected_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import DataFolder
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()
EXPECTED_SQL = expected_sql()

ORDER_SENSITIVE_JOBS = (
    "stream_views_and_spend",
    "stream_running_spend",
    "resume_running_spend",
)
FILE_SINK_JOBS = ("land_raw_messages", "stream_dedupe_messages")
STREAM_INPUT_BY_JOB = {
    **dict.fromkeys(("publish_tag_posts", "collect_and_ingest"), "tag_posts"),
    **dict.fromkeys(
        ("ingest_push_events", "ingest_and_score_clusters"), "push_envelopes"
    ),
    **dict.fromkeys(
        ("stream_abandoned_carts", "stream_user_sessions", "stream_trending_items"),
        "click_events",
    ),
    **dict.fromkeys(
        (
            *ORDER_SENSITIVE_JOBS,
            *FILE_SINK_JOBS,
            "run_three_consumers",
            "stream_item_views",
            "upsert_user_spend",
            "stream_revenue_per_minute",
            "stream_revenue_late_split",
            "stream_message_throughput",
            "stream_score_by_model_version",
            "stream_anomaly_rate",
        ),
        "topic_messages",
    ),
}


def run_with_crash_and_restart(spark, crashes, job_name, base_dir):
    """Run a streaming job on two input batches, crash it during the second, and restart it."""
    tables = generate_edge_case_tables()
    source = STREAM_INPUT_BY_JOB[job_name]
    rows = tables.pop(source)
    split_index = len(rows) // 3
    first_batch, second_batch = (
        (rows[:split_index], rows[split_index:])
        if job_name in ORDER_SENSITIVE_JOBS
        else (rows[::2], rows[1::2])
    )
    data = DataFolder(base_dir / "data").add(**tables)
    work_dir = str(base_dir / "warehouse")

    def run_job():
        return JOBS[job_name](spark, data.path, work_dir)

    data.add(**{source: first_batch})
    run_job()
    data.add(**{source: second_batch})
    assert crashes.run(work_dir, 1, run_job) or job_name in FILE_SINK_JOBS
    return run_job()


@pytest.fixture(scope="module")
def checks(request, spark, crashes, shop_dir, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""

    def check_job(data_set, job_name, base_dir):
        data_dir = shop_dir if data_set == "shop" else awkward_dir
        if data_set == "awkward" and job_name in STREAM_INPUT_BY_JOB:
            result_df = run_with_crash_and_restart(spark, crashes, job_name, base_dir)
        else:
            result_df = JOBS[job_name](spark.newSession(), data_dir)
        expected = run_sql(data_dir, EXPECTED_SQL[job_name])
        assert expected.num_rows > 0
        assert_same_rows(result_df, expected)

    cases = [
        (item.callspec.params["data_set"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_job_gives_the_rows_of_its_sql"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(check_job, *case, tmp_path_factory.mktemp("job"))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("data_set", ["awkward", "shop"])
def test_job_gives_the_rows_of_its_sql(checks, data_set, name):
    checks[data_set, name].result()


def test_every_reference_query_has_a_job():
    assert set(EXPECTED_SQL) <= set(JOBS)
