"""Valid payloads are parsed regardless of nesting depth or value length."""

from shoptrail.models.scoring import parse_request_instances
from shoptrail.operators.census import profile_fields
from shoptrail.plans.ingestion import jobs
from shoptrail.schemas import MESSAGE, REQUEST
from tests.builders import (
    deliveries,
    envelope,
    event,
    make_df,
    messages,
    requests,
    serialize_event,
)

DEEPLY_NESTED_JSON = '{"d":' * 5000 + "1" + "}" * 5000
LONG_NUMBER = "7" * 1001
LONG_STRING = f'"{"x" * 21_000_000}"'


def make_payload_with_unknown_field(value: str, **fields) -> str:
    return f'{serialize_event(event(**fields))[:-1]},"unknown":{value}}}'


def test_events_with_extreme_unknown_fields_are_ingested(spark, data, work_dir):
    # A page value that looks like JSON triggers the parser's slower fallback path.
    payloads = [
        make_payload_with_unknown_field(value, page=page)
        for value in (DEEPLY_NESTED_JSON, LONG_NUMBER)
        for page in "/["
    ]
    data.add(
        topic_messages=messages(
            [*payloads, make_payload_with_unknown_field(LONG_STRING)]
        ),
        push_envelopes=deliveries(
            [*map(envelope, payloads), f'{{"message":{{"data":{DEEPLY_NESTED_JSON}}}}}']
        ),
        tag_posts=requests([*payloads, f'{{"event":{DEEPLY_NESTED_JSON}}}']),
    )
    assert jobs.raw_events_view(spark, data.path).count() == 5
    assert jobs.ingest_push_events(spark, data.path, work_dir).count() == 4
    published_df = jobs.publish_tag_posts(spark, data.path, work_dir).orderBy(
        "request_id"
    )
    assert published_df.select("event", "key_count").collect() == [
        ("page_view", 5)
    ] * 4 + [(None, 1)]


def test_profile_fields_counts_5000_nesting_levels_without_python_udfs(spark):
    profile_df = profile_fields(
        make_df(
            spark,
            messages([make_payload_with_unknown_field(DEEPLY_NESTED_JSON)]),
            MESSAGE,
        )
    )
    type_counts_df = profile_df.filter("NOT declared").groupBy("json_type").count()
    assert dict(type_counts_df.collect()) == {"object": 5000, "number": 1}
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_deeply_nested_instance_does_not_invalidate_other_instances(spark):
    body = f'{{"instances":[[1,2,{DEEPLY_NESTED_JSON}],[1,2,0.{LONG_NUMBER}]]}}'
    instances_df = parse_request_instances(
        make_df(spark, requests([body]), REQUEST)
    ).orderBy("position")
    assert instances_df.select("status", "value").collect() == [
        ("bad_instance", None),
        ("ok", 7 / 9),
    ]
