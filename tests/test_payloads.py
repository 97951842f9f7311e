"""Envelope decoding, tag posts, prediction requests and field profiling.

All inputs are synthetic, and many are deliberately malformed.
"""

import json

from shoptrail.models.scoring import parse_request_instances, build_responses
from shoptrail.operators.census import profile_fields
from shoptrail.operators.envelopes import decode_envelopes
from shoptrail.operators.posts import minify_bodies, describe_messages
from shoptrail.schemas import DELIVERY, MESSAGE, REQUEST
from tests.builders import at, clock, deliveries, envelope, make_df, messages, requests
from tests.support import to_records


def test_envelopes_are_decoded_strictly(spark):
    def wrap_in_envelope(data: str) -> str:
        return f'{{"message":{{"data":{data}}}}}'

    expected = {
        envelope(" \n\tnot json \u00a0\r\n"): ("ok", "not json \u00a0"),
        envelope("é" * 100_000): ("ok", "é" * 100_000),
        wrap_in_envelope('""'): ("ok", ""),
        wrap_in_envelope('"Pz8\\/"'): ("ok", "???"),
        wrap_in_envelope('1,"data":"aGk="'): ("ok", "hi"),
        '{"message":1,"message":{"data":"aGk="}}': ("ok", "hi"),
        **dict.fromkeys(
            [
                *map(
                    wrap_in_envelope,
                    ['"aGk"', '"aGk=\\n"', '"aG k"', '"Pz8_"', '"a==="', '"aG==aGk="'],
                ),
                envelope(b"\xff"),
                envelope(b"\xed\xa0\x80"),
            ],
            ("bad_encoding", None),
        ),
        **dict.fromkeys(
            [
                None,
                "[]",
                *map(wrap_in_envelope, ["null", "1234", "true", '["aGk="]']),
                wrap_in_envelope('"aGk="') + "}",
                '{"message":{"data":"aGk="},"message":"gone"}',
                json.dumps({"message": '{"data":"aGk="}'}),
            ],
            ("empty_envelope", None),
        ),
    }
    decoded_df = decode_envelopes(make_df(spark, deliveries(expected), DELIVERY))
    assert {
        row.envelope: (row.status, row.payload) for row in decoded_df.collect()
    } == expected


def test_minify_bodies_preserves_json_values(spark):
    escapes = '\\" ' * 50_000
    expected = {
        ' { "event" : "a b" ,\n "n": 1.50, "x": null } ': (
            '{"event":"a b","n":1.50,"x":null}',
            "a b",
            None,
            3,
        ),
        '{"event": "a", "event": 1, "user_id": "\\\\" }': (
            '{"event":"a","event":1,"user_id":"\\\\"}',
            None,
            "\\",
            2,
        ),
        f'[ "{escapes}" ]': (f'["{escapes}"]', None, None, None),
        '[{"event": "a"}]': ('[{"event":"a"}]', None, None, None),
        "{ }": ("{}", None, None, 0),
        **dict.fromkeys(
            [None, "", " ", '"text"', "12", "{} {}", "[1,]", "[1],[2]"], (None,) * 4
        ),
    }
    result_df = describe_messages(
        minify_bodies(make_df(spark, requests(expected), REQUEST))
    )
    rows = result_df.select("body", "data", "event", "user_id", "key_count").collect()
    assert {row.body: tuple(row[1:]) for row in rows} == expected


def test_instances_require_three_numeric_features(spark):
    valid = ['{"value":3e0,"note":{},"tax":1,"shipping":2.0}', "[1, 2.00, 3]"]
    valid += ['{"tax":"x","tax":1,"shipping":2,"value":3}']
    invalid = [
        "null",
        "7",
        '"[1,2,3]"',
        "[1,2]",
        "[1,2,3,4]",
        '[1,2,"3"]',
        "[1,2,true]",
        "[1,2,null]",
    ]
    invalid += [
        "[[1,2,3]]",
        '{"tax":1,"shipping":2}',
        '{"tax":1,"shipping":2,"value":3,"value":"3"}',
    ]
    body = f'{{"instances":[{",".join(valid + invalid)}]}}'
    rows = (
        parse_request_instances(make_df(spark, requests([body]), REQUEST))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, len(valid + invalid) + 1))
    assert [tuple(row[2:]) for row in rows[: len(valid)]] == [
        ("ok", 1.0, 2.0, 3.0)
    ] * len(valid)
    assert {tuple(row[2:]) for row in rows[len(valid) :]} == {
        ("bad_instance", None, None, None)
    }


def test_request_without_valid_instances_array_is_rejected(spark):
    bodies = [None, "[[1,2,3]]", '{"instances":[[1,2,3]]} x', '{"instances":[[1,2,3]]']
    bodies += [
        f'{{"instances":{value}}}'
        for value in ("[]", "null", '"[[1,2,3]]"', '{"tax":1}')
    ]
    rows = parse_request_instances(make_df(spark, requests(bodies), REQUEST)).collect()
    assert [tuple(row[1:]) for row in rows] == [
        (0, "bad_request", None, None, None)
    ] * len(bodies)


def test_responses_preserve_instance_order(spark):
    values = [i % 3 for i in range(50)]
    bodies = [{"instances": [[0, 0, value] for value in values]}]
    bodies += [{"instances": [1, [0, 0, 0]]}, "?"]
    instances_df = parse_request_instances(
        make_df(spark, requests(bodies), REQUEST)
    ).repartition(4)
    responses_df = build_responses(instances_df.selectExpr("*", "value > 0 AS anomaly"))
    complete, partial, rejected = responses_df.orderBy("request_id").collect()
    assert complete.status == "ok"
    assert json.loads(complete.body) == {"predictions": [value > 0 for value in values]}
    assert (partial.status, partial.body) == (
        "bad_instance",
        '{"predictions":[null,false]}',
    )
    assert (rejected.status, rejected.body) == ("bad_request", None)


def test_profile_fields_traverses_all_levels_and_keeps_last_duplicate_key(spark):
    nested_json = '{"d":' * 40 + "true" + "}" * 40
    topic_messages = (
        messages(
            ['{"event":1,"event":"1","\\u0061":[[1,2.5],null],"":{"":0}}', nested_json]
        )
        * 2
    )
    topic_messages += messages(
        ['\n {"a":[[3]]}', "[1]", '{"a":NaN}', '{"a":1} x', None], 3, at(hours=1)
    )
    rows = to_records(profile_fields(make_df(spark, topic_messages, MESSAGE)))
    field_stats = {
        (row.pop("path"), row.pop("json_type")): tuple(row.values()) for row in rows
    }
    assert field_stats["a[][]", "number"] == (
        3,
        2,
        clock(),
        clock(hours=1),
        False,
        False,
    )
    assert field_stats["a[]", "null"][:2] == (1, 1)
    assert field_stats["event", "string"] == (1, 1, clock(), clock(), False, True)
    assert field_stats[".", "number"] == (1, 1, clock(), clock(), True, False)
    assert (".".join("d" * 40), "boolean") in field_stats
    assert len(field_stats) == 7 + 40


def test_profile_fields_counts_types_across_payloads_with_same_structure(spark):
    template = r'{"a1" : "%s\": 7\\", "k\"2": [%s], "n": %s, "f": %s, "": {"3": null}}'
    payloads = [
        template % ("x", -5, 2**63 - 1, "1.5e-3"),
        template % ("yy 12", 123456, 2**63 - 1, "-20.25e-10"),
        template % ("", -(2**63), 2**63, "1E+2"),
        template % ("", "007", 1, "1.0"),
    ]
    profile_df = profile_fields(make_df(spark, messages(payloads), MESSAGE))
    result_df = profile_df.select(
        "path", "json_type", "occurrences", "messages", "all_integers"
    )
    assert sorted(result_df.collect()) == [
        ("", "object", 3, 3, False),
        (".3", "null", 3, 3, False),
        ("a1", "string", 3, 3, False),
        ("f", "number", 3, 3, False),
        ('k"2', "array", 3, 3, False),
        ('k"2[]', "number", 3, 3, True),
        ("n", "number", 3, 3, False),
    ]
