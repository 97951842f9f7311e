"""Parsing, validation and serialization of events in the JSON wire format.

A payload is a valid event when it is one strict JSON object, its `event_datetime` is a valid UTC
timestamp like '2024-3-5 7:08:09', `event` and `user_id` are not null, and every other known field
matches its type. Numbers may be quoted, and unknown keys are ignored. All functions support both
batch and streaming DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    isnotnull,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from shoptrail.functions.nested import (
    any_leaf_sql,
    field_sql,
    map_leaves_sql,
    with_string_leaves,
)
from shoptrail.functions.strict_json import (
    JSON_NUMBER,
    from_json_sql,
    parse_json_objects,
)
from shoptrail.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, WIRE_EVENT

WIRE_TEXT = with_string_leaves(WIRE_EVENT)

# Validation failures in priority order; only the first match is reported.
REJECT_REASONS = ("bad_json", "bad_timestamp", "missing_required", "bad_type")

_LITERAL_PATTERNS = {
    BIGINT: "-?[0-9]+",
    DOUBLE: JSON_NUMBER,
    BOOLEAN: "(?:true|false)",
    TIMESTAMP: "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}",
}
_ISO_TIME = (
    r"^(?!0000)(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)


def parse_events(
    messages: DataFrame, payload: str = "data", schema: StructType = WIRE_EVENT
) -> DataFrame:
    """Add the typed event columns and `reject_reason`, which is null for a valid event."""
    when_clauses = " ".join(
        f"WHEN _faults.{reason} THEN '{reason}'" for reason in REJECT_REASONS
    )
    return _with_validation_flags(messages, payload, schema).selectExpr(
        "* EXCEPT (_faults, _time_text)", f"CASE {when_clauses} END AS reject_reason"
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into accepted and rejected. Rejects keep their raw input and reason."""
    return parsed.filter("reject_reason IS NULL"), parsed.filter(
        "reject_reason IS NOT NULL"
    )


def drop_accepted_input(parsed: DataFrame, raw_col: str) -> DataFrame:
    """Null out the raw input of accepted rows before caching, as only the quarantine needs it."""
    return parsed.withColumn(raw_col, when(isnotnull("reject_reason"), col(raw_col)))


def may_contain(*words: str) -> Column:
    """Build a substring prefilter for `data` that may contain any word as a JSON key or string.

    A word either appears literally or uses an escape sequence, so most other messages skip parsing.
    """
    escape = "\\u" if all(word.isidentifier() for word in words) else "\\"
    return reduce(or_, (col("data").contains(word) for word in (*words, escape)))


def valid_events(messages: DataFrame, event_name: str | None = None) -> DataFrame:
    """Parse messages and return the valid events, optionally filtered by `event_name`."""
    if event_name is not None:
        messages = messages.filter(may_contain(event_name))
    events = (
        parse_events(messages)
        .filter("reject_reason IS NULL")
        .drop("data", "reject_reason")
    )
    return events if event_name is None else events.filter(col("event") == event_name)


def reparse_timestamps(messages: DataFrame) -> DataFrame:
    """Select messages that fail only timestamp validation, and reparse the timestamp as ISO 8601.

    `event_datetime` is truncated to whole seconds, and is null unless the string identifies a
    single instant. Timestamps without a time zone are treated as UTC.
    """
    local_time, zone = (
        regexp_extract("_time_text", _ISO_TIME, group) for group in (1, 2)
    )
    timestamp = concat(local_time, when(zone == "", "Z").otherwise(zone)).try_cast(
        "timestamp"
    )
    return (
        _with_validation_flags(messages, "data", WIRE_EVENT)
        .filter("_faults.bad_timestamp")
        .filter(
            "NOT (_faults.bad_json OR _faults.missing_required OR _faults.bad_type)"
        )
        .withColumn("event_datetime", timestamp)
        .drop("_faults", "_time_text")
    )


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize typed events as compact JSON messages, with the current time as `publish_time`."""
    fields = [
        expr(map_leaves_sql(field.name, field.dataType, _wire_value_sql)).alias(
            field.name
        )
        for field in WIRE_EVENT
    ]
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
    return events.select(
        "message_id",
        current_timestamp().alias("publish_time"),
        to_json(struct(*fields), options).alias("data"),
    )


def wire_fields(payload: str) -> Column:
    """Parse a payload that is known to be well-formed, reading every leaf field as a string."""
    return expr(from_json_sql(payload, WIRE_TEXT.simpleString()))


def _with_validation_flags(
    messages: DataFrame, payload: str, schema: StructType
) -> DataFrame:
    """Add the typed columns, the raw timestamp string, and one flag per reject reason."""
    casts = {
        f.name: _try_cast_sql(field_sql("_fields", f.name), f.dataType) for f in schema
    }
    flags_sql = f"""struct(
        NOT _is_object AS bad_json,
        {casts["event_datetime"]} IS NULL AS bad_timestamp,
        _fields.event IS NULL OR _fields.user_id IS NULL AS missing_required,
        NOT _fits_shape OR {any_leaf_sql("_fields", schema, _type_mismatch_sql)} AS bad_type)"""
    column_exprs = {
        **casts,
        "_time_text": "_fields.event_datetime",
        "_faults": flags_sql,
    }
    columns = ", ".join(f"{sql} AS `{name}`" for name, sql in column_exprs.items())
    # The generator blocks predicate pushdown, so downstream filters never repeat the parsing.
    return (
        parse_json_objects(messages, payload, schema)
        .selectExpr(
            "* EXCEPT (_is_object, _fits_shape, _fields)",
            f"struct({columns}) AS _event",
        )
        .selectExpr("* EXCEPT (_event)", "inline(array(_event))")
    )


def _try_cast_sql(text: str, data_type: DataType) -> str:
    if data_type == TIMESTAMP:
        return f"if({_matches_format_sql(text, data_type)}, try_cast({text} || 'Z' AS timestamp), NULL)"
    return f"try_cast({text} AS {data_type.simpleString()})"


def _matches_format_sql(text: str, leaf_type: DataType) -> str:
    """Build a strict format check, since casts also accept ' 1', '1d' or timestamps with a 'T'."""
    return rf"{text} RLIKE r'^{_LITERAL_PATTERNS[leaf_type]}\z'"


def _type_mismatch_sql(text: str, leaf_type: DataType) -> str | None:
    if leaf_type in (STRING, TIMESTAMP):
        return None
    value = _try_cast_sql(text, leaf_type)
    out_of_range = (
        f"abs({value}) = double('inf')" if leaf_type == DOUBLE else f"{value} IS NULL"
    )
    return f"if({_matches_format_sql(text, leaf_type)}, {out_of_range}, {text} IS NOT NULL)"


def _wire_value_sql(leaf: str, leaf_type: DataType) -> str:
    """Quote item ids as producers do, and null out infinity and NaN, which JSON cannot encode."""
    if leaf.endswith("`item_id`"):
        return f"cast({leaf} AS string)"
    return (
        f"if(abs({leaf}) < double('inf'), {leaf}, NULL)"
        if leaf_type == DOUBLE
        else leaf
    )
