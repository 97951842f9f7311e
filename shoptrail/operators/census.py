"""Schema profiling of the JSON paths and types in raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr
from pyspark.sql.types import StructType

from shoptrail.functions.nested import iter_field_paths
from shoptrail.functions.strict_json import (
    from_json_sql,
    is_json_sql,
    json_skeleton_sql,
    tag_strings_sql,
)
from shoptrail.operators.events import deduplicate_messages
from shoptrail.schemas import WIRE_EVENT
from shoptrail.session import task_count

_JSON_TYPE = """CASE coalesce(left(node.text, 1), 'n')
    WHEN '_' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
_NODE_DESCRIPTOR = f"""named_struct('kind', {_JSON_TYPE} || ' ' || node.path, 'value', 1, 'integer',
    if(left(node.text, 1) BETWEEN '-' AND '9', try_cast(node.text AS bigint), NULL) IS NOT NULL)"""
_EMPTY_DESCRIPTORS = (
    "cast(array() AS array<struct<kind string, value int, integer boolean>>)"
)


def profile_fields(messages: DataFrame, schema: StructType = WIRE_EVENT) -> DataFrame:
    """Deduplicate messages with non-null payloads and profile them with `count_json_paths`."""
    return count_json_paths(
        deduplicate_messages(messages.filter("data IS NOT NULL")), schema
    )


def count_json_paths(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count the values at each path, at any depth, in payloads that are JSON objects.

    Returns one row per `path` and `json_type`. `declared` is true if the path is in `schema`, and
    `all_integers` is true if every value in the group is a 64-bit integer.
    """
    # Each skeleton emits one row per value, plus one per distinct (type, path) to count messages.
    marker = "named_struct('kind', kind, 'value', 0, 'integer', true)"
    message_markers = f"transform(array_distinct(found.kind), kind -> {marker})"
    return (
        _group_by_structure(messages)
        .selectExpr(
            "* EXCEPT (outline)", f"{_node_descriptors_sql('outline')} AS found"
        )
        .selectExpr("* EXCEPT (found)", f"inline(concat(found, {message_markers}))")
        .groupBy("kind")
        .agg(
            expr("sum(uses * value) AS occurrences"),
            expr("sum(uses * (1 - value)) AS messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            bool_and("integer").alias("all_integers"),
        )
        .selectExpr(
            "substring(kind, instr(kind, ' ') + 2) AS path",
            "substring_index(kind, ' ', 1) AS json_type",
            "* EXCEPT (kind)",
        )
        .withColumn(
            "declared", col("path").isin([path for path, _ in iter_field_paths(schema)])
        )
    )


def _group_by_structure(messages: DataFrame) -> DataFrame:
    """Group JSON objects by skeleton so that each distinct structure is traversed only once."""
    return (
        messages.filter(is_json_sql("data", "{"))
        .groupBy(expr(json_skeleton_sql("data")).alias("outline"))
        .agg(
            count("*").alias("uses"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .repartition(task_count(messages.sparkSession))
    )


def _node_descriptors_sql(json_expr: str) -> str:
    """Build SQL for the type and dot-prefixed path of every value in a JSON object.

    The traversal is breadth-first. The number of closing brackets bounds the nesting depth, so
    every level is reached. Spark copies the `aggregate` accumulator at every step, so steps run
    in batches of 6, 12, 18, ..., each starting with an empty result array.
    """

    def state_sql(frontier: str, descriptors: str) -> str:
        return f"named_struct('unopened', {frontier}, 'found', {descriptors})"

    containers = "filter(level, node -> left(node.text, 1) IN ('{', '['))"
    batch_descriptors = (
        f"concat(inner_walk.found, transform(level, node -> {_NODE_DESCRIPTOR}))"
    )
    level = (
        f"flatten(transform(inner_walk.unopened, parent -> {_children_sql('parent')}))"
    )
    step = f"transform(array({level}), level -> {state_sql(containers, batch_descriptors)})[0]"
    batch = f"""aggregate(sequence(1, 6 * turn), {state_sql("outer_walk.unopened", _EMPTY_DESCRIPTORS)},
        (inner_walk, depth) -> {step},
        ended -> {state_sql("ended.unopened", "concat(outer_walk.found, ended.found)")})"""
    root = f"array(named_struct('path', '', 'text', {tag_strings_sql(json_expr)}))"
    depth_bound = f"octet_length({json_expr}) - octet_length(replace(replace({json_expr}, '}}'), ']'))"
    traversal = f"""aggregate(sequence(1, ceil(sqrt(({depth_bound}) / 3))), {state_sql(root, _EMPTY_DESCRIPTORS)},
        (outer_walk, turn) -> if(size(outer_walk.unopened) = 0, outer_walk, {batch}))"""
    return f"{traversal}.found"


def _children_sql(parent: str) -> str:
    """Build SQL for each child's `path` and tagged `text`. Duplicate keys keep the last value."""
    entries = f"map_entries({from_json_sql(f'{parent}.text', 'map<string, string>')})"
    members = f"""transform(array({entries}), entries ->
        if(size(array_distinct(entries.key)) = size(entries), entries, filter(entries,
            (entry, at) -> NOT array_contains(slice(entries.key, at + 2, size(entries)), entry.key)
        )))[0]"""
    return f"""if(NOT startswith({parent}.text, '['),
        transform({members}, member -> named_struct(
            'path', {parent}.path || '.' || substring(member.key, 2), 'text', member.value)),
        transform({from_json_sql(f"{parent}.text", "array<string>")},
            element -> named_struct('path', {parent}.path || '[]', 'text', element)))"""
