"""Schema evolution for the event table: add and backfill new fields sent by producers."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    input_file_name,
    lit,
    regexp_count,
    size,
    sort_array,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from shoptrail.functions.nested import field_sql, iter_field_paths
from shoptrail.functions.times import date_partition_filter
from shoptrail.operators.census import count_json_paths
from shoptrail.operators.skew import join_lookup
from shoptrail.operators.wire import may_contain, parse_events, split_rejects
from shoptrail.schemas import BIGINT, BOOLEAN, DOUBLE, REJECTED_MESSAGE, STRING, record
from shoptrail.session import create_small_df, materialize
from shoptrail.sources.tables import WRITE_COLUMN, AppendTable

_PATH_SEGMENT_PATTERN = r"[A-Za-z][A-Za-z0-9_]*+(?:\[\])*+"
# Spark and Parquet walk a schema recursively, so a much deeper column would break the whole table.
_MAX_COLUMN_DEPTH = 32
_NON_PAYLOAD_COLUMNS = (
    "delivery_id",
    "weekday",
    "event_date",
    WRITE_COLUMN,
    *REJECTED_MESSAGE.names,
)
_REJECTED_PATH = record(path=STRING, reason=STRING)
_BACKFILLED_PATH = record(path=STRING, data_type=STRING, filled_rows=BIGINT)
# The key includes the source file so that a heavily duplicated message does not skew one task.
_ROW_KEY = ("event_date", "message_id", "_file")


def payload_schema(table_schema: StructType) -> StructType:
    """Return the part of an event table's schema that comes from the payload."""
    return StructType(
        [field for field in table_schema if field.name not in _NON_PAYLOAD_COLUMNS]
    )


def undeclared_paths(messages: DataFrame, schema: StructType) -> DataFrame:
    """List JSON paths in deduplicated messages that are not in `schema`, with their non-null types.

    `held_back` gives the reason a path can never be a column: 'not_a_name', 'too_deep', or
    'mixed_types' if it mixes scalars, objects and arrays.
    """
    has_container = arrays_overlap("json_types", lit(["object", "array"]))
    reject_reason = (
        when(
            ~col("path").rlike(
                rf"^{_PATH_SEGMENT_PATTERN}(?:\.{_PATH_SEGMENT_PATTERN})*+\z"
            ),
            "not_a_name",
        )
        .when(regexp_count("path", lit(r"[.\[]")) >= _MAX_COLUMN_DEPTH, "too_deep")
        .when(has_container & (size("json_types") > 1), "mixed_types")
    )
    is_number = col("json_type") == "number"
    return (
        count_json_paths(messages, schema)
        .filter("NOT declared AND json_type <> 'null'")
        .groupBy("path")
        .agg(
            sort_array(collect_set("json_type")).alias("json_types"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            bool_and(~is_number | col("all_integers")).alias("all_integers"),
        )
        .withColumn("held_back", reject_reason)
    )


def evolve_schema(table: AppendTable, paths: DataFrame) -> DataFrame:
    """Add every eligible undeclared path to an event table's schema, regardless of frequency.

    Returns `paths` with further reject reasons in `held_back`: 'name_taken' if the name is reserved
    or differs from a sibling's only by case, 'no_content' for a container with no eligible content,
    and 'no_parent' for a path whose parent was rejected or has an incompatible type.
    """
    known_paths = dict(iter_field_paths(payload_schema(table.schema)))
    candidates = paths.filter("held_back IS NULL").collect()
    new_paths = {row.path: row for row in candidates if row.path not in known_paths}
    reasons = dict.fromkeys(new_paths, "no_parent")
    children = defaultdict(list)
    for path in sorted(new_paths, key=lambda path: (-new_paths[path].messages, path)):
        parent, _, name = path.rpartition(".")
        if not name.endswith("[]"):
            children[parent].append(name)

    def evolve_type(known_type: DataType | None, path: str) -> DataType | None:
        dtype = (
            known_type if known_type is not None else _infer_type(new_paths.get(path))
        )
        if path in reasons:
            reasons[path] = "no_content"
        if isinstance(dtype, ArrayType):
            element_type = evolve_type(
                None if known_type is None else dtype.elementType, f"{path}[]"
            )
            return None if element_type is None else ArrayType(element_type)
        if not isinstance(dtype, StructType):
            return dtype
        prefix = f"{path}." if path else ""
        fields = {
            field.name: evolve_type(field.dataType, prefix + field.name)
            for field in dtype
        }
        used_names = {
            other.lower()
            for other in [*fields, *(() if path else _NON_PAYLOAD_COLUMNS)]
        }
        for name in children[path]:
            if name.lower() in used_names:
                reasons[prefix + name] = "name_taken"
            elif (new_type := evolve_type(None, prefix + name)) is not None:
                fields[name] = new_type
                used_names.add(name.lower())
        return (
            StructType([StructField(*field) for field in fields.items()])
            if fields
            else None
        )

    table.widen(evolve_type(table.schema, ""))
    declared = dict(iter_field_paths(payload_schema(table.schema)))
    rejected = [
        {"path": path, "reason": reason}
        for path, reason in reasons.items()
        if path not in declared
    ]
    joined = paths.join(
        create_small_df(paths.sparkSession, rejected, _REJECTED_PATH), "path", "left"
    )
    return joined.withColumn("held_back", coalesce("held_back", "reason")).drop(
        "reason"
    )


def _infer_type(path_stats: Row | None) -> DataType | None:
    """Infer a type that fits all values seen at a path. Structs and arrays get a placeholder."""
    json_types = set(path_stats.json_types) if path_stats else set()
    if json_types == {"object"}:
        return StructType()
    if json_types == {"array"}:
        return ArrayType(STRING)
    if not json_types or json_types & {"object", "array"}:
        return None
    if json_types == {"number"}:
        return BIGINT if path_stats.all_integers else DOUBLE
    return BOOLEAN if json_types == {"boolean"} else STRING


def backfill_new_fields(
    table: AppendTable, messages: DataFrame, old_schema: StructType
) -> None:
    """Backfill the fields added since `old_schema` from deduplicated raw messages.

    Existing fields keep their stored values, and only partitions with changed rows are rewritten.
    Changes are detected from the added fields alone; the affected partitions are shuffled once.
    """
    new_schema = payload_schema(table.schema)
    if not (added := _added_paths(new_schema, old_schema)):
        return
    has_new_value = _any_sql(_has_value_sql(path) for path in added)
    keys = sorted(
        {path.replace("[]", "").rpartition(".")[2] for path in _outermost_paths(added)}
    )
    accepted, _ = split_rejects(
        parse_events(messages.filter(may_contain(*keys)), schema=new_schema)
    )
    version = table.version()
    events = table.read(version)
    changes = materialize(
        _changes(events, accepted.filter(has_new_value), old_schema, new_schema)
    )
    days = [
        day for (day,) in changes.select(unix_date("event_date")).distinct().collect()
    ]
    if days:
        rows = _with_changes(
            events.filter(date_partition_filter("event_date", days)), changes
        )
        updates = {
            name: expr(sql)
            for name, sql in _backfill_columns_sql(old_schema, new_schema).items()
        }
        table.replace_partitions(rows.withColumns(updates), version, rebalance=False)


def _changes(
    events: DataFrame, source: DataFrame, old_schema: StructType, new_schema: StructType
) -> DataFrame:
    """Return the key of each stale row, with the added fields of its source message as `_sent`."""
    schema_diff = _type_diff(old_schema, new_schema)
    projection = [
        f"{_merge_fields_sql(f'`{field.name}`', f'`{field.name}`', old_type, new_type)} AS `{field.name}`"
        for field, old_type, new_type in _paired_fields(old_schema, schema_diff)
    ]
    stored = _with_file_hash(events.selectExpr("event_date", "message_id", *projection))
    source = source.selectExpr(
        "message_id", f"struct({', '.join(projection)}) AS _sent"
    )
    updates = _backfill_columns_sql(old_schema, schema_diff)
    is_stale = _any_sql(f"NOT (`{name}` <=> {sql})" for name, sql in updates.items())
    stale_rows = join_lookup(stored, source, ["message_id"], "inner").filter(is_stale)
    return stale_rows.select(*_ROW_KEY, "_sent")


def _with_changes(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Attach the matching `_sent`, if any, to each row and range-partition by date for writing.

    A join would spread each date across all tasks and require a second shuffle before the write.
    """
    return (
        _with_file_hash(events)
        .unionByName(
            changes.withColumnRenamed("_sent", "_change"), allowMissingColumns=True
        )
        .repartitionByRange(*_ROW_KEY)
        .withColumn(
            "_sent",
            first("_change", ignorenulls=True).over(Window.partitionBy(*_ROW_KEY)),
        )
        .filter("_change IS NULL")
    )


def _with_file_hash(events: DataFrame) -> DataFrame:
    return events.withColumn("_file", xxhash64(input_file_name()))


def filled_rows(table: AppendTable, old_schema: StructType) -> DataFrame:
    """List each `path` added since `old_schema`, with its data type and non-null row count."""
    added = _added_paths(payload_schema(table.schema), old_schema)
    counts_sql = ", ".join(f"count_if({_has_value_sql(path)})" for path in added)
    counts = table.read().selectExpr(f"array({counts_sql})").first()[0] if added else []
    rows = [
        {"path": path, "data_type": dtype.simpleString(), "filled_rows": count}
        for (path, dtype), count in zip(added.items(), counts)
    ]
    return create_small_df(table.folder.spark, rows, _BACKFILLED_PATH)


def _added_paths(
    new_schema: StructType, old_schema: StructType
) -> Mapping[str, DataType]:
    """Return the paths in `new_schema` that are not in `old_schema`, with their types."""
    old_paths = dict(iter_field_paths(old_schema))
    return {
        path: dtype
        for path, dtype in iter_field_paths(new_schema)
        if path not in old_paths
    }


def _type_diff(old_type: DataType | None, new_type: DataType) -> DataType:
    """Return `new_type` without the fields that are unchanged from `old_type`."""
    if old_type is None:
        return new_type
    if isinstance(new_type, ArrayType):
        return ArrayType(_type_diff(old_type.elementType, new_type.elementType))
    return StructType(
        [
            StructField(field.name, _type_diff(old_field_type, new_field_type))
            for field, old_field_type, new_field_type in _paired_fields(
                old_type, new_type
            )
            if old_field_type != new_field_type
        ]
    )


def _outermost_paths(paths: Collection[str]) -> list[str]:
    """Return the paths that are not nested under another path in `paths`."""
    prefixes = tuple(path + separator for path in paths for separator in (".", "[]"))
    return [path for path in paths if not path.startswith(prefixes)]


def _any_sql(conditions: Iterable[str]) -> str:
    """Build SQL that is true if any condition is, avoiding the deep nesting of a long OR chain."""
    return f"array_contains(array({', '.join(conditions)}), true)"


def _has_value_sql(path: str) -> str:
    """Build SQL that checks for a non-null value at a path such as `a.b[].c`."""
    value_sql, *element_paths = re.sub(r"\w+", r"`\g<0>`", path).split("[]")
    exists_prefix = ""
    for depth, element_path in enumerate(element_paths):
        exists_prefix += f"exists({value_sql}{element_path}, entry{depth} -> "
        value_sql = f"entry{depth}"
    return f"{exists_prefix}{value_sql} IS NOT NULL{')' * len(element_paths)}"


def _paired_fields(
    old_schema: StructType, new_schema: StructType
) -> list[tuple[StructField, DataType | None, DataType]]:
    """List each field of `new_schema` with its old type, if any, and its new type."""
    old_types = {field.name: field.dataType for field in old_schema}
    return [(field, old_types.get(field.name), field.dataType) for field in new_schema]


def _backfill_columns_sql(
    old_schema: StructType, new_schema: StructType
) -> Mapping[str, str]:
    """Map each new or extended column to SQL that backfills its added fields from `_sent`."""
    return {
        field.name: _merge_fields_sql(
            f"`{field.name}`", field_sql("_sent", field.name), old_type, new_type
        )
        for field, old_type, new_type in _paired_fields(old_schema, new_schema)
        if old_type != new_type
    }


def _merge_fields_sql(
    stored: str,
    source: str,
    old_type: DataType | None,
    new_type: DataType,
    depth: int = 0,
) -> str:
    """Build SQL that merges the fields added in `new_type` from `source` into the stored value."""
    if old_type is None:
        return f"coalesce({source}, {stored})"
    if old_type == new_type:
        return stored
    if isinstance(new_type, ArrayType):
        entry, offset = f"entry{depth}", f"offset{depth}"
        element_sql = _merge_fields_sql(
            entry,
            f"get({source}, {offset})",
            old_type.elementType,
            new_type.elementType,
            depth + 1,
        )
        return f"transform({stored}, ({entry}, {offset}) -> {element_sql})"
    fields = []
    for field, *types in _paired_fields(old_type, new_type):
        values = field_sql(stored, field.name), field_sql(source, field.name)
        fields.append(f"'{field.name}', {_merge_fields_sql(*values, *types, depth)}")
    return f"if({stored} IS NULL, NULL, named_struct({', '.join(fields)}))"
