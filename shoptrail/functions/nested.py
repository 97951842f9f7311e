"""Schema-driven SQL expressions for nested columns.

An event has dozens of leaf fields. Building their expressions as SQL strings takes one Spark call,
whereas composing `Column` objects would take thousands.
"""

from collections.abc import Callable, Iterator

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def field_sql(expr: str, name: str) -> str:
    """Return SQL that accesses a struct field."""
    return f"{expr}.`{name}`"


def iter_field_paths(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield `(path, type)` for every field and array element, with paths like `a.b[].c`."""
    if path:
        yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")


def with_string_leaves(data_type: DataType) -> DataType:
    """Return the same nested schema with every leaf type replaced by `StringType`."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    return StringType()


def map_leaves_sql(
    expr: str,
    data_type: DataType,
    convert: Callable[[str, DataType], str],
    depth: int = 0,
) -> str:
    """Return SQL that applies `convert` to each leaf of `expr`. Null structs stay null."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{f.name}', {map_leaves_sql(field_sql(expr, f.name), f.dataType, convert, depth)}"
            for f in data_type
        )
        return f"if({expr} IS NULL, NULL, named_struct({fields}))"
    if isinstance(data_type, ArrayType):
        element = f"entry{depth}"
        converted = map_leaves_sql(element, data_type.elementType, convert, depth + 1)
        return f"transform({expr}, {element} -> {converted})"
    return convert(expr, data_type)


def any_leaf_sql(
    expr: str, data_type: DataType, predicate: Callable[[str, DataType], str | None]
) -> str:
    """Return a non-null SQL condition that is true if any leaf satisfies `predicate`.

    `predicate` can return None to skip a leaf.
    """

    def iter_conditions(expr: str, data_type: DataType, depth: int) -> Iterator[str]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_conditions(
                    field_sql(expr, field.name), field.dataType, depth
                )
        elif isinstance(data_type, ArrayType):
            element = f"entry{depth}"
            if inner := " OR ".join(
                iter_conditions(element, data_type.elementType, depth + 1)
            ):
                yield f"exists({expr}, {element} -> {inner})"
        elif condition := predicate(expr, data_type):
            yield f"({condition})"

    return f"coalesce({' OR '.join(iter_conditions(expr, data_type, 0)) or 'false'}, false)"


def concat_string_leaves_sql(
    expr: str, data_type: DataType, separator: str, depth: int = 0
) -> str:
    """Return SQL that concatenates all non-null string leaves of `expr` with `separator`."""

    # A field can be extracted directly from an array of structs, without a lambda.
    def iter_string_leaves(
        expr: str, data_type: DataType, in_array: bool
    ) -> Iterator[str]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_string_leaves(
                    field_sql(expr, field.name), field.dataType, in_array
                )
        elif isinstance(data_type, ArrayType) and in_array:
            inner = concat_string_leaves_sql(
                f"entry{depth}", data_type, separator, depth + 1
            )
            yield f"transform({expr}, entry{depth} -> {inner})"
        elif isinstance(data_type, ArrayType):
            yield from iter_string_leaves(expr, data_type.elementType, in_array=True)
        elif data_type == StringType():
            yield expr

    return f"concat_ws({', '.join([separator, *iter_string_leaves(expr, data_type, in_array=False)])})"
