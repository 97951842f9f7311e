"""Strict JSON parsing with Spark's built-in parser.

`from_json` alone is too permissive for validation. It ignores content after the first value,
coerces objects into string fields, reformats numbers read into string fields, and does not
distinguish syntax errors from schema mismatches. `parse_json_objects` handles these cases. Typical
documents are parsed only once; ambiguous ones go through additional validation.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from shoptrail.functions.nested import (
    field_sql,
    concat_string_leaves_sql,
    with_string_leaves,
)
from shoptrail.schemas import BOOLEAN, STRING, record

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Each document is parsed as the first element of an array, followed by this random sentinel.
# The sentinel is the second element only if the document contains exactly one JSON value.
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_damage"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # The parser's default limits reject valid documents with deep nesting or long values.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), 2**31 - 1),
}
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_MAX_NESTING_DEPTH = 990

# Matches NUL-separated strings if none could be a coerced object, array or reformatted number.
_PLAIN_STRINGS_PATTERN = (
    r'^(?:(?![{\["]|(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?)(?![^\x00]))[^\x00]*+\x00?)*+\z'
)


def from_json_sql(expr: str, schema: str) -> str:
    """Return a `from_json` SQL expression with strict syntax and no depth or size limits."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in _OPTIONS.items())
    return f"from_json({expr}, '{schema}', map({options}))"


def is_json_sql(expr: str, start_chars: str) -> str:
    """Return a non-null SQL condition that checks `expr` is exactly one strict JSON value.

    `start_chars` lists the allowed first characters, such as '{[' for objects and arrays.
    """
    first_char = rf"left(trim(LEADING ' \t\r\n' FROM {expr}), 1)"
    array_check = _sentinel_check_sql(f"""'{{"{_SENTINEL}":[', {expr}""")
    # Trailing content valid in an array is invalid in an object, so only a single value passes both.
    combined_check = _sentinel_check_sql(
        f"""'{{"a":', {expr}, ',"b":[', {expr}, '],"{_SENTINEL}":[{{}}'"""
    )
    is_single_value = f"if({first_char} = '{{', {array_check}, {combined_check})"
    return f"coalesce(contains('{start_chars}', {first_char}) AND {is_single_value}, false)"


def mask_leading_brackets_sql(expr: str) -> str:
    """Return SQL that masks leading brackets in JSON strings with an underscore prefix.

    The JSON stays valid. A value parsed from it as a string starts with a bracket only if it is an
    object or array.
    """
    return _limit_depth_sql(
        rf"""regexp_replace({expr}, r'"(?=[{{\[]|\\u00[57][bB])', '"_')"""
    )


def tag_strings_sql(expr: str) -> str:
    """Return SQL that prefixes every key and string in valid JSON with an underscore.

    When a value in the result is parsed as a string, its first character identifies its JSON type.
    """
    return _limit_depth_sql(f"""regexp_replace({expr}, r'"({_STRING_REST})', '"_$1')""")


def json_skeleton_sql(expr: str) -> str:
    """Return SQL that zeroes out values in valid JSON, preserving keys, nesting and types.

    Runs of 19 or more digits are preserved, so 64-bit integer overflow checks are unaffected.
    """
    preserved_pattern = (
        rf"""(?:"{_STRING_REST}[ \t\r\n]*+:|[^"0-9-]++|-?[0-9]{{19,}}+)*+"""
    )
    value_pattern = r"""(")(?:[^"\\]++|\\.)*+"|-?[0-9]++"""
    return rf"regexp_replace({expr}, r'\G({preserved_pattern})(?:{value_pattern})', r'$1$2\0$2')"


def untag_string_sql(expr: str) -> str:
    """Return SQL that strips the tag from a JSON string, or yields null for other JSON types."""
    return f"if(startswith({expr}, '_'), substring({expr}, 2), NULL)"


def parse_json_objects(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse `json_col` against a schema, leaving the caller to cast the leaf values.

    Adds three columns. `_is_object` is true if the input is exactly one strict JSON object.
    `_fits_shape` is true if its objects, arrays and scalars also match the schema's structure.
    `_fields` holds every leaf as a string; numbers and booleans in string fields keep their
    original formatting. Unknown keys are ignored, and duplicate keys use the last value.
    """
    element_schema = record(
        with_string_leaves(schema), **{_SENTINEL: BOOLEAN}
    ).simpleString()
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {json_col}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    parsed = from_json_sql(
        wrapped, f"{_SENTINEL} array<{element_schema}>, {_CORRUPT_RECORD_COLUMN} string"
    )
    first = f"get(_sealed.{_SENTINEL}, 0)"
    second = f"get(_sealed.{_SENTINEL}, 1)"
    is_well_formed = f"_sealed.{_CORRUPT_RECORD_COLUMN} IS NULL AND {first} IS NOT NULL AND {second}.{_SENTINEL} IS TRUE"
    string_leaves = concat_string_leaves_sql("_first", schema, "char(0)")
    matches_schema = f"exists(array({mask_leading_brackets_sql(json_col)}), masked -> {_matches_structure_sql('masked', schema)})"
    reparsed = from_json_sql(_quote_numbers_sql(json_col), element_schema)
    return (
        df.selectExpr("*", f"{parsed} AS _sealed")
        .selectExpr(
            "* EXCEPT (_sealed)", f"{first} AS _first", f"{is_well_formed} AS _intact"
        )
        .selectExpr(
            "*",
            f"_intact AND {string_leaves} RLIKE r'{_PLAIN_STRINGS_PATTERN}' AS _ordinary",
            f"if(_intact, true, {is_json_sql(json_col, '{')}) AS _is_object",
        )
        .selectExpr(
            "* EXCEPT (_first, _intact, _ordinary)",
            f"if(_ordinary OR NOT _is_object, _is_object, {matches_schema}) AS _fits_shape",
            f"if(_ordinary, _first, {reparsed}) AS _fields",
        )
    )


def _sentinel_check_sql(prefix_args: str) -> str:
    """Return SQL that appends the sentinel and checks it parses as the second array element."""
    wrapped = f"""concat({prefix_args}, ',{{"{_SENTINEL}":true}}]}}')"""
    parsed = from_json_sql(
        wrapped,
        f"{_SENTINEL} array<struct<{_SENTINEL} boolean>>, {_CORRUPT_RECORD_COLUMN} string",
    )
    return f"exists(array({parsed}), doc -> doc.{_CORRUPT_RECORD_COLUMN} IS NULL AND get(doc.{_SENTINEL}, 1).{_SENTINEL})"


def _limit_depth_sql(expr: str) -> str:
    """Return SQL that limits a JSON object's depth so nested values can be parsed as strings.

    Parsing a container as a string fails beyond 1,000 levels. In objects that deep, containers at
    every 990th level are encoded as JSON strings, which parse back to the container's JSON text.
    """

    def escape_sql(token: str, depth: str) -> str:
        escape_level = f"({depth}) div {_MAX_NESTING_DEPTH}"
        prefix = rf"'\\' || repeat('u005c', {escape_level} - 1)"
        escaped_backslashes = rf"replace({token}, '\\', {prefix} || 'u005c')"
        return f"""if({escape_level} < 1, {token}, replace({escaped_backslashes}, '"', {prefix} || 'u0022'))"""

    def quote_sql(depth: str) -> str:
        return f"if(({depth}) % {_MAX_NESTING_DEPTH} = 0, {escape_sql('char(34)', f'{depth} - 1')}, '')"

    tokens = rf"""regexp_extract_all(translate(json, '\t\r\n', '   '),
        r'(?:"{_STRING_REST}|[^"{{}}\[\]]++)++|.', 0)"""
    rewritten = f"""aggregate({tokens}, named_struct('depth', 0, 'text', ''), (out, piece) -> CASE
        WHEN piece IN ('{{', '[') THEN named_struct(
            'depth', out.depth + 1, 'text', out.text || {quote_sql("out.depth + 1")} || piece)
        WHEN piece IN ('}}', ']') THEN named_struct(
            'depth', out.depth - 1, 'text', out.text || piece || {quote_sql("out.depth")})
        ELSE named_struct('depth', out.depth, 'text', out.text || {escape_sql("piece", "out.depth")})
        END).text"""
    is_too_deep = rf"""regexp_count(json, r'[}}\]]') > {_MAX_NESTING_DEPTH}
        AND {from_json_sql("json", "map<string, string>")} IS NULL"""
    return f"transform(array({expr}), json -> if({is_too_deep}, {rewritten}, json))[0]"


def _quote_numbers_sql(expr: str) -> str:
    # A quote between a word character and a colon can only close a key.
    return rf"""regexp_replace({expr}, r'(?<=\w)"\s*:\s*({JSON_NUMBER})', '":"$1"')"""


def _matches_structure_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL that validates masked JSON nesting level by level, parsing values as strings."""
    lambda_var = f"level{depth}"
    if isinstance(data_type, StructType):
        flat_schema = record(**dict.fromkeys(data_type.names, STRING)).simpleString()
        start_char = "{"
        elements = f"array({from_json_sql(expr, flat_schema)})"
        inner = " AND ".join(
            _matches_structure_sql(field_sql(lambda_var, f.name), f.dataType, depth + 1)
            for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        start_char = "["
        elements = from_json_sql(expr, "array<string>")
        inner = _matches_structure_sql(lambda_var, data_type.elementType, depth + 1)
    else:
        return (
            rf"({expr} RLIKE r'^[{{\[]') IS NOT TRUE" if data_type == STRING else "true"
        )
    matches_schema = f"startswith({expr}, '{start_char}') AND forall({elements}, {lambda_var} -> {inner})"
    return f"coalesce({matches_schema}, true)"
