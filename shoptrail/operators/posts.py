"""Convert requests from the shop's tracking tag into topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace, when

from shoptrail.functions.strict_json import (
    from_json_sql,
    is_json_sql,
    untag_string_sql,
    tag_strings_sql,
)

_STRING_OR_SPACE = r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]++'


def minify_bodies(posts: DataFrame) -> DataFrame:
    """Add `data`: the request body with whitespace outside JSON strings removed.

    It is null unless the body is one strict JSON object or array. Fields are not validated and the
    text is not reserialized, so unknown keys and the exact digits of every number are preserved.
    """
    minified = regexp_replace("body", _STRING_OR_SPACE, "$1")
    return posts.withColumn("data", when(expr(is_json_sql("body", "{[")), minified))


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add the top-level `event` and `user_id` strings of minified messages, and `key_count`."""
    top_level_sql = from_json_sql("_tagged", "_event string, _user_id string")
    entries_sql = from_json_sql("_tagged", "map<string, string>")
    tagged = messages.selectExpr("*", f"{tag_strings_sql('data')} AS _tagged")
    return tagged.selectExpr("*", f"{top_level_sql} AS _top").selectExpr(
        "* EXCEPT (_tagged, _top)",
        f"{untag_string_sql('_top._event')} AS event",
        f"{untag_string_sql('_top._user_id')} AS user_id",
        f"array_size(array_distinct(map_keys({entries_sql}))) AS key_count",
    )
