"""Push envelopes: JSON wrappers that carry one base64 payload in `message.data`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    octet_length,
    struct,
    try_validate_utf8,
    unbase64,
    when,
)

from shoptrail.functions.strict_json import (
    JSON_NUMBER,
    from_json_sql,
    parse_json_objects,
    tag_strings_sql,
)
from shoptrail.functions.text import strip_whitespace
from shoptrail.operators.wire import parse_events
from shoptrail.schemas import STRING, record

_ENVELOPE = record(message=record(data=STRING))
_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"


def decode_envelopes(deliveries: DataFrame) -> DataFrame:
    """Add `status` and, where it is 'ok', the decoded `payload` with whitespace trimmed.

    The status is 'empty_envelope' unless the envelope is a strict JSON object whose `message.data`
    is a string, and 'bad_encoding' unless that string is padded base64 of valid UTF-8.
    """
    encoded = col("_encoded")
    decoded = col("_decoded")
    # Only data that looks like a number or boolean needs reparsing to check its JSON type.
    tagged_sql = from_json_sql(
        tag_strings_sql("envelope"), "_message struct<_data string>"
    )
    is_string_sql = rf"""_fields.message.data NOT RLIKE r'^(?:{JSON_NUMBER}|true|false)\z'
        OR startswith({tagged_sql}._message._data, '_')"""
    data_sql = f"if(_is_object AND _fits_shape AND ({is_string_sql}), _fields.message.data, NULL)"
    is_base64 = (octet_length(encoded) % 4 == 0) & encoded.rlike(_BASE64)
    text = try_validate_utf8(unbase64(when(is_base64, encoded)).cast("string"))
    status = (
        when(encoded.isNull(), "empty_envelope")
        .when(decoded.isNull(), "bad_encoding")
        .otherwise("ok")
    )
    result = struct(status.alias("status"), strip_whitespace(decoded).alias("payload"))
    return (
        parse_json_objects(deliveries, "envelope", _ENVELOPE)
        .withColumn("_encoded", expr(data_sql))
        .withColumn("_decoded", text)
        .select(*deliveries.columns, inline(array(result)))
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decode envelopes and add the typed event columns and the first validation failure, if any."""
    reason = expr("if(status = 'ok', reject_reason, status)")
    parsed = parse_events(decode_envelopes(deliveries), payload="payload")
    return parsed.withColumn("reject_reason", reason).drop("status", "payload")
