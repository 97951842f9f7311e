"""A content-addressed web archive that deduplicates payloads across captures.

An archive is a directory with two Parquet tables. `payloads` holds each distinct payload, keyed by
its SHA-256 digest. `heads` holds, for each WARC record, the exact bytes before the payload and the
payload's digest. `heads` is written last, so a readable archive is complete.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    ifnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from shoptrail.llm.steps import SHUFFLE_CLEANUP_CONF, stored
from shoptrail.llm.warc_files import BLANK_LINE
from shoptrail.operators.skew import join_lookup
from shoptrail.session import scoped_settings

# The WARC 1.1 profile for revisit records that refer to an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = datetime.fromtimestamp(0, UTC)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = _UNKNOWN_DATE,
) -> None:
    """Write a new archive with one record per row of `page_id`, `url` and `html`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    gets a response record and the rest get revisit records. Smaller payloads all get responses.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and null ids sort first.
    Duplicate rows each get a record, and revisits refer to only one of them. Other columns are
    ignored, and empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    captures = stored(
        pages.select(
            struct("page_id", monotonically_increasing_id().alias("serial")).alias(
                "capture"
            ),
            "url",
            _digest("payload").alias("digest"),
            sha1("payload").alias("sha1"),
            length("payload").alias("length"),
        )
    )
    originals = (
        captures.filter(col("length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
    )
    records = join_lookup(captures, originals, ["digest"]).withColumn(
        "revisit", coalesce(col("original") != col("capture"), lit(False))
    )
    heads = records.select(
        _build_record_head(captured_at).alias("head"), "digest", "revisit"
    )
    _write_archive(heads, _distinct_payloads(pages), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from existing WARC records with `head` and `payload` columns.

    Nulls are treated as empty bytes, and duplicate records are preserved.
    """
    hashed = _with_payload_digest(records)
    _write_archive(hashed.drop("payload"), _distinct_payloads(hashed), path)


def extend_archive(records: DataFrame, path: str) -> None:
    """Append a later crawl's records to an archive, storing only new payloads.

    Payloads with an existing digest are compared byte for byte, and a hash collision fails the
    call. Heads are appended last, so a call that failed before that is safe to retry. Concurrent
    appends to an archive are not supported. Otherwise this behaves like `archive_records`.
    """
    spark = records.sparkSession
    hashed = _with_payload_digest(records)
    existing = spark.read.parquet(f"{path}/payloads").withColumnRenamed(
        "payload", "known"
    )
    collision_error = raise_error(
        concat(lit("different payloads have the digest "), F.hex("digest"))
    )
    is_new = when(isnull("known"), True).when(col("known") == col("payload"), False)
    new = (
        _distinct_payloads(hashed)
        .join(existing, "digest", "left")
        .filter(is_new.otherwise(collision_error))
    )
    _write_archive(
        hashed.drop("payload"), new.select("payload", "digest"), path, "append"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every `record` byte for byte, along with its `head` and full `payload`.

    Revisit records written by `archive_pages` get the payload of the response they refer to. The
    read fails if a payload is missing or does not match its digest.
    """
    heads = spark.read.parquet(f"{path}/heads")
    verified_payload = when(_digest("payload") == col("digest"), col("payload"))
    payloads = spark.read.parquet(f"{path}/payloads").withColumn(
        "payload", verified_payload
    )
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("digest"))
    )
    block = when(col("revisit"), lit(b"")).otherwise(col("payload"))
    return (
        heads.join(payloads, "digest", "left")
        .withColumn("payload", coalesce("payload", integrity_error))
        .select(
            concat("head", block, lit(BLANK_LINE)).alias("record"), "head", "payload"
        )
    )


def header_field(record_col: str, name: str) -> Column:
    """Extract a named field from a record's WARC header, or null if it is absent."""
    header = substring_index(col(record_col).cast("string"), BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `archive_pages`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _digest(payload: str) -> Column:
    return unhex(sha2(payload, 256))


def _with_payload_digest(records: DataFrame) -> DataFrame:
    filled = records.select(
        *(ifnull(c, lit(b"")).alias(c) for c in ("head", "payload"))
    )
    return filled.withColumns({"digest": _digest("payload"), "revisit": lit(False)})


def _distinct_payloads(rows: DataFrame) -> DataFrame:
    return rows.select("payload").distinct().withColumn("digest", _digest("payload"))


def _write_archive(
    heads: DataFrame, payloads: DataFrame, path: str, mode: str = "error"
) -> None:
    """Write the deduplicated payloads, check for digest collisions, then write the heads."""
    spark = heads.sparkSession
    with scoped_settings(spark, SHUFFLE_CLEANUP_CONF):
        payloads.write.parquet(f"{path}/payloads", mode, compression="zstd")
        digest_counts = spark.read.parquet(f"{path}/payloads").groupBy("digest").count()
        if not digest_counts.filter("count > 1").isEmpty():
            raise ValueError(f"different payloads in {path} have the same digest")
        heads.write.parquet(f"{path}/heads", mode, compression="zstd")


def _build_record_head(captured_at: datetime) -> Column:
    is_revisit = col("revisit")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("length"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("capture")),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": _encode_whitespace(coalesce("url", lit("about:blank"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("length")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with one line per non-null field, terminated by a blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    text = concat_ws("\r\n", lit(first_line), *lines)
    return concat(text.cast("binary"), lit(BLANK_LINE))


def _record_id(capture: Column) -> Column:
    return format_string("<urn:page:%s:%s>", capture["page_id"], capture["serial"])


def _encode_whitespace(url: Column) -> Column:
    """Percent-encode whitespace in a URL to prevent field truncation and header injection."""
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url
