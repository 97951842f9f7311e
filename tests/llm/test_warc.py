"""Round-trip tests for the content-addressed archive and WARC files."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, substring

from shoptrail.llm import warc
from shoptrail.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.corpus import with_conflicting_columns

# Synthetic pages. The second payload just meets the revisit size threshold; the third is below it.
LONG = "<p>\r\n\r\nWARC/1.1\r\n" * 20_000
ENOUGH = "é" * 500
SMALL = "e" * 999
PAGES = [
    (1, "http://a.example/", LONG),
    (5, "http://a.example/ü b\r\nWARC-Type: forged", LONG),
    (None, None, LONG),
    (-3, "http://b.example/", ENOUGH),
    (-3, "http://b.example/", ENOUGH),
    (6, "http://c.example/", SMALL),
    (7, "http://c.example/", SMALL),
    (8, "http://d.example/", None),
    (9, "http://d.example/", ""),
]

RECORD_SCHEMA = "head binary, payload binary"


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("web") / "archive")
    warc.archive_pages(pages(spark, PAGES), path)
    return path


def test_revisit_records_refer_to_max_page_id_and_payloads_are_deduplicated(
    spark, archive
):
    actual_df = warc.read_archive(spark, archive).select(
        warc.parse_page_id(warc.header_field("record", "WARC-Record-ID")),
        warc.header_field("record", "warc-type"),
        warc.parse_page_id(warc.header_field("record", "WARC-Refers-To")),
        col("payload").cast("string"),
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        [
            (1, "revisit", 5, LONG),
            (5, "response", None, LONG),
            (None, "revisit", 5, LONG),
            (-3, "response", None, ENOUGH),
            (-3, "revisit", -3, ENOUGH),
            (6, "response", None, SMALL),
            (7, "response", None, SMALL),
            (8, "response", None, ""),
            (9, "response", None, ""),
        ]
    )
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_content_length_matches_block_size(spark, archive):
    for row in warc.read_archive(spark, archive).collect():
        header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4
        assert header.count(b"\nWARC-Type") == 1


def test_exported_files_round_trip_byte_for_byte(spark, archive, tmp_path):
    records_df = warc.read_archive(spark, archive)
    write_warc_files(records_df, f"{tmp_path}/files")
    warc.archive_records(
        read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/again"
    )
    restored_df = warc.read_archive(spark, f"{tmp_path}/again")
    assert sorted(restored_df.select("record").collect()) == sorted(
        records_df.select("record").collect()
    )


def test_external_records_preserve_nonstandard_headers_and_binary_payloads(
    spark, tmp_path
):
    # Synthetic records with irregular whitespace, a Latin-1 header and a binary payload.
    block = bytes(range(256)) + b"\r\n\r\n"
    records = [
        b"WARC/1.0\r\nX-%d:  caf\xe9\r\ncontent-length:260\r\n\r\n%b\r\n\r\n"
        % (index, block)
        for index in range(3)
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_records(
        read_warc_files(spark, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/archive"
    )
    restored_df = (
        warc.read_archive(spark, f"{tmp_path}/archive").sort("record").coalesce(1)
    )
    write_warc_files(restored_df, f"{tmp_path}/out")
    (output_file,) = (tmp_path / "out").glob("*.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(records)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 1

    (tmp_path / "cut.warc").write_bytes(records[0][:-9])
    with pytest.raises(Exception, match="incomplete"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_read_fails_on_corrupt_payload(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{tmp_path}/heads")
    corrupt_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", lit(b"rot")
    )
    corrupt_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_digest", lambda payload: substring(payload, 1, 1))
    with pytest.raises(ValueError, match="same digest"):
        warc.archive_pages(
            pages(spark, [(1, "u", "ab"), (2, "u", "ac")]), str(tmp_path)
        )


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.archive_pages(pages(spark, []), archive)


def test_empty_input_creates_empty_archive(spark, tmp_path):
    warc.archive_pages(pages(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_extend_archive_appends_all_records_and_only_new_payloads(spark, tmp_path):
    path = str(tmp_path / "archive")
    first = [(b"1", b"kept"), (b"2", b"gone")]
    second = [(b"3", b"kept"), (b"4", b"new"), (b"4", b"new"), (None, None)]
    warc.archive_records(spark.createDataFrame(first, RECORD_SCHEMA), path)
    for crawl in (second, []):
        warc.extend_archive(
            with_conflicting_columns(spark.createDataFrame(crawl, RECORD_SCHEMA)), path
        )
    actual = warc.read_archive(spark, path).select("head", "payload").collect()
    assert sorted(actual) == sorted(
        (head or b"", body or b"") for head, body in first + second
    )
    assert spark.read.parquet(f"{path}/payloads").count() == 4


def test_extend_archive_rejects_digest_collision_with_stored_payload(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "archive")
    monkeypatch.setattr(warc, "_digest", lambda payload: substring(payload, 1, 1))
    warc.archive_records(spark.createDataFrame([(b"1", b"ab")], RECORD_SCHEMA), path)
    with pytest.raises(Exception, match="different payloads have the digest 61"):
        warc.extend_archive(
            spark.createDataFrame([(b"2", b"ac"), (b"3", b"d")], RECORD_SCHEMA), path
        )
    assert warc.read_archive(spark, path).select("head", "payload").collect() == [
        (b"1", b"ab")
    ]
