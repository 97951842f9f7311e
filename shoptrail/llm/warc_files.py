"""Read and write WARC files, the interchange format used by crawlers and other tools."""

import gzip
import io
import itertools
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_RECORDS_PER_BATCH = 100


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, splitting each record into `head` and `payload`.

    The head holds the WARC header and any HTTP header. Each task loads a raw file (2 GB at most)
    into memory and decodes it record by record. A truncated or non-WARC file fails the read.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            records = _parse_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            )
            for rows in itertools.batched(records, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_batches, "head binary, payload binary")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the full records in the `record` column to a new directory, one gzip file per task."""
    # The text writer passes bytes through unchanged and re-appends the separator after each row.
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(path, "gzip", lineSep=BLANK_LINE.decode())


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {header[:40]!r}")
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"a WARC record is incomplete: {header[:200]!r}")
        http_header, separator, payload = b"", b"", block
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, separator, payload = block.partition(BLANK_LINE)
        yield {"head": header + http_header + separator, "payload": payload}
