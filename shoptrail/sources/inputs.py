"""Readers for input tables stored as `<data_dir>/<name>.parquet`, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schemas import INPUTS
from shoptrail.sources.files import Folder

_JSON_TABLES = ("topic_messages", "push_envelopes", "tag_posts", "prediction_requests")
_BYTES_PER_BATCH = 256 << 30

# Spark's file splits are at least 4 MB, but CPU-bound parsing benefits from much smaller tasks.
_BYTES_PER_SCAN_TASK = 4 << 20
_BYTES_PER_PARSING_TASK = 128 << 10


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an input table from a Parquet file or directory.

    With `spread`, a file of JSON payloads too small to split is repartitioned for parallel parsing.
    """
    location = Folder(spark, data_dir) / f"{name}.parquet"
    rows = (
        spark.read.schema(INPUTS[name])
        .parquet(location.path)
        .select(*INPUTS[name].names)
    )
    return _repartition_for_parsing(rows, name, location) if spread else rows


def read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an input table as a stream, picking up new files if it is a directory.

    A large backlog is split into micro-batches so that a failure reprocesses only one of them.
    """
    location = Folder(spark, data_dir) / f"{name}.parquet"
    # The streaming file source rejects a single-file path but accepts a glob matching that file.
    pattern = Folder(spark, data_dir) / f"{{{name}.parquet}}"
    source = location if location.file_size() is None else pattern
    rows = stream_files(spark, source.path, INPUTS[name])
    return _repartition_for_parsing(rows, name, location) if spread else rows


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream files under `path`, passing `options` such as `maxBytesPerTrigger` to the reader."""
    options = {"maxBytesPerTrigger": _BYTES_PER_BATCH} | options
    reader = spark.readStream.schema(schema).format(file_format).options(**options)
    return reader.load(path).select(*schema.names)


def _repartition_for_parsing(rows: DataFrame, name: str, location: Folder) -> DataFrame:
    size = location.file_size() if name in _JSON_TABLES else None
    if size is None:
        return rows
    tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size // _BYTES_PER_PARSING_TASK,
    )
    return (
        rows.repartition(tasks)
        if tasks >= 2 * (size // _BYTES_PER_SCAN_TASK + 1)
        else rows
    )
