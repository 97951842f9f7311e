"""Spark session setup, scoped configuration, and caching and checkpointing helpers."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType

T = TypeVar("T")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each micro-batch runs several queries, so share the codegen cache across batches and streams.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' SparkSession. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("shoptrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a fan-out stage, where input size underestimates the work."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpointed_by_key(rows: DataFrame) -> DataFrame:
    """Checkpoint rows already partitioned by a key so joins on that key avoid another shuffle.

    AQE is disabled because checkpointing an adaptive plan loses its output partitioning.
    """
    with scoped_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpointed(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet under the checkpoint directory and read the result back.

    Use this instead of `checkpointed` in iterative algorithms. A checkpoint retains the optimizer's
    size estimate, whose digit count multiplies with every join until planning dominates runtime.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/shoptrail-step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def typed_literal(value: object, data_type: DataType) -> Column:
    """Convert a small structure of dicts, lists and scalars to a typed literal column."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def create_small_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, ArrayType(schema)))
    )
