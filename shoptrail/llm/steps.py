"""Materialization of the corpus operators' intermediate results to shared storage."""

from pyspark.sql import DataFrame

from shoptrail.session import scoped_settings, materialize

# Without this, a completed write keeps its shuffle files until its plan is garbage collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Several copies of each batch are held off-heap and in Python, so lower Spark's 64 MB default.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage to survive executor loss, and free its shuffle files."""
    with scoped_settings(
        df.sparkSession, SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
    ):
        return materialize(df)
