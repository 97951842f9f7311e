"""Skew-resistant joins, rankings and running totals for data with hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

SLICE = "_slice"

_MIN_SLICES = 64
_MAX_SLICES = 4096


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    is not the case for a lookup just grouped by `join_keys`. Null-safe equality forces the shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task shuffles few rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_slices(
    df: DataFrame, order_col: str, min_slices: int = _MIN_SLICES
) -> DataFrame:
    """Bucket a numeric column into ascending quantile ranges (slices) with similar row counts.

    Scans `df` once to compute the quantiles. The slice id, added as `SLICE`, depends only on the
    column value, so the assignment is deterministic when a task is recomputed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(max(2 * parallelism, min_slices), _MAX_SLICES)
    with_position = df.withColumn("_position", col(order_col).cast("double") + 0.0)
    probabilities = [index / num_slices for index in range(1, num_slices)]
    quantiles = with_position.approxQuantile(
        "_position", probabilities, 0.25 / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=SLICE)
    return bucketizer.transform(with_position).drop("_position")


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Mapping[str, str],
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum per key for each `output: input` column pair in `sum_cols`.

    `df` must come from `with_slices`, with `order_col` non-null and unique per key.
    `initial_totals` provides each key's starting values. Each window partition holds only one slice
    of a key: earlier slices are summed separately and prepended to it as a single offset row.
    """
    inputs = list(sum_cols.values())
    sums = df.groupBy(*keys, SLICE).agg(*(F.sum(name).alias(name) for name in inputs))
    if initial_totals is not None:
        sums = sums.unionByName(
            initial_totals.select(*keys, lit(-1.0).alias(SLICE), *inputs)
        )

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = preceding_rows.partitionBy(*keys).orderBy(SLICE)
    slice_window = preceding_rows.partitionBy(*keys, SLICE).orderBy(
        asc_nulls_first(order_col)
    )
    offsets = sums.select(
        *keys, SLICE, *(F.sum(name).over(key_window).alias(name) for name in inputs)
    )
    prefix_sums = {
        output: coalesce(F.sum(name).over(slice_window), lit(0))
        for output, name in sum_cols.items()
    }
    return (
        df.unionByName(
            offsets.dropna(how="all", subset=inputs), allowMissingColumns=True
        )
        .withColumns(prefix_sums)
        .filter(col(order_col).isNotNull())
    )
