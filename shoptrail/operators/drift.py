"""Feature drift between new purchases and the detectors' training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, ln

from shoptrail.operators.sketches import unpivot_features
from shoptrail.operators.skew import with_slices, with_prefix_sums
from shoptrail.session import checkpointed


def population_stability(
    baseline: DataFrame, current: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Count baseline and current purchases per feature in the exact quantile bins of `baseline`.

    `drift` is a bin's contribution to the population stability index (PSI), with add-one smoothing
    to keep it finite for empty bins. Edge j is the baseline value at rank ceil(j * n / num_bins),
    and a value on an edge falls in the lower bin. A value's bin therefore follows from the number
    of baseline values below it, so the edges are never computed.
    """
    combined = baseline.withColumn("is_new", lit(False)).unionByName(
        current.withColumn("is_new", lit(True))
    )
    value_counts = checkpointed(
        unpivot_features(combined, "is_new")
        .groupBy("feature", "amount")
        .agg(
            expr("count_if(NOT is_new) AS base_rows"),
            expr("count_if(is_new) AS new_rows"),
        )
    )
    sizes = (
        value_counts.groupBy("feature")
        .agg(F.sum("base_rows").alias("size"))
        .filter("size > 0")
    )
    ranked = with_prefix_sums(
        with_slices(value_counts, "amount"),
        ["feature"],
        "amount",
        {"below": "base_rows"},
    )
    binned = ranked.join(broadcast(sizes), "feature").selectExpr(
        "feature",
        f"int(least({num_bins}, below * {num_bins} DIV size + 1)) AS bin",
        "base_rows",
        "new_rows",
    )
    empty_bins = sizes.selectExpr(
        "feature",
        f"explode(sequence(1, {num_bins})) AS bin",
        "0L AS base_rows",
        "0L AS new_rows",
    )
    baseline_share, current_share = (
        (col(count_col) + 1)
        / F.sum(col(count_col) + 1).over(Window.partitionBy("feature"))
        for count_col in ("base_rows", "new_rows")
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("base_rows").alias("base_rows"), F.sum("new_rows").alias("new_rows"))
        .withColumn(
            "drift",
            (current_share - baseline_share) * ln(current_share / baseline_share),
        )
    )
