"""Mix data sources to target weights using only built-in DataFrame functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.steps import stored
from shoptrail.llm.texts import truncate_words, word_count
from shoptrail.operators.skew import join_lookup
from shoptrail.session import task_count

_RANGES_PER_TASK = 4
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def allocate_mix_tokens(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's token allocation, `taken`, and its source's `target` and `source_size`.

    `docs` has `doc_id`, `source` and a token count `size`; `weights` has a `weight` per `source`.
    The budget, `share` of all tokens, is split among sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed by weight. A source is
    repeated for as many full epochs as its target allows, then sampled in seeded hash order up to
    the target, rounded to a whole token.

    Only keys and sizes are sorted. This yields one cutoff per source that each row is compared
    against independently, so the result does not depend on the partitioning.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or
    negative size contribute no tokens. Rows with the same source, ID and size all count; if the
    cutoff falls on them, they get equal allocations, rounded down. Other columns pass through
    unless they collide with an output column. Empty input returns no rows.
    """
    size = greatest(col("size").cast("long"), lit(0))
    keyed = docs.select(struct("*").alias("doc"), "source", size.alias("size"))
    keyed = keyed.withColumn("key", xxhash64(lit(seed), "doc.doc_id", "size"))
    key_counts = stored(
        keyed.groupBy("source", "key", "size").agg(count("*").alias("copies"))
    )
    budgets = _compute_token_budgets(key_counts, weights, share, max_epochs)
    plan = stored(
        join_lookup(budgets, _find_epoch_cutoffs(key_counts, budgets), ["source"])
    )

    sort_key = struct("key", "size")
    last_epoch = when(sort_key < col("cut"), col("size"))
    last_epoch = last_epoch.when(sort_key == col("cut"), col("part")).otherwise(0)
    allocated_doc = (
        col("doc")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
        .withField("taken", col("epochs") * col("size") + last_epoch)
    )
    return (
        join_lookup(keyed, plan, ["source"])
        .select(allocated_doc.alias("doc"))
        .select("doc.*")
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated once per epoch that includes it.

    Words count as tokens. The `text` that exhausts a budget is truncated after its last allocated
    word, and texts without words are dropped. The columns are unchanged. Otherwise this behaves
    like `allocate_mix_tokens`.
    """
    size = word_count("text").alias("size")
    sized = docs.select(struct("*").alias("row"), "doc_id", "source", size)
    epoch = explode(expr("if(taken > 0, sequence(0, (taken - 1) div size), NULL)"))
    repeated = allocate_mix_tokens(sized, weights, share, max_epochs, seed).withColumn(
        "epoch", epoch
    )

    budget = col("taken") - col("epoch") * col("size")
    text = col("row.text")
    text = when(
        budget < col("size"), truncate_words(text, budget.cast("int"))
    ).otherwise(text)
    return repeated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = stored(partitioned.withColumn("range", spark_partition_id()))
    offset_window = (
        Window.partitionBy(lit(0)).orderBy("range").rowsBetween(*_PRECEDING_ROWS)
    )
    offset = coalesce(F.sum("count").over(offset_window), lit(0))
    offsets = sources.groupBy("range").count().select("range", offset.alias("before"))
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in cycle]), (rank % len(cycle)).cast("int")
    )
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def _compute_token_budgets(
    key_counts: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target and split it into full `epochs` and a token remainder `rest`."""
    sizes = key_counts.groupBy("source").agg(expr("sum(size * copies) AS source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = stored(join_lookup(sizes, weights, ["source"]).fillna(0, ["weight"]))
    sources = sources.withColumn("most", col("source_size") * max_epochs)

    target = least(col("weight") * _tokens_per_weight(sources, share), col("most"))
    return sources.withColumn("target", target.cast("double")).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _tokens_per_weight(sources: DataFrame, share: float) -> float:
    """Find tokens per unit weight by water-filling until no more sources hit their cap, `most`."""
    rate, prev_uncapped_count = 0.0, None
    while True:
        is_capped = col("most") < col("weight") * rate
        stats = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(when(is_capped, col("most")).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, col("weight").cast("double"))).alias("weight"),
            F.min(when(~is_capped, try_divide("most", "weight"))).alias("next_limit"),
            count_if(~is_capped).alias("open_sources"),
        ).first()
        if not stats.weight or stats.open_sources == prev_uncapped_count:
            return rate
        rate = max(rate, (share * stats.total - stats.given) / stats.weight)
        if rate <= stats.next_limit:
            return rate
        prev_uncapped_count = stats.open_sources


def _find_epoch_cutoffs(key_counts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the cutoff key of each source's last epoch and the tokens per row at it, `part`."""
    return (
        join_lookup(_with_token_offsets(key_counts), budgets, ["source"], "inner")
        .filter("before <= rest AND rest < before + tokens")
        .selectExpr(
            "source", "struct(key, size) AS cut", "(rest - before) div copies AS part"
        )
    )


def _with_token_offsets(key_counts: DataFrame) -> DataFrame:
    """Add each source's token prefix sum in key order, sorting each key range in its own task.

    Keys are uniformly distributed, so their leading bits split even the largest source evenly.
    """
    bits = (_RANGES_PER_TASK * task_count(key_counts.sparkSession)).bit_length()
    bucketed = key_counts.withColumns(
        {"range": shiftright("key", 64 - bits), "tokens": col("size") * col("copies")}
    )
    offset_window = (
        Window.partitionBy("source").orderBy("range").rowsBetween(*_PRECEDING_ROWS)
    )
    offsets = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("tokens", coalesce(F.sum("tokens").over(offset_window), lit(0)))
    )
    # A range's offset row has a null key, so it sorts first and seeds the range's running sum.
    range_window = Window.partitionBy("source", "range").orderBy("key", "size")
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            "before", F.sum("tokens").over(range_window.rowsBetween(*_PRECEDING_ROWS))
        )
        .filter("key IS NOT NULL")
    )
