"""Split the pairwise comparisons within an arbitrarily large cell into tiles of bounded size.

Each row has a `cell`, a unique `node` and an optional `clique`, whose members need not be compared
with each other. A cell is hash-partitioned into blocks, with separate blocks for its largest
clique, the `core`. A tile pairs two blocks, at most one of them from the core, so the cost of a
large near-duplicate cluster stays linear.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import count, expr, greatest, least, max_by, xxhash64

from shoptrail.llm.steps import stored


def plan_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Compute each cell's `core` clique and its numbers of `core_blocks` and non-core `blocks`."""
    return stored(
        members.groupBy("cell", "clique")
        .agg(count("*").alias("nodes"), count("clique").alias("linked"))
        .groupBy("cell")
        .agg(
            max_by("clique", "linked").alias("core"),
            expr(f"max(linked) div {block_size} + 1 AS core_blocks"),
            expr(f"(sum(nodes) - max(linked)) div {block_size} + 1 AS blocks"),
        )
    )


def group_by_tile(df: DataFrame, tile_plan: DataFrame) -> GroupedData:
    """Assign each row a `block`, replicate it to its tiles, and group by `(cell, first, second)`.

    A cell missing from `tile_plan` becomes a single tile.
    """
    block_expr = (
        "if(clique = core, blocks + pmod(draw, core_blocks), pmod(draw, blocks))"
    )
    paired_blocks_expr = (
        "explode(sequence(0, blocks + if(clique = core, 0, core_blocks) - 1))"
    )
    return (
        df.join(tile_plan, "cell", "left")
        .fillna({"blocks": 1, "core_blocks": 0})
        .withColumn("draw", xxhash64("node"))
        .selectExpr("*", f"{block_expr} AS block", f"{paired_blocks_expr} AS other")
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
        .drop("core", "core_blocks", "blocks", "draw", "other")
        .groupBy("cell", "first", "second")
    )
