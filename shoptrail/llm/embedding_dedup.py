"""Near-duplicate embedding detection using LSH collision counting (Huang et al., 2015).

Similar unit vectors have similar values under almost every random projection. Two vectors collide
when one falls within a window centered on the other in a sorted projection. Pairs with enough
collisions become candidates and are verified by cosine similarity.

Each window covers a fixed fraction of all vectors, so counting over the full dataset would be
quadratic. Vectors are therefore partitioned into cells (LSH buckets) of bounded size by the signs
of additional projections. Multiple hash tables recover pairs that a single table would separate.

Hashing cannot split a large group of nearly identical vectors. However, all vectors within half
the threshold angle of a pivot match each other, so the links in such a clique are counted without
pairwise comparison.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import flatten_list_array, build_list_array
from shoptrail.llm.components import label_components, with_component_ids
from shoptrail.llm.steps import stored
from shoptrail.llm.tiles import group_by_tile, plan_tiles
from shoptrail.operators.skew import join_lookup

_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x <> 0)
"""
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0
_VALUES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Settings for the collision-counting similarity search.

    Vectors are linked when their cosine similarity is at least `threshold`. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.
    Each cell holds about `cell_size` vectors.
    """

    threshold: float = 0.9
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def reach(self) -> float:
        """The half-width of a collision window."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def clique_cosine(self) -> float:
        """The cosine of half the threshold angle, with a margin for rounding error."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    @property
    def block_size(self) -> int:
        """The vector count above which a cell is oversized and is split into blocks."""
        return 2 * self.cell_size

    @property
    def least_collisions(self) -> int:
        """The highest collision cutoff with a false negative rate of at most `(1 - recall) / 2`."""
        hit_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        trials = self.projections
        miss_rate = 0.0
        for count in range(trials):
            miss_rate += (
                math.comb(trials, count)
                * hit_prob**count
                * (1 - hit_prob) ** (trials - count)
            )
            if miss_rate > (1 - self.recall) / 2:
                return count
        return trials

    def tables_and_signs(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of sign bits per table.

        Uses enough bits for cells of about `cell_size` vectors, and enough tables to keep bucketing
        misses within `(1 - recall) / 2`, the other half of the false negative budget.
        """
        signs = math.ceil(math.log2(max(num_vectors / self.cell_size, 1)))
        if not signs:
            return 1, 0
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** signs
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob)),
            signs,
        )


def embedding_groups(
    embeddings: DataFrame, config: CollisionSearchConfig = CollisionSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Links are verified by the cosine similarity of `embedding` in double precision. The component id
    is the minimum id in the connected component, and rows with that id are kept. Identical vectors
    are deduplicated before the search and link to each other. Pairs are counted locally and are
    never shuffled.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never link to each other. Every input row, including duplicates,
    produces one output row and counts toward its neighbors' links. A null id is never used as a
    component id and is not kept. Other columns are ignored, and empty input returns no rows.
    """
    rows = embeddings.selectExpr(
        "vec_id", f"if({_VALID_EMBEDDING_SQL}, embedding, NULL) AS vector"
    )
    nodes = stored(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    assign_cells = functools.partial(
        _assign_cells, config.seed, *config.tables_and_signs(nodes.count())
    )
    cliques, tile_plan = _assign_cliques(nodes, assign_cells(nodes), config)
    bucketed_nodes = assign_cells(nodes.join(cliques, ["node", "copies"], "left"))
    matches = _search_cells(bucketed_nodes, tile_plan, config).union(
        _link_clique_members(cliques)
    )
    degrees = matches.groupBy("node").agg(F.sum("degree").alias("degree"))
    links = matches.filter("node > low").selectExpr("node AS high", "low")
    digest = expr("hex(xxhash64(vector)) || ':' || hex(xxhash64(1, vector)) AS digest")
    components = with_component_ids(
        nodes.select("node", "least_id", "copies", digest), links
    )
    node_stats = components.join(degrees, "node", "left")
    return (
        join_lookup(rows.select("vec_id", digest), node_stats, ["digest"])
        .selectExpr(
            "vec_id",
            "ifnull(copies - 1, 0) + ifnull(degree, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("ifnull(vec_id = component_id, false)"))
    )


def _assign_cells(seed: int, tables: int, signs: int, nodes: DataFrame) -> DataFrame:
    """Explode each node to one row per hash `table`, with that table's `cell` and all its `cells`."""

    def hash_to_cells(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cells = np.zeros((len(vectors), tables), np.int64)
        for dim in np.unique(dims):
            matrix = _to_scaled_matrix(vectors.filter(dims == dim))
            for table in range(tables):
                sign_bits = (
                    matrix @ _random_projections(seed, table + 1, dim, signs) > 0
                )
                cells[dims == dim, table] = sign_bits @ (1 << np.arange(signs))
        return build_list_array(cells.ravel(), np.full(len(vectors), tables))

    return (
        nodes.drop("least_id")
        .withColumn("cells", arrow_udf(hash_to_cells, "array<long>")("vector"))
        .select("*", posexplode_outer("cells").alias("table", "cell"))
        .withColumn("cell", struct("table", "cell", size("vector").alias("size")))
    )


def _assign_cliques(
    nodes: DataFrame, bucketed_nodes: DataFrame, config: CollisionSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `clique` assignments and the tile plan for oversized cells.

    A cell's pivot is its node with the lowest hash. Each node joins the lowest-hash pivot that is
    similar enough, so near-duplicates spanning several cells still share one pivot.
    """

    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        dims = left.value_lengths().to_numpy()
        similarities = np.zeros(len(left))
        for mask in (dims == dim for dim in np.unique(dims)):
            similarities[mask] = _cosine_similarities(
                _to_scaled_matrix(left.filter(mask)),
                _to_scaled_matrix(right.filter(mask)),
            )
        return pa.array(similarities)

    pivots = stored(
        bucketed_nodes.groupBy("cell")
        .agg(
            F.count("*").alias("nodes"), min_by("node", xxhash64("node")).alias("node")
        )
        .filter(col("nodes") > config.block_size)
        .join(nodes, "node")
        .selectExpr("cell", "node AS pivot", "vector AS pivot_vector")
    )
    is_near_pivot = (
        arrow_udf(compute_similarities, "double")("vector", "pivot_vector")
        >= config.clique_cosine
    )
    members = stored(
        bucketed_nodes.join(pivots, "cell").select(
            "cell", "node", "copies", "pivot", is_near_pivot.alias("close")
        )
    )
    cliques = stored(
        members.filter("close")
        .groupBy("node", "copies")
        .agg(min_by("pivot", xxhash64("pivot")).alias("clique"))
    )
    return cliques, plan_tiles(members.join(cliques, "node", "left"), config.block_size)


def _link_clique_members(cliques: DataFrame) -> DataFrame:
    """Link each member to its clique's minimum node; its degree is the other members' row count."""
    totals = cliques.groupBy("clique").agg(
        expr("sum(copies) rows"), expr("min(node) low")
    )
    members = join_lookup(cliques, totals, ["clique"])
    return members.selectExpr("node", "rows - copies AS degree", "low")


def _search_cells(
    bucketed_nodes: DataFrame, tile_plan: DataFrame, config: CollisionSearchConfig
) -> DataFrame:
    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.sort_by("node"), key[1].as_py(), key[2].as_py(), config
        )

    tiles = group_by_tile(
        bucketed_nodes.withColumn("clique", expr("coalesce(clique, -1 - node)")),
        tile_plan,
    )
    return stored(tiles.applyInArrow(search_tile, "node long, degree long, low long"))


def _search_tile(
    tile: pa.Table, query_block: int, target_block: int, config: CollisionSearchConfig
) -> pa.Table:
    """Return each linked node's matching row count and minimum reachable node within the tile."""
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    projections = (
        matrix
        @ _random_projections(config.seed, 0, matrix.shape[1], config.projections)
    ).T / norms
    blocks = tile["block"].to_numpy()
    query_idx = np.flatnonzero(blocks == query_block)
    target_idx = np.flatnonzero(blocks == target_block)
    collisions = _count_collisions(
        projections[:, query_idx], projections[:, target_idx], config.reach
    )
    is_candidate = collisions >= config.least_collisions
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if query_block == target_block else is_candidate
    )
    pairs = np.stack([query_idx[rows], target_idx[columns]])

    # Count each pair once: in its clique, or else in the first hash table where it shares a cell.
    cells = flatten_list_array(tile["cells"].combine_chunks())[0].reshape(len(tile), -1)
    for group_ids in (tile["clique"].to_numpy(), *cells.T[: tile["table"][0].as_py()]):
        pairs = pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]
    batches = np.array_split(
        pairs, pairs.size * matrix.shape[1] // _VALUES_PER_STEP + 1, axis=1
    )
    similarities = np.concatenate(
        [_cosine_similarities(*matrix[batch]) for batch in batches]
    )
    pairs = pairs[:, similarities >= config.threshold]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(tile)).astype(
        np.int64
    )
    component_roots = nodes[label_components(len(tile), *pairs)]
    return pa.table({"node": nodes, "degree": degrees, "low": component_roots}).filter(
        degrees > 0
    )


def _count_collisions(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """For each query-target pair, count the projections where the target is in the query's window."""
    counts = np.zeros(
        (queries.shape[1], targets.shape[1]), np.min_scalar_type(len(queries))
    )
    rank_dtype = np.min_scalar_type(targets.shape[1])
    for centers, values in zip(queries, targets, strict=True):
        order = np.argsort(values)
        windows = np.searchsorted(values[order], [centers - radius, centers + radius])
        starts, ends = windows.astype(rank_dtype)[:, :, None]
        # Unsigned subtraction wraps for ranks below the start, so one comparison checks both bounds.
        counts += np.argsort(order).astype(rank_dtype) - starts < ends - starts
    return counts


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _random_projections(
    seed: int, stream_id: int, dim: int, num_projections: int
) -> np.ndarray:
    return np.random.default_rng([seed, stream_id]).standard_normal(
        (dim, num_projections)
    )
