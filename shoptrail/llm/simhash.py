"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from shoptrail.llm import bk_trees
from shoptrail.llm.arrays import flatten_list_array, build_list_array, run_indices
from shoptrail.llm.components import (
    EDGE_SCHEMA,
    to_edge_batch,
    contract_to_stars,
    with_component_ids,
)
from shoptrail.llm.steps import stored
from shoptrail.llm.texts import as_bytes, map_texts, sanitize_text
from shoptrail.operators.skew import join_lookup
from shoptrail.session import task_count

_SEED = 42
_SHINGLES_PER_STEP = 60_000
_MAX_TABLES = 128
# Estimated size of a tree in a broadcast table: bytes per node, plus fixed overhead per tree.
_NODE_BYTES, _TREE_BYTES = 13, 128


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints use shingles of `shingle_words` words and match within Hamming distance `radius`.
    The other settings affect only performance: `shard_size` is the approximate maximum number of
    fingerprints per tree, and trees are broadcast if their total size is at most `broadcast_bytes`.
    """

    shingle_words: int = 4
    radius: int = 4
    shard_size: int = 512
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "shingles need at least one word, and the radius must be 0 to 63"
            )


def simhash_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest id in the row's connected component. The search is exact.
    Fingerprints are deduplicated first, so exact copies add no search cost.

    Null or blank text has fingerprint zero, which is matched like any other. Each input row yields
    one output row, including duplicates. A row with a null id is still matched on its text, but is
    ignored when choosing the component id. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints = stored(
        docs.select("doc_id", fingerprint("text", config.shingle_words).alias("node"))
    )
    nodes = stored(fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id")))
    components = with_component_ids(nodes, find_near_duplicate_edges(nodes, config))
    return join_lookup(fingerprints, components, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `simhash_groups` component, with all its columns.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    digest = unhex(sha2(concat_ws(":", "doc_id", lit(""), sanitize_text("text")), 256))
    rows = docs.select(digest.alias("digest"), struct("*").alias("row"))
    sort_key = struct(isnull("row.doc_id").alias("last"), "row.doc_id", "digest")
    components = simhash_groups(
        rows.select(sort_key.alias("doc_id"), "row.text"), config
    )
    canonical_digests = (
        components.filter("doc_id = component_id").select("doc_id.digest").distinct()
    )
    # The deduplication and the join are both keyed on the digest, so the texts are shuffled once.
    return (
        rows.dropDuplicates(["digest"])
        .join(canonical_digests, "digest", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash, setting each bit present in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in as_bytes(texts))
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, fingerprint_batch, "long")


def find_near_duplicate_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough edges to connect all distinct `node` fingerprints within the Hamming radius.

    Matching fingerprints share a bucket, and each bucket's members query its BK-tree. Oversized
    buckets are split into shards, and each shard also queries the trees of higher-numbered shards.
    """
    masks = _choose_bit_masks(nodes.count(), config)
    bucket_keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed_nodes = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    num_shards = ceil(count("*") / config.shard_size).alias("shards")
    oversized_buckets = stored(
        bucketed_nodes.groupBy("bucket").agg(num_shards).filter("shards > 1")
    )
    trees = stored(
        bucketed_nodes.join(oversized_buckets, "bucket", "left")
        .fillna(1, ["shards"])
        .groupBy("bucket", "shards", pmod(xxhash64("node"), "shards").alias("shard"))
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter("size(nodes) > 1 OR shards > 1")
        .withColumn("edges", arrow_udf(_build_tree_edges, "array<int>")("nodes"))
    )
    queries = trees.filter("shards > 1").selectExpr(
        "bucket", "shard AS asker", "nodes AS queries"
    )
    target_trees = _broadcast_if_small(
        trees.filter("shard > 0"), config.broadcast_bytes
    )
    cross_shard = queries.join(target_trees, "bucket").filter("asker < shard")
    cross_shard = cross_shard.repartition(
        task_count(nodes.sparkSession), "bucket", "asker", "shard"
    )
    within_shard = trees.selectExpr("nodes", "edges", "nodes AS queries")
    searches = within_shard.union(cross_shard.select(*within_shard.columns))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_trees(batch, config.radius) for batch in batches)

    return stored(searches.mapInArrow(search_partition, EDGE_SCHEMA))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_STEP), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _choose_bit_masks(num_nodes: int, config: SimHashConfig) -> list[int]:
    """Choose bit masks so that any two fingerprints within the radius agree under at least one.

    With the bits split into `radius + k` bands, such a pair agrees on at least k bands. A larger k
    gives smaller buckets but more hash tables, so k grows with the number of fingerprints.
    """
    radius, k = config.radius, 1
    while (
        num_nodes / 2 ** (64 * k / (radius + k)) > config.shard_size / 2
        and math.comb(radius + k + 1, radius) <= _MAX_TABLES
    ):
        k += 1
    bits = np.int64(1) << np.arange(64)
    band_masks = [int(band.sum()) for band in np.array_split(bits, radius + k)]
    return [sum(subset) for subset in itertools.combinations(band_masks, k)]


def _build_tree_edges(shards: pa.Array) -> pa.Array:
    forest = bk_trees.build_forest(*flatten_list_array(shards))
    return build_list_array(forest.edges, forest.sizes)


def _broadcast_if_small(trees: DataFrame, max_bytes: int) -> DataFrame:
    """Broadcast the trees if their estimated size fits `max_bytes`, else hint a sort-merge join."""
    size_bytes = (
        trees.agg(F.sum(size("nodes") * _NODE_BYTES + _TREE_BYTES)).first()[0] or 0
    )
    return broadcast(trees) if size_bytes <= max_bytes else trees.hint("merge")


def _search_trees(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    nodes, tree_sizes = flatten_list_array(batch["nodes"])
    forest = bk_trees.BKForest(nodes, flatten_list_array(batch["edges"])[0], tree_sizes)
    queries, query_counts = flatten_list_array(batch["queries"])
    edges = np.empty((2, 0), np.int64)
    for matches in bk_trees.search(forest, queries, run_indices(query_counts), radius):
        edges = np.hstack([edges, matches[:, matches[0] != matches[1]]])
        if edges.shape[1] > 2 * (len(nodes) + len(queries)):
            edges = contract_to_stars(edges)
    return to_edge_batch(contract_to_stars(edges))
