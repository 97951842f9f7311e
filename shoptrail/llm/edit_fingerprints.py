"""Edit-distance fingerprints and near-duplicate detection with LSH bands.

Texts that share a band of sampled fingerprint symbols become candidate pairs, which are verified
by exact edit distance (Zhang and Zhang, "EmbedJoin", 2017). Walks lose synchronization when there
are many edits, so n-gram MinHash bands also generate candidates; their recall holds at any length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    length,
    log,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm.arrays import flatten_list_array, build_list_array, run_indices
from shoptrail.llm.components import (
    EDGE_SCHEMA,
    label_components,
    with_component_ids,
    with_roots,
)
from shoptrail.llm.edit_distance import edit_distance, edit_distance_upper_bound
from shoptrail.llm.edit_embedding import EditEmbedding
from shoptrail.llm.edit_screen import EditDistanceFilter
from shoptrail.llm.grams import GramSketcher
from shoptrail.llm.steps import stored
from shoptrail.llm.texts import map_texts, sanitize_text
from shoptrail.llm.tiles import group_by_tile, plan_tiles
from shoptrail.operators.skew import join_lookup

_COMPARISON_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "likeness": pa.float64(), "edits": pa.int32()}
)
_SIGNATURE_TYPE = pa.struct({"bands": pa.list_(pa.int64()), "sketch": pa.binary()})
_SIGNATURE_DDL = "struct<bands: array<long>, sketch: binary>"
_CHUNK_BYTES = 32 << 20
_SKETCHES_PER_BLOCK = 1024
_TEXTS_PER_BLOCK = 256
_PAIRS_PER_STEP = 1 << 12
_LETTER_BINS = 64
_LENGTH_BUCKET_RATIO = 1.3
# Approximate factor by which the one-pass upper bound can exceed the distance of reworded texts.
_OVERCOUNT = 1.25


@dataclass(frozen=True)
class EditSearchConfig:
    """Settings for near-duplicate search by edit distance.

    Texts are near duplicates if their distance is at most `max_share` of the longer length, and at
    most `max_edits` if set. Each such pair is found with probability at least `recall`, which
    determines the number of n-gram bands. The walk bands add recall, mostly at small distances.
    """

    max_edits: int | None = None
    max_share: float = 0.05
    walks: int = 2
    bands_per_walk: int = 12
    band_size: int = 12
    seed: int = 0
    recall: float = 0.999

    def embedding(self) -> EditEmbedding:
        """Build the embedding, which is deterministic for a given config."""
        return EditEmbedding(self.walks, self.bands_per_walk, self.band_size, self.seed)

    def sketcher(self) -> GramSketcher:
        """Build the MinHash sketcher, which is deterministic for a given config."""
        return GramSketcher(self.max_share, self.recall, self.seed)

    def allowed(self, longer_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum allowed edit distance, given the length of each pair's longer text."""
        return (
            np.multiply(self.max_share, longer_length)
            .astype(np.int64)
            .clip(0, self.max_edits)
        )

    def verify(self, first: str, second: str) -> int | None:
        """Return the edit distance if the texts are near duplicates, otherwise None."""
        return edit_distance(
            first, second, int(self.allowed(max(len(first), len(second))))
        )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str] = (),
    config: EditSearchConfig = EditSearchConfig(),
) -> DataFrame:
    """Add a `fingerprint` of the full `text`, and compare the text with each of `other_cols`.

    For each column `x`, add `x_fingerprint`, `near_x` (fingerprint similarity from 0 to 1) and
    `x_edits` (edit distance for near duplicates, otherwise null). Every pair is verified.

    Null texts are treated as empty. Identical texts have equal fingerprints and a similarity of 1.
    Other columns are preserved unless an output column overwrites them. Empty input returns no
    rows.
    """
    num_cols = 1 + len(other_cols)

    def compare_batch(text_lists: pa.Array) -> pa.Array:
        embedding = config.embedding()
        texts = text_lists.flatten().to_numpy(zero_copy_only=False)
        fingerprints = embedding.fingerprints(texts)
        results = []
        for text, *other_texts in texts.reshape(-1, num_cols):
            fingerprint = fingerprints[text]
            results.append((fingerprint, 1.0, 0))
            for other_text in other_texts:
                other_fingerprint = fingerprints[other_text]
                distance = config.verify(text, other_text)
                results.append(
                    (
                        other_fingerprint,
                        embedding.likeness(fingerprint, other_fingerprint),
                        distance,
                    )
                )
        return build_list_array(
            pa.array(results, _COMPARISON_TYPE), np.full(len(text_lists), num_cols)
        )

    text_cols = [sanitize_text(name) for name in ("text", *other_cols)]
    comparisons = arrow_udf(compare_batch, from_arrow_type(pa.list_(_COMPARISON_TYPE)))(
        array(*text_cols)
    )
    columns = {"fingerprint": comparisons[0]["fingerprint"]}
    for idx, name in enumerate(other_cols, 1):
        columns[f"{name}_fingerprint"] = comparisons[idx]["fingerprint"]
        columns[f"near_{name}"] = comparisons[idx]["likeness"]
        columns[f"{name}_edits"] = comparisons[idx]["edits"]
    return df.withColumns(columns)


def edit_distance_groups(
    docs: DataFrame, config: EditSearchConfig = EditSearchConfig(walks=4)
) -> DataFrame:
    """Return each `doc_id` with its `component_id`, the minimum id reachable by verified edges.

    Identical texts are deduplicated before the search. Each text is first verified against texts
    that lead several of its bands, which resolves a near-duplicate cluster in linear time. Texts
    that share a band but remain in different components are compared by length and sketch, then
    filtered and verified within tiles. Only this stage, on similar texts that do not merge, scales
    with the number of pairs.

    Null texts are treated as empty. Each input row produces one output row, including duplicates.
    Null ids are ignored when choosing component ids. Other columns are ignored, and empty input
    returns no rows.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        embedding = config.embedding()
        sketcher = config.sketcher()
        texts = texts.to_pylist()
        fingerprints = embedding.fingerprints(texts)
        bands = []
        sketches = []
        for text in texts:
            gram_bands, sketch = sketcher.sketch(text)
            bands.append(np.append(embedding.bands(fingerprints[text]), gram_bands))
            sketches.append(sketch)
        columns = map(
            pa.array, (bands, sketches), (field.type for field in _SIGNATURE_TYPE)
        )
        return pa.StructArray.from_arrays(list(columns), fields=list(_SIGNATURE_TYPE))

    sanitized_docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    nodes = stored(
        sanitized_docs.groupBy("text")
        .agg(F.min("doc_id").alias("least_id"), digest)
        .withColumn(
            "summary",
            map_texts("text", compute_signatures, _SIGNATURE_DDL, _CHUNK_BYTES),
        )
        .select(
            "text", "least_id", "digest", "summary.*", length("text").alias("length")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    band_entries = nodes.select("node", explode("bands").alias("band"))
    band_counts = band_entries.groupBy("band").agg(count("*").alias("texts"))
    # Few bands are shared, so a hash join is cheaper than sorting all entries.
    band_counts = stored(band_counts.where("texts > 1")).hint("shuffle_hash")
    shared_bands = stored(join_lookup(band_entries, band_counts, ["band"], "inner"))
    edges = _verify_pairs(_pairs_with_leaders(shared_bands), nodes, config)
    edges = edges.union(
        _search_cells(
            _find_unresolved_nodes(shared_bands, edges, nodes, config), nodes, config
        )
    )

    components = with_component_ids(nodes.select("node", "least_id", "digest"), edges)
    return join_lookup(
        sanitized_docs.select("doc_id", digest), components, ["digest"]
    ).drop("digest", "node")


def _pairs_with_leaders(shared_bands: DataFrame) -> DataFrame:
    """Pair each node with every node that is the leader of at least two of its bands.

    A band's leader is its member with the most band collisions overall. Among edited copies, this
    is the one closest to the original, so it connects many that are too far apart to match directly.
    """
    weights = shared_bands.groupBy("node").agg(F.sum("texts").alias("weight"))
    leaders = (
        join_lookup(shared_bands, weights, ["node"], "inner")
        .groupBy("band")
        .agg(F.max(struct("weight", "node"))["node"].alias("leader"))
    )
    node_leaders = join_lookup(shared_bands, leaders, ["band"], "inner").where(
        "node <> leader"
    )
    pairs = node_leaders.groupBy("node", "leader").count().where("count > 1")
    return stored(
        pairs.selectExpr("greatest(node, leader) AS high", "least(node, leader) AS low")
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, config: EditSearchConfig
) -> DataFrame:
    """Keep verified near duplicates, deferring pairs with a high upper bound to the cell search."""

    def is_near_duplicate(first: str, second: str) -> bool:
        limit = int(config.allowed(max(len(first), len(second))))
        upper_bound = edit_distance_upper_bound(first, second, int(_OVERCOUNT * limit))
        return upper_bound is not None and (
            upper_bound <= limit or config.verify(first, second) is not None
        )

    def verify_batch(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            map(is_near_duplicate, first.to_pylist(), second.to_pylist()), pa.bool_()
        )

    for endpoint in ("high", "low"):
        texts = nodes.selectExpr(f"node AS {endpoint}", f"text AS {endpoint}_text")
        pairs = join_lookup(pairs, texts, [endpoint], "inner")
    is_match = arrow_udf(verify_batch, "boolean")("high_text", "low_text")
    return stored(pairs.where(is_match).select("high", "low"))


def _find_unresolved_nodes(
    shared_bands: DataFrame,
    edges: DataFrame,
    nodes: DataFrame,
    config: EditSearchConfig,
) -> DataFrame:
    """Return nodes that share a band and a similar sketch with a node in another component.

    `clique` identifies the node's current component. Components connected by such nodes form a
    `cell`, so each text is shuffled once rather than once per band. Chance band collisions between
    unrelated texts are excluded, as they would merge all cells into one.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_cross_group_matches(tiles, config) for tiles in batches if len(tiles)
        )

    node_roots = with_roots(nodes.select("node", "length"), edges)
    members = stored(
        join_lookup(shared_bands, node_roots, ["node"], "inner")
        .withColumn("length_class", explode(_length_buckets(config)))
        .selectExpr("node", "root AS clique", "xxhash64(band, length_class) AS cell")
    )
    cell_flags = members.groupBy("cell").agg(expr("min(clique) < max(clique) AS mixed"))
    members = stored(
        join_lookup(
            members, cell_flags.where("mixed").select("cell"), ["cell"], "inner"
        )
    )
    sketches = join_lookup(
        members, nodes.select("node", "length", "sketch"), ["node"], "inner"
    )
    member = struct("length", "node", "clique", "block", "sketch")
    matches = stored(
        group_by_tile(sketches, plan_tiles(members, _SKETCHES_PER_BLOCK))
        .agg(sort_array(collect_list(member)).alias("members"))
        .mapInArrow(match_batches, f"member long, {EDGE_SCHEMA}")
        .distinct()
    )
    member_cliques = matches.selectExpr("member", "high AS node").distinct()
    cells = with_roots(member_cliques, matches.where("high > low"))
    return stored(cells.selectExpr("member AS node", "node AS clique", "root AS cell"))


def _length_buckets(config: EditSearchConfig) -> Column:
    """Return the buckets covering a text's `length` and that of any shorter near duplicate."""
    bounds = floor(col("length") * (1 - config.max_share)), col("length")
    return sequence(
        *(floor(log(_LENGTH_BUCKET_RATIO, bound + 1.0)) for bound in bounds)
    )


def _find_cross_group_matches(
    tiles: pa.RecordBatch, config: EditSearchConfig
) -> pa.RecordBatch:
    """Return members that match another clique, with their own and minimum reachable clique ids.

    A tile's members are sorted by length, and each is compared with later ones until they are too
    long. Runs of already connected members are skipped, so large clusters take few iterations.
    """
    sketcher = config.sketcher()
    members = tiles["members"].flatten()
    lengths, nodes, cliques, blocks = (
        members.field(name).to_numpy() for name in ("length", "node", "clique", "block")
    )
    sketches = _to_sketch_matrix(members.field("sketch"))
    min_lengths = lengths - config.allowed(lengths)
    tile_indices = run_indices(tiles["members"].value_lengths().to_numpy())
    is_diagonal_tile = (tiles["first"].to_numpy() == tiles["second"].to_numpy())[
        tile_indices
    ]
    clique_ids, components = np.unique(cliques, return_inverse=True)
    has_match = np.zeros(len(nodes), bool)
    left = np.arange(len(nodes))
    right = run_ends = left + 1
    while len(left):
        left = left[right < len(nodes)]
        right = right[right < len(nodes)]
        in_range = (tile_indices[left] == tile_indices[right]) & (
            lengths[left] >= min_lengths[right]
        )
        left, right = left[in_range], right[in_range]
        is_candidate = (cliques[left] != cliques[right]) & (
            is_diagonal_tile[left] | (blocks[left] != blocks[right])
        )
        is_connected = (
            (components[left] == components[right]) & has_match[left] & has_match[right]
        )
        pairs = np.stack([left, right])[:, is_candidate & ~is_connected]
        pairs = pairs[:, sketcher.alike(*sketches[pairs])]
        right = np.where(is_connected, run_ends[right], right + 1)
        if pairs.size:
            has_match[pairs] = True
            components = label_components(len(clique_ids), *components[pairs])[
                components
            ]
            run_ends = _run_ends(np.where(has_match, components, -1))
    return pa.record_batch(
        {"member": nodes, "high": cliques, "low": clique_ids[components]}
    ).filter(has_match)


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(np.diff(values)) + 1, len(values))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _to_sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )


def _search_cells(
    members: DataFrame, nodes: DataFrame, config: EditSearchConfig
) -> DataFrame:
    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        edges = list(
            _find_tile_edges(
                tile.sort_by("node"), key[1].as_py(), key[2].as_py(), config
            )
        )
        low, high = np.sort(np.array(edges, np.int64).reshape(-1, 2)).T
        return pa.table({"high": high, "low": low})

    texts = members.join(nodes.select("node", "text", "bands", "sketch"), "node")
    tiles = group_by_tile(texts, plan_tiles(members, _TEXTS_PER_BLOCK))
    return stored(tiles.applyInArrow(search_tile, EDGE_SCHEMA))


def _find_tile_edges(
    tile: pa.Table, first_block: int, second_block: int, config: EditSearchConfig
) -> Iterator[np.ndarray]:
    """Yield verified edges between two blocks, skipping pairs already in the same component.

    Candidates are filtered in growing batches, so edges found in one batch prune the next.
    """
    texts = tile["text"].to_pylist()
    nodes = np.array(tile["node"])
    blocks = np.array(tile["block"])
    components = tile["clique"].to_numpy().copy()
    lengths = np.array([len(text) for text in texts])
    sketches = _to_sketch_matrix(tile["sketch"])
    min_lengths = lengths - config.allowed(lengths)
    is_candidate = np.outer(blocks == first_block, blocks == second_block) & (
        components[:, None] != components
    )
    is_candidate &= (lengths[:, None] >= min_lengths) & (
        min_lengths[:, None] <= lengths
    )
    pairs = np.argwhere(
        np.triu(is_candidate) if first_block == second_block else is_candidate
    ).T
    bands = flatten_list_array(tile["bands"].combine_chunks())[0].reshape(len(tile), -1)
    pairs = _filter_candidates(pairs, texts, bands, sketches, config)
    if not pairs.size:
        return

    pivot = np.count_nonzero(sketches == np.median(sketches, axis=0), axis=1).argmax()
    distance_filter = EditDistanceFilter(texts, pivot)
    batch_size = _PAIRS_PER_STEP
    while pairs.size:
        batch = pairs[:, :batch_size]
        pairs = pairs[:, batch_size:]
        batch_size = 8 * batch_size
        limits = config.allowed(lengths[batch].max(axis=0))
        for left, right in batch[:, distance_filter.may_be_within(batch, limits)].T:
            if (
                components[right] != components[left]
                and config.verify(texts[left], texts[right]) is not None
            ):
                components[components == components[right]] = components[left]
                yield nodes[[left, right]]
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]


def _filter_candidates(
    pairs: np.ndarray,
    texts: list[str],
    bands: np.ndarray,
    sketches: np.ndarray,
    config: EditSearchConfig,
) -> np.ndarray:
    """Keep the columns of `pairs` with a shared band and similar sketches and character counts."""
    binned = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % _LETTER_BINS
        for text in texts
    )
    histograms = np.array(
        [np.bincount(bins, minlength=_LETTER_BINS) for bins in binned]
    )
    sketcher = config.sketcher()
    lengths = histograms.sum(axis=1)
    candidates = []
    for batch in np.array_split(pairs, pairs.shape[1] // _PAIRS_PER_STEP + 1, axis=1):
        left, right = batch = batch[:, sketcher.alike(*sketches[batch])]
        # Each edit removes at most one character and adds at most one.
        longer_lengths = np.maximum(lengths[left], lengths[right])
        min_edits = longer_lengths - np.minimum(
            histograms[left], histograms[right]
        ).sum(axis=1)
        shares_band = (bands[left] == bands[right]).any(axis=1)
        candidates.append(
            batch[:, shares_band & (min_edits <= config.allowed(longer_lengths))]
        )
    return np.hstack(candidates)
