"""Pack documents into fixed-length training sequences with roughly equal attention cost."""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.texts import iter_chunk_slices, sanitize_text
from shoptrail.llm.tokens import ID_TYPE, TextEncoder, serialize_ids

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
    }
)
_SEQUENCES_PER_PARTITION = 1 << 32
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    A piece of n tokens attends only to itself, so it costs `n + n * n / break_even`. Documents are
    balanced within pools of about `pool_sequences` sequences. A document that does not fit in any
    sequence is split to fill gaps of at least `least_gap` tokens; smaller gaps remain as padding.
    """

    capacity: int = 2048
    break_even: float = 4096.0
    least_gap: int = 16
    pool_sequences: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.least_gap <= self.capacity:
            raise ValueError("least_gap must lie between 1 and the capacity")

    def cost(self, length: int) -> float:
        """Estimate a piece's compute cost, in units of one token's linear-layer cost."""
        return length + length * length / self.break_even


class Placement(NamedTuple):
    """A span of one document's tokens, with its assigned sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack all tokens into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `ids` as little-endian unsigned 32-bit integers, `sequence_id`, `offset` in that sequence, and
    `cost`. There is no shuffle: each task packs its own rows, one bounded pool at a time.

    Null or empty text becomes the single token `end_id`. Every row is packed, even if its `doc_id`
    is null or duplicated. Pieces of equal length are placed in row order. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        batches = itertools.chain([first_batch], batches)
        encoded = _encoded(
            batches, TextEncoder(tokenizer_json.value), serialize_ids([end_id])
        )
        base_sequence_id = (
            first_batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        )
        for pool in _iter_pools(
            encoded, config.pool_sequences * config.capacity * ID_TYPE.itemsize
        ):
            placements = place(
                [len(ids) // ID_TYPE.itemsize for _, ids in pool], config
            )
            yield _build_piece_batch(pool, placements, base_sequence_id, config)
            base_sequence_id += 1 + max(placement.sequence for placement in placements)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    # Unlike the task's partition ID, this stays distinct if partitions are coalesced downstream.
    texts = texts.withColumn("partition", spark_partition_id())
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def place(lengths: Sequence[int], config: PackingConfig) -> list[Placement]:
    """Assign each document, longest first, to the lowest-cost sequence with enough free space.

    Documents longer than the capacity are first split into full sequences and a remainder.
    """
    pieces = [
        (doc_index, start, min(config.capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, config.capacity)
    ]
    packer = _SequencePacker(math.ceil(sum(lengths) / config.capacity), config)
    placements, unplaced = [], []
    for doc_index, start, length in sorted(pieces, key=lambda piece: -piece[2]):
        if packer.have_room(length):
            placements.append(packer.fill_cheapest(doc_index, start, length))
        else:
            unplaced.append((doc_index, start, length))

    for doc_index, start, length in unplaced:
        end = start + length
        while start < end:
            if not packer.have_room(min(config.least_gap, end - start)):
                packer.open()
            placements.append(packer.fill_cheapest(doc_index, start, end - start))
            start += placements[-1].length
    return placements


class _SequencePacker:
    """Tracks open sequences in two heaps: by cost while pieces fit, and otherwise by free space."""

    def __init__(self, count: int, config: PackingConfig) -> None:
        self._packing = config
        self._count = count
        self._by_cost = [(0.0, index, config.capacity) for index in range(count)]
        self._by_room: list[tuple[int, int, float]] = []

    def open(self) -> None:
        heapq.heappush(self._by_cost, (0.0, self._count, self._packing.capacity))
        self._count += 1

    def have_room(self, length: int) -> bool:
        """Return whether any sequence fits `length` tokens, leaving the cheapest atop the heap."""
        while self._by_room and -self._by_room[0][0] >= length:
            neg_space, index, cost = heapq.heappop(self._by_room)
            heapq.heappush(self._by_cost, (cost, index, -neg_space))
        while self._by_cost and self._by_cost[0][2] < length:
            cost, index, space = heapq.heappop(self._by_cost)
            heapq.heappush(self._by_room, (-space, index, cost))
        return bool(self._by_cost)

    def fill_cheapest(self, doc_index: int, start: int, length: int) -> Placement:
        """Place as much of a piece as fits into the sequence at the top of the cost heap."""
        cost, index, space = self._by_cost[0]
        length = min(length, space)
        heapq.heapreplace(
            self._by_cost, (cost + self._packing.cost(length), index, space - length)
        )
        return Placement(
            doc_index, start, length, index, self._packing.capacity - space
        )


_EncodedDocument = tuple[int | None, bytes]


def _encoded(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_token: bytes
) -> Iterator[_EncodedDocument]:
    for batch in batches:
        for part in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            encoded = encoder.encode(batch["text"][part])
            for doc_id, ids in zip(
                batch["doc_id"][part].to_pylist(), encoded, strict=True
            ):
                yield doc_id, ids + end_token


def _iter_pools(
    documents: Iterable[_EncodedDocument], pool_bytes: int
) -> Iterator[list[_EncodedDocument]]:
    pool, buffered_bytes = [], 0
    for document in documents:
        pool.append(document)
        buffered_bytes += len(document[1])
        if buffered_bytes >= pool_bytes:
            yield pool
            pool, buffered_bytes = [], 0
    if pool:
        yield pool


def _build_piece_batch(
    pool: list[_EncodedDocument],
    placements: list[Placement],
    base_sequence_id: int,
    config: PackingConfig,
) -> pa.RecordBatch:
    """Build a record batch of pieces in training order: by sequence, then offset."""
    rows, id_bytes = [], ID_TYPE.itemsize
    for piece in sorted(placements, key=lambda piece: (piece.sequence, piece.offset)):
        doc_id, ids = pool[piece.document]
        rows.append(
            {
                "doc_id": doc_id,
                "start": piece.start,
                "length": piece.length,
                "ids": ids[
                    piece.start * id_bytes : (piece.start + piece.length) * id_bytes
                ],
                "doc_tokens": len(ids) // id_bytes,
                "sequence_id": base_sequence_id + piece.sequence,
                "offset": piece.offset,
                "cost": config.cost(piece.length),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)
