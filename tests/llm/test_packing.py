"""Test sequence packing against direct tokenizer output and a reference greedy algorithm."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.packing import PackingConfig, pack_documents, place
from shoptrail.llm.tokens import serialize_ids
from tests.llm.corpus import documents, edge_case_rows, random_text


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_reassemble_into_original_token_ids(spark, vocabulary):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(150)] + [
        t for _, t in edge_case_rows()
    ]
    config = PackingConfig(capacity=256, least_gap=4, pool_sequences=50)
    tokenizer_path = tokenizer_file(vocabulary)
    packed = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_path, 1, config
    )
    chunks = packed.coalesce(1).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    reassembled = defaultdict(bytes)
    seq_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start * 4, chunk.length * 4) == (
            len(reassembled[chunk.doc_id]),
            len(chunk.ids),
        )
        reassembled[chunk.doc_id] += chunk.ids
    assert reassembled == {
        doc_id: serialize_ids(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for doc_id, text in enumerate(texts)
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.doc_tokens * 4 == len(reassembled[chunk.doc_id])
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) == 256
    assert seq_lengths.total() > 0.99 * 256 * len(seq_lengths)


def test_packs_rows_with_null_and_duplicate_ids(spark):
    rows = [(None, None), (None, "a"), (7, "a"), (7, "a")]
    chunks = pack_documents(documents(spark, rows), tokenizer_file(), 1)
    result = Counter((chunk.doc_id, chunk.length) for chunk in chunks.collect())
    assert result == {(None, 1): 1, (None, 2): 1, (7, 2): 2}


def test_empty_table_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), tokenizer_file(), 1).collect() == []


def test_placement_uses_quadratic_cost_not_remaining_capacity():
    # One 50-token document costs more than two 30-token ones, despite leaving more free capacity.
    placements = place([50, 30, 30, 10], PackingConfig(capacity=100, break_even=10))
    assert [chunk.sequence for chunk in placements] == [0, 1, 1, 1]


@given(st.lists(st.integers(1, 64), max_size=40))
def test_unsplit_document_placement_matches_greedy_reference(lengths):
    config = PackingConfig(capacity=64, break_even=16, least_gap=4)
    placements = place(lengths, config)
    sequences = [[] for _ in range(math.ceil(sum(lengths) / 64))]
    expected = []
    for doc_index, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        candidates = [
            i for i, sequence in enumerate(sequences) if sum(sequence) + length <= 64
        ]
        if candidates:
            best = min(candidates, key=lambda i: sum(map(config.cost, sequences[i])))
            expected.append((doc_index, 0, length, best, sum(sequences[best])))
            sequences[best].append(length)
    assert placements[: len(expected)] == expected
    assert sum(chunk.length for chunk in placements) == sum(lengths)
    assert all(
        chunk.length > 0 and chunk.offset + chunk.length <= 64 for chunk in placements
    )
