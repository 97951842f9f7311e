"""Sentence splitting with letters-only word normalization, to undo simple obfuscation of insults."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import run_indices, spans, run_offsets
from shoptrail.llm.texts import split_words

_MAX_WORDS_PER_SENTENCE = 32
_MIN_SPELLED_OUT_LETTERS = 4
_WINDOW_LETTERS, _WINDOW_STEP = 24, 12


class Sentences(NamedTuple):
    """Words as vocabulary indices, with each sentence's start offset and source text index."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def for_each_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each sentence's value once per word in that sentence."""
        return np.repeat(values, np.diff(self.starts, append=len(self.words)))

    def worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return each sentence's highest-scoring word id, given one score per vocabulary entry."""
        order = np.argsort(scores, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        return order[np.maximum.reduceat(ranks[self.words], self.starts)]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences after `.`, `!` and `?`, breaking long sentences every 32 words.

    Words are lowercased and stripped of non-letters. Runs of single letters are read as one word,
    and very long words are split into overlapping windows.
    """
    raw_vocab, indices, word_counts = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocab), r"\PL+", ""
    ).dictionary_encode()
    text_ids = run_indices(word_counts)

    is_end = np.asarray(
        pc.is_in(pc.utf8_slice_codeunits(raw_vocab, -1), pa.array(list(".!?")))
    )
    is_start = np.ones(len(indices), bool)
    is_start[1:] = is_end[indices[:-1]] | (text_ids[1:] != text_ids[:-1])
    lengths = np.diff(np.flatnonzero(is_start), append=len(indices))
    starts = np.flatnonzero(
        spans(np.zeros_like(lengths), lengths) % _MAX_WORDS_PER_SENTENCE == 0
    )

    word_ids = normalized.indices.to_numpy()[indices]
    vocabulary = _join_spelled_out(normalized.dictionary, word_ids, text_ids)
    return _split_long_words(Sentences(vocabulary, word_ids, starts, text_ids[starts]))


def _join_spelled_out(
    vocabulary: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
) -> pa.Array:
    """Return the vocabulary extended with the words spelled out by runs of single letters.

    Updates `word_ids` in place so that the first letter of each run points to the joined word.
    """
    is_single = (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    extends_run = np.r_[
        False, is_single[:-1] & is_single[1:] & (text_ids[:-1] == text_ids[1:]), False
    ]
    runs = np.flatnonzero(np.diff(extends_run)).reshape(-1, 2) + [0, 1]
    runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_OUT_LETTERS]
    joined = [
        "".join(vocabulary.take(word_ids[start:end]).to_pylist()) for start, end in runs
    ]
    word_ids[runs[:, 0]] = len(vocabulary) + np.arange(len(runs))
    return pa.concat_arrays([vocabulary, pa.array(joined, vocabulary.type)])


def _split_long_words(sentences: Sentences) -> Sentences:
    """Replace each very long word with overlapping character windows that cover it."""
    vocabulary = sentences.vocabulary
    long_ids = np.flatnonzero(pc.utf8_length(vocabulary).to_numpy() > _WINDOW_LETTERS)
    if not len(long_ids):
        return sentences
    first_ids = np.arange(len(vocabulary))
    counts = np.ones(len(vocabulary), np.int64)
    windows = []
    for word_id, word in zip(
        long_ids, vocabulary.take(long_ids).to_pylist(), strict=True
    ):
        offsets = range(0, len(word) - _WINDOW_STEP, _WINDOW_STEP)
        first_ids[word_id], counts[word_id] = len(vocabulary) + len(windows), len(
            offsets
        )
        windows += [word[offset : offset + _WINDOW_LETTERS] for offset in offsets]
    counts = counts[sentences.words]
    # Truncate the long words: they are now unreferenced, but every vocabulary entry is scored.
    truncated = pc.utf8_slice_codeunits(vocabulary, 0, _WINDOW_LETTERS)
    return Sentences(
        pa.concat_arrays([truncated, pa.array(windows, vocabulary.type)]),
        spans(first_ids[sentences.words], counts),
        run_offsets(counts)[sentences.starts],
        sentences.texts,
    )
