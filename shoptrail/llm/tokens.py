"""Encode texts as token ids, serialized as little-endian unsigned 32-bit integers."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from shoptrail.llm.arrays import build_list_array
from shoptrail.llm.texts import Words, split_words

ID_TYPE = np.dtype("<u4")

_FORM_CACHE_SIZE = 600_000
_FORMS_PER_CALL = 100
_SEPARATOR = " \x01 "
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?]+)$"
_PROBE_TEXT = " The  Quick,\tBROWN\nfox.\r\nIt's\vcafé!?\fnaïve; 42: e.g. "


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids."""
    return np.array(ids, ID_TYPE).tobytes()


class TextEncoder:
    """Encodes texts with a `tokenizers` tokenizer, without adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits off punctuation encodes a word the
    same way in any context. If a probe text confirms this, each word form is encoded once and
    cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        self._by_forms = self._encode_by_forms(pa.array([probe])) == [self._ids(probe)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        if self._by_forms:
            return self._encode_by_forms(texts)
        return [self._ids(text) for text in texts.to_pylist()]

    def _encode_by_forms(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        spaced = pc.replace_substring_regex(
            words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        pretokens = split_words(spaced)
        raw_forms = pretokens.vocabulary
        forms = pc.if_else(
            pc.utf8_is_alpha(raw_forms), pc.ascii_lower(raw_forms), raw_forms
        )
        ids = self._ids_of_forms(forms.to_numpy(zero_copy_only=False))
        return _concat_token_ids(_concat_token_ids(ids, pretokens), words).to_pylist()

    def _ids_of_forms(self, forms: Sequence[str]) -> pa.Array:
        if len(self._known) > _FORM_CACHE_SIZE:
            self._known.clear()
        for uncached in itertools.batched(
            set(forms).difference(self._known), _FORMS_PER_CALL
        ):
            self._known.update(zip(uncached, self._ids_of_each(uncached), strict=True))
        return pa.array([self._known[form] for form in forms], pa.binary())

    def _ids_of_each(self, forms: Sequence[str]) -> list[bytes]:
        """Encode forms in one call, or one by one if the separator's ids are empty or in a form."""
        encoded = (
            self._ids(_SEPARATOR.join(forms)).split(self._separator)
            if self._separator
            else []
        )
        return (
            encoded
            if len(encoded) == len(forms)
            else [self._ids(form) for form in forms]
        )

    def _ids(self, text: str) -> bytes:
        return serialize_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


def _concat_token_ids(ids: pa.Array, words: Words) -> pa.Array:
    return pc.binary_join(build_list_array(ids.take(words.indices), words.counts), b"")
