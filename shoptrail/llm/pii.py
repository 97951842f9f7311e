"""Detect and mask personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. Parsers run only at
those matches, so text without anchors costs a single scan regardless of the number of PII kinds.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm import pii_parsers as parsers
from shoptrail.llm.texts import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})


class _Rule(NamedTuple):
    kind: str
    parse: Callable[[str, int, int, int], parsers.ParseResult]
    anchors: Iterable[str]


# Anchors must be lowercase. Rule order breaks ties between spans with the same start offset.
_RULES = (
    _Rule("email", parsers.email, "@"),
    _Rule("ip", parsers.ip, string.digits),
    _Rule("card", parsers.card, string.digits),
    _Rule("phone", parsers.phone, "+"),
    _Rule("spelled_email", parsers.spelled_email, ("[at]", "(at)")),
    _Rule("ipv6", parsers.ipv6, ":"),
    _Rule(
        "url",
        parsers.personal_url,
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
    ),
    _Rule(
        "address",
        parsers.street_address,
        (" street", " avenue", " road", " lane", " drive"),
    ),
    _Rule("account", parsers.iban, ("iban",)),
    _Rule(
        "account",
        parsers.account,
        ("account", "acct", "konto", "compte", "cuenta", "ssn"),
    ),
    _Rule("account", parsers.unbroken_card, string.digits),
    _Rule("telephone", parsers.leading_phone, "+"),
    _Rule("telephone", parsers.local_phone, ("tel", "phone", "mobile", "fax")),
    _Rule(
        "secret",
        parsers.secret,
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
)


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each PII match in the full `text`.

    Offsets are zero-based code points, `end` is exclusive, and spans are sorted by `start`. Spans
    of a given base kind are leftmost and non-overlapping, and substrings of a match that fails
    validation are not retried. Spans of other kinds are added unless an earlier span covers them.

    Null or empty text has no spans, and duplicate rows get identical results. An existing `spans`
    column is overwritten, and other columns pass through. Empty input returns no rows.
    """
    return docs.withColumn("spans", _detect_pii("text")["spans"])


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one mask. Everything else, including null text, is unchanged.
    """
    return docs.withColumn("text", coalesce(_detect_pii("text")["masked"], "text"))


def _detect_pii(text_col: str) -> Column:
    def detect_batch(texts: pa.Array) -> pa.Array:
        automaton, rows = _build_automaton(), []
        for text, lowered in zip(
            texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True
        ):
            spans = _find_spans(text, automaton.iter(lowered))
            rows.append(
                {"spans": spans, "masked": _mask_spans(text, spans) if spans else None}
            )
        return pa.array(rows, _FINDINGS_TYPE)

    return map_texts(
        text_col, detect_batch, from_arrow_type(_FINDINGS_TYPE).simpleString()
    )


def _build_automaton() -> ahocorasick.Automaton:
    rule_ids_by_anchor = defaultdict(list)
    for rule_id, rule in enumerate(_RULES):
        for anchor in rule.anchors:
            rule_ids_by_anchor[anchor].append(rule_id)
    automaton = ahocorasick.Automaton()
    for anchor, rule_ids in rule_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rule_ids))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, anchor_matches: Iterable[tuple]
) -> list[tuple[str, int, int]]:
    cursors, candidates = [0] * len(_RULES), []
    for last_index, (length, rule_ids) in anchor_matches:
        start = last_index + 1 - length
        for rule_id in rule_ids:
            if start >= cursors[rule_id]:
                result = _RULES[rule_id].parse(
                    text, start, last_index + 1, cursors[rule_id]
                )
                cursors[rule_id] = result.end
                if result.valid:
                    candidates.append((result.start, rule_id, result.end))

    spans, covered_end = [], 0
    for start, rule_id, end in sorted(candidates):
        if _RULES[rule_id].kind in BASE_KINDS or end > covered_end:
            spans.append((_RULES[rule_id].kind, start, end))
            covered_end = max(covered_end, end)
    return spans


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, covered_end = [], 0
    for kind, start, end in spans:
        if start >= covered_end:
            parts += [text[covered_end:start], f"[{kind.upper()}]"]
        covered_end = max(covered_end, end)
    return "".join(parts) + text[covered_end:]
