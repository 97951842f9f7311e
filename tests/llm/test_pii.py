"""Test PII detection by anchor expansion against reference regexes. All PII here is synthetic."""

import random
import re

import pytest

from shoptrail.llm.pii import BASE_KINDS, find_pii, mask_pii
from tests.llm.corpus import documents, edge_case_rows


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    weighted_digits = (
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 12 <= len(digits(card)) <= 19 and passes_luhn(card),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda phone: 9 <= len(digits(phone)) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(8)
    fragments = [
        *"@@..++--  ()a7é😀İ٣:\n",
        "b.c",
        "255",
        "256",
        "0007",
        "1.2.",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(8000)]
    seen_kinds = set()
    for row in (
        find_pii(documents(spark, enumerate(texts))).select("text", "spans").collect()
    ):
        base_spans = [tuple(span) for span in row.spans if span.kind in BASE_KINDS]
        assert base_spans == reference_spans(row.text), row.text
        seen_kinds.update(kind for kind, _, _ in base_spans)
    assert seen_kinds == set(BASE_KINDS)


MASKING_CASES = {
    "İ😀 Write to mailto:ann.lee@mail.example.org.": "İ😀 Write to mailto:[EMAIL].",
    "ann [at] example [dot] org wrote": "[SPELLED_EMAIL] wrote",
    "from 10.0.0.255 and 2001:db8::ff00:42.": "from [IP] and [IPV6].",
    "call +1 (555) 010-2345 or Tel.: 030 1234567": "call [PHONE] or Tel.: [TELEPHONE]",
    "paid by 4111 1111 1111 1111!": "paid by [CARD]!",
    "4111111111111111 2024 12": "[ACCOUNT] 2024 12",
    "+1 (555) 010-2345 4111111111111111": "[TELEPHONE] [ACCOUNT]",
    "+1 (555) 010-2345 10.20.30.40": "[TELEPHONE] [IP]",
    "IBAN: DE89 3704 0044 0532 0130 00 BIC": "IBAN: [ACCOUNT] BIC",
    "account no. 12345678, SSN 078-05-1120": "account no. [ACCOUNT], SSN [ACCOUNT]",
    "see https://ann:pw@example.org/x.": "see [URL].",
    "at 221 Old Baker Street, London": "at [ADDRESS], London",
    'TOKEN = "9f8e7d6c5b4a" password=hunter2hunter2': 'TOKEN = "[SECRET]" password=[SECRET]',
}
NON_PII_TEXTS = [
    "see https://example.org/licenses/2.0 at 12:30:45, or std::vector::size",
    "version 1.2.3, 300.1.1.1 and 4111 1111 1111 1112",
    "the token: something; IBAN DE00 3704 0044 0532 0130 00; the hotel 1234567",
    "3 miles down the road, @home, 1 + 2",
]


@pytest.mark.parametrize(
    "masks",
    [
        MASKING_CASES,
        {
            text: text
            for text in [*NON_PII_TEXTS, *(text for _, text in edge_case_rows())]
        },
        {},
    ],
)
def test_masks_pii_and_preserves_other_content(spark, masks):
    docs = documents(spark, enumerate(masks))
    masked = mask_pii(docs)
    assert [row.text for row in masked.collect()] == list(masks.values())
    assert masked.columns == docs.columns


def test_long_anchor_runs_are_scanned_once(spark):
    texts = [
        fragment * 100_000
        for fragment in ("1", "1.", "0 ", "a@", "+1", "a:", "token=", "http://")
    ]
    result = find_pii(documents(spark, [(None, text) for text in texts] * 2))
    assert [len(row.spans) for row in result.collect()] == [
        0,
        25_000,
        0,
        0,
        0,
        0,
        1,
        0,
    ] * 2
