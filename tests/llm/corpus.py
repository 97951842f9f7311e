"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke li mo nu ra se ti vo wé zan dor".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "sch")]

# Column names that operators use internally.
_CONFLICTING_COLUMNS = """
    doc row node root key range size copies before cut part rest epoch epochs tokens weight target
    taken score spans kept fingerprint digest payload head length start count word band vector cell
""".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words."""
    words = rng.choices(WORDS, k=num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return ". ".join(sentences) + "."


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, and null, duplicate and extreme IDs."""
    rng = random.Random(5)
    duplicate_row = (9001, random_text(rng, 30))
    return [
        (9002, None),
        (9003, ""),
        (9004, " \t\r\n\v\f "),
        (9005, random_text(rng, 70_000)),
        (9006, "x" * 30_000),
        (9007, "  ÉCOLE İstanbul ΟΔΟΣ J̌ 漢字 😀\x00 a\x01b <|endoftext|> It's OK?!  "),
        (None, random_text(rng, 20)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (9001, random_text(rng, 12)),
        (-(2**63), "one"),
        (2**63 - 1, "two words"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit("theirs").alias(name)
        for name in _CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
