"""Test the string kernel against its definition and the classifier on held-out obfuscated insults.

Toxic examples are generated by inserting insults into synthetic text.
"""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.sentences import split_sentences
from shoptrail.llm.string_kernel import Nystroem, SubsequenceKernel
from shoptrail.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, edge_case_rows, random_text

INSULTS = ["idiot", "stupid", "worthless", "moron"]


def make_toxic_text(rng: random.Random, insult: str, num_words: int) -> str:
    words = random_text(rng, num_words).split()
    words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


def fit_model(spark, labelled: list[tuple]):
    docs = documents(
        spark, [(n, *row) for n, row in enumerate(labelled)], ", toxic int"
    )
    return fit_toxicity(docs, docs, landmarks=200)


def scores(spark, model, texts) -> list[float]:
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    toxic_rows = [(make_toxic_text(rng, insult, 8), 1) for insult in INSULTS * 40]
    clean_rows = [(random_text(rng, rng.choice([8, 100, 1000])), 0) for _ in range(400)]
    return fit_model(spark, [*toxic_rows, *clean_rows, (None, 1), ("idiot", None)])


def test_kernel_matches_gap_weighted_subsequence_reference():
    kernel = SubsequenceKernel(lengths=(2, 3), decay=0.5, max_gaps=2)
    words = ["a", "idiot", "idixot", "bananana", "größe"]

    def reference_features(word: str) -> Counter:
        padded, weights = f"\0{word}\0", []
        for length in kernel.lengths:
            for indices in itertools.combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    weights.append(
                        ("".join(padded[i] for i in indices), kernel.decay**gaps)
                    )
        norm = math.hypot(*(weight for _, weight in weights))
        return sum(
            (Counter({subseq: weight / norm}) for subseq, weight in weights), Counter()
        )

    features = [reference_features(word) for word in words]
    expected = [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    nystroem = Nystroem(kernel, pa.array(words))
    embeddings = nystroem.coordinates(pa.array(words))
    coefficients = np.arange(5.0)
    np.testing.assert_allclose(
        nystroem.similarities(pa.array(words)), expected, atol=1e-6
    )
    np.testing.assert_allclose(embeddings @ embeddings.T, expected, atol=1e-3)
    lookup_scores = kernel.apply(pa.array(words), nystroem.table(coefficients))
    np.testing.assert_allclose(lookup_scores, embeddings @ coefficients, atol=1e-5)


def test_split_sentences_normalizes_words_and_limits_their_length():
    result = split_sentences(pa.array(["Oh, S-O b a d l y! Yes", "", "x" * 24 + "end"]))
    words = result.vocabulary.take(result.words).to_pylist()
    assert words == ["oh", "so", "badly", *"adly", "yes", "x" * 24, "x" * 12 + "end"]
    assert (result.starts.tolist(), result.texts.tolist()) == ([0, 7, 8], [0, 0, 2])
    assert max(map(len, result.vocabulary.to_pylist())) == 24


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(16)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stuupid",
        "worthxless",
        "mor0on",
        "idiiot",
    ]
    toxic_texts = [make_toxic_text(rng, insult, 30) for insult in INSULTS + obfuscated]
    toxic_texts.append(random_text(rng, 20_000) + " idiot")
    assert min(scores(spark, model, toxic_texts)) >= 0.7
    assert max(scores(spark, model, [random_text(rng, 200) for _ in range(100)])) < 0.3


def test_edge_case_rows_score_as_clean(spark, model):
    docs = documents(spark, edge_case_rows())
    result = score_toxicity(docs, model)
    assert [(*row[:2], 0 <= row.score < 0.3) for row in result.collect()] == [
        (*row, True) for row in edge_case_rows()
    ]
    assert result.columns == docs.columns
    assert scores(spark, model, []) == []
    assert scores(spark, model, [None]) == scores(spark, model, [""])


def test_does_not_overfit_to_benign_words_in_duplicated_toxic_text(spark):
    rng = random.Random(17)
    duplicated_text = f"{make_toxic_text(rng, 'idiot', 200)} quixotic zeppelin"
    labelled = [(f"{duplicated_text} {random_text(rng, 1)}", 1) for _ in range(150)]
    labelled += [(make_toxic_text(rng, insult, 30), 1) for insult in INSULTS * 20]
    model = fit_model(spark, labelled + [(random_text(rng, 30), 0) for _ in range(200)])
    clean_score, toxic_score = scores(
        spark, model, ["A quixotic zeppelin.", "An idiot."]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_text_length_alone_does_not_increase_score(spark):
    rng = random.Random(18)
    labelled = [(make_toxic_text(rng, insult, 8), 1) for insult in INSULTS * 10]
    labelled += [(random_text(rng, 8), 0) for _ in range(200)]
    # Length is the only feature that distinguishes these toxic examples.
    labelled += [(f"{number}. " * 500, 1) for number in range(60)]
    short_score, long_score = scores(
        spark, fit_model(spark, labelled), ["7. " * 3, "7. " * 5000]
    )
    assert long_score <= short_score < 0.7


def test_second_insult_in_sentence_increases_score(spark):
    rng = random.Random(19)
    pairs = [" ".join(pair) for pair in itertools.permutations(INSULTS, 2)]
    labelled = [(make_toxic_text(rng, pair, 8), 1) for pair in pairs * 12]
    model = fit_model(spark, labelled + [(random_text(rng, 8), 0) for _ in range(300)])
    single_score, pair_score = scores(spark, model, ["You idiot.", "You stupid idiot."])
    assert single_score >= 0.7 and 1 - pair_score < 0.8 * (1 - single_score)


@pytest.mark.parametrize(
    "labelled",
    [[], [("idiot", 1)], [("fine", 0)], [("a", 1), ("b", 0)], [(None, 1), ("", 0)]],
)
def test_degenerate_training_data_yields_low_scores(spark, labelled):
    assert max(scores(spark, fit_model(spark, labelled), ["idiot", ""])) < 0.3
