"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

A sentence's margin is the maximum over its words, so the SVM is trained on labelled sentences with
multiple-instance learning (Andrews et al., 2002): every word of a clean sentence must be negative,
and at least one word of a toxic sentence must be positive. Words are compared by their gapped
subsequences, which makes the model robust to inserted or deleted characters. A text's score is
pooled from its most toxic sentences.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import spans
from shoptrail.llm.fitting import (
    Sample,
    SampleLimits,
    sample_by_label,
    minimize,
    sigmoid,
)
from shoptrail.llm.sentences import Sentences, split_sentences
from shoptrail.llm.string_kernel import FEATURES, Nystroem, SubsequenceKernel
from shoptrail.llm.texts import hash_strings, map_texts

_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 2500
_TOXIC_WORDS = 5000
_CALIBRATE_ON_EVERY = 4
_TOP_K_SENTENCES = 3
# Uncalibrated, a text is toxic if its top sentence is. See `_pooling_features` for the features.
_DEFAULT_POOLING_WEIGHTS = (4.0, 0.0, 0.0, 0.0, 0.0, 0.0)
# Higher margins may only raise a score, and length only lower it. The intercept is unconstrained.
_COEFFICIENT_SIGNS = (1, 1, 1, 1, -1, 0)
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM (hashed subsequence weights and a bias) and its sentence pooling weights."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float
    pooling: tuple[float, ...] = _DEFAULT_POOLING_WEIGHTS

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's SVM decision value: toxic if > 0, confidently toxic if >= 1."""
        dense_weights = np.zeros(FEATURES, np.float32)
        dense_weights[self.subsequences] = self.weights
        return self.kernel.apply(words, dense_weights) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming balanced classes."""
        return sigmoid(_pooling_features(self, texts) @ self.pooling)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 1000,
    penalty: float = 1.0,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model to `(doc_id, toxic)` labels of sentences or texts, sampled within `limits`.

    All sentences of a clean text are labelled clean. In a toxic text, the top-scoring sentence and
    any flagged by the previous round's SVM are labelled toxic. `penalty` is the SVM's C. A quarter
    of the sample is held out for calibration. If either class is missing, all scores are low.
    """
    sample = sample_by_label(
        docs, labels.selectExpr("doc_id", "int(toxic) AS label"), 2, limits
    )
    return _fit(sample, kernel, landmarks, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the row's `text` and uses all of its words.

    Texts that are null or have no words score as clean, and duplicate rows get the same score.
    Other columns pass through, except an existing `score`. Empty input produces empty output.
    """
    score = map_texts(
        "text", lambda texts: pa.array(model.scores(texts)), "double", _CHUNK_BYTES
    )
    return docs.withColumn("score", score)


def _fit(
    sample: Sample, kernel: SubsequenceKernel, landmarks: int, penalty: float
) -> ToxicityModel:
    toxic = sample.labels == 1
    held_out = np.arange(1, len(toxic) + 1) % _CALIBRATE_ON_EVERY == 0
    sentences = split_sentences(sample.texts.filter(~held_out))
    model = _fit_svm(
        sentences, toxic[~held_out][sentences.texts], kernel, landmarks, penalty
    )
    if not len(model.weights) or len(set(toxic[held_out])) < 2:
        return model
    features = _pooling_features(model, sample.texts.filter(held_out))
    return replace(model, pooling=_calibrate(features, toxic[held_out]))


def _fit_svm(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
    penalty: float,
) -> ToxicityModel:
    """Alternate between labelling sentences and fitting the SVM to their words.

    Each round adds hard negatives: the clean words that scored highest in the previous round. The
    landmarks are the most frequent toxic words and the hardest negatives.
    """
    vocabulary = sentences.vocabulary
    model = ToxicityModel(kernel, np.empty(0, np.int64), np.empty(0, np.float32), -1.0)
    long_enough = pc.utf8_length(vocabulary).to_numpy() >= kernel.shortest_word
    toxic_freq = _document_frequencies(sentences, in_toxic_text) * long_enough
    clean_freq = _document_frequencies(sentences, ~in_toxic_text) * long_enough
    if not toxic_freq.any() or not clean_freq.any():
        return model
    toxic_prior = toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum())
    log_ratios = np.log(
        (toxic_freq / toxic_prior + 1) / (clean_freq / (1 - toxic_prior) + 1)
    )
    # Initially flag only words whose rarity in clean texts cannot be explained by chance.
    count_threshold = np.log(len(vocabulary)) / -np.log(toxic_prior)
    margins = np.where(
        log_ratios > np.log(count_threshold / toxic_prior + 1), 1.0, -1.0
    )
    shuffled = np.argsort(hash_strings(vocabulary))
    is_mined = np.zeros(len(vocabulary), bool)

    for _ in range(_ROUNDS):
        counts = _label_toxic_sentences(sentences, in_toxic_text, margins, log_ratios)
        toxic_ids = np.argsort(-counts, kind="stable")[
            : min(np.count_nonzero(counts), _TOXIC_WORDS)
        ]
        clean_ids = shuffled[((clean_freq > 0) & (counts == 0))[shuffled]]
        if not len(toxic_ids) or not len(clean_ids):
            break
        clean_ids = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
        is_mined[clean_ids[:_CLEAN_WORDS_PER_ROUND]] = True
        clean_ids = clean_ids[is_mined[clean_ids]]

        landmark_ids = np.append(toxic_ids[: landmarks // 2], clean_ids)[:landmarks]
        nystroem = Nystroem(kernel, vocabulary.take(landmark_ids))
        variants, variant_weights = _generate_obfuscations(
            vocabulary.take(toxic_ids).to_pylist(), counts[toxic_ids]
        )
        words = pa.array(
            [*variants, *vocabulary.take(np.append(toxic_ids, clean_ids)).to_pylist()]
        )
        labels = np.repeat([1.0, -1.0], [len(words) - len(clean_ids), len(clean_ids)])
        costs = np.r_[
            variant_weights, np.sqrt(counts[toxic_ids]), np.sqrt(clean_freq[clean_ids])
        ]
        *coef, bias = _solve_linear_svm(
            nystroem.coordinates(words), labels, penalty * costs
        )
        weights = nystroem.table(np.array(coef))
        model = ToxicityModel(
            kernel, np.flatnonzero(weights), weights[weights != 0], float(bias)
        )
        margins = model.margins(vocabulary)
    return model


def _document_frequencies(sentences: Sentences, mask: np.ndarray) -> np.ndarray:
    """Count the texts containing each word, using only the sentences selected by `mask`."""
    vocab_size = len(sentences.vocabulary)
    pairs = sentences.for_each_word(sentences.texts) * vocab_size + sentences.words
    pairs = np.sort(pairs[sentences.for_each_word(mask)])
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
    )


def _label_toxic_sentences(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    margins: np.ndarray,
    log_ratios: np.ndarray,
) -> np.ndarray:
    """Label sentences in toxic texts, and count the toxic ones where each word scores highest."""
    word_scores = margins + log_ratios
    top_words = sentences.worst_words(word_scores)[in_toxic_text]
    text_ids = sentences.texts[in_toxic_text]
    order = np.lexsort([-word_scores[top_words], text_ids])
    toxic = margins[top_words] > 0
    toxic[order[np.diff(text_ids[order], prepend=-1) > 0]] = True
    return np.bincount(
        top_words[toxic & (log_ratios[top_words] > 0)], minlength=len(word_scores)
    )


def _generate_obfuscations(
    words: list[str], counts: np.ndarray
) -> tuple[list[str], list[float]]:
    """Insert `_` at each inner position of recurring toxic words; variants split a word's weight."""
    variants, weights = [], []
    for word, count in zip(words, counts, strict=True):
        if count > 1 and len(variants) < _TOXIC_WORDS:
            for i in range(1, len(word)):
                variants.append(f"{word[:i]}_{word[i:]}")
                weights.append(np.sqrt(count - 1) / (len(word) - 1))
    return variants, weights


def _solve_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss; return its coefficients followed by its bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coef, bias = params[:-1], params[-1]
        slack = np.maximum(
            1 - labels * (features @ coef.astype(features.dtype) + bias), 0
        )
        loss_grad = -2 * costs * slack * labels
        gradient = np.append(
            coef + loss_grad.astype(features.dtype) @ features, loss_grad.sum()
        )
        return coef @ coef / 2 + costs @ slack**2, gradient

    return minimize(objective, np.append(np.zeros(features.shape[1]), -1.0))


def _pooling_features(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Build per-text features: top-k sentence margins, top second-word margin, length, intercept.

    A second toxic word in a sentence corroborates the first, and the length lets calibration
    discount an isolated match in a long text.
    """
    sentences = split_sentences(texts)
    word_margins = model.margins(sentences.vocabulary)[sentences.words]
    sentence_margins = np.maximum.reduceat(word_margins, sentences.starts)
    word_margins[word_margins == sentences.for_each_word(sentence_margins)] = -1
    second_margins = np.full(len(texts), -1, word_margins.dtype)
    np.maximum.at(
        second_margins,
        sentences.texts,
        np.maximum.reduceat(word_margins, sentences.starts),
    )

    counts = np.bincount(sentences.texts, minlength=len(texts))
    ranks = spans(np.zeros_like(counts), counts)
    in_top_k = ranks < _TOP_K_SENTENCES
    top_margins = np.full((len(texts), _TOP_K_SENTENCES), -1.0)
    sorted_margins = sentence_margins[np.lexsort([-sentence_margins, sentences.texts])]
    top_margins[sentences.texts[in_top_k], ranks[in_top_k]] = sorted_margins[in_top_k]
    margin_features = np.column_stack([top_margins, second_margins]).clip(-1, 1)
    return np.column_stack([margin_features, np.log1p(counts), np.ones(len(texts))])


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with balanced class weights.

    Features whose coefficients violate their sign constraint are dropped. Otherwise, a sample whose
    toxic texts happen to be long would cause every long text to be flagged.
    """
    weights = len(toxic) / 2 / np.bincount(toxic)[toxic.astype(int)]
    active = np.ones(len(_DEFAULT_POOLING_WEIGHTS), bool)

    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coef
        delta = coef - _DEFAULT_POOLING_WEIGHTS
        loss = weights @ (np.logaddexp(0, logits) - toxic * logits) + delta @ delta / 2
        return loss, active * ((weights * (sigmoid(logits) - toxic)) @ features + delta)

    while True:
        coef = minimize(objective, active * _DEFAULT_POOLING_WEIGHTS, 1e-8)
        wrong_sign = coef * _COEFFICIENT_SIGNS < 0
        if not wrong_sign.any():
            return tuple(coef.tolist())
        active[wrong_sign] = False
