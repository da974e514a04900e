"""Toxicity from two class-conditional Kneser-Ney language models.

One model is counted from toxic texts, one from ordinary ones.  Both back off
to word probabilities counted from all texts together, so an expression that
neither class has often says little.  A text is judged by how much likelier
the toxic model finds it per word: over the whole text, and over its most
toxic passages, so that a few sentences count in a long text too.  A logistic
curve, fitted on labelled texts that the models have not seen, turns these
figures into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.kneser_ney import counts_of_counts, discounts, lookup, pair_keys, previous_words
from aeflow.llm.logistic import Logistic
from aeflow.llm.shared import array_slices, labelled_sample, text_slices, word_hashes

TRAINING_TEXTS = 7_000
"""The models learn from about this many labelled texts at most."""
COMMON = 4
"""Expressions in fewer training texts than this are left to the shared backoff."""
PASSAGES = (1, 8, 32, 128)
"""Lengths in words of the passages that are compared."""
_START = np.uint64(0x5354415254)


@dataclass(frozen=True)
class ClassModels:
    """Word and word-pair probabilities of both classes, as sorted arrays."""

    words: np.ndarray
    word_p: np.ndarray
    """Probability of each word in the ordinary and the toxic class, and last of an unknown word."""
    contexts: np.ndarray
    """What a word as context leaves to the single-word probability; 1 for an unknown word."""
    pairs: np.ndarray
    pair_p: np.ndarray

    @classmethod
    def fit(cls, words: np.ndarray, before: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> ClassModels:
        """From the words of labelled texts, each with its predecessor, its text's number and label."""
        vocabulary, word_at = np.unique(words, return_inverse=True)
        pairs, first, pair_at = np.unique(pair_keys(before, words), return_index=True, return_inverse=True)
        n_words, n_pairs = len(vocabulary), len(pairs)
        context_at, known = lookup(vocabulary, before[first])
        context_at = np.where(known, context_at, n_words)
        word_p = np.empty((n_words + 1, 2), np.float32)
        contexts = np.ones((n_words + 1, 2), np.float32)
        pair_p = np.zeros((n_pairs, 2), np.float32)
        rare_word = _texts_with(word_at, text, n_words) < COMMON
        rare_pair = _texts_with(pair_at, text, n_pairs) < COMMON
        by_class = [_counts(word_at[toxic == c], n_words, rare_word) for c in (0, 1)]
        # The backoff holds what was taken off both classes' counts, as lower orders do.
        shared = np.append(by_class[0][1] + by_class[1][1], 0) + 0.5
        shared /= shared.sum()
        for c in (0, 1):
            mine = toxic == c
            counts, d = by_class[c]
            word_p[:, c] = (np.append(counts - d, 0) + max(d.sum(), 1) * shared) / max(1, counts.sum())
            counts, d = _counts(pair_at[mine], n_pairs, rare_pair)
            total = np.bincount(context_at, counts, n_words + 1)
            seen = np.maximum(total, 1)
            contexts[:, c] = np.where(total > 0, np.bincount(context_at, d, n_words + 1) / seen, 1)
            pair_p[:, c] = (counts - d) / seen[context_at]
        keep = ~rare_pair
        return cls(vocabulary, word_p, contexts, pairs[keep], pair_p[keep])

    def log_ratios(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each word, log p(word | toxic) - log p(word | ordinary), given the word before it."""
        at, known = lookup(self.words, words)
        p = self.word_p[np.where(known, at, len(self.words))]
        at, known = lookup(self.words, before)
        p = p * self.contexts[np.where(known, at, len(self.words))]
        at, known = lookup(self.pairs, pair_keys(before, words))
        p[known] += self.pair_p[at[known]]
        return np.log(p[:, 1]) - np.log(p[:, 0])


def _texts_with(item: np.ndarray, text: np.ndarray, n_items: int) -> np.ndarray:
    """In how many texts each item occurs."""
    n_texts = int(text.max(initial=0)) + 1
    return np.bincount(np.unique(item * n_texts + text) // n_texts, minlength=n_items)


def _counts(item: np.ndarray, n_items: int, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item's count in a class and its discount; rare items lose their whole count to the backoff."""
    counts = np.bincount(item, minlength=n_items)
    return counts, np.where(rare, counts, discounts(*counts_of_counts(counts))[np.minimum(counts, 3)])


def _figures(ratios: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Per text: the mean log ratio, the highest mean of a passage of each length, and the length."""
    total = np.concatenate([[0.0], np.cumsum(ratios, dtype=np.float64)])
    ends = np.cumsum(n_words)
    starts, filled = ends - n_words, n_words > 0
    out = np.zeros((len(n_words), 2 + len(PASSAGES)))
    out[:, 0] = (total[ends] - total[starts]) / np.maximum(n_words, 1)
    out[:, -1] = np.log1p(n_words)
    if filled.any():
        text_end = np.repeat(ends, n_words)
        at = np.arange(len(ratios))
        for i, size in enumerate(PASSAGES):
            # The passage from each word on, cut at the end of the text but counted in full length.
            means = (total[np.minimum(at + size, text_end)] - total[at]) / size
            out[filled, i + 1] = np.maximum.reduceat(means, starts[filled])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    curve: Logistic

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
        """Learn from labelled texts: every fourth fits the curve, the others the language models."""
        parts = [word_hashes(part) for part in array_slices(texts)] or [word_hashes(texts)]
        words, n_words = (np.concatenate(x) for x in zip(*parts))
        before = previous_words(words, n_words, _START)
        for_curve = np.arange(len(toxic)) % 4 == 3
        label = np.repeat(toxic.astype(np.int8), n_words)
        counted = np.repeat(~for_curve, n_words)
        text = np.repeat(np.arange(len(toxic)), n_words)
        models = ClassModels.fit(words[counted], before[counted], text[counted], label[counted])
        figures = _figures(models.log_ratios(words[~counted], before[~counted]), n_words[for_curve])
        return cls(models, Logistic.fit(figures, toxic[for_curve]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, n_words = word_hashes(texts)
        ratios = self.models.log_ratios(words, previous_words(words, n_words, _START))
        return self.curve.probabilities(_figures(ratios, n_words))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    A fixed random sample of about ``max_texts`` texts bounds the model's size,
    and with it what every executor holds.
    """
    texts, toxic = labelled_sample(docs, labels, max_texts)
    return ToxicityModel.fit(texts, toxic.astype(np.int64))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of ``docs``; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")), pa.float64())],
                ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {id_type}, score double")
