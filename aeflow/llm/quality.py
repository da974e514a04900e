"""Quality classifier learned from good texts and unlabelled ones.

Only good texts are trusted; the other class is never labelled.  A small
network minimises the non-negative unbiased risk: the loss on unlabelled texts
as if all were bad, less what the good ones among them must contribute, and
never below zero.  That needs the share of good texts among the unlabelled
ones, which is estimated from how rarely any score separates the two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.llm.shared import array_slices, labelled_sample, text_slices, word_hashes

TRAINING_TEXTS = 8_000
"""About this many good and as many unlabelled texts are learned from at most."""
HIDDEN = 16
STEPS = 4_000
SEED = 5

_UPPER, _LOWER, _DIGIT, _SPACE, _LINE, _STOP, _SIGN, _OTHER = range(8)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER)
    kinds[33:127] = _SIGN
    kinds[ord("A"):ord("Z") + 1] = _UPPER
    kinds[ord("a"):ord("z") + 1] = _LOWER
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[[9, 11, 12, 13, 32]] = _SPACE
    kinds[10] = _LINE
    kinds[[ord(c) for c in ".,;:?'\"-()"]] = _STOP
    return kinds


_KINDS = _byte_kinds()


def features(texts: pa.Array) -> np.ndarray:
    """Figures on how a text is written, one row per text: signs, case, word lengths, repetition."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    words, n_words = word_hashes(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kinds = np.bincount(owner * 8 + _KINDS[data], minlength=8 * len(texts)).reshape(-1, 8)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((words, text_of))
    same_text = text_of[1:] == text_of[:-1]
    repeated = (words[order][1:] == words[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    doubled = (words[1:] == words[:-1]) & same_text
    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(kinds.sum(axis=1), 1)
    letters = np.maximum(kinds[:, _UPPER] + kinds[:, _LOWER], 1)
    return np.column_stack([
        np.log1p(n_words),
        kinds[:, _UPPER] / letters,
        np.minimum(kinds[:, _SIGN] * per_word, 4),
        np.minimum(kinds[:, _STOP] * per_word, 2),
        kinds[:, _DIGIT] * per_char,
        kinds[:, _LINE] * per_word,
        np.minimum(np.diff(offsets) * per_word, 30),
        np.bincount(text_of[1:][repeated], minlength=len(texts)) * per_word if len(words) else per_word * 0,
        np.bincount(text_of[1:][doubled], minlength=len(texts)) * per_word if len(words) else per_word * 0,
    ])


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self._forward(z)[1], -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, from both samples' scores.

    Above any score lies at least that share of the unlabelled texts times the
    good ones' part above it, so the smallest ratio bounds the share; scores
    that few good texts reach are left out, as their ratio is uncertain.
    """
    levels = np.quantile(good, np.linspace(0.02, 0.5, 40)) if len(good) else np.zeros(0)
    ratios = [(unlabelled >= t).mean() / (good >= t).mean() for t in levels if len(unlabelled)]
    return float(np.clip(min(ratios, default=0.5), 0.05, 0.95))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Train on the features of trusted good texts and of unlabelled ones.

    Without a ``prior`` a first model, trained as if good and unlabelled texts
    were the two classes, gives the scores to estimate it from.
    """
    both = np.concatenate([good, unlabelled])
    centre = both.mean(axis=0) if len(both) else np.zeros(both.shape[1])
    scale = np.maximum(both.std(axis=0), 1e-6) if len(both) else np.ones(both.shape[1])
    if len(good) == 0 or len(unlabelled) == 0:
        flat = [np.zeros((both.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(centre, scale, flat, 0.5)
    p, u = (np.clip((x - centre) / scale, -8, 8) for x in (good, unlabelled))
    if prior is None:
        half = np.arange(max(len(p), len(u))) % 2 == 0
        first = _train(p[half[:len(p)]], u[half[:len(u)]], None, centre, scale)
        held = ~half
        prior = estimate_prior(first._forward(p[held[:len(p)]])[1], first._forward(u[held[:len(u)]])[1])
    return _train(p, u, prior, centre, scale)


def _train(p: np.ndarray, u: np.ndarray, prior: float | None, centre: np.ndarray, scale: np.ndarray) -> QualityModel:
    """Adam over batches.  Without a prior it separates the two samples from each other."""
    rng = np.random.default_rng(SEED)
    layers = [rng.normal(0, 0.3, (p.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = QualityModel(centre, scale, layers, prior or 0.5)
    m, v = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        x = np.concatenate([p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 512)]])
        hidden, out = model._forward(x)
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        # Slopes of the logistic loss if a text were good, and if it were bad.
        as_good, as_bad = chance - 1, chance
        slope = np.empty(1024)
        if prior is None:
            slope[:512], slope[512:] = as_good[:512], as_bad[512:]
        else:
            loss_as_bad = np.logaddexp(0, out)
            bad_risk = loss_as_bad[512:].mean() - prior * loss_as_bad[:512].mean()
            if bad_risk >= 0:
                slope[:512], slope[512:] = prior * (as_good[:512] - as_bad[:512]), as_bad[512:]
            else:  # the risk has gone below what any classifier can have: step back
                slope[:512], slope[512:] = prior * as_bad[:512], -as_bad[512:]
        slope /= 512
        back = np.outer(slope, layers[2]) * (1 - hidden**2)
        grads = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * layers[2],
                 np.array([slope.sum()])]
        rate = 0.01 * (1 - step / (STEPS + 1))
        for w, g, a, b in zip(layers, grads, m, v):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text); ``labels`` (doc_id, label) names trusted good texts with 1.

    All other documents count as unlabelled; no label 0 is used.  Fixed random
    samples of about ``max_texts`` texts each bound the work of the fit.
    """
    good, _ = labelled_sample(docs, labels.where("label = 1"), max_texts)
    trusted = labels.where("label = 1").select("doc_id").distinct()
    rest = docs.select("doc_id").join(trusted, "doc_id", "left_anti").distinct().withColumn("label", F.lit(0))
    unlabelled, _ = labelled_sample(docs, rest, max_texts)
    return fit(*(np.concatenate([features(part) for part in array_slices(texts)] or [features(texts)])
                 for texts in (good, unlabelled)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column quality_score from 0 (bad) to 1 (good); it replaces one of that name.

    Null and empty texts get the score of a text without words.  Repeated rows
    stay repeated, an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    packed = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = pa.array(shared.value.scores(features(batch.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return packed.mapInArrow(run, T.StructType([*packed.schema, T.StructField("quality_score", T.DoubleType())]))
