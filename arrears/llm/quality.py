"""Document quality from a linear-chain conditional random field over lines.

Every non-blank line of a text is labelled good or bad. A line's evidence is its
own surface form and that of its neighbours, and labels of adjacent lines
influence each other through learned transition weights. Forward-backward
gives each line's probability of being good; their mean, weighted by line
length, is calibrated to the probability that the document is good.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.training import fit_logistic, labelled_sample

#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCS = 4000

#: Byte classes counted in each line: upper-case letters, digits, sentence
#: punctuation, and other symbols.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~"]
OWN_FEATURES = len(CLASSES) + 5
FEATURES = 3 * OWN_FEATURES + 2


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-blank line, the lines' lengths, and the number of lines of each text."""
    per_text = [[line for line in (t or "").split("\n") if not line.isspace() and line] for t in texts]
    counts = np.array([len(x) for x in per_text], np.int64)
    lines = [line for x in per_text for line in x]
    if not lines:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0), counts
    coded = [line.encode("utf-8", "replace") for line in lines]
    sizes = np.array([len(c) for c in coded])
    raw = np.frombuffer(b"".join(coded), np.uint8)
    starts = np.cumsum(sizes) - sizes
    own = np.zeros((len(lines), OWN_FEATURES), np.float32)
    for k, members in enumerate(CLASSES):
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        own[:, k] = np.add.reduceat(table[raw], starts, dtype=np.int32) / sizes
    k = len(CLASSES)
    for row, line in zip(own, lines):
        words = line.split()
        n = len(words)
        row[k] = len(set(words)) / n
        row[k + 1] = sum(map(operator.eq, words, words[1:])) / n
        row[k + 2] = n
    own[:, k + 3] = np.log(sizes / own[:, k + 2])
    own[:, k + 4] = raw[starts + sizes - 1] == ord(".")
    own[:, k + 2] = np.log(own[:, k + 2])
    ends = np.cumsum(counts)
    first, last = (ends - counts)[counts > 0], (ends - 1)[counts > 0]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    edge = np.zeros((len(lines), 2), np.float32)
    edge[first, 0], edge[last, 1] = 1, 1
    return np.hstack([own, before, after, edge]), sizes, counts


@dataclass
class LineField:
    """Weights of the chain (label 1 is good) and of the calibration of its mean."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of every line, and the expected number of each transition over all chains.

        All chains advance together, one line a step, longest first.
        """
        score = np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)
        emit = np.stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))], axis=1)
        step = np.exp(self.transitions)
        order = np.argsort(-counts, kind="stable")
        start = (np.cumsum(counts) - counts)[order]
        longest = int(counts.max(initial=0))
        alive = np.searchsorted(-counts[order], -np.arange(longest), side="left")
        forward, backward = np.ones_like(emit), np.ones_like(emit)
        for t in range(longest):
            at = start[: alive[t]] + t
            a = emit[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = a / a.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            at = start[: alive[t + 1]] + t
            ahead = emit[at + 1] * backward[at + 1]
            joint = forward[at][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = ahead @ step.T
            backward[at] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def document_means(self, x: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean P(good) of each text; 0 for one without lines."""
        good, _ = self.marginals(x, counts)
        doc = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(doc, sizes, len(counts))
        return np.bincount(doc, sizes * good, len(counts)) / np.maximum(total, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        means = self.document_means(*line_features(texts))
        return 1 / (1 + np.exp(-(self.calibration[0] * means + self.calibration[1])))


def fit_line_field(x: np.ndarray, sizes: np.ndarray, counts: np.ndarray, good_doc: np.ndarray) -> LineField:
    """Fit the field to documents' labels.

    Lines start with their document's label. After the first fit, lines of bad
    documents that look clearly good are relabelled and the field is fitted again.
    """
    field = LineField(x.mean(axis=0) if len(x) else np.zeros(FEATURES), x.std(axis=0) + 0.05 if len(x) else np.ones(FEATURES), np.zeros(FEATURES + 1), np.zeros((2, 2)), np.array([6.0, -3.0]))
    doc = np.repeat(np.arange(len(counts)), counts)
    label = good_doc[doc].astype(float)
    z = np.c_[(x - field.mean) / field.scale, np.ones(len(x))]
    inner = doc[1:] == doc[:-1]
    for _ in range(2 if len(x) else 0):
        w, m, v = np.r_[field.weights, field.transitions.ravel()], 0.0, 0.0
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[:-1][inner].astype(int), label[1:][inner].astype(int)), 1)
        for k in range(1, 121):
            good, pairs = field.marginals(x, counts)
            gradient = np.r_[z.T @ (good - label), (pairs - seen).ravel()] / len(x) + 1e-4 * w
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
            w = w - 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
            field.weights, field.transitions = w[: FEATURES + 1], w[FEATURES + 1 :].reshape(2, 2)
        good, _ = field.marginals(x, counts)
        label = np.where(good_doc[doc] == 1, 1.0, (good > 0.9).astype(float))
    means = field.document_means(x, sizes, counts)
    field.calibration = fit_logistic(means[:, None], good_doc, field.calibration, 0.01)
    return field


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> LineField:
    """Fit on at most ``most`` labelled documents; only line features reach the driver.

    ``labels`` holds doc_id and quality (1 good, 0 bad). Without any labelled
    document the result scores every text with lines alike.
    """
    sample = labelled_sample(docs, labels, "quality", most)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, sizes, counts = line_features(list(batch["text"]))
            ends = np.cumsum(counts)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "x": [x[e - n : e].astype("<f4").tobytes() for e, n in zip(ends, counts)],
                    "sizes": [sizes[e - n : e].astype("<f4").tobytes() for e, n in zip(ends, counts)],
                }
            )

    rows = sample.mapInPandas(features, "doc_id long, label int, x binary, sizes binary").toPandas().sort_values("doc_id")
    x = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(-1, FEATURES).astype(float)
    sizes = np.frombuffer(b"".join(rows["sizes"]), "<f4").astype(float)
    counts = np.array([len(s) // 4 for s in rows["sizes"]], np.int64)
    return fit_line_field(x, sizes, counts, rows["label"].to_numpy())


def quality_score(field: LineField, text: str | Column = "text") -> Column:
    """Probability that a whole text is good. NULL, empty and blank texts get the score of a text with no good line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.score(list(texts)))

    return score.asNondeterministic()(text)
