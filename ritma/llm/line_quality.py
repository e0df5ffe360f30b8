"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and its neighbours'.
The chain has two states, so its forward and backward messages are single
log-odds.  A document's quality is the length-weighted mean of its lines'
marginal probabilities of being good, mapped to a probability by a logistic
curve fitted on the training documents.

A null or empty text is one empty line.  Training lines carry the label of
their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.llm import words as W

# Labelled documents the model is fitted on at most, and the longest text among them.
TRAINING_DOCUMENTS = 3000
TRAINING_CHARACTERS = 200_000

_CLASSES = {
    "symbols": b"#*$%&<>",
    "bars": b"|",
    "exclamations": b"!",
    "capitals": bytes(range(65, 91)),
    "letters": bytes(range(97, 123)),
    "digits": b"0123456789",
}


def _line_features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features in 0..1 per line, and each line's weight (its bytes, at least 1)."""
    rows, sizes = [], []
    for block in W.blocks(lines):
        ends = block.offsets
        count = {}
        for name, members in _CLASSES.items():
            flag = np.zeros(256, np.int32)
            flag[list(members)] = 1
            count[name] = np.diff(np.append(0, np.cumsum(flag[block.data]))[ends])
        words = np.maximum(block.counts(), 1)
        again = np.append(0, np.cumsum(np.append(False, block.word[1:] == block.word[:-1])))
        again = np.diff(again[block.bounds])
        size = np.diff(ends)
        letters = np.maximum(count["capitals"] + count["letters"], 1)
        columns = [
            np.minimum(count["symbols"] / words, 3) / 3,
            np.minimum(count["bars"] / words, 1),
            np.minimum(count["exclamations"] / words, 2) / 2,
            np.where(letters >= 8, count["capitals"] / letters, 0),
            again / words,
            np.minimum(count["digits"] / np.maximum(size, 1) * 4, 1),
            np.minimum(size / words / 20, 1),
            size == 0,
        ]
        rows.append(np.column_stack(columns).astype(np.float32))
        sizes.append(np.maximum(size, 1))
    if not rows:
        return np.zeros((0, 8), np.float32), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(sizes)


def document_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with the neighbouring lines' added, weights, and each document's first line."""
    cut = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    bounds = np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False)))
    own, size = _line_features(cut.flatten())
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    bias = np.ones((len(own), 1), np.float32)
    return np.hstack([bias, own, before, after]), size, bounds.astype(np.int64)


def _step(message: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Log-odds of good after a transition; ``link[i, j]`` scores the step from i to j."""
    return np.logaddexp(message + link[1, 1], link[0, 1]) - np.logaddexp(
        message + link[1, 0], link[0, 0]
    )


def marginals(
    score: np.ndarray, bounds: np.ndarray, link: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of good per line, and the forward and backward messages.

    All documents advance together, line by line; finished ones drop out.
    """
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    first, length = bounds[:-1][order], length[order]
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    for i in range(int(length[0]) if len(length) else 0):
        active = int(np.searchsorted(-length, -i, "left"))
        here = first[:active] + i
        ahead[here] = score[here] + (_step(ahead[here - 1], link) if i else 0)
        back = first[:active] + length[:active] - 1 - i
        if i:
            behind[back] = _step(behind[back + 1] + score[back + 1], link.T)
    return ahead + behind, ahead, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LineModel:
    """Weights of the features, scores of the steps between states, and the logistic curve."""

    weights: np.ndarray
    link: np.ndarray
    curve: tuple[float, float]

    def line_quality(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, size, bounds = document_lines(texts)
        odds, _, _ = marginals(features @ self.weights, bounds, self.link)
        return _sigmoid(odds), size, bounds

    def quality(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        good, size, bounds = self.line_quality(texts)
        mean = np.add.reduceat(good * size, bounds[:-1]) / np.add.reduceat(size, bounds[:-1])
        return _sigmoid(self.curve[0] + self.curve[1] * mean)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 150) -> LineModel:
    """Maximise the chain's likelihood by Adam, then fit the logistic curve.

    Classes weigh the same in total.  With labels of one kind only, the model
    gives every document that label's side.
    """
    features, size, bounds = document_lines(texts)
    lines = np.diff(bounds)
    truth = np.repeat(labels, lines).astype(float)
    # Each document counts once and each class for half, however many lines they have.
    share = np.bincount(labels.astype(int), minlength=2).astype(float)
    weight = np.repeat(1 / np.maximum(share, 1)[labels.astype(int)] / lines, lines)
    pair = np.ones(len(features), bool)
    pair[bounds[:-1]] = False
    pair = np.flatnonzero(pair)
    theta = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        weights, link = theta[:-4], theta[-4:].reshape(2, 2)
        score = features @ weights
        odds, ahead, behind = marginals(score, bounds, link)
        slope = features.T @ ((truth - _sigmoid(odds)) * weight)
        # Expected and seen steps between neighbouring lines.
        a, b = ahead[pair - 1], behind[pair] + score[pair]
        joint = np.exp(-np.logaddexp.reduce(
            both := np.stack([link[0, 0] + 0 * a, link[0, 1] + b, link[1, 0] + a, link[1, 1] + a + b])
        ) + both)
        seen = np.stack([
            (truth[pair - 1] == i) & (truth[pair] == j) for i in (0, 1) for j in (0, 1)
        ])
        steps_slope = ((seen - joint) * weight[pair]).sum(1)
        gradient = np.append(slope, steps_slope) - 1e-3 * theta
        gradient[-4:] -= 0.05 * theta[-4:]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta = theta + 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-6)
    model = LineModel(theta[:-4], theta[-4:].reshape(2, 2), (0.0, 1.0))
    good, size, bounds = model.line_quality(texts)
    mean = np.add.reduceat(good * size, bounds[:-1]) / np.add.reduceat(size, bounds[:-1])
    curve, x = np.zeros(2), np.column_stack([np.ones(len(mean)), mean])
    for _ in range(25):  # Newton's method
        p = _sigmoid(x @ curve)
        hessian = (x.T * (p * (1 - p))) @ x + np.eye(2) * 0.05
        curve += np.linalg.solve(hessian, x.T @ (labels - p) - 0.05 * curve)
    model.curve = (float(curve[0]), float(curve[1]))
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``limit`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values are ignored.
    Without any labelled document, all documents score 0.5.
    """
    picked = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARACTERS)
    rows = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality").toArrow()
    if not rows.num_rows:
        width = document_lines(pa.array([""]))[0].shape[1]
        return LineModel(np.zeros(width), np.zeros((2, 2)), (0.0, 0.0))
    rows = rows.sort_by("doc_id").combine_chunks()
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.quality(batch.column(1)), pa.float64())],
                names=["doc_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.quality(batch.column(column)) >= least))

    return docs.mapInArrow(run, docs.schema)
