"""Score documents for quality with a Bradley-Terry model of preferences.

A good document is preferred to a bad one. The model gives each document a score that is
linear in a few features of its text, and the chance that one is preferred to another
follows from the difference of their scores; weights are learned by logistic loss on feature
differences of pairs. The cut between good and bad is the quantile of the labelled
documents' scores that leaves as many below it as are labelled bad.

The fit uses at most ``MAX_LABELLED`` labelled documents, picked by a hash of their ids;
every document is scored.

Defined cases: null and empty texts get a score as well. Labels other than 0 and 1 are
ignored, and rows without one of both labels to learn from give every document the score 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.shingles import word_hashes

MAX_LABELLED = 20_000
PAIRS_PER_DOCUMENT = 10
_STEPS = 25

_BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r\t", b".", b",",
                b"!?", b"#$%&*@^~", b"|<>{}[]\\_=+/", b"'\"()-:;"]
_GROUP_OF_BYTE = np.full(256, len(_BYTE_GROUPS))
for _number, _members in enumerate(_BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_members)] = _number


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, their square roots, and how long and how repetitive the words are."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    groups = np.bincount(_GROUP_OF_BYTE, weights=counts, minlength=len(_BYTE_GROUPS) + 1) / max(len(data), 1)
    _, words = word_hashes(data)
    n = max(len(words), 1)
    ordered = np.sort(words)
    distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1]) if len(words) else 0
    repeated = np.count_nonzero(words[1:] == words[:-1]) / n
    rest = [np.log1p(len(words)), np.log1p(len(data) / n), distinct / n, np.log1p(n / max(distinct, 1)), repeated,
            np.sqrt(repeated)]
    return np.concatenate((groups, np.sqrt(groups), rest))


@dataclass(frozen=True)
class QualityModel:
    """Weights on features that are centred and scaled, and the score that separates good from bad."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -6, 6) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 and more is good."""
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.cut, -500, 500)))


def fit_preferences(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the model to feature rows and their labels."""
    width = rows.shape[1]
    centre = rows.mean(axis=0) if len(rows) else np.zeros(width)
    scale = np.maximum(rows.std(axis=0), 1e-3) if len(rows) else np.ones(width)
    flat = QualityModel(centre, scale, np.zeros(width), 0.0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return flat
    rng = np.random.default_rng(seed)
    scaled = np.clip((rows - centre) / scale, -6, 6)
    pairs = PAIRS_PER_DOCUMENT * max(len(better), len(worse))
    gap = scaled[rng.choice(better, pairs)] - scaled[rng.choice(worse, pairs)]
    weights, ridge = np.zeros(width), 1e-3 * pairs
    for _ in range(_STEPS):  # Newton steps on the logistic loss
        chance = 1 / (1 + np.exp(-np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ (1 - chance) - ridge * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap + ridge * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    strengths = np.sort(scaled @ weights)
    cut = float(strengths[len(worse) - 1:len(worse) + 1].mean())
    return QualityModel(centre, scale, weights, cut)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))],
                                         names=["quality", "features"])


def in_training(doc_id: Column) -> Column:
    """Two thirds of the ids; the others are held out to test the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from the labelled documents that aren't held out, at most ``max_labelled`` of them."""
    chosen = (labels.filter(in_training(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_feature_rows, "quality int, features array<double>").toPandas())
    table = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(features("")))
    return fit_preferences(table, rows["quality"].to_numpy() == 1)


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(model.weights))
            keep = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(model.score(rows))],
                                             names=[*batch.schema.names[:-1], "score"])
    return run


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row."""
    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .mapInArrow(_scorer(model), "doc_id long, score double"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, unchanged."""
    bad = score_documents(docs, fit_quality(docs, labels)).filter("score < 0.5").select("doc_id")
    return docs.join(bad.distinct(), "doc_id", "left_anti").select(docs.columns)
