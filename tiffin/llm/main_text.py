"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks, each either main text or not. A block's features are
the names of the elements around it (tags, and words of their classes, ids and roles) and
the kind of text it holds; neighbouring blocks tend to share a label. The field is trained on
labelled pages once per session, and each page is decoded with the Viterbi algorithm.

Defined cases: a null or empty page, or one without main text, gives the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.labelled_pages import labelled_pages
from tiffin.llm.page_blocks import Block, leaf_blocks

_STEPS = 150
_RIDGE = 0.02


def block_features(block: Block) -> set[str]:
    """Names of the elements around a block, and what kind of text it is."""
    size = len(block.text)
    length = "short" if size < 30 else "line" if size < 120 else "long"
    found = {name for name in block.around if name not in ("html", "body")}
    found |= {"text " + length, "text ends" if block.text[-1] in ".!?\"'”»" else "text open"}
    found.add("text links" if 2 * block.linked > size else "text plain")
    if "©" in block.text:
        found.add("text rights")
    return found


@dataclass(frozen=True)
class MainTextModel:
    """How much each feature speaks for main text, and the scores of label pairs of neighbours (0 other, 1 main)."""

    weights: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (oo, om), (mo, mm) = self.pairs
        other, main, back = 0.0, 0.0, []
        known: dict[tuple, float] = {}
        for block in blocks:
            key = (block.around, len(block.text) < 30, len(block.text) < 120, block.text[-1] in ".!?\"'”»",
                   2 * block.linked > len(block.text), "©" in block.text)
            if key not in known:
                known[key] = sum(self.weights.get(f, 0.0) for f in block_features(block))
            stay, enter = main + mm, other + om
            leave, out = main + mo, other + oo
            back.append((leave > out, stay >= enter))
            other, main = max(leave, out), max(stay, enter) + known[key]
        labels, now = [], main >= other
        for step in reversed(back):
            labels.append(now)
            now = step[now]
        return labels[::-1]


def train_main_text(pages: list[str]) -> MainTextModel:
    """Fit the field to pages whose elements carry ``data-part`` marks, by gradient steps on the likelihood."""
    sequences = [b for b in map(leaf_blocks, pages) if b]
    names = sorted({f for blocks in sequences for b in blocks for f in block_features(b)})
    number = {name: i for i, name in enumerate(names)}
    count, longest = len(sequences), max(map(len, sequences))
    x = np.zeros((count, longest, len(names)), dtype=np.float32)
    y, real = np.zeros((count, longest), dtype=int), np.zeros((count, longest), dtype=bool)
    for i, blocks in enumerate(sequences):
        for t, block in enumerate(blocks):
            x[i, t, [number[f] for f in block_features(block)]] = 1
            y[i, t], real[i, t] = block.part == "main", True
    linked = real[:, 1:]
    seen_pairs = np.array([[(linked & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros(len(names)), np.zeros((2, 2))]
    for _ in range(_STEPS):
        main, both = _chances(x @ weights, pairs, real)
        slopes = (np.einsum("it,itf->f", (y - main) * real, x) / count - _RIDGE * weights / 10,
                  (seen_pairs - both) / count - _RIDGE * pairs)
        speed = [0.9 * v + s for v, s in zip(speed, slopes)]
        weights, pairs = weights + 0.1 * speed[0], pairs + 0.1 * speed[1]
    return MainTextModel(dict(zip(names, weights.tolist())), tuple(map(tuple, pairs.tolist())))


def _chances(scores: np.ndarray, pairs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all pages at once: each block's chance to be main, and expected counts of label pairs."""
    count, longest = scores.shape
    emit = np.stack((np.zeros_like(scores), scores), axis=2)
    forward, backward = np.zeros((count, longest, 2)), np.zeros((count, longest, 2))
    forward[:, 0] = emit[:, 0]
    for t in range(1, longest):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1) + emit[:, t]
        forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    both = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        ahead = emit[:, t + 1] + backward[:, t + 1]
        step = np.logaddexp.reduce(pairs + ahead[:, None, :], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        joint = np.exp(forward[:, t, :, None] + pairs + ahead[:, None, :] - total[:, None, None])
        both += joint[real[:, t + 1]].sum(axis=0)
    return np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]), both


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The field trained on the library's own labelled pages."""
    return train_main_text(labelled_pages())


def main_text(html: str | None, model: MainTextModel) -> str:
    """The main blocks of a page, joined by blanks."""
    blocks = leaf_blocks(html)
    return " ".join(block.text for block, main in zip(blocks, model.decode(blocks)) if main)


def _extract(model: MainTextModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``."""
    return (pages.selectExpr("CAST(page_id AS long) AS page_id", "url", "html")
            .mapInArrow(_extract(model or default_model()), "page_id long, url string, text string"))
