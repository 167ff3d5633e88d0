"""A hierarchical navigable small-world graph over one shard of vectors, in numpy.

Every level is a random sixteenth of the level below. Links are flat arrays of neighbour
numbers, one row per vector, -1 where there is none. Vectors are added in batches that are
searched for together, and links are thinned so that they point in different directions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 32
_UPPER_SHARE = 16
_FIRST_BATCH = 128
_LARGEST_BATCH = 2048
_BUILD_BEAM = 48
_AT_ONCE = 4


@dataclass
class Graph:
    """``vectors`` in order of level, the highest first; ``levels[k]`` links the first ``len(levels[k])`` of them."""

    vectors: np.ndarray
    levels: list[np.ndarray]


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a greedy walk finds for each query: (numbers, nearness), nearest first."""
    n = len(queries)
    ids = np.full((n, width), -1, dtype=np.int32)
    near = np.full((n, width), -np.inf, dtype=np.float32)
    ids[:, 0] = entries
    near[:, 0] = np.einsum("qd,qd->q", vectors[entries], queries)
    open_ = ids >= 0
    seen = np.zeros((n, len(links)), dtype=bool)
    seen[np.arange(n), entries] = True
    active = np.arange(n)
    while len(active):
        waiting = np.where(open_[active], near[active], -np.inf)
        best = np.argpartition(-waiting, _AT_ONCE, axis=1)[:, :_AT_ONCE] if width > _AT_ONCE else np.argsort(-waiting)
        row = active[:, None]
        valid = np.take_along_axis(waiting, best, axis=1) > -np.inf
        open_[row, best] = False
        around = np.where(valid[:, :, None], links[ids[row, best]], -1).reshape(len(active), -1)
        around = np.sort(around, axis=1)
        fresh = around >= 0
        fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
        fresh &= ~seen[row, around]
        which, place = np.nonzero(fresh)
        found = around[which, place]
        seen[active[which], found] = True
        value = np.full(around.shape, -np.inf, dtype=np.float32)
        value[which, place] = np.einsum("kd,kd->k", vectors[found], queries[active[which]])
        all_near = np.concatenate((near[active], value), axis=1)
        all_ids = np.concatenate((ids[active], around), axis=1)
        all_open = np.concatenate((open_[active], fresh), axis=1)
        top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(all_near, top, axis=1)
        ids[active] = np.take_along_axis(all_ids, top, axis=1)
        open_[active] = np.take_along_axis(all_open, top, axis=1) & (near[active] > -np.inf)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(-near, axis=1)
    near = np.take_along_axis(near, order, axis=1)
    return np.where(near > -np.inf, np.take_along_axis(ids, order, axis=1), -1), near


def _thin(vectors: np.ndarray, base: np.ndarray, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Of candidates in order of nearness, those nearer to ``base`` than to any kept before; then the nearest others."""
    kept = np.zeros(ids.shape, dtype=bool)
    count = np.zeros(len(ids), dtype=int)
    closest = np.full(ids.shape, -np.inf, dtype=np.float32)  # of each candidate to any kept one
    candidates = vectors[ids]
    for j in range(ids.shape[1]):
        take = (ids[:, j] >= 0) & (count < keep // 2) & (closest[:, j] < near[:, j])
        kept[:, j] = take
        count += take
        rows = np.flatnonzero(take)
        if len(rows):
            closest[rows] = np.maximum(closest[rows], np.einsum("kcd,kd->kc", candidates[rows], candidates[rows, j]))
    rank = np.where(ids >= 0, near, -np.inf) + np.where(kept, 10.0, 0.0).astype(np.float32)
    top = np.argsort(-rank, axis=1)[:, :keep]
    return np.take_along_axis(ids, top, axis=1)


def _nearest_first(base: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates sorted by nearness to their ``base`` vector, repeated ones and -1 last."""
    ids = np.sort(ids, axis=1)
    near = np.einsum("kcd,kd->kc", vectors[ids], base)
    void = ids < 0
    void[:, 1:] |= ids[:, 1:] == ids[:, :-1]
    near[void] = -np.inf
    order = np.argsort(-near, axis=1)
    near = np.take_along_axis(near, order, axis=1)
    return np.where(near > -np.inf, np.take_along_axis(ids, order, axis=1), -1), near


def _link_level(vectors: np.ndarray, upper: list[np.ndarray]) -> np.ndarray:
    links = np.full((len(vectors), LINKS), -1, dtype=np.int32)
    done = 0
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + max(_FIRST_BATCH, min(done, _LARGEST_BATCH))))
        base = vectors[new]
        own = base @ base.T
        np.fill_diagonal(own, -np.inf)
        k = min(_BUILD_BEAM // 2, len(new) - 1)
        ids = new[np.argpartition(-own, k - 1, axis=1)[:, :k]] if k else np.empty((len(new), 0), dtype=int)
        if done:
            entries = _descend(vectors, upper, base)
            entries[entries >= done] = 0  # a node of the level above that isn't linked here yet
            ids = np.concatenate((ids, _beam(vectors, links[:done], base, entries, _BUILD_BEAM)[0]), axis=1)
        ids, near = _nearest_first(base, vectors, ids)
        chosen = _thin(vectors, base, ids, near, LINKS // 2)
        links[new, :chosen.shape[1]] = chosen
        _link_back(vectors, links, new, chosen)
        done = int(new[-1]) + 1
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Let the chosen neighbours link to the new nodes as well, thinning where there are too many."""
    which, place = np.nonzero(chosen >= 0)
    to, source = chosen[which, place], new[which]
    near = np.einsum("kd,kd->k", vectors[to], vectors[source])
    order = np.lexsort((-near, to))
    to, source = to[order], source[order]
    nodes, first = np.unique(to, return_index=True)
    rank = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
    use = rank < LINKS
    incoming = np.full((len(nodes), LINKS), -1, dtype=np.int32)
    incoming[np.searchsorted(nodes, to[use]), rank[use]] = source[use]
    for part in np.array_split(np.arange(len(nodes)), len(nodes) // _LARGEST_BATCH + 1):
        own = nodes[part]
        ids, value = _nearest_first(vectors[own], vectors, np.concatenate((links[own], incoming[part]), axis=1))
        links[own] = _thin(vectors, vectors[own], ids, value, LINKS)


def _descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Entry nodes for the level below ``upper``, from the highest level down."""
    entries = np.zeros(len(queries), dtype=np.int32)
    for links in upper:
        entries = _beam(vectors[:len(links)], links, queries, entries, 8)[0][:, 0]
    return entries


def build_graph(vectors: np.ndarray) -> Graph:
    """Link vectors of equal length, given in random order."""
    sizes = [len(vectors)]
    while sizes[0] > _UPPER_SHARE * _FIRST_BATCH // 4:
        sizes.insert(0, sizes[0] // _UPPER_SHARE)
    levels: list[np.ndarray] = []
    for size in sizes:
        levels.append(_link_level(vectors[:size], levels))
    return Graph(vectors, levels)


def search_graph(graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of up to ``width`` near vectors for each query, nearest first; -1 where there are fewer."""
    entries = _descend(graph.vectors, graph.levels[:-1], queries)
    return _beam(graph.vectors, graph.levels[-1], queries, entries, width)[0]
