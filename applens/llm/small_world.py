"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Vectors are inserted in batches and searched in batches: every search keeps one
beam per query and moves all beams one step at a time.
"""

from __future__ import annotations

import numpy as np


def _spread(vectors: np.ndarray, centre: np.ndarray, ids: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
    """Choose up to ``keep`` neighbours per row: near ones, but none nearer to a chosen one than to the centre.

    Candidates come nearest first, -1 where missing. Places left over go to the
    nearest that were passed over. The rule keeps links between distant groups.
    """
    rows = np.arange(len(ids))
    chosen = np.full((len(ids), keep), -1)
    count = np.zeros(len(ids), int)
    passed = np.zeros(ids.shape, bool)
    data = vectors[ids]
    for column in range(ids.shape[1]):
        open_ = (ids[:, column] >= 0) & (count < keep)
        near = np.einsum("nkd,nd->nk", vectors[chosen], data[:, column])
        near[chosen < 0] = -np.inf
        free = open_ & (near.max(1) <= sims[:, column])
        passed[:, column] = open_ & ~free
        chosen[rows[free], count[free]] = ids[free, column]
        count += free
    for column in range(ids.shape[1]):
        more = passed[:, column] & (count < keep)
        chosen[rows[more], count[more]] = ids[more, column]
        count += more
    return chosen


class SmallWorld:
    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48, seed: int = 7):
        """``vectors``: unit rows. Each level holds about one in ``links`` vectors of the level below."""
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        chance = np.random.default_rng(seed).random(n)
        self.order = np.argsort(chance, kind="stable")  # the first vectors are those of the highest levels
        self.levels = []
        size = n
        sizes = []
        while True:
            sizes.append(size)
            if size <= 4 * links:
                break
            size = max(size // links, 1)
        for size in reversed(sizes):
            self.levels.append(np.full((n, 2 * links), -1))
            self._fill(self.order[:size], links, beam)

    def _fill(self, members: np.ndarray, links: int, beam: int) -> None:
        graph, done = self.levels[-1], min(len(members), 4 * links)
        self._connect(graph, members[:done], np.empty((done, 0), int), links)
        while done < len(members):
            batch = members[done : done + min(done, 1024)]
            found, _ = self.search(self.vectors[batch], beam, entry_levels=len(self.levels))
            self._connect(graph, batch, found, links)
            done += len(batch)

    def _connect(self, graph: np.ndarray, batch: np.ndarray, found: np.ndarray, links: int) -> None:
        """Link a batch to what a search found and to each other, both ways."""
        own = self.vectors[batch]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        take = min(links, len(batch) - 1)
        near = np.argpartition(-among, take - 1, 1)[:, :take] if take > 0 else np.empty((len(batch), 0), int)
        self._relink(graph, batch, np.concatenate([found, batch[near]], 1), links)
        source = np.repeat(batch, graph.shape[1])
        target = graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, size = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, len(touched), 1024):
            part = slice(low, low + 1024)
            place = np.arange(size[part].max())
            at = np.minimum(first[part, None] + place, len(source) - 1)
            back = np.where(place < size[part, None], source[at], -1)
            self._relink(graph, touched[part], np.concatenate([graph[touched[part]], back], 1), graph.shape[1])

    def _relink(self, graph: np.ndarray, nodes: np.ndarray, ids: np.ndarray, keep: int) -> None:
        ids = np.sort(ids, 1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        ids[ids == nodes[:, None]] = -1
        sims = np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[nodes])
        sims[ids < 0] = -np.inf
        order = np.argsort(-sims, 1, kind="stable")[:, : 3 * keep]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        graph[nodes] = -1
        graph[nodes, :keep] = _spread(self.vectors, self.vectors[nodes], ids, sims, keep)

    def search(self, queries: np.ndarray, beam: int, entry_levels: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``beam`` nearest found per query, nearest first (-1 where fewer exist)."""
        queries = np.ascontiguousarray(queries, np.float32)
        if not len(self.vectors):
            return np.full((len(queries), 1), -1), np.full((len(queries), 1), -np.inf)
        ids = np.repeat(self.order[:1][None], len(queries), 0)
        levels = self.levels[:entry_levels]
        sims = np.zeros(ids.shape)
        for number, graph in enumerate(levels):
            width = beam if number == len(levels) - 1 else min(beam, 8)
            parts = [self._walk(graph, queries[a : a + 256], ids[a : a + 256], width) for a in range(0, len(queries), 256)]
            ids, sims = (np.concatenate(x) for x in zip(*parts))
        return ids, sims

    def _walk(self, graph: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(self.vectors), np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), n + 1), bool)
        visited[:, n] = True  # stands for "no neighbour"
        visited[rows, start] = True
        width = max(beam, start.shape[1])
        ids = np.full((len(queries), width), -1)
        sims = np.full((len(queries), width), -np.inf, np.float32)
        spent = np.ones((len(queries), width), bool)
        some = start.shape[1]
        ids[:, :some], spent[:, :some] = start, start < 0
        sims[:, :some] = np.where(start < 0, -np.inf, np.einsum("nkd,nd->nk", self.vectors[start], queries))
        live = np.arange(len(queries))
        step = 4
        while len(live):
            ahead = np.where(spent[live], -np.inf, sims[live])
            best = np.argpartition(-ahead, step - 1, 1)[:, :step] if width > step else np.tile(np.arange(width), (len(live), 1))
            worth = np.take_along_axis(ahead, best, 1) > -np.inf
            going = worth.any(1)
            live, best, worth = live[going], best[going], worth[going]
            if not len(live):
                break
            spent[live[:, None], best] = True
            near = np.where(worth[:, :, None], graph[ids[live[:, None], best]], -1).reshape(len(live), -1)
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = ~visited[live[:, None], near]
            row, column = np.nonzero(fresh)
            node = near[row, column]
            visited[live[row], node] = True
            value = np.full(near.shape, -np.inf, np.float32)
            value[row, column] = np.einsum("nd,nd->n", self.vectors[node], queries[live[row]])
            all_ids = np.concatenate([ids[live], near], 1)
            all_sims = np.concatenate([sims[live], value], 1)
            all_spent = np.concatenate([spent[live], ~fresh], 1)
            keep = np.argpartition(-all_sims, width - 1, 1)[:, :width]
            ids[live], sims[live], spent[live] = (np.take_along_axis(x, keep, 1) for x in (all_ids, all_sims, all_spent))
        order = np.argsort(-sims, 1, kind="stable")[:, :beam]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        ids[sims == -np.inf] = -1
        return ids, sims
