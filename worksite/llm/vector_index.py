"""Hierarchical navigable small-world graph over unit vectors, in numpy.

After Malkov and Yashunin: every vector has a random level, each layer links
the vectors of at least its level to diverse near ones, and a search walks
down from the sparse layers, keeping a beam of the best.  Vectors enter in
order of falling level and in batches, whose searches run side by side.
"""

from __future__ import annotations

import pickle

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 512
#: Pairs of queries and vectors that are compared at once.
COMPARED = 65_536


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 1):
        """``vectors``: float64 rows of length 1."""
        self.exact = vectors
        self.vectors = vectors.astype(np.float32)
        draws = np.random.default_rng(seed).random(len(vectors))
        levels = np.floor(-np.log(np.maximum(draws, 1e-12)) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")
        self.layers: list[np.ndarray] = []  # the sparsest first; -1 where a link is free
        for level in range(levels.max(initial=0), -1, -1):
            members = self.order[:np.count_nonzero(levels >= level)]
            self._add_layer(members, LINKS * (2 if level == 0 else 1))

    def _add_layer(self, members: np.ndarray, width: int) -> None:
        links = np.full((len(self.vectors), width), -1, np.int32)
        self.layers.append(links)
        done = 0
        while done < len(members):
            new = members[done:done + (min(done, BATCH) or BATCH)]
            near = self.vectors[new] @ self.vectors[new].T  # those entering together see each other
            np.fill_diagonal(near, -2)
            own = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
            found, cosines = new[own], np.take_along_axis(near, own, axis=1)
            if done:
                old, old_cosines = self.search(self.vectors[new], BUILD_BEAM, members[:1])
                found, cosines = np.c_[old, found], np.c_[old_cosines, cosines]
            best = np.argsort(-cosines, axis=1)[:, :BUILD_BEAM]
            chosen = self._diverse(np.take_along_axis(found, best, axis=1),
                                   np.take_along_axis(cosines, best, axis=1), LINKS)
            links[new, :chosen.shape[1]] = chosen
            self._link_back(links, new, chosen)
            done += len(new)

    def _diverse(self, found: np.ndarray, cosines: np.ndarray, most: int) -> np.ndarray:
        """Of candidates, nearest first, those nearer to the vector than to any
        chosen before; free places go to the nearest others."""
        found = np.where(cosines > -1.5, found, -1)
        own = self.vectors[found]
        between = own @ own.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            crowded = ((between[:, i] > cosines[:, i, None]) & chosen).any(axis=1)
            chosen[:, i] = ~crowded & (found[:, i] >= 0) & (chosen.sum(axis=1) < most)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(found, first, axis=1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        width = links.shape[1]
        at, by = chosen.ravel(), np.repeat(new, chosen.shape[1])
        order = np.argsort(at[at >= 0], kind="stable")
        at, by = at[at >= 0][order], by[at >= 0][order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
        nodes = at[first]
        for lo in range(0, int(place.max(initial=-1)) + 1, width):  # a round for each so many newcomers of a node
            offered = np.full((len(nodes), width), -1, np.int32)
            part = (place >= lo) & (place < lo + width)
            offered[np.searchsorted(nodes, at[part]), place[part] - lo] = by[part]
            both = np.sort(np.c_[links[nodes], offered], axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1  # those that entered together may be linked already
            cosines = np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[both])
            cosines[both < 0] = -2
            ranked = np.argsort(-cosines, axis=1)
            both, cosines = np.take_along_axis(both, ranked, axis=1), np.take_along_axis(cosines, ranked, axis=1)
            full = cosines[:, width] > -1.5
            links[nodes[~full]] = both[~full, :width]
            if full.any():
                links[nodes[full]] = self._diverse(both[full], cosines[full], width)

    def search(self, queries: np.ndarray, beam: int, entry: np.ndarray | None = None):
        """(vectors found, their cosines) for each query, nearest first; -1 and
        -2 where fewer were found."""
        start = np.full((len(queries), 1), self.order[0] if entry is None else entry[0])
        for i, links in enumerate(self.layers):
            last = i == len(self.layers) - 1
            start, cosines = self._walk(links, queries, start, beam if last else 4)
        return start, cosines

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1] = True  # where -1 points
        found = np.full((n, beam), -1, np.int64)
        cosines = np.full((n, beam), -2, np.float32)
        start = start[:, :beam]
        found[:, :start.shape[1]] = start
        near = np.einsum("nd,nkd->nk", queries, self.vectors[start])
        cosines[:, :start.shape[1]] = np.where(start >= 0, near, -2)
        seen[rows[:, None], start] = True
        open_ = found >= 0
        while True:
            waiting = np.where(open_, cosines, -3)
            best = waiting.argmax(axis=1)
            active = np.flatnonzero(waiting[rows, best] > -2)
            if not len(active):
                break
            open_[active, best[active]] = False
            next_ = links[found[active, best[active]]].astype(np.int64)
            fresh = ~seen[active[:, None], next_]
            seen[active[:, None], next_] = True
            near = np.einsum("nd,nkd->nk", queries[active], self.vectors[next_])
            near = np.where(fresh, near, -2).astype(np.float32)
            all_found, all_cosines = np.c_[found[active], next_], np.c_[cosines[active], near]
            all_open = np.c_[open_[active], fresh]
            keep = np.argpartition(-all_cosines, beam - 1, axis=1)[:, :beam]
            found[active] = np.take_along_axis(all_found, keep, axis=1)
            cosines[active] = np.take_along_axis(all_cosines, keep, axis=1)
            open_[active] = np.take_along_axis(all_open, keep, axis=1)
        order = np.argsort(-cosines, axis=1, kind="stable")
        cosines = np.take_along_axis(cosines, order, axis=1)
        return np.where(cosines > -1.5, np.take_along_axis(found, order, axis=1), -1), cosines

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs with a cosine of ``least`` or more.  The beam
        finds where to start; from there every link to a near enough vector is
        followed, so a crowd larger than the beam is found whole."""
        found, cosines = self.search(queries.astype(np.float32), beam)
        reach = least - beam / 1000  # wider beams also cross wider gaps
        at, k = np.nonzero(cosines >= reach)
        node = found[at, k]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        seen[at, node] = True
        pairs, waiting = [], [(at, node)] if len(at) else []
        while waiting:
            at, node = waiting.pop()
            if len(at) > COMPARED:
                waiting.append((at[COMPARED:], node[COMPARED:]))
                at, node = at[:COMPARED], node[:COMPARED]
            cosine = np.einsum("nd,nd->n", queries[at], self.exact[node])
            close = cosine >= least
            pairs.append((at[close], node[close]))
            at, node = at[cosine >= reach], node[cosine >= reach]
            next_ = self.layers[-1][node].astype(np.int64)
            at, node = np.repeat(at, next_.shape[1]), next_.ravel()
            fresh = ~seen[at, node]
            at, node = at[fresh], node[fresh]
            once = np.unique(at * seen.shape[1] + np.where(node < 0, 0, node))
            at, node = once // seen.shape[1], once % seen.shape[1]
            seen[at, node] = True
            if len(at):
                waiting.append((at, node))
        if not pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*pairs))

    def dump(self) -> bytes:
        return pickle.dumps((self.exact, self.order, self.layers), protocol=5)

    @classmethod
    def load(cls, data: bytes) -> SmallWorld:
        self = cls.__new__(cls)
        self.exact, self.order, self.layers = pickle.loads(data)
        self.vectors = self.exact.astype(np.float32)
        return self
