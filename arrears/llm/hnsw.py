"""Navigable small-world graphs over unit vectors, built and searched in batches.

A graph has layers of ever fewer nodes. A search descends from the top layer and
keeps a beam of the closest nodes it has met; many queries advance together as
rows of arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links of a node in each layer.
DEGREE = 24
#: Each layer above the lowest holds about this part of the one below.
LAYER_SHARE = 1 / 16
#: Nodes inserted at a time, and the beam that finds their neighbours.
BATCH, BUILD_BEAM = 1024, 48
#: Nodes whose neighbours are looked at in one step of a search.
EXPANDED = 4


def _diverse(vectors: np.ndarray, nodes: np.ndarray, found: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Choose each node's links among ``found`` (-1: none), which has similarities ``near``.

    A candidate closer to a chosen link than to the node itself comes last, so
    that links lead out of tight groups too.
    """
    near = np.where((found < 0) | (found == nodes[:, None]), -np.inf, near)
    order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * DEGREE]
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    repeated = (found[:, :, None] == found[:, None, :]) & np.tri(found.shape[1], k=-1, dtype=bool)
    near[repeated.any(axis=2)] = -np.inf
    among = vectors[found] @ vectors[found].transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        closer = (among[:, k, :] > near[:, k, None]) & chosen
        chosen[:, k] = ~closer.any(axis=1) & np.isfinite(near[:, k])
    rank = np.where(np.isfinite(near), np.where(chosen, 0, 1), 2)
    order = np.argsort(rank, axis=1, kind="stable")[:, :DEGREE]
    links = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(found, order, 1), -1)
    return np.pad(links, ((0, 0), (0, DEGREE - links.shape[1])), constant_values=-1)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest nodes (-1: none) and similarities met from ``entry`` (one row of nodes a query), best first."""
    found = np.full((len(queries), beam), -1)
    found[:, : entry.shape[1]] = entry[:, :beam]
    near = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
    done = found < 0
    active = np.arange(len(queries))
    while len(active):
        f, n, d = found[active], near[active], done[active]
        best = np.argsort(np.where(d, np.inf, -n), axis=1, kind="stable")[:, :EXPANDED]
        centre = np.where(np.take_along_axis(d, best, 1), -1, np.take_along_axis(f, best, 1))
        np.put_along_axis(d, best, True, axis=1)
        new = np.where(centre[:, :, None] >= 0, links[centre], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == f[:, None, :]).any(axis=2)] = -1
        sims = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[active], vectors[new]), -np.inf)
        f, n, d = np.hstack([f, new]), np.hstack([n, sims]), np.hstack([d, new < 0])
        order = np.argsort(-n, axis=1, kind="stable")[:, :beam]
        found[active], near[active], done[active] = (np.take_along_axis(x, order, 1) for x in (f, n, d))
        active = active[~done[active].all(axis=1)]
    return found, near


@dataclass
class SmallWorld:
    """Layers from the top down; each has its nodes' links and covers the first ``len(links)`` vectors."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Link unit vectors (float32). They must come in random order: upper layers take the first ones."""
        graph = cls(vectors, [])
        size, sizes = len(vectors), []
        while size:
            sizes.append(size)
            size = int(size * LAYER_SHARE) if size > BATCH else 0
        for size in reversed(sizes):
            graph.layers.append(graph._layer(size))
        return graph

    def _layer(self, size: int) -> np.ndarray:
        links = np.full((size, DEGREE), -1)
        for low in range(0, size, BATCH):
            nodes = np.arange(low, min(low + BATCH, size))
            own = self.vectors[nodes]
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            top = np.argsort(-among, axis=1)[:, :BUILD_BEAM]
            found, near = nodes[top], np.take_along_axis(among, top, 1)
            if low:
                entry = self._descend(own, links[:low])
                old, old_near = beam_search(self.vectors, links, own, entry, BUILD_BEAM)
                found, near = np.hstack([found, old]), np.hstack([near, old_near])
            links[nodes] = _diverse(self.vectors, nodes, found, near)
            self._link_back(links, nodes)
        return links

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Offer every new link's other end a link back, the closest ones first."""
        source, target = np.repeat(nodes, DEGREE), links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ed,ed->e", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        offered = np.full((len(touched), DEGREE), -1)
        keep = place < DEGREE
        offered[np.repeat(np.arange(len(touched)), count)[keep], place[keep]] = source[keep]
        for part in np.array_split(np.arange(len(touched)), len(touched) // BATCH + 1):
            found = np.hstack([links[touched[part]], offered[part]])
            near = np.einsum("nd,nkd->nk", self.vectors[touched[part]], self.vectors[found])
            links[touched[part]] = _diverse(self.vectors, touched[part], found, near)

    def _descend(self, queries: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Entry nodes for a search of the layer ``lowest``: a spread of its first nodes, then each upper layer's best."""
        top = len(self.layers[0]) if self.layers else len(lowest)
        entry = np.tile(np.unique(np.linspace(0, top - 1, 8).astype(int)), (len(queries), 1))
        for links in self.layers:
            if len(links) > len(lowest):
                break
            entry = beam_search(self.vectors, links, queries, entry, 8)[0]
        return entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` closest nodes (-1: none) and similarities of each query."""
        entry = np.tile(np.unique(np.linspace(0, len(self.layers[0]) - 1, 8).astype(int)), (len(queries), 1))
        for links in self.layers[:-1]:
            entry = beam_search(self.vectors, links, queries, entry, 8)[0]
        return beam_search(self.vectors, self.layers[-1], queries, entry, beam)
