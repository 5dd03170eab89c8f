"""A hierarchical navigable small-world (HNSW) graph for maximum inner product search (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so layer l holds the first `layer_sizes[l]` nodes and node 0 is the entry point.
All layers share one flat array, with a fixed number of slots per node and -1 in empty slots. To keep all operations
vectorised, searches run in lockstep and nodes are inserted in batches that are small relative to the graph.
"""

from dataclasses import dataclass

import numpy as np

from visitloom.llm.ragged import lengths_to_offsets, concat_ranges

_SEARCH_BATCH_SIZE = 256

# A beam entry packs the negated score, node ID and expanded flag into one sortable int64, from high bits to low.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with up to `degree` neighbours per node in each upper layer and twice as many in the base layer."""

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, seed: int = 0
    ) -> "Graph":
        """Build a graph from one or more float32 vectors, which should be in random order."""
        levels = np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors)) - 1
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        graph = cls(
            vectors,
            degree,
            layer_sizes,
            np.full(degree * (len(vectors) + layer_sizes.sum()), -1, np.int32),
        )
        num_inserted = 1
        for level in reversed(range(len(layer_sizes))):
            while num_inserted < layer_sizes[level]:
                end = min(
                    num_inserted + np.clip(num_inserted // 8, 1, _SEARCH_BATCH_SIZE),
                    layer_sizes[level],
                )
                graph._insert(np.arange(num_inserted, end), level, beam)
                num_inserted = end
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        slot_counts = self.layer_sizes * self.degree
        slot_counts[0] *= 2
        start, end = lengths_to_offsets(slot_counts)[level : level + 2]
        return self.neighbours[start:end].reshape(self.layer_sizes[level], -1)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, sorted by descending score and padded with -1."""
        results = []
        for batch in np.split(
            queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
        ):
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in reversed(range(len(self.layer_sizes))):
                nearest = self._search_layer(
                    self.layer(layer), batch, nearest, 1 if layer else beam
                )
            results.append(nearest)
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(range(len(self.layer_sizes))):
            links = self.layer(layer)
            nearest = self._search_layer(
                links, self.vectors[nodes], nearest, beam if layer <= level else 1
            )
            if layer <= level:
                selected = self._choose(nodes, nearest, self.degree)
                links[nodes, : selected.shape[1]] = selected
                self._link_back(
                    links,
                    np.repeat(nodes, (selected >= 0).sum(axis=1)),
                    selected[selected >= 0],
                )

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, up to one row's width per pass, and prune rows that overflow."""
        order = np.argsort(targets, kind="stable")
        width = links.shape[1]
        sources, (nodes, counts) = sources[order], np.unique(
            targets, return_counts=True
        )
        starts = lengths_to_offsets(counts)[:-1]
        while len(nodes):
            chunk_sizes = np.minimum(counts, width)
            incoming = np.full((len(nodes), chunk_sizes.max()), -1)
            incoming[np.arange(chunk_sizes.max()) < chunk_sizes[:, None]] = sources[
                concat_ranges(starts, chunk_sizes)
            ]
            merged = -np.sort(-np.hstack([links[nodes], incoming]))
            overflows = merged[:, width] >= 0
            links[nodes] = merged[:, :width]
            links[nodes[overflows]] = self._choose(
                nodes[overflows], merged[overflows], width
            )
            nodes, starts, counts = (
                values[counts > width]
                for values in (nodes, starts + width, counts - width)
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to the node than to any already selected neighbour."""
        scores = (self.vectors[candidates] @ self.vectors[nodes][:, :, None])[..., 0]
        order = np.argsort(np.where(candidates < 0, np.inf, -scores))
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        is_diverse = candidates >= 0
        dominates = vectors @ vectors.swapaxes(1, 2).copy() > scores[:, None, :]
        for rank in range(candidates.shape[1] - 1):
            is_diverse[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_diverse[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_diverse, kind="stable")[:, :limit], 1
        )

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run best-first search: each query expands the best unexpanded node in its beam until none remain."""
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        frontier = entry_points
        # Each query has one flag for the empty slot (-1), followed by one per node.
        stride = len(links) + 1
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[::stride] = False
        while len(active):
            flag_indices = (frontier + (active * stride + 1)[:, None]).ravel()
            new_indices = np.flatnonzero(unvisited[flag_indices])
            unvisited[flag_indices[new_indices]] = False
            nodes = frontier.ravel()[new_indices]
            query_indices = active[new_indices // frontier.shape[1]]
            scores = np.einsum(
                "ij,ij->i",
                self.vectors.take(nodes, axis=0),
                queries.take(query_indices, axis=0),
            )
            new_entries = np.full(frontier.shape, _EMPTY_SLOT)
            new_entries.ravel()[new_indices] = _beam_entries(scores, nodes)
            merged = np.sort(np.hstack([beams[active], new_entries]))[:, :width]
            beams[active] = merged

            positions = (merged & 1).argmin(axis=1)
            best = beams[active, positions]
            beams[active, positions] |= 1
            active = active[best & 1 == 0]
            best = best[best & 1 == 0]
            frontier = links[(best & 0xFFFFFFFF) >> 1]
        return np.where(beams == _EMPTY_SLOT, -1, (beams & 0xFFFFFFFF) >> 1)


def _beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32).astype(np.int64)
    # Flip the magnitude bits of negative floats so that integer order matches float order.
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes.astype(np.int64) << 1
