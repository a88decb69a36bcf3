"""In-memory coarse quantizer for a vector index: balanced cluster centroids and a graph for searching them."""

import numpy as np

_BISECTION_ROUNDS = 6
_REFINING_ROUNDS = 3
_NUM_NEIGHBOURS = 24
_NUM_ENTRY_POINTS = 32
# Maximum number of elements in any intermediate array.
MAX_BLOCK_ELEMENTS = 2**21


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows of `left` and `right`. Fast, but imprecise for large norms."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def split_row_blocks(n_rows: int, elements_per_row: int) -> list[slice]:
    """Split rows into contiguous blocks whose intermediate arrays fit within `MAX_BLOCK_ELEMENTS`."""
    block_size = max(MAX_BLOCK_ELEMENTS // max(elements_per_row, 1), 1)
    return [slice(start, start + block_size) for start in range(0, n_rows, block_size)]


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to `n_clusters` distinct centroids that partition `sample` into roughly equal clusters.

    Centroids that are adjacent in the result are also close in vector space.
    """
    centroids = np.array(
        _bisect(sample, min(n_clusters, len(sample)), np.random.default_rng(seed))
    )
    for _ in range(_REFINING_ROUNDS):
        blocks = split_row_blocks(len(sample), len(centroids))
        assignments = np.concatenate(
            [
                squared_distances(sample[block], centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        # Include the previous centroid in the mean so that an empty cluster keeps its centroid.
        np.add.at(centroids, assignments, sample)
        centroids /= np.bincount(assignments, minlength=len(centroids))[:, None] + 1
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def _bisect(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run balanced bisecting k-means, sizing each side of a split in proportion to its target cluster count."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_BISECTION_ROUNDS):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, n_clusters // 2, rng) + _bisect(
        right, n_clusters - n_clusters // 2, rng
    )


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ... to keep paths short."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n_centroids = len(centroids)
        degree = min(_NUM_NEIGHBOURS + 1, n_centroids)
        neighbour_links = [
            np.argpartition(
                squared_distances(centroids[block], centroids), degree - 1, axis=1
            )[:, :degree].copy()
            for block in split_row_blocks(n_centroids, n_centroids)
        ]
        skip_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        self._links = np.hstack([np.concatenate(neighbour_links), skip_links])
        self._entries = np.arange(0, n_centroids, -(-n_centroids // _NUM_ENTRY_POINTS))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `beam_width` approximate nearest centroids and their distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        nodes_per_step = -(-beam_width // 8)
        elements_per_row = max(
            nodes_per_step * self._links.shape[1] * vectors.shape[1],
            len(self.centroids),
        )
        results = [
            self._walk(vectors[block], beam_width, nodes_per_step)
            for block in split_row_blocks(len(vectors), elements_per_row)
        ]
        nodes, distances = map(np.concatenate, zip(*results, strict=True))
        return nodes, distances

    def _walk(
        self, vectors: np.ndarray, beam_width: int, nodes_per_step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search; each step expands every vector's `nodes_per_step` nearest unexpanded nodes."""
        rows = np.arange(len(vectors))[:, None]
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        nodes = np.zeros((len(vectors), beam_width), np.intp)
        distances, in_frontier = np.full(nodes.shape, np.inf), np.zeros(
            nodes.shape, bool
        )
        candidates = np.tile(self._entries, (len(vectors), 1))
        while True:
            candidates.sort(axis=1)
            is_new = ~visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            visited[rows, candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = np.linalg.norm(
                vectors[np.nonzero(is_new)[0]] - self.centroids[candidates[is_new]],
                axis=1,
            )

            top_indices = np.argsort(
                np.hstack([distances, new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            nodes, distances, in_frontier = (
                np.hstack(pair)[rows, top_indices]
                for pair in (
                    (nodes, candidates),
                    (distances, new_distances),
                    (in_frontier, is_new),
                )
            )
            if not in_frontier.any():
                return nodes, distances
            expand_indices = np.argsort(~in_frontier, axis=1, kind="stable")[
                :, :nodes_per_step
            ]
            in_frontier[rows, expand_indices] = False
            candidates = self._links[nodes[rows, expand_indices]].reshape(
                len(vectors), -1
            )
