"""Cover trees over blocks of integer vectors, with dual-tree traversal for maximum inner product search.

See Beygelzimer, Kakade and Langford (ICML 2006) for the tree, and Curtin and Ram, "Dual-tree fast exact max-kernel
search" (2014), for the traversal. Small subtrees are kept as leaves so points can be scored by matrix multiplication.
"""

import io
from typing import NamedTuple

import numpy as np

from ledgerlight.llm.arrays import concat_ranges

LEAF_POINTS = 64
NO_SCORE = np.iinfo(np.int64).min

_SCALE_BASE = 1.3
_MATMUL_BLOCK_POINTS = 1024
# Bounds are padded by this fraction of the squared norms, which far exceeds their floating-point error.
_EPSILON = 1e-6


class BoundingBalls(NamedTuple):
    """Bounding balls of nodes: each node's points lie within ``radius`` of ``centre`` and ``norm`` of the origin."""

    centre: np.ndarray
    radius: np.ndarray
    norm: np.ndarray


def inner_product_upper_bound(
    queries: BoundingBalls, data: BoundingBalls
) -> np.ndarray:
    """Return an upper bound on the inner product of any point in a query node with any point in a data node."""
    centre_dot = np.vecdot(queries.centre, data.centre)
    query_sq_norm = np.vecdot(queries.centre, queries.centre)
    data_sq_norm = np.vecdot(data.centre, data.centre)
    ball_bound = (
        centre_dot
        + queries.radius * (np.sqrt(data_sq_norm) + data.radius)
        + data.radius * np.sqrt(query_sq_norm)
    )
    min_distance = (
        np.sqrt(np.maximum(query_sq_norm + data_sq_norm - 2 * centre_dot, 0))
        - queries.radius
        - data.radius
    )
    sq_norm_sum = queries.norm**2 + data.norm**2
    return (
        np.minimum(ball_bound, (sq_norm_sum - np.maximum(min_distance, 0) ** 2) / 2)
        + _EPSILON * sq_norm_sum
    )


class CoverTree(NamedTuple):
    """Array-backed cover tree rooted at node 0.

    Node ``n`` holds ``size[n]`` points starting at ``start[n]``, the first of which is its centre. Its children form a
    net of its points at a smaller scale: each point lies within that scale of its child's centre, the centres are
    further apart than that scale, and the first child shares its parent's centre.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    radius: np.ndarray
    norm: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ) -> "CoverTree":
        """Build a cover tree. Requires at least one point."""
        order = np.arange(len(ids))
        float_points = points.astype(float)
        norms = np.linalg.norm(float_points, axis=1)
        spans, nodes = [(0, len(ids))], []
        for start, size in spans:
            members = order[start : start + size]
            centred_points = float_points[members] - float_points[members[0]]
            radius = np.linalg.norm(centred_points, axis=1).max()
            first_child = len(spans)
            if size > leaf_points and radius > 0:
                assignments = _build_greedy_net(centred_points, radius / _SCALE_BASE)
                members[:] = members[np.argsort(assignments, kind="stable")]
                sizes = np.bincount(assignments)
                spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
            nodes.append(
                (
                    start,
                    size,
                    first_child,
                    len(spans) - first_child,
                    radius,
                    norms[members].max(),
                )
            )
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        return cls(
            ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    def balls(self, nodes: np.ndarray | int) -> BoundingBalls:
        """Return the bounding balls of one or more nodes."""
        return BoundingBalls(
            self.points[self.start[nodes]].astype(float),
            self.radius[nodes],
            self.norm[nodes],
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree as consecutive NumPy arrays."""
        buffer = io.BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        """Deserialise a tree written by ``to_bytes``."""
        stream = io.BytesIO(content)
        return cls(*(np.load(stream) for _ in cls._fields))


def _build_greedy_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Return each point's centre index. The first unassigned point becomes a centre for all those within ``scale``."""
    assignments = np.empty(len(points), int)
    remaining = np.arange(len(points))
    sq_norms = np.vecdot(points, points)
    centre_index = 0
    while len(remaining):
        uncovered = (
            sq_norms[remaining]
            + sq_norms[remaining[0]]
            - 2 * (points[remaining] @ points[remaining[0]])
            > scale**2
        )
        assignments[remaining] = centre_index
        remaining = remaining[uncovered]
        centre_index = centre_index + 1
    return assignments


class DualTreeSearch:
    """Search for each query's top ``k`` data points among those scoring at least its floor.

    A floor is a known lower bound on the query's k-th best score. Floors rise during the search, and a node pair is
    pruned if its upper bound is below the lowest floor of its queries. ``scored`` counts the point pairs evaluated.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, floors: np.ndarray):
        self._queries = queries
        self._data = data
        self._k = k
        self.floors, self.scored = floors.copy(), 0
        self._found = [np.empty((3, 0), np.int64)]
        # Doubles multiply much faster than integers, and are exact as long as every sum stays below 2 ** 53.
        self._exact_type = float if queries.norm[0] * data.norm[0] < 2**52 else np.int64
        self._descend(0, np.zeros(1, int))

    def matches(self) -> np.ndarray:
        """Return an array with three rows: query id, data id and score. Ties at rank k go to the smaller data id."""
        candidates = np.hstack(self._found)
        candidates = candidates[:, candidates[2] >= self.floors[candidates[0]]]
        rows, ids, scores = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < self._k
        return np.stack((self._queries.ids[rows], ids, scores))[:, in_top_k]

    def _rows(self, node: int) -> slice:
        return slice(
            self._queries.start[node],
            self._queries.start[node] + self._queries.size[node],
        )

    def _descend(self, node: int, frontier: np.ndarray) -> None:
        """Expand the data nodes with a larger radius than the query node, then recurse into the query node."""
        queries, data = self._queries, self._data
        ball = queries.balls(node)
        min_floor = self.floors[self._rows(node)].min()
        candidates, candidate_bounds = [], []
        while len(frontier):
            bounds = inner_product_upper_bound(ball, data.balls(frontier))
            frontier = frontier[bounds >= min_floor]
            bounds = bounds[bounds >= min_floor]
            expand = (data.children[frontier] > 0) & (
                (data.radius[frontier] > ball.radius) | (queries.children[node] == 0)
            )
            candidates.append(frontier[~expand])
            candidate_bounds.append(bounds[~expand])
            frontier = concat_ranges(
                data.first_child[frontier[expand]], data.children[frontier[expand]]
            )
        if not len(frontier := np.concatenate(candidates)):
            return
        if not queries.children[node]:
            self._score(self._rows(node), frontier, np.concatenate(candidate_bounds))
        for child in range(queries.children[node]):
            self._descend(queries.first_child[node] + child, frontier)

    def _score(self, rows: slice, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score a query leaf against data leaves in descending order of upper bound, until the rest can be pruned."""
        data = self._data
        floors = self.floors[rows]
        points = self._queries.points[rows].astype(self._exact_type)
        top_scores = np.full((len(points), self._k), NO_SCORE)
        order = np.argsort(-bounds)
        block_ids = np.cumsum(data.size[leaves[order]]) // _MATMUL_BLOCK_POINTS
        for block in np.split(order, np.flatnonzero(np.diff(block_ids)) + 1):
            if not len(
                candidate_leaves := leaves[block[bounds[block] >= floors.min()]]
            ):
                return
            data_indices = concat_ranges(
                data.start[candidate_leaves], data.size[candidate_leaves]
            )
            scores = (
                points @ data.points[data_indices].astype(self._exact_type).T
            ).astype(np.int64)
            top_scores = np.partition(
                np.hstack((top_scores, scores)), -self._k, axis=1
            )[:, -self._k :]
            np.maximum(floors, top_scores[:, 0], out=floors)
            row, column = np.nonzero(scores >= floors[:, None])
            self._found.append(
                np.stack(
                    (
                        rows.start + row,
                        data.ids[data_indices[column]],
                        scores[row, column],
                    )
                )
            )
            self.scored += scores.size
