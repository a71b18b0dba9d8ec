"""Per-shard graph construction with robust pruning, and beam search (Subramanya et al., 2019).

Search and pruning are vectorised over batches of points, so each step takes only a few array operations. A graph is
a matrix with one adjacency list per row, padded with -1.
"""

import numpy as np

_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 8
_ENTRY_POINTS = 64


def build(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct vectors and return it with entry points from which every node is reachable.

    Nodes are inserted in batches of increasing size. A greedy search finds candidate neighbours for each new node,
    pruning selects a diverse subset, and reverse edges are added subject to the same pruning.
    """
    points = _center_and_scale(vectors)
    sq_norms = np.einsum("ij,ij->i", points, points)
    # Add a dimension so that maximising the inner product minimises Euclidean distance.
    augmented_points = np.column_stack([points, -sq_norms / 2])
    augmented_queries = np.column_stack([points, np.ones_like(sq_norms)])
    order = np.random.default_rng(0).permutation(len(points))
    graph = np.full((len(points), max_degree), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = order[n_inserted : n_inserted + min(n_inserted, 2 * _SEARCH_BATCH_SIZE)]
        candidates = _batched_beam_search(
            augmented_points,
            graph,
            order[: min(n_inserted, _ENTRY_POINTS)],
            augmented_queries[nodes],
            beam_width,
        )
        graph[nodes] = robust_prune(points, nodes, candidates, max_degree, alpha)
        _add_reverse_edges(points, graph, nodes, alpha)
        n_inserted += len(nodes)
    # Inner products are largest at outliers, so also use the points with the largest norms as entry points.
    entry_points = np.union1d(
        order[:_ENTRY_POINTS], np.argsort(sq_norms)[-_ENTRY_POINTS:]
    )
    return graph, np.union1d(entry_points, _find_unreachable_nodes(graph, entry_points))


def search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` nodes by inner product, padded with -1."""
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    return _batched_beam_search(
        _center_and_scale(vectors), graph, entry_points, scaled_queries, beam_width
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to it than to the node.

    Unoccluded candidates (closer to the node than to any selected neighbour) take priority, so a cluster of
    near-duplicates cannot fill the whole adjacency list.
    """
    neighbours = np.full((len(nodes), max_degree), -1, np.int32)
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        batch_candidates = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        deltas = points[batch_candidates] - points[nodes[batch], None]
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        sq_dists = dot_products.diagonal(axis1=1, axis2=2).copy()
        remaining_dists = np.where(
            (batch_candidates >= 0) & (batch_candidates != nodes[batch, None]),
            sq_dists,
            np.inf,
        )
        unoccluded_dists = remaining_dists.copy()
        for slot in range(max_degree):
            nearest = unoccluded_dists.argmin(axis=1)
            nearest = np.where(
                np.isfinite(unoccluded_dists[rows, nearest]),
                nearest,
                remaining_dists.argmin(axis=1),
            )
            neighbours[batch, slot] = np.where(
                np.isfinite(remaining_dists[rows, nearest]),
                batch_candidates[rows, nearest],
                -1,
            )
            sq_dists_to_nearest = (
                sq_dists
                + sq_dists[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            remaining_dists[alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
            unoccluded_dists[sq_dists_to_nearest <= sq_dists] = np.inf
            remaining_dists[rows, nearest] = unoccluded_dists[rows, nearest] = np.inf
    return neighbours


def _center_and_scale(vectors: np.ndarray) -> np.ndarray:
    """Scale and centre vectors for single-precision arithmetic. Neither step affects rankings."""
    scaled = vectors / np.abs(vectors).max()
    return (scaled - np.median(scaled, axis=0)).astype(np.float32)


def _batched_beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    batches = np.split(
        queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _beam_search(
                points, graph, entry_points, batch, min(beam_width, len(points))
            )
            for batch in batches
        ]
    )


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    nodes = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    unexpanded = np.zeros(nodes.shape, bool)
    # The -1 padding indexes the extra column, which is always marked as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    n_to_expand = min(_EXPANDED_PER_STEP, beam_width)
    while len(active):
        candidates.sort(axis=1)
        is_new = ~visited[active[:, None], candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query_indices = active[is_new.nonzero()[0]]
        new_nodes = candidates[is_new]
        visited[query_indices, new_nodes] = True
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[is_new] = np.einsum(
            "ij,ij->i",
            points.take(new_nodes, axis=0),
            queries.take(query_indices, axis=0),
        )

        top_indices = np.argpartition(
            -np.hstack([scores[active], candidate_scores]), beam_width - 1, axis=1
        )[:, :beam_width]
        for state, new_values in (
            (nodes, np.where(is_new, candidates, -1)),
            (scores, candidate_scores),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_indices, axis=1
            )

        active = active[unexpanded[active].any(axis=1)]
        priority = np.where(unexpanded[active], -scores[active], np.inf)
        to_expand = (
            active[:, None],
            np.argpartition(priority, n_to_expand - 1, axis=1)[:, :n_to_expand],
        )
        candidates = np.where(
            unexpanded[to_expand][..., None], graph[nodes[to_expand]], -1
        ).reshape(-1, n_to_expand * graph.shape[1])
        unexpanded[to_expand] = False
    return nodes


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, alpha: float
) -> None:
    """Add the reverse of each new edge, up to ``max_degree`` per target per round, and re-prune each target."""
    max_degree = graph.shape[1]
    sources = np.repeat(nodes, max_degree)
    targets = graph[nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    sources, targets = sources[order], targets[order]
    rounds, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), max_degree
    )
    for round_index in np.unique(rounds):
        in_round = rounds == round_index
        unique_targets, rows = np.unique(targets[in_round], return_inverse=True)
        candidates = np.full(
            (len(unique_targets), slots[in_round].max() + 1), -1, np.int32
        )
        candidates[rows, slots[in_round]] = sources[in_round]
        graph[unique_targets] = robust_prune(
            points,
            unique_targets,
            np.hstack([graph[unique_targets], candidates]),
            max_degree,
            alpha,
        )


def _find_unreachable_nodes(graph: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(graph), bool)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(graph[frontier])
        frontier = neighbours[(neighbours >= 0) & ~visited[neighbours]]
    return np.flatnonzero(~visited)
