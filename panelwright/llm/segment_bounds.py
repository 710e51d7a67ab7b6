"""Exact top-k inner product search within score bands, using bounds to prune most pairs before scoring.

Each segment of ``n`` components is summarised by its mean and standard deviation. By the Cauchy-Schwarz inequality,
the contribution of two segments to an inner product lies within ``n * (mean_x * mean_y +/- std_x * std_y)`` (Hwang,
Han and Ahn 2012). Shorter segments give tighter bounds, so pairs are filtered from the coarsest level to the finest,
and only those that pass every level are scored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Segment length at each level, from coarse to fine.
SEGMENT_LENGTHS = (128, 32, 8, 2)
LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1

# Bounds are widened by this fraction of the product of the vector norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
# Dense matrix multiplication is faster than per-pair bounds until the fraction of candidate pairs drops to this value.
_SPARSE_DENSITY_THRESHOLD = 0.02
_PAIR_BATCH_SIZE = 1024


def summarise_segments(vectors: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each row's segment means and standard deviations by segment length, zero-padding the last segment."""
    summaries = {}
    for length in SEGMENT_LENGTHS:
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
        segments = padded.reshape(len(padded), padded.shape[1] // length, length)
        summaries[length] = segments.mean(axis=2), segments.std(axis=2)
    return summaries


class SegmentSummaries:
    """Integer vectors, stored as rows of a float64 matrix, and their segment summaries, coarsest level first.

    Summaries are computed unless ``precomputed`` is given, and are scaled by the square root of the segment length so
    that bounds reduce to dot products. If the other side's vectors have fewer dimensions, pass that number as
    ``max_dims``, since the remaining components would only be multiplied by zero.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        precomputed: Mapping[int, tuple[np.ndarray, np.ndarray]] | None = None,
        max_dims: int | None = None,
    ) -> None:
        self.vectors = vectors[:, :max_dims]
        self.norms = np.linalg.norm(vectors, axis=1)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for length, summary in (precomputed or summarise_segments(vectors)).items():
            if (num_segments := -(-self.vectors.shape[1] // length)) > 1:
                means, stds = (
                    stat[:, :num_segments] * np.sqrt(length) for stat in summary
                )
                self.levels.append(
                    (
                        means,
                        np.column_stack([stds, self.norms * np.sqrt(_BOUND_TOLERANCE)]),
                    )
                )


def score_candidate_pairs(
    queries: SegmentSummaries,
    rows: SegmentSummaries,
    mask: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact score of every pair in ``mask`` that the bounds cannot prune.

    The result includes all such pairs that score between their query's entries in ``min_scores`` and ``max_scores``,
    inclusive. Both limits must fit in 64 bits.
    """
    levels = list(zip(queries.levels, rows.levels))
    while levels and np.count_nonzero(mask) > _SPARSE_DENSITY_THRESHOLD * mask.size:
        centre, radius = (left @ right.T for left, right in zip(*levels.pop(0)))
        mask = mask & _bounds_overlap_band(
            centre, radius, min_scores[:, None], max_scores[:, None]
        )
    query_idx, row_idx = np.nonzero(mask)
    for level in levels:
        centre, radius = (
            _compute_pair_dot_products(left, right, query_idx, row_idx)
            for left, right in zip(*level)
        )
        is_candidate = _bounds_overlap_band(
            centre, radius, min_scores[query_idx], max_scores[query_idx]
        )
        query_idx, row_idx = query_idx[is_candidate], row_idx[is_candidate]

    # For most pairs, every partial sum is exact in float64. The rest fall back to arbitrary-precision Python integers.
    is_exact = queries.norms[query_idx] * rows.norms[row_idx] < 2**52
    scores = np.where(
        is_exact,
        _compute_pair_dot_products(queries.vectors, rows.vectors, query_idx, row_idx),
        0,
    ).astype(np.int64)
    for pair_idx in np.flatnonzero(~is_exact):
        score = sum(
            int(x) * int(y)
            for x, y in zip(
                queries.vectors[query_idx[pair_idx]], rows.vectors[row_idx[pair_idx]]
            )
        )
        if LOWEST_SCORE <= score <= HIGHEST_SCORE:
            scores[pair_idx], is_exact[pair_idx] = score, True
    return query_idx[is_exact], row_idx[is_exact], scores[is_exact]


@dataclass
class TopKTracker:
    """Track the top ``places`` hits in each score band. ``lowest`` and ``highest`` have one row per query.

    Once a band is full, its ``lowest`` threshold rises to the k-th best score, so pruning tightens as the search runs.
    ``hits`` has three rows: band index (flattened across queries), score and id. Its columns are sorted by band,
    descending score and ascending id.
    """

    lowest: np.ndarray
    highest: np.ndarray
    places: int

    def __post_init__(self) -> None:
        self.lowest = self.lowest.copy()
        self.hits = np.zeros((3, 0), np.int64)

    def offer(
        self,
        queries: SegmentSummaries,
        rows: SegmentSummaries,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        min_scores = self.lowest.min(axis=1)
        max_scores = self.highest.max(axis=1)
        query_idx, row_idx, scores = score_candidate_pairs(
            queries, rows, mask, min_scores, max_scores
        )
        candidates = np.flatnonzero(scores >= min_scores[query_idx])
        query_idx = query_idx[candidates]
        row_idx = row_idx[candidates]
        scores = scores[candidates]
        pair_idx, band_idx = np.nonzero(
            (scores[:, None] >= self.lowest[query_idx])
            & (scores[:, None] <= self.highest[query_idx])
        )
        hits = np.hstack(
            [
                self.hits,
                [
                    query_idx[pair_idx] * self.lowest.shape[1] + band_idx,
                    scores[pair_idx],
                    ids[row_idx[pair_idx]],
                ],
            ]
        )
        hits = hits[:, np.lexsort((hits[2], -hits[1], hits[0]))]
        hits = hits[:, np.diff(hits, prepend=-1).any(axis=0)]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        full_bands, kth_scores, _ = hits[:, ranks == self.places - 1]
        self.lowest.flat[full_bands] = kth_scores
        self.hits = hits[:, ranks < self.places]


def _bounds_overlap_band(
    centre: np.ndarray,
    radius: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> np.ndarray:
    """Return whether the bounds overlap the score band. Bounds that overflowed never prune a pair."""
    return ~(
        (centre + radius < min_scores.astype(float))
        | (centre - radius > max_scores.astype(float))
    )


def _compute_pair_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs, in batches small enough to fit in the CPU cache."""
    products = np.empty(len(left_idx))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return products
