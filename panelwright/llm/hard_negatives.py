"""Hard negative mining for contrastive training: builds (anchor, positive, negative) triplets from labelled embeddings.

The search is exact. Each vector is stored once with its per-segment means and deviations. Anchors are broadcast in
bounded-size blocks, and the stored table is scanned in place twice per block: first for positives, then for negatives
within the score bands derived from them. Each task uses the summaries to prune exact scoring and emits only its local
top-k. Only anchor vectors are ever shuffled, so very frequent labels or vectors do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelwright.functions.frames import union_all
from panelwright.functions.joins import CountedCheckpoint
from panelwright.llm.batches import lengths_to_offsets
from panelwright.llm.segment_bounds import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    SEGMENT_LENGTHS,
    TopKTracker,
    SegmentSummaries,
    summarise_segments,
)
from panelwright.session import checkpoint_to_parquet, checkpoint_reliably

# Number of anchors and candidate rows that a task compares at a time.
TILE_ANCHORS, TILE_ROWS = 256, 1024

# Per-anchor block overhead for the id, label and score bands, measured in vector components.
_ANCHOR_OVERHEAD = 16
_SUMMARY_COLUMNS = {
    length: (f"means_{length}", f"deviations_{length}") for length in SEGMENT_LENGTHS
}
_HIT_SCHEMA = "band bigint, anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Mining:
    """Mining configuration. Scores are inner products of vectors quantised as ``floor(scale * x)``.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: easier ones give no
    training signal, and harder ones are probably mislabelled. Each anchor block holds about ``block_components``
    components in total.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    block_components: int = 2_000_000

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.block_components) < 1:
            raise ValueError(
                "Positives, negatives and the size of a block must be at least 1."
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must rise, and lie from 0 to 100.")


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, config: Mining = Mining()
) -> DataFrame:
    """Return the top negatives in ``embeddings``, with their ``rank``, for each (anchor, positive) pair.

    Both inputs need integer ``vec_id`` and ``label`` columns and an ``embedding`` column; other columns are ignored.
    Positives are the top-scoring rows with the anchor's label and a different id. Rows are ranked by descending
    score, then by ascending id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Short or empty vectors
    are zero-padded. Anchors are deduplicated, as are matches with the same id and score. Pairs whose score overflows
    64 bits are skipped. A positive that scores below zero has no negatives, and an empty input produces no rows.
    """
    summaries_df = checkpoint_to_parquet(summarise_embeddings(embeddings, config.scale))
    return mine_from_summaries(
        summaries_df, summarise_embeddings(anchors, config.scale), config
    )


def summarise_embeddings(embeddings: DataFrame, scale: int = Mining.scale) -> DataFrame:
    """Return the ``vec_id``, ``label``, quantised ``vector`` and segment summaries of each valid row.

    Summaries for segment length 8 are in ``means_8`` and ``deviations_8``, and so on. They are computed independently
    per row, so a saved table can be appended to and searched repeatedly with :func:`mine_from_summaries`.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_into_tiles(batches):
            rows = _filter_finite_rows(rows, scale)
            sizes = pc.list_value_length(rows["embedding"]).to_numpy()
            vectors = _to_padded_matrix(np.floor(_scale_embeddings(rows, scale)), sizes)
            columns = {
                "vec_id": rows["vec_id"],
                "label": rows["label"],
                "vector": _to_list_array(vectors, sizes),
            }
            with np.errstate(over="ignore", invalid="ignore"):
                for length, stats in summarise_segments(vectors).items():
                    columns |= zip(
                        _SUMMARY_COLUMNS[length],
                        (_to_list_array(stat, -(-sizes // length)) for stat in stats),
                    )
            yield pa.record_batch(columns)

    summary_schema = ", ".join(
        f"{name} array<double>" for names in _SUMMARY_COLUMNS.values() for name in names
    )
    non_null_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"
    ).dropna()
    return non_null_df.mapInArrow(
        summarise_partition,
        f"vec_id bigint, label bigint, vector array<double>, {summary_schema}",
    )


def mine_from_summaries(
    rows: DataFrame, anchors: DataFrame, config: Mining = Mining()
) -> DataFrame:
    """Like :func:`mine_hard_negatives`, for inputs prepared by :func:`summarise_embeddings` with the same scale."""
    components_expr = f"coalesce(sum(size(vector) + {_ANCHOR_OVERHEAD}), 0)"
    checkpoint = CountedCheckpoint(
        anchors.select("vec_id", "label", "vector").distinct(),
        components=components_expr,
    )
    num_blocks = max(
        math.ceil(checkpoint.counts["components"] / config.block_components), 1
    )

    def mine_block(block_id: int) -> DataFrame:
        block = checkpoint.rows.filter(
            f"pmod(xxhash64(vec_id, label, vector), {num_blocks}) = {block_id}"
        ).toArrow()
        with _search_top_k(
            rows, block, _build_unbounded_bands(len(block)), True, config.positives
        ) as positives:
            bands = _build_score_bands(len(block), positives.toArrow(), config)
        output_exprs = (
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        with _search_top_k(rows, block, bands, False, config.negatives) as negatives:
            return checkpoint_reliably(
                negatives.selectExpr("anchor_id", "positive_id", "rank", *output_exprs)
            )

    return union_all(map(mine_block, range(num_blocks)))


@dataclass(frozen=True)
class _ScoreBands:
    """Score ranges to search and the positive that each range belongs to, with one row per anchor."""

    lowest: np.ndarray
    highest: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray


def _build_unbounded_bands(num_anchors: int) -> _ScoreBands:
    return _ScoreBands(
        *(
            np.full((num_anchors, 1), value)
            for value in (LOWEST_SCORE, HIGHEST_SCORE, 0, 0)
        )
    )


def _build_score_bands(
    num_anchors: int, positives: pa.Table, config: Mining
) -> _ScoreBands:
    """Build one score band per positive. If an anchor has too few positives, its unused bands match no score."""
    bands = _ScoreBands(
        *(
            np.full((num_anchors, config.positives), value)
            for value in (HIGHEST_SCORE, LOWEST_SCORE, 0, 0)
        )
    )
    idx = positives["band"].to_numpy(), positives["rank"].to_numpy() - 1
    scores = positives["score"].to_numpy().astype(object)
    bands.lowest[idx], bands.highest[idx] = (
        -(-scores * config.min_percent // 100),
        scores * config.max_percent // 100,
    )
    bands.positive_ids[idx], bands.positive_scores[idx] = (
        positives["vec_id"].to_numpy(),
        scores,
    )
    return bands


@contextmanager
def _search_top_k(
    rows: DataFrame, block: pa.Table, bands: _ScoreBands, same_label: bool, places: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the top ``places`` rows, with their ``rank``, in each ``band`` of each anchor in the block.

    Materialise the result inside the context. The broadcast is destroyed on exit so that broadcasts do not accumulate
    across blocks.
    """
    # Broadcast the bands as plain arrays so that workers without this package can deserialise them.
    broadcast = rows.sparkSession.sparkContext.broadcast((block, vars(bands)))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = broadcast.value[0]
        score_bands = _ScoreBands(**broadcast.value[1])
        offsets = range(0, len(anchors), TILE_ANCHORS)
        tiles = [
            _EmbeddingTile(anchors.slice(offset, TILE_ANCHORS)) for offset in offsets
        ]
        spans = (slice(offset, offset + TILE_ANCHORS) for offset in offsets)
        trackers = [
            TopKTracker(score_bands.lowest[span], score_bands.highest[span], places)
            for span in spans
        ]
        for candidates in map(_EmbeddingTile, _split_into_tiles(batches)):
            for tile, tracker in zip(tiles, trackers):
                tile.meet(candidates, tracker, same_label)
        bands_per_anchor = score_bands.lowest.shape[1]
        for offset, tile, tracker in zip(offsets, tiles, trackers):
            local_band, scores, ids = tracker.hits
            band = offset * bands_per_anchor + local_band
            positive_columns = (
                score_bands.positive_ids.flat[band],
                score_bands.positive_scores.flat[band],
            )
            columns = (
                band,
                tile.ids[local_band // bands_per_anchor],
                *positive_columns,
                ids,
                scores,
            )
            yield pa.record_batch(
                list(columns), [field.split()[0] for field in _HIT_SCHEMA.split(",")]
            )

    # Spark applies the rank limit before and after the shuffle. Duplicates share a rank and are dropped afterwards.
    rank_expr = (
        "dense_rank() OVER (PARTITION BY band ORDER BY score DESC, vec_id) AS rank"
    )
    ranked_df = rows.mapInArrow(search_partition, _HIT_SCHEMA).selectExpr(
        "*", rank_expr
    )
    try:
        yield ranked_df.filter(f"rank <= {places:d}").distinct()
    finally:
        broadcast.destroy()


class _EmbeddingTile:
    """Ids, labels, vectors and summaries for a tile of rows. Anchors omit summaries to keep their broadcast small."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        def column_to_matrix(name: str) -> np.ndarray:
            values = pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)
            return _to_padded_matrix(
                values, pc.list_value_length(rows[name]).to_numpy()
            )

        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self._stored = {
            length: (column_to_matrix(means_col), column_to_matrix(deviations_col))
            for length, (means_col, deviations_col) in _SUMMARY_COLUMNS.items()
            if means_col in rows.column_names
        }
        with np.errstate(over="ignore", invalid="ignore"):
            self._summaries = SegmentSummaries(column_to_matrix("vector"), self._stored)

    def meet(
        self, candidates: _EmbeddingTile, tracker: TopKTracker, same_label: bool
    ) -> None:
        labels_match = self.labels[:, None] == candidates.labels
        allowed = (
            labels_match & (self.ids[:, None] != candidates.ids)
            if same_label
            else ~labels_match
        )
        width = min(tile._summaries.vectors.shape[1] for tile in (self, candidates))
        with np.errstate(over="ignore", invalid="ignore"):
            tracker.offer(
                self._cut_to(width), candidates._cut_to(width), candidates.ids, allowed
            )

    def _cut_to(self, width: int) -> SegmentSummaries:
        """Truncate to ``width``. Components past the other tile's longest vector would only be multiplied by zero."""
        vectors = self._summaries.vectors
        return (
            self._summaries
            if width == vectors.shape[1]
            else SegmentSummaries(vectors, self._stored, width)
        )


def _split_into_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, TILE_ROWS)
        for batch in batches
        for offset in range(0, len(batch), TILE_ROWS)
    )


def _to_padded_matrix(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Convert flattened lists of the given sizes to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _to_list_array(matrix: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = pa.array(lengths_to_offsets(sizes), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < sizes[:, None]]
    )


def _scale_embeddings(rows: pa.RecordBatch, scale: int) -> np.ndarray:
    components = pc.list_flatten(rows["embedding"]).cast(pa.float64())
    return pc.multiply(components, float(scale)).to_numpy(zero_copy_only=False)


def _filter_finite_rows(rows: pa.RecordBatch, scale: int) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["embedding"]).to_numpy()
    )
    is_finite = np.ones(len(rows), bool)
    is_finite[row_indices[~np.isfinite(_scale_embeddings(rows, scale))]] = False
    return rows.filter(pa.array(is_finite))
