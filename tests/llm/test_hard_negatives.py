import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwright.llm.hard_negatives import (
    TILE_ANCHORS,
    Mining,
    mine_hard_negatives,
    mine_from_summaries,
    summarise_embeddings,
)
from panelwright.llm.segment_bounds import SegmentSummaries, score_candidate_pairs
from tests.llm.texts import collect_row_counts, read_table_rows

COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


@pytest.fixture
def make_vectors(spark):
    def _make_vectors(rows):
        schema = pa.schema(
            [
                ("vec_id", pa.int64()),
                ("label", pa.int32()),
                ("embedding", pa.list_(pa.float64())),
            ]
        )
        df = spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )
        return df.repartition(3).withColumns(
            {name: F.lit("theirs") for name in ("band", "score", *COLUMNS)}
        )

    return _make_vectors


def brute_force_triplets(rows, anchors, mining=Mining()):
    def quantise_valid_rows(raw_rows):
        valid_rows = (
            row
            for row in raw_rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[2])
        )
        return {
            (vec_id, label, tuple(math.floor(mining.scale * x) for x in vector))
            for vec_id, label, vector in valid_rows
        }

    triplets, rows = Counter(), quantise_valid_rows(rows)
    for anchor_id, label, vector in quantise_valid_rows(anchors):
        scored = {
            (
                sum(x * y for x, y in zip(vector, candidate_vector)),
                vec_id,
                candidate_label == label,
            )
            for vec_id, candidate_label, candidate_vector in rows
        }
        ranked = sorted(
            (hit for hit in scored if abs(hit[0]) < 2**63),
            key=lambda hit: (-hit[0], hit[1]),
        )
        for positive_score, positive_id in [
            (score, vec_id)
            for score, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ][: mining.positives]:
            lower_bound, upper_bound = (
                mining.min_percent * positive_score,
                mining.max_percent * positive_score,
            )
            hard_negatives = [
                (score, vec_id)
                for score, vec_id, same_label in ranked
                if not same_label and lower_bound <= 100 * score <= upper_bound
            ]
            for rank, (negative_score, negative_id) in enumerate(
                hard_negatives[: mining.negatives], start=1
            ):
                triplets[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


def test_triplets_match_brute_force_on_sample_data(spark, data_dir):
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "label", "embedding")
    result_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )
    assert result_df.columns == COLUMNS
    assert (
        collect_row_counts(result_df, *COLUMNS)
        == brute_force_triplets(rows, [row for row in rows if row[0] % 20 == 0])
        != Counter()
    )


@pytest.mark.parametrize(
    "mining", [Mining(scale=1), Mining(2, 3, 0, 100, scale=1, block_components=2500)]
)
def test_handles_ties_and_skewed_data_across_tiles_and_blocks(make_vectors, mining):
    rng = random.Random(4)
    vectors = (
        [rng.randint(-2, 3) for _ in range(7)] if n % 3 else [1] * 7 for n in range(600)
    )
    rows = [(n, rng.choice([0, 0, 1, 2]), vector) for n, vector in enumerate(vectors)]
    anchors = rows[: TILE_ANCHORS + 30]
    result_df = mine_hard_negatives(make_vectors(rows), make_vectors(anchors), mining)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_triplets(
        rows, anchors, mining
    )


def test_negative_score_range_is_inclusive(make_vectors):
    rows = [
        (0, 0, [1]),
        (1, 0, [10]),
        (2, 0, [-10]),
        *((10 + x, 1, [x]) for x in (-5, 2, 3, 9, 10)),
    ]
    result_df = mine_hard_negatives(
        make_vectors(rows), make_vectors(rows[:1]), Mining(scale=1)
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        [(0, 1, 1, 19, 10, 9), (0, 1, 2, 13, 10, 3)]
    )


def test_handles_edge_case_rows_and_scores_beyond_double_precision(make_vectors):
    rows = [
        *[(1, 0, [1.0, 1.0, 0.5]), (2, 0, [1.0, 0.9, 0.5]), (3, 1, [0.5, 0.5, 0.5])]
        * 2,
        (3, 1, [0.6, 0.5, 0.5]),
        (4, 1, [1.0]),
        (5, 1, [0.5, 0.5, 0.5, 9.0, 9.0]),
        (6, 2, []),
        (7, 2, [0.0, 0.0, 0.0]),
        (8, 3, [9e6 + 0.01, 0.004, 0.0]),
        (9, 3, [8e6 + 0.02, 0.004, 0.0]),
        (10, 4, [5e6 + 0.03, 0.004, 0.0]),
        (11, 3, [1e200, -1e200, 1.0]),
        *(
            (12, 1, [0.5, 0.5, invalid_value])
            for invalid_value in (None, math.nan, math.inf)
        ),
        (None, 1, [0.5, 0.5, 0.5]),
        (13, None, [0.5, 0.5, 0.5]),
        (14, 1, None),
    ]
    expected = brute_force_triplets(rows, rows)
    assert any(score > 2**53 for *_, score in expected)
    assert (
        collect_row_counts(
            mine_hard_negatives(make_vectors(rows), make_vectors(rows)), *COLUMNS
        )
        == expected
    )


def test_segment_means_and_deviations_are_independent_of_other_rows(make_vectors):
    embeddings_df = make_vectors(
        [(1, 0, [1.0, 3.0, -2.0, -2.0, 8.9]), (2, 0, [5.0] * 40), (3, 0, [math.nan])]
    ).coalesce(1)
    summaries = {
        row.vec_id: row
        for row in summarise_embeddings(embeddings_df, scale=1).collect()
    }
    assert summaries.keys() == {1, 2} and summaries[1].vector == [1, 3, -2, -2, 8]
    assert (summaries[1].means_2, summaries[1].deviations_2) == ([2, -2, 4], [1, 0, 4])
    assert (summaries[1].means_8, summaries[1].deviations_8) == ([1], [math.sqrt(9.25)])
    assert summaries[2].means_32 == [5, 1.25]


def test_saved_summaries_support_appends_and_are_used_for_pruning(
    spark, make_vectors, tmp_path
):
    rng = random.Random(6)
    summaries_path = str(tmp_path / "summaries")
    mining = Mining(scale=1)
    rows = [
        (n, n % 3, [rng.randint(-2, 5) for _ in range(rng.choice([3, 37, 150]))])
        for n in range(120)
    ]
    for batch in (rows[:70], rows[70:]):
        summarise_embeddings(make_vectors(batch), scale=1).write.parquet(
            summaries_path, mode="append"
        )
    summaries_df = spark.read.parquet(summaries_path)
    anchors_df = summaries_df.filter("size(vector) = 37")
    expected = brute_force_triplets(
        rows, [row for row in rows if len(row[2]) == 37], mining
    )
    assert (
        collect_row_counts(
            mine_from_summaries(summaries_df, anchors_df, mining), *COLUMNS
        )
        == expected
        != Counter()
    )
    # Deliberately corrupt the summaries so that they bound every score to zero.
    zeroed_df = summaries_df.withColumns(
        {
            name: F.expr(f"transform({name}, x -> 0D)")
            for name in ("means_2", "deviations_2")
        }
    )
    assert (
        collect_row_counts(mine_from_summaries(zeroed_df, anchors_df, mining), *COLUMNS)
        < expected
    )


def test_empty_inputs_return_no_rows(make_vectors):
    non_empty_df = make_vectors([(1, 0, [1.0])])
    empty_df = make_vectors([])
    assert (
        mine_hard_negatives(non_empty_df, empty_df).count()
        == mine_hard_negatives(empty_df, non_empty_df).count()
        == 0
    )


@pytest.mark.parametrize("share_allowed", [1, 0.01])
def test_bounds_tighten_by_level_and_prune_most_pairs(share_allowed):
    rng = np.random.default_rng(2)
    vectors = np.floor(
        rng.normal(0, 30, (20, 61))[rng.integers(20, size=1000)]
        + rng.normal(0, 5, (1000, 61))
    )
    queries = SegmentSummaries(vectors[:100])
    candidates = SegmentSummaries(vectors)
    exact_scores = vectors[:100] @ vectors.T
    levels = [
        [
            query_stats @ candidate_stats.T
            for query_stats, candidate_stats in zip(*level)
        ]
        for level in zip(queries.levels, candidates.levels)
    ]
    assert all(
        (abs(exact_scores - estimate) <= error_bound).all()
        for estimate, error_bound in levels
    )
    assert (
        len(levels) == 3
        and levels[0][1].mean() > levels[1][1].mean() > levels[2][1].mean()
    )

    allowed_mask = rng.random(exact_scores.shape) < share_allowed
    min_scores = np.sort(exact_scores)[:, -30]
    max_scores = exact_scores.max(axis=1)
    query_indices, candidate_indices, scores = score_candidate_pairs(
        queries, candidates, allowed_mask, min_scores, max_scores
    )
    assert (scores == exact_scores[query_indices, candidate_indices]).all() and len(
        scores
    ) < 0.15 * allowed_mask.sum()
    assert (
        set(zip(query_indices, candidate_indices))
        >= set(zip(*np.nonzero(allowed_mask & (exact_scores >= min_scores[:, None]))))
        != set()
    )
