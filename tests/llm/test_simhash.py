import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from panelwright.llm import hamming, queries
from panelwright.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
        ),
        2,
    )


def pairwise_hamming_distances(values):
    unsigned = np.array(values, np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned)


def test_fingerprint_matches_reference_implementation():
    for text in [
        *(text for _, text in EDGE_CASE_ROWS),
        "A b",
        "É é\x1cx\x85y z w",
        "a b c d",
    ]:
        assert fingerprint(text or "") % 2**64 == plain_fingerprint(text)


def test_query_matches_brute_force_pairwise_comparison(spark, data_dir):
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    adjacency = pairwise_hamming_distances(fingerprints) <= 2
    components = np.array(doc_ids)
    previous = None
    while not np.array_equal(components, previous):
        previous = components
        components = np.where(adjacency, components, max(doc_ids)).min(axis=1)
    expected = Counter(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), components.tolist())
    )
    assert (
        collect_row_counts(
            queries.near_copies(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "distance, partitions, lane_rows",
    [(0, None, 1024), (2, None, 1024), (2, None, 2), (2, 2, 4), (3, 3, 8), (1, 5, 8)],
)
def test_finds_all_pairs_within_distance_in_dense_cluster(
    spark, distance, partitions, lane_rows
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(5)))
        for _ in range(1500)
    }
    fingerprints = [
        *cluster,
        *(rng.getrandbits(64) for _ in range(300)),
        0,
        1,
        2**63,
        2**64 - 1,
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    left_indices, right_indices = np.nonzero(
        (pairwise_hamming_distances(fingerprints) <= distance)
        & (signed[:, None] > signed)
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*signed.tolist() * 2, None]})
    )
    pairs_df = hamming.find_pairs_within_distance(
        fingerprints_df, distance, partitions, lane_rows
    )
    assert collect_row_counts(pairs_df, "one", "other") == Counter(
        zip(signed[left_indices].tolist(), signed[right_indices].tolist())
    )


def test_thresholds_minimise_cost_subject_to_pigeonhole_bound():
    costs = np.random.default_rng(1).random((3, 4, 50)).cumsum(axis=1) ** 4
    thresholds = hamming.allocate_thresholds(list(costs))
    assert (thresholds.sum(axis=0) == 2 - 3 + 1).all() and (thresholds == -1).any()
    for i, allocation in enumerate(thresholds.T + 1):
        valid_allocations = [
            candidate
            for candidate in product(range(4), repeat=3)
            if sum(candidate) == 3
        ]
        assert tuple(allocation) == min(
            valid_allocations, key=lambda candidate: costs[range(3), candidate, i].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    bits = (
        rng.random((2000, 2))[:, np.arange(64) % 2] + rng.random((2000, 64)) > 1
    ).astype(float)
    groups = hamming.group_correlated_bits(bits.T @ bits / len(bits), 2)
    assert sorted(groups) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_larger_corpus_uses_fewer_bit_partitions():
    assert [
        hamming.choose_bit_partition_count(size, 2) for size in (0, 10**6, 10**10)
    ] == [3, 3, 2]


def test_deduplicates_edge_case_rows_to_one_per_component(make_table):
    near_duplicate = (20, LONG_TEXT.upper() + " and one more")
    documents = make_table([*EDGE_CASE_ROWS, near_duplicate])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {(2, ""), (3, " \t\n"), (None, "One")}
    )


def test_drop_near_duplicates_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0
