import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from panelwright.llm import queries
from panelwright.llm.sharding import (
    SlotMapHistory,
    assign_shards,
    build_shard_index,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_prose,
    read_table_rows,
)


@pytest.fixture
def history(spark, tmp_path):
    return SlotMapHistory(spark, str(tmp_path / "maps"))


def assert_balanced_and_contiguous(rows, num_shards, position_col="position"):
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row["size"]
        positions_by_shard[row.shard].append(row[position_col])
    assert set(shard_sizes) == set(range(num_shards))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def count_document_checksums(rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    return Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )


def test_query_balances_eight_shards_and_colocates_duplicates(spark, data_dir):
    index_df = queries.document_shards(spark, data_dir)
    rows = index_df.collect()
    assert_balanced_and_contiguous(rows, 8, "slot")
    assert collect_row_counts(
        index_df, "doc_id", "size", "text_crc32"
    ) == count_document_checksums(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_slots_shards_and_positions_match_reference_greedy_packing(spark, data_dir):
    documents = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    slot_by_doc = {
        doc_id: xxh64_intdigest(text.encode(), 42) % 4096 for doc_id, text in documents
    }
    slot_sizes = Counter()
    for doc_id, text in documents:
        slot_sizes[slot_by_doc[doc_id]] += len(text.encode()) + 1
    shard_sizes = [0] * 8
    shard_by_slot = {}
    next_position = Counter()
    expected = Counter()
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += slot_sizes[slot]
    for doc_id, slot in slot_by_doc.items():
        expected[
            doc_id, slot, shard_by_slot[slot], next_position[shard_by_slot[slot]]
        ] += 1
        next_position[shard_by_slot[slot]] += 1
    assert (
        collect_row_counts(
            queries.document_shards(spark, data_dir),
            "doc_id",
            "virtual_slot",
            "shard",
            "slot",
        )
        == expected
    )


def test_only_hot_key_is_spread_across_shards_and_only_while_skewed(
    make_table, history
):
    documents = make_table(
        (doc_id, generate_prose(doc_id % 3 and doc_id // 3 + 1, 30))
        for doc_id in range(1500)
    )
    slot_map = history.rebalance(documents, 8, slots=128)
    rows = build_shard_index(documents, slot_map).collect()
    assert len(slot_map.scattered) == 1
    assert len({row.shard for row in rows if row.doc_id % 3 == 0}) > 1
    assert len({(row.text_crc32, row.shard) for row in rows if row.doc_id % 3}) == 500
    assert_balanced_and_contiguous(rows, 8)
    assert (
        history.rebalance(documents.filter("doc_id % 3 > 0 OR doc_id < 9"), 8).scattered
        == []
    )


@pytest.mark.parametrize(
    "frequent_text, every", [("", 3), ("Page not found", 3), (generate_prose(0, 30), 9)]
)
def test_frequent_text_is_not_split_when_it_fits_one_shard(
    make_table, history, frequent_text, every
):
    documents = make_table(
        (doc_id, generate_prose(doc_id, 30) if doc_id % every else frequent_text)
        for doc_id in range(1500)
    )
    rows = build_shard_index(documents, history.rebalance(documents, 8)).collect()
    assert len({row.shard for row in rows if row.doc_id % every == 0}) == 1
    assert_balanced_and_contiguous(rows, 8)


def test_rebalance_moves_only_required_slots_and_retains_all_versions(
    make_table, history
):
    documents = make_table(
        (doc_id, generate_prose(doc_id, doc_id % 50)) for doc_id in range(2000)
    )
    initial, unchanged, scaled_up, scaled_down = (
        history.rebalance(documents, num_shards) for num_shards in (4, 4, 5, 3)
    )
    assert unchanged.moved_since(initial) == []
    assert {
        scaled_up.shard_of_slot[slot] for slot in scaled_up.moved_since(unchanged)
    } == {4}
    assert {
        scaled_up.shard_of_slot[slot] for slot in scaled_down.moved_since(scaled_up)
    } == {3, 4}
    assert_balanced_and_contiguous(build_shard_index(documents, scaled_up).collect(), 5)
    assert_balanced_and_contiguous(
        build_shard_index(documents, scaled_down).collect(), 3
    )
    assert (history.load(1), history.load(), scaled_down.version) == (
        initial,
        scaled_down,
        4,
    )


def test_all_edge_case_rows_are_assigned_and_written(
    spark, odd_documents, history, tmp_path
):
    slot_map = history.rebalance(odd_documents, 2)
    index_df = build_shard_index(odd_documents, slot_map)
    assert collect_row_counts(
        index_df, "doc_id", "size", "text_crc32"
    ) == count_document_checksums(EDGE_CASE_ROWS)
    assert len(collect_row_counts(index_df, "shard", "position")) == len(EDGE_CASE_ROWS)
    write_shards(odd_documents, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert collect_row_counts(written_df, "doc_id", "shard") == collect_row_counts(
        index_df, "doc_id", "shard"
    )


def test_slots_are_distributed_evenly_for_empty_input(no_documents, history):
    slot_map = history.rebalance(no_documents, 8)
    assert set(Counter(slot_map.shard_of_slot).values()) == {512}
    assert (
        assign_shards(no_documents, slot_map).count()
        == build_shard_index(no_documents, slot_map).count()
        == 0
    )
