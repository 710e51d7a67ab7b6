import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa

from panelwright.llm import queries
from panelwright.llm.exact_dedup import (
    _mark_runs,
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_content_ids,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)


def test_query_matches_reference_sql_and_naive_grouping(spark, data_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    actual = queries.exact_copies(spark, data_dir).collect()
    assert_rows_equal(
        actual, connection.sql(queries.get_reference_sql("exact_copies")).fetchall()
    )
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids_by_digest[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()
        ].append(doc_id)
    assert_rows_equal(
        actual,
        [
            (n, ids[0], len(ids), n == ids[0], digest, 1)
            for digest, ids in ids_by_digest.items()
            for n in ids
        ],
    )


def test_matches_naive_grouping_with_small_blocks_and_skewed_data(make_table):
    rng = random.Random(5)
    texts = [
        (
            "".join(rng.choices("aab \n\x0b\xa0🙂", k=rng.randrange(8)))
            if n % 3
            else "ab\tba"
        )
        for n in range(900)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    expected = Counter(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in ids_by_text.values()
        for doc_id in ids
    )
    result_df = find_exact_duplicates(make_table(enumerate(texts)), block_characters=2)
    assert (
        collect_row_counts(result_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_content_ids_are_independent_of_partitioning(make_table, configure):
    documents_df = make_table((doc_id, str(doc_id % 17) * 2) for doc_id in range(200))
    four_partition_result = collect_row_counts(
        assign_content_ids(documents_df, 2), "doc_id", "level", "name"
    )
    configure("spark.sql.shuffle.partitions", "1")
    assert (
        collect_row_counts(
            assign_content_ids(documents_df, 2), "doc_id", "level", "name"
        )
        == four_partition_result
    )


def test_hash_collisions_do_not_merge_distinct_contents():
    def make_batch(*rows):
        defaults = dict.fromkeys(
            ("doc_id", "text_hash", "repeats", "position", "pieces", "slice"), 0
        )
        return pa.RecordBatch.from_pylist(
            [
                defaults | {"lead": content_hash, "content": content}
                for content_hash, content in rows
            ]
        )

    *marked_batches, summary = _mark_runs(
        [
            make_batch((1, "a"), (1, "b")),
            make_batch((1, "b"), (2, "c"), (3, "d")),
            make_batch((3, "e")),
        ]
    )
    assert [run for batch in marked_batches for run in batch["run"].to_pylist()] == [
        0,
        1,
        1,
        3,
        4,
        5,
    ]
    assert [boundary["content"] for boundary in summary["borders"][0].as_py()] == [
        "a",
        "b",
        "d",
        "e",
    ]


def test_deduplicates_edge_case_rows_to_one_row_per_text(make_table):
    extra_rows = [(20, LONG_TEXT.replace(" ", "\r\n")), (21, LONG_TEXT[:-1] + "!")]
    documents_df = make_table(EDGE_CASE_ROWS + extra_rows)
    deduplicated_df = drop_exact_duplicates(documents_df, block_characters=60_000)
    assert deduplicated_df.dtypes == documents_df.dtypes
    dropped_rows = {(2, ""), (None, "One"), extra_rows[0]}
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "kept") == Counter(
        (*row, "theirs") for row in set(EDGE_CASE_ROWS + extra_rows) - dropped_rows
    )


def test_identical_rows_are_reported_once_with_count(make_table):
    result_df = find_exact_duplicates(
        make_table([(2, "abc"), (2, "abc"), (None, "abc"), (None, "x")]),
        block_characters=2,
    )
    assert set(
        collect_row_counts(
            result_df, "doc_id", "keep_id", "repeats", "group_size", "kept"
        )
    ) == {
        (2, 2, 2, 3, True),
        (None, 2, 1, 3, False),
        (None, None, 1, 1, True),
    }


def test_empty_input_returns_no_rows(no_documents):
    assert drop_exact_duplicates(no_documents).count() == 0
