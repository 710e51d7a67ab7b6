"""Test that queries that collapse duplicate rows still account for every input row."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwright.llm import queries
from tests.llm.texts import collect_row_counts, generate_prose

# Synthetic text in which a license notice and a benchmark passage each appear twice.
FLAGGED_TEXT = f"Released under the MIT License.\n\n{generate_prose(3, 12)}\n\n" * 2
ROWS = [
    *[(1, FLAGGED_TEXT)] * 3,
    (1, "another text"),
    (2, FLAGGED_TEXT),
    *[(None, None)] * 2,
    (None, ""),
]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.exact_copies,
        queries.benchmark_leaks,
        queries.near_copies,
    ],
)
def test_repeats_column_counts_duplicate_rows(spark, tmp_path, query):
    pq.write_table(
        pa.table(dict(zip(("doc_id", "text"), map(list, zip(*ROWS))))),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_prose(3, 12)]}),
        tmp_path / "benchmark.parquet",
    )
    expected = Counter(
        (doc_id, repeats) for (doc_id, _), repeats in Counter(ROWS).items()
    )
    assert (
        collect_row_counts(query(spark, str(tmp_path)), "doc_id", "repeats") == expected
    )
