import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from panelwright.llm import queries
from panelwright.llm.filter_audit import (
    IS_DUPLICATE,
    audit_filters,
    compute_coalition_values,
    with_potentials,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, collect_row_counts, read_table_rows
from tests.samples import make_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def run_filter_permutations(documents, labels):
    """Compute the expected audit rows by applying the five default filters in every order to each corpus subset."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    ids_by_text = defaultdict(list)
    docs_by_subset = defaultdict(list)
    for doc_id, text, _ in documents:
        ids_by_text[text or ""].append(float("inf") if doc_id is None else doc_id)
    for doc_id, text, subset in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails_filter = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": min(ids_by_text[text]) < (float("inf") if doc_id is None else doc_id),
        }
        docs_by_subset[subset or ""].append(
            (
                doc_id,
                "".join(
                    filter_id for filter_id in fails_filter if fails_filter[filter_id]
                ),
            )
        )
    steps, shapley = [], Counter()
    for subset, subset_docs in docs_by_subset.items():
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = subset_docs, []
            for step, filter_id in enumerate(order, start=1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[1]
                ], [doc for doc in remaining if filter_id not in doc[1]]
                redundant_count = sum(filter_id in doc[1] for doc in already_removed)
                exclusive_count = sum(doc[1] == filter_id for doc in subset_docs)
                removed_label_counts = (
                    sum(doc_id in labelled_ids for doc_id, _ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        subset,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant_count,
                        exclusive_count,
                        *removed_label_counts,
                    )
                )
                shapley[subset, filter_id] += len(removed)
                already_removed += removed
    return Counter((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_query_matches_brute_force_and_reference_sql(spark, data_dir):
    result_df = queries.filter_interactions(spark, data_dir)
    documents = read_table_rows(data_dir, "documents", "doc_id", "text", "lang")
    assert collect_row_counts(result_df, "*") == run_filter_permutations(
        documents, read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    )
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(queries.get_reference_sql("filter_interactions"))
    assert result_df.dtypes == list(
        zip(expected.columns, ["string", "string", "int", *["bigint"] * 7])
    )
    assert_rows_equal(result_df, expected.fetchall())


def test_handles_edge_case_rows_threshold_boundaries_and_skewed_data(spark, make_table):
    def make_text(num_distinct, num_words):
        return " ".join(f"w{n % num_distinct}" for n in range(num_words))

    boundary_texts = [make_text(199, 199), make_text(100, 200), make_text(99, 200)]
    boundary_texts += ["AAA" + "🙂" * 97, "AAA" + "🙂" * 96, "a\xa0a|"]
    documents = [
        *(
            (doc_id, text, [None, "", "en"][n % 3])
            for n, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
        ),
        *((100 + n, text, "de") for n, text in enumerate(boundary_texts)),
        *((1000 - n, make_text(200, 200), ["de", "fr"][n % 2]) for n in range(400)),
    ]
    labels = [
        (1, 1, None),
        (2, None, 1),
        (7, 0, 0),
        (7, 1, 1),
        (7, 1, 1),
        (None, 1, 1),
        (999, 1, 0),
        (55, 1, 1),
    ]
    conflicting_columns = {
        name: F.lit("theirs")
        for name in ("part", "failed", "digest", "quality", IS_DUPLICATE)
    }
    documents_df = make_table(documents, texts=("text", "lang")).withColumns(
        conflicting_columns
    )
    result_df = audit_filters(
        documents_df, make_df(spark, LABELS_SCHEMA, labels).withColumn("part", F.lit(1))
    )
    assert collect_row_counts(result_df, "*") == run_filter_permutations(
        documents, labels
    )


def test_potentials_match_hand_computed_values(spark):
    schema = "part string, failed int, documents bigint, good bigint, toxic bigint"
    patterns_df = make_df(
        spark, schema, [("", 0b00, 9, 0, 0), ("", 0b01, 3, 1, 0), ("", 0b11, 4, 0, 2)]
    )
    row = with_potentials(compute_coalition_values(patterns_df, 2), 2).first()
    assert (row.total, row.documents, row.good, row.toxic) == (
        16,
        [0, 7, 4, 7],
        [0, 1, 0, 1],
        [0, 2, 2, 2],
    )
    assert row.potential == [0, 2 * 7, 2 * 4, 7 + 7 + 4]


def test_handles_custom_filters_and_empty_inputs(spark, make_table):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    documents_df = make_table(
        [(1, "x", "web"), (2, "x", "web"), (3, "y y", "web")], texts=("text", "source")
    )
    result_df = audit_filters(
        documents_df,
        empty_labels_df,
        {"s": "nullif(size(words), 2) = 1", "c": IS_DUPLICATE},
        part="source",
    )
    assert collect_row_counts(
        result_df, "filter_order", "step", "kept", "removed", "shapley"
    ) == Counter(
        [("sc", 1, 1, 2, 3), ("sc", 2, 1, 0, 1), ("cs", 1, 2, 1, 1), ("cs", 2, 1, 1, 3)]
    )
    assert (
        audit_filters(make_table([], texts=("text", "lang")), empty_labels_df).count()
        == 0
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(documents_df, empty_labels_df, {"short": "true"})
