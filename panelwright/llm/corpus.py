"""Helpers for reading a corpus, identifying rows by key, and applying filtering and deduplication results."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.joins import CountedCheckpoint, with_salted_aggregates

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
TEXT_HASH_EXPR = "xxhash64(text) AS text_hash"
# The hash only distinguishes rows that share an id. It never determines whether two documents are duplicates.
ROW_KEY = ("doc_id", "text_hash")

_CANONICAL_ORDER = "struct(doc_id IS NULL AS unnumbered, doc_id, text_hash)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def left_join_on_row_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two DataFrames on :data:`ROW_KEY`, using null-safe equality for ids."""
    renamed = right.withColumnsRenamed({name: f"_{name}" for name in ROW_KEY})
    join_condition = F.expr("doc_id <=> _doc_id AND text_hash = _text_hash")
    return left.join(renamed, join_condition, "left").drop("_doc_id", "_text_hash")


def mark_canonical_rows(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Mark the row with the smallest id in each duplicate group as canonical, using salting to handle large groups.

    ``df`` must be unique on :data:`ROW_KEY`, with each row's occurrence count in ``repeats``. Adds ``keep_id``
    (the canonical id), ``group_size`` (including repeats) and ``kept`` (true for exactly one row per group).
    """
    aggregates = {
        "keeper": (f"min({_CANONICAL_ORDER})", "min"),
        "group_size": ("sum(repeats)", "sum"),
    }
    return with_salted_aggregates(
        df, group_keys, aggregates, ", ".join(ROW_KEY)
    ).selectExpr(
        *df.columns,
        "keeper.doc_id AS keep_id",
        "group_size",
        f"{_CANONICAL_ORDER} <=> keeper AS kept",
    )


def exclude_by_row_key(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose :data:`ROW_KEY` is not in ``excluded``."""
    keys = CountedCheckpoint(excluded.selectExpr(*ROW_KEY))
    return _join_on_row_key(documents, keys.broadcast_if_few(keys.rows), "left_anti")


def filter_canonical_rows(documents: DataFrame, marked_rows: DataFrame) -> DataFrame:
    """Return one row per group, as chosen by :func:`mark_canonical_rows`, even if that row is itself duplicated."""
    duplicate_keys = CountedCheckpoint(
        marked_rows.filter("NOT kept OR repeats > 1").selectExpr(*ROW_KEY, "kept"),
        repeated="count_if(kept)",
    )
    unique_docs = _join_on_row_key(
        documents, duplicate_keys.broadcast_if_few(duplicate_keys.rows), "left_anti"
    )
    if not duplicate_keys.counts["repeated"]:
        return unique_docs
    repeated_docs = _join_on_row_key(
        documents,
        duplicate_keys.broadcast_if_few(duplicate_keys.rows.filter("kept")),
        "left_semi",
    )
    grouped = repeated_docs.select(F.struct("*").alias("whole")).groupBy(
        "whole.doc_id", F.xxhash64("whole.text")
    )
    return unique_docs.union(
        grouped.agg(F.min_by("whole", F.to_json("whole")).alias("whole")).select(
            "whole.*"
        )
    )


def _join_on_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = F.expr(
        "documents.doc_id <=> keys.doc_id AND xxhash64(documents.text) = keys.text_hash"
    )
    return documents.alias("documents").join(keys.alias("keys"), join_condition, how)
