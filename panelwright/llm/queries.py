"""Queries that run each operator over full tables with production parameters, given ``(spark, data_dir)``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.text import literals
from panelwright.llm import (
    byte_bpe,
    exact_dedup,
    secret_scan,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
)
from panelwright.llm.corpus import (
    TEXT_HASH_EXPR,
    read_table,
    get_vocabulary_path,
    left_join_on_row_key,
)
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.filter_audit import audit_filters
from panelwright.llm.language_id import identify_page_languages
from panelwright.llm.language_model import fit_language_model
from panelwright.llm.licenses import scan_licenses
from panelwright.llm.piece_model import read_piece_model
from panelwright.llm.sharding import SlotMapHistory, build_shard_index
from panelwright.session import new_checkpoint_path

NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Selects the third of the documents whose labels are held out from toxicity model training.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 <=> 1"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query ``name``. It expects views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its markup, its URL and a text model fitted on all labelled documents."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_page_languages(read_table(spark, data_dir, "pages"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. ``slot`` is its position within the shard."""
    documents = read_table(spark, data_dir, "documents")
    slot_map = SlotMapHistory(spark, new_checkpoint_path(spark, "slot-maps")).rebalance(
        documents, NUM_SHARDS
    )
    return build_shard_index(documents, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    output_dir = new_checkpoint_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(TOKENIZER_FILE),
        output_dir,
        EOS_TOKEN_ID,
    )
    return token_files.checksum_token_files(spark, output_dir)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained among its exact duplicates and the digest of its normalised text."""
    documents = read_table(spark, data_dir, "documents")
    digests_df = documents.selectExpr(
        "doc_id",
        TEXT_HASH_EXPR,
        f"sha2({exact_dedup.NORMALISED_TEXT}, 256) AS text_sha256",
    )
    dedup_results_df = left_join_on_row_key(
        exact_dedup.find_exact_duplicates(documents), digests_df.distinct()
    )
    return dedup_results_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "repeats"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, verbatim or with altered numbers, names or units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the regex-only spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    regex_spans_expr = (
        f"filter(spans, span -> span.kind IN ({literals(secret_scan.SECRET_PATTERNS)}))"
    )
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        f"sha2({format_spans(regex_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "n_private_key",
        "n_signed_token",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    tokens = byte_bpe.read_ranks(get_vocabulary_path(BPE_RANKS_FILE))
    return byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), tokens, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    scores_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    dedup_results_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex_expr = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return dedup_results_df.selectExpr(
        "doc_id",
        fingerprint_hex_expr,
        "keep_id AS component_id",
        "group_size",
        "kept",
        "repeats",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    model = read_piece_model(get_vocabulary_path(PIECE_MODEL_FILE))
    return sentence_pieces.encode_documents(
        documents, model, packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove per language at each step of every ordering, with Shapley values."""
    return audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
