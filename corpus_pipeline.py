"""Filter toxic documents, deduplicate, remove benchmark contamination and tokenize a corpus for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last only filter rows, preserving their values and all input columns.
Null text is treated as empty, ids may be null or duplicated, and empty input produces empty output.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import json
import logging
import uuid
from dataclasses import asdict
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelwright.files import HadoopDirectory
from panelwright.functions.frames import union_all
from panelwright.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity
from panelwright.llm.corpus import read_table, get_vocabulary_path
from panelwright.llm.queries import BPE_RANKS_FILE, toxicity_model
from panelwright.session import build_session, new_checkpoint_path

NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 2}

_INPUT_TABLES = ("documents", "labels", "benchmark")
_RECIPE_FILE = "recipe.json"
_log = logging.getLogger("panelwright.corpus_pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a model trained on the labels. Empty text gets the intercept score."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including empty text, keeping a single row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (three-word shingles, Hamming distance at most 2)."""
    return simhash.drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage, verbatim or re-parameterised. Empty documents are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``ids``, ``n_tokens`` and the decoded text's SHA-256. Empty text has no tokens."""
    encoded_df = byte_bpe.encode_documents(
        docs, byte_bpe.read_ranks(get_vocabulary_path(BPE_RANKS_FILE)), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet for the next, and return the final table.

    Output is written to ``folder``, or to a new directory under the session's shared directory. Each completed
    stage writes a marker file pointing to its output, so an interrupted run resumes when given the same folder.
    Raises ``ValueError`` if the folder was used with different input files or parameters.
    """
    output_dir = HadoopDirectory(spark, folder or new_checkpoint_path(spark, "corpus"))
    signature = _build_run_signature(spark, sf_dir)
    if not any(
        output_dir.exists(name) for name in (_RECIPE_FILE, f"{STAGES[0][0]}.done")
    ):
        output_dir.publish_text(_RECIPE_FILE, signature)
    elif (
        not output_dir.exists(_RECIPE_FILE)
        or output_dir.read_text(_RECIPE_FILE) != signature
    ):
        raise ValueError(
            f"{output_dir.location} holds a run over other inputs or parameters. Name a new folder."
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir.path(attempt_dir))
            output_dir.publish_text(f"{name}.done", attempt_dir)
        table_path = output_dir.path(output_dir.read_text(f"{name}.done"))
        docs = spark.read.parquet(table_path)
        _log.info("%s: %d rows in %s", name, docs.count(), table_path)
    return docs


def _build_run_signature(spark: SparkSession, sf_dir: str) -> str:
    """Return JSON identifying a run by its parameters and a hash of input file paths, sizes and modification times."""
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    file_hashes_df = union_all(
        read_table(spark, sf_dir, name).selectExpr(file_hash_expr)
        for name in _INPUT_TABLES
    ).distinct()
    signature = {
        "inputs": file_hashes_df.selectExpr("bit_xor(stamp)").first()[0],
        "stages": [name for name, _ in STAGES],
        "toxicity": [toxicity.THRESHOLD, asdict(toxicity.TrainingConfig())],
        "near_copies": NEAR_DEDUP_PARAMS,
        "benchmark": asdict(decontamination.MatchConfig()),
        "vocabulary": sha256(
            Path(get_vocabulary_path(BPE_RANKS_FILE)).read_bytes()
        ).hexdigest(),
    }
    return json.dumps(signature, indent=1)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it for training."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' tables; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    _log.setLevel(logging.INFO)
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
