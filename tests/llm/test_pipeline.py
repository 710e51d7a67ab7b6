import re
import shutil
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)


@pytest.fixture
def tables(data_dir, tmp_path_factory):
    """Copy the sample tables and add a near-duplicate pair, since the sample's own exceed the distance threshold."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tables_dir / f"{name}.parquet")
    sample = pq.read_table(f"{data_dir}/documents.parquet")
    near_duplicates = [
        {"doc_id": -2, "text": LONG_TEXT},
        {"doc_id": -1, "text": f"{LONG_TEXT} more"},
    ]
    pq.write_table(
        pa.concat_tables(
            [sample, pa.Table.from_pylist(near_duplicates, sample.schema)]
        ),
        tables_dir / "documents.parquet",
    )
    return str(tables_dir)


def test_interrupted_run_resumes_and_applies_every_stage(
    spark, tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    encoded_df = corpus_pipeline.run(spark, tables, str(tmp_path))

    documents = spark.read.parquet(f"{tables}/documents.parquet")
    stage_rows = [collect_row_counts(documents, "*")]
    for name, _ in stages[:-1]:
        stage_df = spark.read.parquet(
            str(tmp_path / (tmp_path / f"{name}.done").read_text())
        )
        assert stage_df.dtypes == documents.dtypes
        stage_rows.append(collect_row_counts(stage_df, "*"))
        assert stage_rows[-1] < stage_rows[-2]

    labels = dict(read_table_rows(tables, "labels", "doc_id", "toxic"))
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, *_ in stage_rows[0] - stage_rows[1]
    )
    assert dropped_by_label[1] > sum(labels.values()) / 2 and dropped_by_label[0] <= 2
    assert len({re.sub(r"\s+", " ", text) for _, text, *_ in stage_rows[2]}) == len(
        stage_rows[2]
    )
    assert [doc_id for doc_id, *_ in stage_rows[2] - stage_rows[3]] == [-1]
    benchmark_texts = [item for (item,) in read_table_rows(tables, "benchmark", "text")]
    assert not any(
        item in text for _, text, *_ in stage_rows[4] for item in benchmark_texts
    )
    digests = Counter(
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in stage_rows[4]
    )
    assert collect_row_counts(encoded_df, "doc_id", "decoded_sha256") == digests


def test_rejects_output_dir_reuse_when_inputs_or_parameters_change(
    spark, data_dir, tables, tmp_path, monkeypatch
):
    def assert_run_rejected(input_dir):
        with pytest.raises(ValueError, match="other inputs or parameters"):
            corpus_pipeline.run(spark, input_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda _spark, docs, _data_dir: docs)]
    )
    corpus_pipeline.run(spark, tables, str(tmp_path))
    assert_run_rejected(data_dir)
    with monkeypatch.context() as patch:
        patch.setitem(corpus_pipeline.NEAR_DEDUP_PARAMS, "max_distance", 3)
        assert_run_rejected(tables)
    corpus_pipeline.run(spark, tables, str(tmp_path))
    pq.write_table(
        pq.read_table(f"{tables}/documents.parquet")[:5], f"{tables}/documents.parquet"
    )
    assert_run_rejected(tables)


@pytest.mark.parametrize("number, rows_left", list(enumerate([13, 10, 9, 13, 13])))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, odd_documents, no_documents, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(spark, odd_documents, data_dir)
    assert len(EDGE_CASE_ROWS) == 13 and len(result_df.collect()) == rows_left
    assert stage is corpus_pipeline.encode or result_df.dtypes == odd_documents.dtypes
    assert stage(spark, no_documents, data_dir).count() == 0
