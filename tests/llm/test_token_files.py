import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from panelwright.llm import queries
from panelwright.llm.corpus import get_vocabulary_path
from panelwright.llm.pieces import PieceEncoder
from panelwright.llm.token_files import (
    read_token_files,
    text_encoder,
    write_token_files,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_prose,
    read_table_rows,
)


def make_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids():
    return make_reference_encoder(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return text_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_piece_encoder_matches_whole_text_encoding(encoder, library_ids, texts):
    assert isinstance(encoder, PieceEncoder)
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_normalising_tokenizer_encodes_whole_texts():
    filename = "word_bpe_49k.json"
    texts = ["Hello,  World's end.\n", ""]
    encoder = text_encoder(
        Path(get_vocabulary_path(filename)).read_text(encoding="utf-8")
    )
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(filename), texts)
    )


def test_query_matches_sequential_encoding(spark, data_dir, library_ids):
    expected, start = set(), 0
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = [*library_ids(text), queries.EOS_TOKEN_ID]
        expected.add(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_row_counts(
        queries.stored_tokens(spark, data_dir), "*"
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (2**32 - 1, "<u4")])
def test_token_files_are_readable_with_numpy_memmap(
    make_table, tokenizer_file, library_ids, tmp_path, end_id, id_type
):
    rows = [(i, generate_prose(i, 9)) for i in range(30)]
    output_dir = tmp_path / "with space"
    manifest_df = write_token_files(
        make_table(rows), tokenizer_file, str(output_dir), end_id, parts=3
    )
    manifest = manifest_df.sort("number").collect()
    actual, token_stream = [], []
    for part in manifest:
        assert (part.id_type, part.first_document, part.first_token) == (
            id_type,
            len(actual),
            len(token_stream),
        )
        ids = np.memmap(output_dir / f"{part.part}.tokens", id_type, "r")
        offsets = np.memmap(output_dir / f"{part.part}.offsets", "<u8", "r")
        doc_ids = np.memmap(output_dir / f"{part.part}.doc_ids", "<i8", "r")
        actual += [
            (doc_id, ids[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
        token_stream += ids.tolist()
    assert len(manifest) == 3
    assert actual == [(doc_id, [*library_ids(text), end_id]) for doc_id, text in rows]


def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, odd_documents, tokenizer_file, library_ids, tmp_path
):
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "000000-lost.tokens").write_bytes(b"\1\2\3")
    write_token_files(odd_documents, tokenizer_file, str(tmp_path), 2)
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    assert {(row.doc_id, *row.ids) for row in stored_rows} == {
        (doc_id, *library_ids(text), 2) for doc_id, text in EDGE_CASE_ROWS
    }


def test_reading_truncated_file_raises(spark, make_table, tokenizer_file, tmp_path):
    part = (
        write_token_files(
            make_table([(1, "some text")]), tokenizer_file, str(tmp_path), 2
        )
        .first()
        .part
    )
    (tmp_path / f"{part}.tokens").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_has_no_parts_and_is_not_overwritten(
    spark, no_documents, tokenizer_file, tmp_path
):
    assert (
        write_token_files(no_documents, tokenizer_file, str(tmp_path), 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, tokenizer_file, str(tmp_path), 2)
