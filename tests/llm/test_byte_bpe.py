from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings

from panelwright.llm import queries
from panelwright.llm.byte_bpe import (
    ByteBpeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from panelwright.llm.corpus import get_vocabulary_path
from panelwright.llm.perfect_hash import PerfectHash
from panelwright.llm.pieces import ID_LIST_TYPE, SPLIT_PATTERN, PieceEncoder
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    read_table_rows,
)


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(get_vocabulary_path(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(tokens):
    return ByteBpeCodec(tokens)


@pytest.fixture(scope="module")
def library_ids(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 7, 50_256])
def test_perfect_hash_finds_all_keys_without_false_positives(tokens, size):
    hash_table = PerfectHash(tokens[:size])
    assert hash_table.find(tokens[:size]).tolist() == list(range(size))
    assert set(
        hash_table.find([b"", b"no such token at all", *tokens[size:]]).tolist()
    ) == {-1}


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash([b"a", b"a"])


@settings(max_examples=400, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    ids = codec.encode(pa.array(["cut off ", *texts])[1:])
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_equal_ranks_merge_leftmost_first_in_long_pre_tokens(codec, library_ids):
    texts = ["a" * 20_001, "-" * 5_000, " " * 3_001 + "x", "ab" * 4_000]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "memo_bytes, asked_again", [(0, ["a", " b", " c"]), (1000, [" c"])]
)
def test_cache_avoids_reencoding_without_changing_ids(memo_bytes, asked_again):
    last_encoded_pieces = []

    def encode_as_bytes(pieces):
        last_encoded_pieces[:] = pieces.to_pylist()
        return pa.array(
            [list(piece.encode()) for piece in last_encoded_pieces], ID_LIST_TYPE
        )

    encode = PieceEncoder(encode_as_bytes, memo_bytes)
    encode(pa.array(["a b b"]))
    assert encode(pa.array(["a b c b"])).to_pylist() == [list(b"a b c b")]
    assert last_encoded_pieces == asked_again


def test_query_matches_tiktoken(spark, data_dir, library_ids):
    expected = Counter()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = library_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_row_counts(queries.bpe_round_trip(spark, data_dir), "*") == expected


def test_edge_case_rows_round_trip(odd_documents, no_documents, tokens, library_ids):
    encoded_df = encode_documents(odd_documents, tokens)
    assert collect_row_counts(encoded_df, "*") == Counter(
        (doc_id, tuple(library_ids(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded_df = decode_documents(encoded_df, tokens)
    assert collect_row_counts(decoded_df, "*") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert encode_documents(no_documents, tokens).count() == 0


def test_unknown_ids_decode_to_null(spark, tokens):
    rows = [
        (1, [tokens.index(b"a")]),
        (2, []),
        (3, [len(tokens)]),
        (4, None),
        (5, [1, None]),
        (6, [-1]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>").coalesce(1), tokens
    )
    assert dict(decoded_df.collect()) == {
        1: b"a",
        2: b"",
        3: None,
        4: b"",
        5: None,
        6: None,
    }
