import random
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from panelwright.llm import queries
from panelwright.llm.batches import lengths_to_offsets
from panelwright.llm.corpus import get_vocabulary_path
from panelwright.llm.merge_rounds import GONE, BpeMerger
from panelwright.llm.piece_model import PieceType, read_piece_model
from panelwright.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_prose,
    read_table_rows,
)

MODEL_PATH = get_vocabulary_path(queries.PIECE_MODEL_FILE)
MODEL = read_piece_model(MODEL_PATH)
CODEC = PieceCodec(MODEL)
NARROW_CODEC = PieceCodec(MODEL, window=8)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=MODEL_PATH, add_bos=True, add_eos=True
)
FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "a",
    "aaa",
    "the",
    "ing",
    "=",
    "-",
    "\r",
    "\n",
    "<s>",
    "<0x41>",
    "é",
    "梦",
    "�",
    "🦩",
]
# IDs of the unknown and control pieces, byte pieces that can form UTF-8 characters, and pieces with leading spaces.
EDGE_CASE_IDS = [0, 1, 2, 35, 68, 132, 153, 172, 198, 229, 259, 272, 28705]
TEXT_BATCH_STRATEGY = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=40).map("".join),
    max_size=5,
)
# Characters that NFKC composes, expands, removes or maps to spaces, plus some that are out of vocabulary.
UNNORMALISED_CHARS = "   ▁\t\n\x00\x01\xa0\u3000\u200baeA\u0301\u0323\u0302\u00a8ﬁ½Ａｶﾞ\u1100\u1161\u11a8\ufdfa梦🦩🪿"


def assert_matches_sentencepiece(codec, texts, reference=REFERENCE_TOKENIZER):
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    EDGE_CASE_TEXTS
    | TEXT_BATCH_STRATEGY
    | strategies.lists(strategies.text(), max_size=4)
)
def test_codec_matches_sentencepiece_regardless_of_window_size(texts):
    assert_matches_sentencepiece(CODEC, texts)
    assert_matches_sentencepiece(NARROW_CODEC, texts)


def test_very_long_words_match_sentencepiece():
    runs = [
        unit * (100_001 // len(unit))
        for unit in (" ", "a", "ab", "=", "ha", "梦", "🦩")
    ]
    genome = "".join(random.Random(1).choices("ACGT", k=100_000))
    assert_matches_sentencepiece(
        CODEC,
        [*runs, f"x{runs[0]}y", genome, generate_prose(2, 20_000).replace(" ", "")],
    )


@settings(max_examples=300, deadline=None)
@given(strategies.lists(strategies.lists(strategies.sampled_from(EDGE_CASE_IDS))))
def test_decoding_arbitrary_ids_matches_sentencepiece(rows):
    assert CODEC.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) or "" for row in rows
    ]


@pytest.mark.parametrize("seed", range(30))
def test_batched_merges_match_sequential_bpe_for_random_scores(seed):
    rng = random.Random(seed)
    vocabulary = dict.fromkeys(
        [
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        ]
    )
    ids = {text: i for i, text in enumerate(vocabulary)}
    scores = [rng.randrange(6) for _ in vocabulary]

    def merge_sequentially(word):
        parts = list(word)
        while pairs := [
            (-scores[ids[a + b]], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ids
        ]:
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ids[part] for part in parts]

    words = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)]
    symbols = np.array([ids[letter] for letter in "".join(words)], np.int32)
    merged = BpeMerger(ids, scores, window=rng.choice([4, 12, 128])).merge(
        symbols, lengths_to_offsets(map(len, words))
    )
    assert merged[merged != GONE].tolist() == [
        piece for word in words for piece in merge_sequentially(word)
    ]


def test_model_file_options_are_applied_or_rejected(tmp_path):
    def write_model_with_option(section, field, value):
        path = tmp_path / f"{section}-{field}.model"
        path.write_bytes(
            Path(MODEL_PATH).read_bytes()
            + bytes([section * 8 + 2, 2, field * 8, value])
        )
        return str(path)

    no_prefix_path = write_model_with_option(3, 3, 0)
    reference = SentencePieceProcessor(
        model_file=no_prefix_path, add_bos=True, add_eos=True
    )
    assert_matches_sentencepiece(
        PieceCodec(read_piece_model(no_prefix_path)),
        ["the end", " the end", "", " "],
        reference,
    )
    with pytest.raises(ValueError, match="is no BPE model"):
        read_piece_model(write_model_with_option(2, 3, 1))
    with pytest.raises(ValueError, match="does not mark spaces"):
        read_piece_model(write_model_with_option(3, 5, 0))


def write_model_variant(
    path, rule_name, remove_extra_whitespaces, add_dummy_prefix, byte_fallback
):
    """Write the model's pieces with the given options and return the parsed model and its reference tokenizer.

    Relies on protobuf merging multiple occurrences of the same message field.
    """

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    pieces = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 * 8 + 5, score, 3 * 8, piece_type),
        )
        for text, score, piece_type in zip(MODEL.pieces, MODEL.scores, MODEL.kinds)
        if byte_fallback or piece_type != PieceType.BYTE
    )
    trainer_spec = encode_field(2, bytes([3 * 8, 2, 0x98, 0x02, byte_fallback]))
    character_map = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    whitespace_options = encode_field(
        3,
        bytes([3 * 8, add_dummy_prefix, 4 * 8, remove_extra_whitespaces, 5 * 8, True]),
    )
    path.write_bytes(pieces + trainer_spec + character_map + whitespace_options)
    return read_piece_model(str(path)), SentencePieceProcessor(
        model_file=str(path), add_bos=True, add_eos=True
    )


@pytest.mark.parametrize(
    "options",
    [
        ("nmt_nfkc", True, True, False),
        ("nmt_nfkc", False, True, True),
        ("nfkc_cf", True, False, False),
        ("identity", True, True, True),
        ("identity", False, False, False),
    ],
)
def test_normalisation_and_byte_fallback_variants_match_sentencepiece(
    tmp_path, options
):
    model, reference = write_model_variant(tmp_path / "variant.model", *options)
    codec, rng = PieceCodec(model), random.Random(3)
    texts = [
        "".join(rng.choices(UNNORMALISED_CHARS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    unicode_blocks = [
        "".join(map(chr, range(start, start + 256)))
        for start in (*range(0, 0x3400, 256), 0xFB00, 0xFF00)
    ]
    for batch in ([*texts, *unicode_blocks, generate_prose(4, 2000)], [""], []):
        assert_matches_sentencepiece(codec, batch, reference)
    ids = [0, 1, 2, *map(model.pieces.index, ["▁", "▁▁", "▁the", "a"])]
    rows = [rng.choices(ids, k=rng.randint(1, 5)) for _ in range(1000)]
    assert codec.decode(
        pa.array(rows, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(rows)


def test_model_with_trainer_defaults_encodes_edge_case_rows(odd_documents, tmp_path):
    model, reference = write_model_variant(
        tmp_path / "default.model", "nmt_nfkc", True, True, False
    )
    expected = [
        (doc_id, reference.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = collect_row_counts(
        encode_documents(odd_documents, model, round_trip=True),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == Counter(
        (doc_id, tuple(ids), reference.decode(ids)) for doc_id, ids in expected
    )


def test_query_digests_match_sentencepiece(spark, data_dir):
    expected = Counter()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_TOKENIZER.encode(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected[
            doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)
        ] += 1
    result_df = queries.piece_round_trip(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert (
        collect_row_counts(
            result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("framed", [True, False])
def test_edge_case_rows_round_trip(odd_documents, framed):
    encoded_df = encode_documents(odd_documents, MODEL, framed)
    expected = (
        (doc_id, REFERENCE_TOKENIZER.encode(text or "", add_bos=framed, add_eos=framed))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_row_counts(encoded_df, "doc_id", "ids") == Counter(
        (doc_id, tuple(ids)) for doc_id, ids in expected
    )
    assert collect_row_counts(
        decode_documents(encoded_df, MODEL), "doc_id", "text"
    ) == Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)


def test_decode_handles_nulls_out_of_range_ids_and_empty_input(spark, no_documents):
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None]), (4, [-1, 2**40])],
        "doc_id int, ids array<bigint>",
    )
    assert dict(decode_documents(ids_df, MODEL).collect()) == {
        1: "",
        2: "",
        3: " ⁇ ",
        4: " ⁇ " * 2,
    }
    assert decode_documents(encode_documents(no_documents, MODEL), MODEL).count() == 0
