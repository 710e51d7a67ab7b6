"""SentencePiece encoding and decoding that matches the output of the ``sentencepiece`` library.

Each task processes a few megabytes of text at a time: it normalises the text, splits it into words, and applies BPE
merges to the distinct words in vectorised rounds. No shuffle is needed, and only the model is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.batches import (
    CHUNK_BYTES,
    split_ranges_by_size,
    split_batches_by_bytes,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)
from panelwright.llm.corpus import TEXT_EXPR
from panelwright.llm.merge_rounds import GONE, WINDOW_SIZE, BpeMerger
from panelwright.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from panelwright.llm.piece_normaliser import Normaliser, get_bytes_and_offsets
from panelwright.llm.pieces import build_id_lists, concat_list_groups

_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    add_bos_eos: bool = True,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document and return its ``doc_id`` and token ``ids``, with BOS and EOS ids if ``add_bos_eos`` is set.

    Null or empty text yields no other ids, duplicate rows are each encoded, and a literal ``<s>`` is treated as plain
    text. Merges with equal scores are applied leftmost first. With ``packed``, ids are returned as one binary value of
    little-endian uint32 instead of an array. With ``round_trip``, a ``decoded`` column holds the decoded text.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches):
            ids = get_codec().encode(chunk["text"], add_bos_eos)
            decoded = {"decoded": get_codec().decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": _to_binary_array(ids) if packed else ids,
                    **decoded,
                }
            )

    schema = f"doc_id bigint, ids {'binary' if packed else 'array<int>'}{', decoded string' if round_trip else ''}"
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` array and return its ``doc_id`` and ``text``.

    A null array decodes to an empty string. BOS and EOS ids are skipped, and each invalid UTF-8 byte is replaced
    with U+FFFD. Null and out-of-vocabulary ids are treated as the unknown piece.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, model)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                pc.list_value_length(batch["ids"]).to_numpy(), CHUNK_BYTES // 4
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceCodec:
    """Vectorised encoder and decoder built from a model's lookup tables. Input Arrow arrays must have no null rows."""

    def __init__(self, model: PieceModel, window: int = WINDOW_SIZE) -> None:
        self._model = model
        self._normalised = Normaliser(model)
        piece_types = np.array(model.kinds)
        self._is_control = piece_types == PieceType.CONTROL
        self._is_byte = piece_types == PieceType.BYTE
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        normal_vocab = {
            model.pieces[i].replace(SPACE_MARK, " "): i
            for i in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
        }
        self._merger = BpeMerger(normal_vocab, model.scores, window)

        surfaces = [b""] * len(piece_types)
        surfaces[self._unknown_id] = model.unknown_surface.encode()
        self._of_byte = np.zeros(256, np.int32)
        self._of_character = np.full(0x110000, GONE, np.int32)
        self._opens_word = np.zeros(len(piece_types), bool)
        for piece_id in np.flatnonzero(self._is_byte):
            byte_value = int(model.pieces[piece_id].strip("<>"), 16)
            surfaces[piece_id], self._of_byte[byte_value] = (
                bytes([byte_value]),
                piece_id,
            )
        for text, piece_id in normal_vocab.items():
            surfaces[piece_id], self._opens_word[piece_id] = (
                text.encode(),
                text[0] == " ",
            )
            if len(text) == 1:
                self._of_character[ord(text)] = piece_id
        # The second half of the table holds the surface form used when a piece starts the text.
        stripped_surfaces = (
            text[1:] if starts_word else text
            for text, starts_word in zip(surfaces, self._opens_word)
        )
        strip_leading_space = model.adds_leading_space or model.squeezes_spaces
        self._surfaces = pa.array(
            [*surfaces, *(stripped_surfaces if strip_leading_space else surfaces)],
            pa.binary(),
        )
        # Pieces that emit nothing at the start of a text, so the next piece still counts as the first.
        self._is_blank = self._is_control.copy()
        if model.squeezes_spaces:
            self._is_blank[normal_vocab[" "]] = True

    def encode(self, texts: pa.Array, add_bos_eos: bool = True) -> pa.ListArray:
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        symbols, word_offsets = self._symbols(dict_encoded.dictionary)
        merged = self._merger.merge(symbols, word_offsets)
        ids_per_word = build_id_lists(
            lengths_to_offsets(merged != GONE)[word_offsets], merged[merged != GONE]
        )
        ids = concat_list_groups(ids_per_word.take(dict_encoded.indices), text_offsets)
        if not add_bos_eos:
            return ids
        offsets = ids.offsets.to_numpy()
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        values = np.insert(
            ids.values.to_numpy(), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return build_id_lists(offsets + 2 * np.arange(len(offsets)), values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_byte)), ids, self._unknown_id)
        non_blank_cumsum = lengths_to_offsets(~self._is_blank[ids])
        surface_idx = ids.astype(np.int32)
        surface_idx[
            non_blank_cumsum[:-1]
            == np.repeat(non_blank_cumsum[offsets[:-1]], np.diff(offsets))
        ] += len(self._is_byte)
        surfaces = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._surfaces.take(surface_idx)
        )
        if not (self._is_control[ids[:-1]] & self._is_byte[ids[1:]]).any():
            try:
                return pc.binary_join(surfaces, pa.scalar(b"")).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        rows = zip(surfaces, np.split(self._is_control[ids], offsets[1:-1]))
        return pa.array(
            [
                _decode_with_replacement(parts.as_py(), is_control)
                for parts, is_control in rows
            ],
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split them into words, keeping each word's leading spaces.

        Return the words and an offsets array: the index of each text's first word, followed by the total word count.
        """
        data, text_offsets = get_bytes_and_offsets(self._normalised(texts))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's piece id, or fallback ids if it has none, and the word offsets into those ids."""
        data, word_offsets = get_bytes_and_offsets(words)
        char_piece_ids = self._of_character[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        is_lead_byte = data & 0xC0 != 0x80
        piece_ids = char_piece_ids[np.cumsum(is_lead_byte) - 1]
        is_unknown = piece_ids == GONE
        if self._model.falls_back_to_bytes:
            fallback_ids = self._of_byte[data]
            is_symbol = is_lead_byte | is_unknown
        else:
            fallback_ids = self._unknown_id
            is_symbol = is_lead_byte & ~(is_unknown & np.roll(is_unknown, 1))
            is_symbol[word_offsets[:-1]] = True
        return (
            np.where(is_unknown, fallback_ids, piece_ids)[is_symbol],
            lengths_to_offsets(is_symbol)[word_offsets],
        )


def _broadcast_codec(
    spark: SparkSession, model: PieceModel
) -> Callable[[], PieceCodec]:
    """Broadcast the model as plain values so that workers can deserialise it without this package."""
    return broadcast_with_worker_cache(
        spark, lambda fields: PieceCodec(PieceModel(**fields)), vars(model)
    )


def _decode_with_replacement(surfaces: list[bytes], is_control: np.ndarray) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD. A multi-byte character cannot span a control id."""
    control_idx = np.flatnonzero(is_control).tolist()
    segments = (
        b"".join(surfaces[start:end])
        for start, end in zip([0, *control_idx], [*control_idx, len(surfaces)])
    )
    return _ESCAPED_BYTE_PATTERN.sub(
        "�", "".join(segment.decode(errors="surrogateescape") for segment in segments)
    )


def _to_binary_array(id_lists: pa.ListArray) -> pa.Array:
    buffers = (
        id_lists.offsets.to_numpy() * 4,
        id_lists.values.to_numpy().astype("<u4"),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, *map(pa.py_buffer, buffers)]
    )
