"""Text encoding with a per-piece cache, so that repeated words are tokenized only once.

Byte-level BPE never merges across matches of its split pattern. Texts are split only where that pattern is
guaranteed to split too, so concatenating the pieces' token ids gives exactly the ids of the full text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 48 * 1024 * 1024
ID_LIST_TYPE = pa.list_(pa.int32())

_BYTES = np.arange(256)
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
)
_IS_CLOSING_PUNCTUATION = np.isin(_BYTES, list(b'.,;:!?)"'))


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, caching up to ``cache_bytes`` of results.

    Frequent pieces tend to appear early, so cache entries are never evicted. Once the cache is full, uncached
    pieces are encoded once per call. The token ids never depend on the cache contents.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._memo_bytes = cache_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, piece_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(cache_to_distinct >= 0)
        result_indices = np.full(len(distinct_pieces), -1, np.int32)
        result_indices[cache_to_distinct[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))
        id_lists = pa.concat_arrays(
            [
                self._ids.take(cache_hits),
                self._learn(distinct_pieces.take(cache_misses)),
            ]
        )
        return concat_list_groups(
            id_lists.take(result_indices[dict_encoded.indices.to_numpy()]),
            piece_offsets,
        )

    def _learn(self, pieces: pa.Array) -> pa.ListArray:
        ids = self._encode_pieces(pieces)
        if (
            sum(array.nbytes for array in (self._pieces, self._ids, pieces, ids))
            <= self._memo_bytes
        ):
            self._pieces = pa.concat_arrays([self._pieces, pieces])
            self._ids = pa.concat_arrays([self._ids, ids])
        return ids


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, and the index of each text's first piece followed by the total piece count.

    Texts are split before the last space or line feed preceding a visible character, after such a line feed, and
    between a letter or digit and closing punctuation.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    current_bytes, next_bytes = data[:-1], data[1:]
    next_is_visible = _STARTS_VISIBLE[next_bytes] & ~is_boundary[1:-1]
    is_line_end = (current_bytes == ord("\n")) & next_is_visible
    is_boundary[:-2] |= is_line_end | ((current_bytes == ord(" ")) & next_is_visible)
    is_boundary[1:-1] |= is_line_end | (
        _IS_ALPHANUMERIC[current_bytes] & _IS_CLOSING_PUNCTUATION[next_bytes]
    )
    split_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(split_offsets, offsets)


def build_id_lists(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
