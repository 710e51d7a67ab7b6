"""Byte-level BPE encoding and decoding from a rank file, with a two-tier lookup.

Pre-tokens in the vocabulary are resolved by a minimal perfect hash. All others start as a linked list of bytes,
and adjacent pairs are merged using a min-heap: lowest rank first, and leftmost on a tie.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelwright.llm.batches import (
    split_ranges_by_size,
    split_batches_by_bytes,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)
from panelwright.llm.corpus import TEXT_EXPR
from panelwright.llm.perfect_hash import PerfectHash
from panelwright.llm.pieces import (
    SPLIT_PATTERN,
    PieceEncoder,
    build_id_lists,
    concat_list_groups,
)

_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
# A heap entry is a packed integer: the merge rank in the high bits and the left token's position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Each uncached piece in a chunk allocates several Python objects at once, so keep the chunks and the cache small.
_CHUNK_BYTES = 1024 * 1024
_CACHE_BYTES = 16 * 1024 * 1024


def read_ranks(path: str) -> list[bytes]:
    """Read tokens in rank order from a file of ``base64 rank`` lines.

    Ranks must be contiguous from 0, and every byte must have a token.
    """
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError(f"The ranks in {path} have gaps.")
    if sum(len(token) == 1 for token in set(tokens_by_rank.values())) < 256:
        raise ValueError(f"{path} lacks a token for some byte.")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def encode_documents(
    documents: DataFrame, tokens: list[bytes], round_trip: bool = False
) -> DataFrame:
    """Encode each row's text, returning ``doc_id`` and token ``ids``. Adds no special tokens and needs no shuffle.

    Null or empty text produces no ids, and duplicate rows are preserved. With ``round_trip``,
    the same pass also returns the bytes ``decoded`` from the ids.
    """
    get_codec = broadcast_with_worker_cache(
        documents.sparkSession, ByteBpeCodec, tokens
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": get_codec().encode(chunk["text"]),
            }
            if round_trip:
                columns["decoded"] = get_codec().decode(columns["ids"])
            yield pa.record_batch(columns)
            pa.default_memory_pool().release_unused()

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    return texts.mapInArrow(
        encode,
        "doc_id bigint, ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    get_codec = broadcast_with_worker_cache(encoded.sparkSession, ByteBpeCodec, tokens)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["ids"].value_lengths().to_numpy(), _CHUNK_BYTES // 4
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": get_codec().decode(chunk["ids"]),
                    }
                )

    id_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return id_lists.mapInArrow(decode, "doc_id bigint, decoded binary")


class ByteBpeCodec:
    """Byte-level BPE encoder and decoder for Arrow arrays, backed by one vocabulary's lookup tables."""

    def __init__(self, tokens: list[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._tokens = pa.array(tokens, pa.binary())
        self._whole_tokens = PerfectHash(tokens)
        self._byte_ids = [ranks[bytes([value])] for value in range(256)]
        # Merge ranks indexed by left id, then right id. The extra last entry is for the linked list's end sentinel.
        self._merges: list[dict[int, int]] = [{} for _ in range(len(tokens) + 1)]
        for rank, token in enumerate(tokens):
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank
        self.encode = PieceEncoder(self._encode_pieces, _CACHE_BYTES)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        is_valid = np.ones(len(id_lists), bool)
        is_valid[
            np.searchsorted(list_offsets, np.flatnonzero(is_unknown), "right") - 1
        ] = False
        _, token_offsets, data = self._tokens.take(
            np.where(is_unknown, 0, ids)
        ).buffers()
        row_offsets = pa.py_buffer(
            np.frombuffer(token_offsets, np.int32, len(ids) + 1)[list_offsets]
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [pa.array(is_valid).buffers()[1], row_offsets, data],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        matches = list(map(_PRE_TOKEN_PATTERN.findall, pieces.to_pylist()))
        pre_tokens = list(map(str.encode, chain.from_iterable(matches)))
        ranks = self._whole_tokens.find(pre_tokens).tolist()
        ids = [
            self._merged(pre_token) if rank < 0 else (rank,)
            for pre_token, rank in zip(pre_tokens, ranks)
        ]
        id_lists = build_id_lists(
            lengths_to_offsets(map(len, ids)),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )
        return concat_list_groups(id_lists, lengths_to_offsets(map(len, matches)))

    def _merged(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to n bytes in O(n log n). A heap entry is stale once its position's merge rank changes."""
        merges, size = self._merges, len(pre_token)
        ids = [*map(self._byte_ids.__getitem__, pre_token), -1]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pair_ranks = [*map(dict.get, map(merges.__getitem__, ids), ids[1:]), None]
        heap = [
            rank << _POSITION_BITS | pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos, rank = entry & _POSITION_MASK, entry >> _POSITION_BITS
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            ids[pos], ids[removed_pos], pair_ranks[removed_pos] = rank, -1, None
            pair_ranks[left] = new_rank = merges[ids[left]].get(rank)
            if new_rank is not None:
                heappush(heap, new_rank << _POSITION_BITS | left)
            pair_ranks[pos] = new_rank = merges[rank].get(ids[right])
            if new_rank is not None:
                heappush(heap, new_rank << _POSITION_BITS | pos)
        return [token for token in ids if token >= 0]
