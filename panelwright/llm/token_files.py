"""Read and write token ids as flat binary files that a training loop can memory-map.

A folder contains parts in ascending ``doc_id`` order. Each part consists of three headerless little-endian files:

- ``<part>.tokens``: all token ids as uint16, or uint32 if the vocabulary requires it.
- ``<part>.offsets``: each document's start offset in that file, followed by the total token count, as uint64.
- ``<part>.doc_ids``: document ids as int64. Documents with a null id come last and have no entry.

The ``manifest`` Parquet table lists each part with its corpus-wide ``first_token`` and ``first_document`` offsets,
which are prefix sums of the part sizes. Each task attempt writes under a unique name and the manifest is committed
last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from panelwright.files import HadoopDirectory
from panelwright.llm.batches import (
    CHUNK_BYTES,
    split_ranges_by_size,
    split_batches_by_bytes,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)
from panelwright.llm.corpus import TEXT_EXPR
from panelwright.llm.pieces import ID_LIST_TYPE, PieceEncoder, build_id_lists

MANIFEST = "manifest"
_PIECES_PER_CALL = 256
_PART_SCHEMA = (
    "number int, part string, id_type string, documents bigint, tokens bigint"
)


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    parts: int | None = None,
) -> DataFrame:
    """Encode each text, append ``end_id``, write the token ids to a new ``folder`` and return its manifest.

    Special-token strings are encoded as plain text. Null or empty text yields only ``end_id``. Duplicate rows are all
    written, and rows with the same id are ordered by text hash. If ``parts`` is not set, Spark's shuffle settings
    determine the number of parts.
    """
    spark = documents.sparkSession
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.exists(MANIFEST):
        raise FileExistsError(f"{folder} holds token files already.")
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit integer.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    encoder = broadcast_with_worker_cache(spark, text_encoder, definition)
    write_partition = partial(
        _write_part,
        output_dir.location,
        encoder,
        end_id,
        "<u2" if max_token_id < 2**16 else "<u4",
    )

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    partitioned_df = (
        texts_df.repartitionByRange(parts, *sort_keys)
        if parts
        else texts_df.repartitionByRange(*sort_keys)
    )
    part_stats_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _PART_SCHEMA
    )
    # These unpartitioned windows are cheap because they process one row per part, not per document.
    manifest_df = part_stats_df.selectExpr(
        "*",
        "sum(documents) OVER (ORDER BY number) - documents AS first_document",
        "sum(tokens) OVER (ORDER BY number) - tokens AS first_token",
    )
    manifest_df.write.parquet(output_dir.path(MANIFEST))
    return spark.read.parquet(output_dir.path(MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and token ``ids``."""

    def to_list_array(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int64))

    return _read_parts(spark, folder, "ids", "array<bigint>", to_list_array)


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        ids_uint32 = np.asarray(ids, "<u4")
        return pa.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return _read_parts(spark, folder, "ids_crc32", "bigint", compute_checksums)


def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids. A plain byte-level tokenizer only runs on uncached pieces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str | tuple[str, ...]) -> list[int]:
        is_pretokenized = not isinstance(text, str)
        return tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids

    if not _is_plain_byte_level(tokenizer):
        return lambda texts: pa.array(
            [encode_text(text.as_py()) for text in texts], ID_LIST_TYPE
        )

    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        ids = np.fromiter(
            chain.from_iterable(
                map(encode_text, batched(pieces.to_pylist(), _PIECES_PER_CALL))
            ),
            np.int32,
        )
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return build_id_lists(
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), piece_offsets),
            ids,
        )

    return PieceEncoder(encode_pieces)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the standard split regex is applied to unmodified text and tokens have one character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            getattr(tokenizer.model, option, True) for option in unsupported_options
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _write_part(
    folder: str,
    encoder: Callable[[], Callable],
    end_id: int,
    id_type: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition to its three files and yield one manifest row. Empty partitions are skipped."""
    chunks = split_batches_by_bytes(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    part_name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    num_documents = num_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{part_name}.tokens") as token_file,
        filesystem.open_output_stream(f"{root}/{part_name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{root}/{part_name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for chunk in chain([first_chunk], chunks):
            id_lists = encoder()(chunk["text"])
            lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                id_lists.flatten().to_numpy().astype(id_type),
                np.cumsum(lengths),
                end_id,
            )
            token_file.write(ids.tobytes())
            offset_file.write(
                (num_tokens + np.cumsum(lengths + 1)).astype("<u8").tobytes()
            )
            doc_id_file.write(
                chunk["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            num_documents, num_tokens = num_documents + len(chunk), num_tokens + len(
                ids
            )
    part_stats = {
        "part": [part_name],
        "id_type": [id_type],
        "documents": [num_documents],
        "tokens": [num_tokens],
    }
    yield pa.record_batch(
        {"number": pa.array([partition_id], pa.int32()), **part_stats}
    )


def _read_parts(
    spark: SparkSession,
    folder: str,
    column_name: str,
    column_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Read one part per task. ``build_column`` turns a chunk's document offsets and token ids into the output column."""
    input_dir = HadoopDirectory(spark, folder)
    location = input_dir.location

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part_path = f"{location}/{entry['part']}"
            id_type = np.dtype(entry["id_type"])
            with (
                _open_input_file(f"{part_path}.offsets") as offset_file,
                _open_input_file(f"{part_path}.doc_ids") as doc_id_file,
            ):
                offsets = np.frombuffer(offset_file.read(), "<u8").astype(np.int64)
                non_null_doc_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    non_null_doc_ids,
                    pa.nulls(entry["documents"] - len(non_null_doc_ids), pa.int64()),
                ]
            )
            with _open_input_file(f"{part_path}.tokens") as token_file:
                if (len(offsets) - 1, token_file.size()) != (
                    entry["documents"],
                    entry["tokens"] * id_type.itemsize,
                ):
                    raise OSError(
                        f"The files of {part_path} do not have the sizes that the manifest gives."
                    )
                for start, end in split_ranges_by_size(
                    np.diff(offsets), CHUNK_BYTES // 4
                ):
                    chunk_offsets = offsets[start : end + 1] - offsets[start]
                    ids = np.frombuffer(
                        token_file.read_buffer(
                            int(chunk_offsets[-1]) * id_type.itemsize
                        ),
                        id_type,
                    )
                    global_offsets = entry["first_token"] + offsets[start:end]
                    columns = [
                        doc_ids[start:end],
                        global_offsets,
                        np.diff(chunk_offsets),
                        build_column(chunk_offsets, ids),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", column_name]
                    )

    manifest_df = spark.read.parquet(input_dir.path(MANIFEST))
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, {column_name} {column_type}",
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open_input_file(location: str) -> pa.NativeFile:
    """Open a file, using memory mapping for local paths and range reads for remote storage."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)
