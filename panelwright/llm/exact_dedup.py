"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks. The blocks are sorted and each gets its rank as an id, so two blocks share
an id if and only if they are equal. Adjacent ids are then paired and ranked in the same way until each document
has a single id. Equality is always checked on content, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.joins import CountedCheckpoint
from panelwright.llm.corpus import (
    ROW_KEY,
    TEXT_EXPR,
    TEXT_HASH_EXPR,
    filter_canonical_rows,
    mark_canonical_rows,
)
from panelwright.session import checkpoint_reliably

BLOCK_CHARACTERS = 2048
# Collapse each run of ASCII whitespace to one space. Single spaces are skipped, as replacing them is a no-op.
NORMALISED_TEXT = rf"regexp_replace({TEXT_EXPR}, r'\s(?:\s+|(?<! ))', ' ')"

_BLOCK_POSITION_COLUMNS = (*ROW_KEY, "repeats", "position", "pieces")
_RUN_SCHEMA = """doc_id bigint, text_hash bigint, repeats bigint, position int, pieces int, slice int, run bigint,
    size bigint, borders array<struct<run: bigint, content: string>>"""
_BOUNDARY_RUNS_TYPE = pa.list_(
    pa.struct([("run", pa.int64()), ("content", pa.string())])
)


def find_exact_duplicates(
    documents: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Each document gets a content id (``level``, ``name``), the smallest document id in its group as ``keep_id``, the
    ``group_size``, and a ``kept`` flag. Null and empty texts form one group. Rows with the same id and text are
    reported once, with their count in ``repeats``.
    """
    return mark_canonical_rows(
        checkpoint_reliably(assign_content_ids(documents, block_characters)),
        ["level", "name"],
    )


def drop_exact_duplicates(
    documents: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, preserving all columns."""
    return filter_canonical_rows(
        documents, find_exact_duplicates(documents, block_characters)
    )


def assign_content_ids(
    documents: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Assign each document an id for its full text (``name``) and the pairing ``level`` that produced it.

    The texts are shuffled once. Each later level shuffles only ids, and half as many as the previous level.
    """
    blocks = _split_into_blocks(documents, block_characters)
    resolved_by_level = []
    for level in count():
        block_ids, max_blocks = _assign_block_ids(blocks)
        resolved_by_level.append(
            block_ids.filter("pieces = 1").selectExpr(
                *ROW_KEY, f"{level} AS level", "name", "repeats"
            )
        )
        if max_blocks <= 1:
            return aggregate(
                union_all(resolved_by_level),
                [*ROW_KEY, "level", "name"],
                "sum(repeats) AS repeats",
            )
        blocks = _pairs(block_ids.filter("pieces > 1"))


def _split_into_blocks(documents: DataFrame, block_characters: int) -> DataFrame:
    """Split each text into one row per block. An empty text produces one empty block."""
    if block_characters < 1:
        raise ValueError("A block holds at least one character.")
    blocks_expr = f"regexp_extract_all({NORMALISED_TEXT}, '(?s).{{1,{block_characters}}}+|^$', 0) AS blocks"
    indexed_blocks_expr = "transform(blocks, (block, n) -> struct(n AS position, size(blocks) AS pieces, block AS content))"
    split_documents = documents.selectExpr(
        "bigint(doc_id) AS doc_id", TEXT_HASH_EXPR, blocks_expr
    )
    return split_documents.selectExpr(
        *ROW_KEY, "1L AS repeats", f"inline({indexed_blocks_expr})"
    )


def _pairs(block_ids: DataFrame) -> DataFrame:
    """Concatenate each even-position block id with the next one. A trailing unpaired id is kept on its own."""
    return aggregate(
        block_ids,
        [
            *ROW_KEY,
            "shiftright(position, 1) AS pair",
            "shiftright(pieces + 1, 1) AS pairs",
        ],
        "sum(repeats) FILTER (WHERE position % 2 = 0) AS repeats",
        "min(name) FILTER (WHERE position % 2 = 0) AS former",
        "min(name) FILTER (WHERE position % 2 = 1) AS latter",
    ).selectExpr(
        *ROW_KEY,
        "repeats",
        "pair AS position",
        "pairs AS pieces",
        "concat_ws(' ', former, latter) AS content",
    )


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``content`` with the rank of its first occurrence. Also return the maximum blocks per document.

    The leading sort key is a content hash, which keeps the sampled range bounds small. Range partitioning also uses
    the row key to avoid skew: a block that makes up a third of the corpus is spread over a third of the partitions.
    Runs of equal content that span partitions are merged using each partition's boundary runs.
    """
    hashed_blocks = blocks.selectExpr(
        *_BLOCK_POSITION_COLUMNS, "content", "xxhash64(content) AS lead"
    )
    sorted_blocks = hashed_blocks.repartitionByRange(
        "lead", *ROW_KEY, "position"
    ).sortWithinPartitions("lead", "content")
    partitioned_blocks = sorted_blocks.selectExpr("*", "spark_partition_id() AS slice")
    runs = CountedCheckpoint(
        partitioned_blocks.mapInArrow(_mark_runs, _RUN_SCHEMA),
        most_pieces="coalesce(max(pieces), 0)",
    )
    # The broadcast lookup is built from about two rows per partition, regardless of data size.
    offsets = runs.rows.filter("size > 0").selectExpr(
        "slice", "sum(size) OVER (ORDER BY slice) - size AS base", "borders"
    )
    boundary_ids = offsets.selectExpr("slice", "base", "inline(borders)").selectExpr(
        "slice", "base", "run", "min(base + run) OVER (PARTITION BY content) AS name"
    )
    partition_lookup = aggregate(
        boundary_ids,
        ["slice", "base"],
        "map_from_entries(collect_list(struct(run, name))) AS stitched",
    )
    blocks_with_offsets = runs.rows.filter("size IS NULL").join(
        F.broadcast(partition_lookup), "slice"
    )
    return (
        blocks_with_offsets.selectExpr(
            *_BLOCK_POSITION_COLUMNS, "coalesce(stitched[run], base + run) AS name"
        ),
        runs.counts["most_pieces"],
    )


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each row of a sorted partition with the start index of its ``run`` of equal content.

    A final summary row holds the partition's ``size`` and boundary runs (``borders``). These are the runs with the
    partition's first or last hash, and the only ones that can also appear in another partition.
    """
    row_count, leading_runs, trailing_runs, output_batch = 0, [], [], None
    for batch in filter(len, batches):
        contents, hashes = batch["content"], batch["lead"].to_numpy()
        continues_run = (
            bool(trailing_runs) and trailing_runs[-1]["content"] == contents[0].as_py()
        )
        is_run_start = np.append(
            not continues_run,
            pc.not_equal(contents[1:], contents[:-1]).to_numpy(zero_copy_only=False),
        )
        prev_run_start = trailing_runs[-1]["run"] if continues_run else 0
        run_starts = np.maximum.accumulate(
            np.where(is_run_start, row_count + np.arange(len(batch)), prev_run_start)
        )
        first_hash = leading_runs[0]["lead"] if leading_runs else hashes[0]
        trailing_runs = [run for run in trailing_runs if run["lead"] == hashes[-1]]
        for runs, boundary_hash in (
            (leading_runs, first_hash),
            (trailing_runs, hashes[-1]),
        ):
            for index in np.flatnonzero(is_run_start & (hashes == boundary_hash)):
                runs.append(
                    {
                        "lead": boundary_hash,
                        "run": int(run_starts[index]),
                        "content": contents[index].as_py(),
                    }
                )
        row_count += len(batch)
        null_columns = {
            "size": pa.nulls(len(batch), pa.int64()),
            "borders": pa.nulls(len(batch), _BOUNDARY_RUNS_TYPE),
        }
        output_batch = pa.record_batch(
            {name: batch[name] for name in (*_BLOCK_POSITION_COLUMNS, "slice")}
            | {"run": run_starts}
            | null_columns
        )
        yield output_batch
    if output_batch is not None:
        boundary_runs = list(
            {run["run"]: run for run in leading_runs + trailing_runs}.values()
        )
        summary = {
            "slice": output_batch["slice"][0].as_py(),
            "size": row_count,
            "borders": boundary_runs,
        }
        yield pa.RecordBatch.from_pylist([summary], output_batch.schema)
