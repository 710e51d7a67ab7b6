"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelwright.functions.frames import aggregate
from panelwright.functions.graph import connected_components
from panelwright.functions.joins import salted_left_join
from panelwright.llm.batches import apply_text_udf
from panelwright.llm.corpus import (
    ROW_KEY,
    TEXT_HASH_EXPR,
    filter_canonical_rows,
    mark_canonical_rows,
)
from panelwright.llm.hamming import FINGERPRINT_BITS, find_pairs_within_distance
from panelwright.session import checkpoint_reliably

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hashes := [
        xxh64_intdigest(shingle, HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Each document gets its ``fingerprint``, the smallest id in its group as ``keep_id``, the ``group_size``, and a
    ``kept`` flag. Texts with no words share fingerprint zero and are linked like any others. Rows with the same id
    and text are returned once, with their count in ``repeats``. The text column is never shuffled.
    """
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word.")
    hashed_df = documents.select(
        "doc_id",
        F.expr(TEXT_HASH_EXPR),
        apply_text_udf(
            partial(fingerprint, shingle_words=shingle_words), "bigint"
        ).alias("fingerprint"),
    )
    distinct_df = checkpoint_reliably(
        aggregate(hashed_df, hashed_df.columns, "count(*) AS repeats")
    )
    components_df = connected_components(
        find_pairs_within_distance(distinct_df, max_distance), "one", "other"
    ).toDF("fingerprint", "root")
    joined_df = salted_left_join(
        distinct_df, components_df, ["fingerprint"], ", ".join(ROW_KEY)
    )
    clustered_df = checkpoint_reliably(
        joined_df.selectExpr(
            *distinct_df.columns, "coalesce(root, fingerprint) AS root"
        )
    )
    return mark_canonical_rows(clustered_df, ["root"]).drop("root")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row, with all original columns, for each document that :func:`find_near_duplicates` marks as kept."""
    return filter_canonical_rows(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )
