"""Synthetic text data and shared test helpers."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame


def generate_prose(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_prose(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, LONG_TEXT),
    (6, "Ça va? 日本語 🙂 It's  2 o'clock.\r\n\n\x00<|endoftext|>   x  "),
    (7, "a row that is repeated"),
    (7, "a row that is repeated"),
    (8, "one id with this text"),
    (8, "and with quite another"),
    (None, "a text without any id"),
    (None, "One"),
    (-(2**63), "the lowest id of all"),
]

# Hypothesis strategy for batches of short texts with many token boundary characters.
EDGE_CASE_TEXTS = strategies.lists(
    strategies.text(
        strategies.sampled_from(
            [*"  \n\n\t\r\x0b\x1c\x85\xa0  　''stlre.,)\"Aé1²日«…🙂\x00\x7f"]
        )
    ),
    min_size=1,
    max_size=6,
)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns and count each distinct row, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
