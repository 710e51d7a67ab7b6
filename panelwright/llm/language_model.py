"""A naive Bayes language classifier over hashed character n-grams, trained on a labelled corpus."""

from __future__ import annotations

import html
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from panelwright.functions.frames import aggregate
from panelwright.llm.batches import split_batches_by_bytes, apply_text_udf
from panelwright.llm.corpus import TEXT_EXPR

NUM_HASH_BUCKETS = 2**16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Below the kana (U+3040), keep letters and marks and map everything else to a space. All higher code points are kept.
_LETTER_LOOKUP = np.array(
    [code if category(chr(code))[0] in "LM" else _SPACE for code in range(0x3040)],
    "<u4",
)
# Fraction of each language's probability mass spread uniformly, so that unseen n-grams have non-zero probability.
_SMOOTHING = 0.05
_COUNT_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram hash bucket for each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, spark: SparkSession) -> Column:
        """Return a column of per-language likelihoods for ``text``, normalised to sum to one; null if it has no letters.

        Overlapping n-grams are highly correlated, so n of them are weighted as sqrt(n) independent observations.
        """
        broadcast = spark.sparkContext.broadcast(self.log_probabilities)

        def score_text(text: str) -> np.ndarray | None:
            ngrams = hash_ngrams(text)
            if not len(ngrams) or not broadcast.value.size:
                return None
            buckets, counts = np.unique(ngrams, return_counts=True)
            log_likelihoods = (
                counts @ broadcast.value.take(buckets, axis=0) / np.sqrt(len(ngrams))
            )
            likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
            return likelihoods / likelihoods.sum()

        return apply_text_udf(score_text, "array<double>")


def fit_language_model(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model by counting the n-grams in ``text`` per ``lang``. Rows with no language or no letters are ignored.

    The model is broadcast and takes 256 KB per language. ``max_languages`` caps its size: a corpus with more languages
    raises ValueError before counting starts, rather than having languages dropped.
    """
    labelled_df = documents.selectExpr(
        "lower(trim(lang)) AS lang", f"{TEXT_EXPR} AS text"
    ).filter("lang <> ''")
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages. Clean the labels, or raise max_languages."
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), NUM_HASH_BUCKETS), np.int64)
        for chunk in split_batches_by_bytes(batches, _COUNT_CHUNK_BYTES):
            for language in chunk["lang"].unique():
                texts = (
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
                ngrams = hash_ngrams(" ".join(texts))
                counts[languages.index(language.as_py())] += np.bincount(
                    ngrams, minlength=NUM_HASH_BUCKETS
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = aggregate(
        labelled_df.mapInArrow(count_ngrams, "cell bigint, n bigint"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros((len(languages), NUM_HASH_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / NUM_HASH_BUCKETS)
    return LanguageModel(
        [languages[index] for index in observed],
        np.ascontiguousarray(log_probs.T, np.float32),
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the unigram and centred trigram hash buckets for each lower-cased letter. HTML entities are unescaped."""
    codes = np.frombuffer(f" {html.unescape(text).lower()} ".encode("utf-32-le"), "<u4")
    codes = np.where(
        codes < len(_LETTER_LOOKUP), _LETTER_LOOKUP.take(codes, mode="clip"), codes
    )
    unigrams = codes[1:-1] * _HASH_MULTIPLIER
    trigrams = (
        (unigrams + codes[:-2]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER
    letter_idx = np.flatnonzero(codes[1:-1] != _SPACE)
    return np.concatenate(
        [unigrams.take(letter_idx), trigrams.take(letter_idx)]
    ) // np.uint32(2**32 // NUM_HASH_BUCKETS)
