"""Toxicity scores from logistic regression, fitted by FTRL-Proximal (McMahan et al. 2013).

Features are hashed unigrams, bigrams, and skip-grams that skip one or two words, encoded by presence. They use
the full 64-bit hash: in a small hash space, a long clean text would be likely to collide with an abusive word.
L1 regularisation sets most weights to exactly zero, so the model is small enough to broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import CountedCheckpoint
from panelwright.llm.batches import apply_text_udf
from panelwright.llm.corpus import TEXT_EXPR

THRESHOLD = 0.7

_WORD = re.compile(r"\w+")
_PAIR_DISTANCES = (1, 2, 3)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The feature key that stores the intercept in the weights.
_INTERCEPT = 0
_WEIGHT_SCHEMA = "feature bigint, weight double"


@dataclass(frozen=True)
class TrainingConfig:
    """Learning rate parameters (``alpha``, ``beta``), regularisation strengths and training sample limits.

    Labelled rows are hash-partitioned by id and text across learners, which train in parallel and whose weights
    are averaged. The partition count limits each learner to roughly ``examples_per_learner`` rows and
    ``bytes_per_learner`` of text. Partitions beyond ``max_learners`` are dropped, capping total rows and bytes.

    The model is broadcast at 16 bytes per weight. Exceeding ``max_weights`` raises an error instead of truncating.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 4
    examples_per_learner: int = 8_000
    bytes_per_learner: int = 64 * 1024 * 1024
    max_learners: int = 32
    max_weights: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding sorted feature hashes in ``features`` and their non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_weights(
        cls, weights: DataFrame, max_weights: int = TrainingConfig.max_weights
    ) -> ToxicityModel:
        checkpoint = CountedCheckpoint(weights)
        if checkpoint.counts["rows"] > max_weights:
            raise ValueError(
                f"The model has over {max_weights} weights. Raise the L1 penalty, or max_weights."
            )
        table = checkpoint.rows.toArrow().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        max_weights: int = TrainingConfig.max_weights,
    ) -> ToxicityModel:
        return cls.from_weights(
            spark.read.schema(_WEIGHT_SCHEMA).parquet(path), max_weights
        )

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        ).write.parquet(path)

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's ``text`` is toxic. A text without words uses only the intercept."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        def predict_probability(text: str) -> float:
            features, weights = broadcast_model.value
            return _sigmoid(
                weights[
                    _find_feature_indices(features, extract_hashed_features(text))
                ].sum()
            )

        return apply_text_udf(predict_probability, "double")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1, keyed by ``doc_id``) from the text alone.

    Null labels and ids are ignored, and an id with conflicting labels counts as toxic. The model is independent
    of input partitioning. With no labelled documents it has no weights and scores every text 0.5.
    """
    examples, num_learners = partition_training_examples(documents, labels, config)

    def fit_partition(table: pa.Table) -> pa.Table:
        return _fit_learner(table, config)

    weights = examples.groupBy("learner").applyInArrow(fit_partition, _WEIGHT_SCHEMA)
    deterministic_sum_expr = "aggregate(sort_array(collect_list(weight)), 0D, (total, weight) -> total + weight)"
    avg_weights = aggregate(
        weights, ["feature"], f"{deterministic_sum_expr} / {num_learners} AS weight"
    )
    return ToxicityModel.from_weights(avg_weights, config.max_weights)


def partition_training_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, int]:
    """Return the training sample (``learner``, ``turn``, ``text``, ``toxic``) and the number of learners.

    Rows are deduplicated, and texts that share an id are distributed across learners to avoid skew.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS toxic"
    ).dropna()
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    texts = texts.selectExpr("*", "xxhash64(doc_id, text) AS turn")
    sizes = texts.selectExpr("doc_id", "turn", "octet_length(text) AS bytes")
    sizes = sizes.join(
        aggregate(valid_labels, ["doc_id"], "max(toxic) AS toxic"), "doc_id"
    )
    labelled = CountedCheckpoint(
        aggregate(sizes, sizes.columns, "count(*) AS repeats"),
        bytes="coalesce(sum(bytes), 0)",
    )
    num_partitions = max(
        math.ceil(labelled.counts["rows"] / config.examples_per_learner),
        math.ceil(labelled.counts["bytes"] / config.bytes_per_learner),
        1,
    )
    num_learners = min(num_partitions, config.max_learners)
    assignments = labelled.rows.selectExpr(
        "*", f"int(pmod(turn, {num_partitions})) AS learner"
    )
    sample = CountedCheckpoint(
        assignments.filter(f"learner < {num_learners}"),
        repeated="count_if(repeats > 1)",
    )
    examples = texts.join(sample.broadcast_if_few(sample.rows), ["doc_id", "turn"])
    examples = examples.select("learner", "turn", "text", "toxic")
    if sample.counts["repeated"]:
        examples = examples.distinct()
    return examples.repartitionById(num_learners, "learner"), num_learners


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) per row, including duplicates."""
    scores = documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns. Requires no shuffle."""
    return documents.filter(model.score(documents.sparkSession) < threshold)


def extract_hashed_features(text: str) -> np.ndarray:
    """Return the distinct feature hashes of a text in ascending order, including the intercept."""
    words = _WORD.findall(text.lower())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    pair_hashes = (
        (hashes[:-gap] + np.uint64(gap)) * _ODD_MULTIPLIER + hashes[gap:]
        for gap in _PAIR_DISTANCES
    )
    features = np.sort(
        np.concatenate([np.array([_INTERCEPT], np.uint64), hashes, *pair_hashes]).view(
            np.int64
        )
    )
    return features[np.append(True, features[1:] != features[:-1])]


def fit_ftrl_proximal(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    feature_values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights with online FTRL-Proximal. Each example holds its active indices into ``feature_values``."""
    z = np.zeros(len(feature_values))
    grad_sq_sum = np.zeros(len(feature_values))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.maximum(np.abs(z[indices]) - config.l1, 0)
        inverse_learning_rate = (
            config.beta + np.sqrt(grad_sq_sum[indices])
        ) / config.alpha
        return (
            -np.sign(z[indices])
            * soft_thresholded
            / (inverse_learning_rate + config.l2)
        )

    for _ in range(config.epochs):
        for active, label in zip(examples, labels):
            weights = compute_weights(active)
            inputs = feature_values[active]
            prev_sq_sum = grad_sq_sum[active]
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            grad_sq_sum[active] = new_sq_sum = prev_sq_sum + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / config.alpha * weights
            )
    return compute_weights(slice(None))


def _fit_learner(table: pa.Table, config: TrainingConfig) -> pa.Table:
    """Fit one partition of the sample, using the features that occur in at least two of its toxic texts."""
    row_order = np.argsort(table["turn"].to_numpy())
    texts = [table["text"][row] for row in row_order]
    is_toxic = table["toxic"].to_numpy()[row_order] == 1
    features, toxic_counts = _count_recurring_features(compress(texts, is_toxic))
    examples = [
        _find_feature_indices(features, extract_hashed_features(text.as_py())).astype(
            np.int32
        )
        for text in texts
    ]
    counts = np.zeros(len(features), np.int64)
    for active in examples:
        counts[active] += 1
    scales = _compute_feature_scales(toxic_counts, counts, is_toxic.mean())
    scales[features == _INTERCEPT] = 1
    pruned_examples = [active[scales[active] > 0] for active in examples]
    weights = (
        fit_ftrl_proximal(
            pruned_examples, is_toxic.astype(int).tolist(), scales, config
        )
        * scales
    )
    return pa.table(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def _count_recurring_features(
    texts: Iterable[pa.Scalar],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and the features that occur in at least two texts, with their occurrence counts."""
    hashes = np.concatenate(
        [[_INTERCEPT] * 2, *(extract_hashed_features(text.as_py()) for text in texts)]
    )
    hashes.sort()
    features, duplicate_counts = np.unique(
        hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
    )
    return features, duplicate_counts + 1


def _compute_feature_scales(
    toxic_counts: np.ndarray, counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Compute each feature's scale from how far its toxic rate deviates from the base rate beyond two standard errors.

    Scaling inputs by their class counts follows Wang and Manning (2012). It prevents the thousands of neutral
    features in a long text from outweighing its few abusive words.
    """
    excess = np.abs(toxic_counts - counts * toxic_rate) - 2 * np.sqrt(
        counts * toxic_rate * (1 - toxic_rate)
    )
    return np.maximum(excess, 0) / (counts * max(toxic_rate, 1 - toxic_rate))


def _find_feature_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted array ``vocabulary``, skipping unknown features."""
    indices = np.searchsorted(vocabulary, features)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == features[in_bounds]]


def _sigmoid(margin: float) -> float:
    odds = math.exp(-abs(margin))
    return (1 if margin >= 0 else odds) / (1 + odds)
