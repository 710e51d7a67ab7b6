import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from panelwright.llm import queries
from panelwright.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    partition_training_examples,
    drop_toxic,
    fit_toxicity,
    fit_ftrl_proximal,
    score_toxicity,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_prose,
    read_table_rows,
)

SMALL_LEARNERS = TrainingConfig(examples_per_learner=200)


@pytest.fixture
def labelled(spark, make_table):
    """Return documents and labels with two synthetic insults: a unigram and a skip-gram of two benign words."""
    suffixes = ["grumpkin", "you {} turnip", "turnip", "you", "turnip you", "", "", ""]
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 25)} {suffixes[doc_id % 8].format(generate_prose(doc_id, 1))}",
        )
        for doc_id in range(600)
    ]
    return make_table(rows), spark.range(600).selectExpr(
        "id AS doc_id", "int(id % 8 < 2) AS toxic"
    )


def test_two_updates_match_ftrl_proximal_formula():
    config = TrainingConfig(alpha=1, beta=1, l1=0.1, l2=0, epochs=1)
    first_weight = (0.5 - 0.1) / 1.5
    gradient = 1 / (1 + math.exp(-first_weight)) - 1
    sqrt_n = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (sqrt_n - 0.5) * first_weight
    weights = fit_ftrl_proximal(
        [np.array([0, 1]), np.array([0])], [1, 1], np.array([1, 0.1, 1]), config
    )
    assert weights.tolist() == [pytest.approx((-z - 0.1) / (1 + sqrt_n)), 0, 0]


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [r.score for r in rows if r.held_out and labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (toxic_scores >= 0.7).mean() > 0.5 and (clean_scores >= 0.7).mean() < 0.02


def test_query_scores_match_reference_ftrl_with_unhashed_features(spark, data_dir):
    def extract_features(text):
        words = re.findall(r"\w+", text.lower())
        return {
            (),
            *words,
            *((gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])),
        }

    def hash_sort_key(row):
        seed = xxh64_intdigest(row[0].to_bytes(8, "little", signed=True), 42)
        return (xxh64_intdigest(row[1].encode(), seed) + 2**63) % 2**64

    documents = read_table_rows(data_dir, "documents", "doc_id", "text")
    config = TrainingConfig()
    label_rows = read_table_rows(data_dir, "labels", "doc_id", "toxic")
    labels = {
        doc_id: toxic
        for doc_id, toxic in label_rows
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    examples = [
        (extract_features(text), labels[doc_id])
        for doc_id, text in sorted(documents, key=hash_sort_key)
        if doc_id in labels
    ]
    toxic_rate = sum(toxic for _, toxic in examples) / len(examples)
    doc_freq = Counter(feature for features, _ in examples for feature in features)
    toxic_doc_freq = Counter(
        feature for features, toxic in examples if toxic for feature in features
    )
    scales = {}
    for feature, n in (
        (feature, doc_freq[feature])
        for feature in toxic_doc_freq
        if toxic_doc_freq[feature] > 1
    ):
        excess_deviation = abs(
            toxic_doc_freq[feature] - n * toxic_rate
        ) - 2 * math.sqrt(n * toxic_rate * (1 - toxic_rate))
        scales[feature] = (
            max(excess_deviation, 0) / (n * max(toxic_rate, 1 - toxic_rate))
            if feature
            else 1
        )
    z, squared_grad_sums = Counter(), Counter()

    def compute_weight(feature):
        learning_rate = config.alpha / (
            config.beta + math.sqrt(squared_grad_sums[feature])
        )
        return -math.copysign(max(abs(z[feature]) - config.l1, 0), z[feature]) / (
            1 / learning_rate + config.l2
        )

    def score(features):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * scales[feature]
                    for feature in features & scales.keys()
                )
            )
        )

    for features, toxic in examples * config.epochs:
        error = score(features) - toxic
        for feature in features & scales.keys():
            gradient = error * scales[feature]
            sigma = (
                math.sqrt(squared_grad_sums[feature] + gradient**2)
                - math.sqrt(squared_grad_sums[feature])
            ) / config.alpha
            z[feature] += gradient - sigma * compute_weight(feature)
            squared_grad_sums[feature] += gradient**2
    actual = dict(
        queries.toxicity_scores(spark, data_dir).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(
        {doc_id: score(extract_features(text)) for doc_id, text in documents}, abs=1e-9
    )


def test_fit_raises_when_model_exceeds_max_weights(labelled):
    num_weights = len(fit_toxicity(*labelled).weights)
    assert (
        len(fit_toxicity(*labelled, TrainingConfig(max_weights=num_weights)).weights)
        == num_weights
    )
    with pytest.raises(ValueError, match="max_weights"):
        fit_toxicity(*labelled, TrainingConfig(max_weights=num_weights - 1))


def test_detects_skip_grams_and_unigram_at_end_of_long_text(labelled, make_table):
    model = fit_toxicity(*labelled, SMALL_LEARNERS)
    toxic_rows = [(20, f"{LONG_TEXT} GRUMPKIN!"), (21, "Oh, you utter turnip.")]
    clean_rows = [(22, "a turnip for you")]
    documents = make_table(EDGE_CASE_ROWS + toxic_rows + clean_rows)
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS + clean_rows
    )
    assert len(model.weights) < 50


def test_model_is_unaffected_by_partitioning_duplicates_and_null_labels(
    spark, labelled, configure, tmp_path
):
    documents, labels = labelled
    fit_toxicity(documents, labels, SMALL_LEARNERS).save(spark, str(tmp_path / "model"))
    saved_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    configure("spark.sql.shuffle.partitions", "3")
    noisy_labels = labels.union(labels).union(
        spark.sql("VALUES (NULL, 1), (2, NULL), (9999, 1)")
    )
    refit_model = fit_toxicity(documents.union(documents), noisy_labels, SMALL_LEARNERS)
    assert np.array_equal(
        saved_model.features, refit_model.features
    ) and np.array_equal(saved_model.weights, refit_model.weights)


@pytest.mark.parametrize(
    "training",
    [
        TrainingConfig(examples_per_learner=100),
        TrainingConfig(bytes_per_learner=100_000),
    ],
)
def test_learner_partitions_stay_balanced_with_skewed_ids_and_long_texts(
    spark, make_table, training
):
    documents = make_table([(7, str(i).ljust(1000)) for i in range(600)] * 2)
    examples_df, num_learners = partition_training_examples(
        documents, spark.sql("SELECT 7 AS doc_id, 1 AS toxic"), training
    )
    rows_per_learner = collect_row_counts(examples_df, "learner")
    assert num_learners == len(rows_per_learner) == 6
    assert rows_per_learner.total() == 600 and max(rows_per_learner.values()) < 140


def test_all_scores_are_one_half_without_training_examples(
    labelled, odd_documents, no_documents
):
    model = fit_toxicity(no_documents, labelled[1])
    assert collect_row_counts(
        score_toxicity(odd_documents, model), "score", "predicted"
    ) == {(0.5, 0): len(EDGE_CASE_ROWS)}
    assert score_toxicity(no_documents, model).count() == 0


def test_predicts_non_toxic_when_all_labels_are_clean(spark, odd_documents):
    model = fit_toxicity(
        odd_documents, spark.range(9).selectExpr("id AS doc_id", "0 AS toxic")
    )
    assert all(
        row.score < 0.5 for row in score_toxicity(odd_documents, model).collect()
    )
