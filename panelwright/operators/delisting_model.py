"""Distinguish performance delistings (failures) from mergers and exchange moves using final price history.

The delisting reason determines whether a missing final return is imputed, but the vendor often omits it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.text import literals
from panelwright.operators.universe import join_instruments

NEUTRAL_REASONS = ("merger", "exchange_move")
TEST_FROM = date(2025, 1, 1)
# Lookback windows for the price change features, in bars before the last one.
HORIZONS = (20, 60, 250)
RECENT_BARS = 60
RIDGE_PENALTY = 0.05
# Summation order varies across executors. Rounding removes the floating-point noise so runs are reproducible.
WEIGHT_DECIMALS = 6

# Features are bounded so that a single sentinel price cannot dominate them.
FEATURES = {
    **{
        f"change_{horizon}": f"tanh(min_by(log_price, age) - max_by(log_price, IF(age <= {horizon}, age, NULL)))"
        for horizon in HORIZONS
    },
    "turbulence": f"coalesce(avg(IF(age < {RECENT_BARS}, tanh(10 * abs(move)), NULL)), 0)",
    "falling_share": f"coalesce(avg(IF(age < {RECENT_BARS}, int(move < 0), NULL)), 0)",
    "idle_share": f"coalesce(avg(IF(age < {RECENT_BARS}, int(volume = 0), NULL)), 0)",
}


def extract_delisting_features(bars: DataFrame) -> DataFrame:
    """Extract features from each instrument's final valid bars. ``age`` is the offset in bars from the last one."""
    desc_window = "OVER (PARTITION BY asset_id ORDER BY date DESC)"
    indexed_bars = bars.selectExpr(
        "asset_id", "date", "volume", "ln(adjusted_close) AS log_price"
    ).selectExpr(
        "*",
        f"row_number() {desc_window} - 1 AS age",
        f"log_price - lead(log_price) {desc_window} AS move",
    )
    return aggregate(
        indexed_bars,
        ["asset_id"],
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def classify_delistings(
    bars: DataFrame, assets: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each delisting's failure probability with a logistic regression trained on those before ``test_from``."""
    delisted = assets.filter("delist_date IS NOT NULL").selectExpr(
        "asset_id",
        f"""CASE WHEN delist_reason = 'performance' THEN true
                 WHEN delist_reason IN ({literals(NEUTRAL_REASONS)}) THEN false END AS is_performance""",
        f"""CASE WHEN is_performance IS NULL THEN 'unlabelled'
                 WHEN delist_date < DATE '{test_from}' THEN 'train' ELSE 'test' END AS subset""",
    )
    features = extract_delisting_features(bars.join(delisted, "asset_id", "left_semi"))
    examples = CountedCheckpoint(
        join_instruments(features, delisted, "subset", "is_performance"),
        failures="count_if(subset = 'train' AND is_performance)",
        others="count_if(subset = 'train' AND NOT is_performance)",
    )
    has_both_classes = examples.counts["failures"] and examples.counts["others"]
    log_odds = (
        _fit_log_odds(examples.rows.filter("subset = 'train'"))
        if has_both_classes
        else "0"
    )
    return examples.rows.selectExpr(
        "asset_id",
        "subset",
        "is_performance",
        f"1 / (1 + exp(-({log_odds}))) AS p_performance",
    )


def compute_test_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute row counts, accuracy, Brier score and ROC AUC on the test set."""
    test_df = predictions.filter("subset = 'test'").selectExpr(
        "double(is_performance) AS label", "p_performance"
    )
    metrics = test_df.selectExpr(
        "count(*) AS test_rows",
        "count_if(label = 1) AS test_failures",
        "avg(int(round(p_performance) = label)) AS accuracy",
        "avg(pow(p_performance - label, 2)) AS brier_score",
    ).first()
    has_both_classes = 0 < metrics.test_failures < metrics.test_rows
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_performance").evaluate(
            test_df
        )
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "roc_area": auc}


def _fit_log_odds(train_df: DataFrame) -> str:
    vectors = train_df.select(
        array_to_vector(F.expr(f"array({', '.join(FEATURES)})")).alias("features"),
        F.expr("double(is_performance) AS label"),
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(vectors)
    weights = dict(zip(FEATURES, model.coefficients)) | {"1": model.intercept}
    return " + ".join(
        f"{weight:.{WEIGHT_DECIMALS}f}D * {name}" for name, weight in weights.items()
    )
