"""Shared helpers for training classifiers and recording evaluation metrics."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.schemas import DEVICE_TYPES
from watchtally.sources.files import Folder

log = logging.getLogger(__name__)

_EVALUATION_FILE = "evaluation.json"


def one_hot_device_features() -> list[Column]:
    """One-hot encode ``device_type``, with one column per known device type."""
    return [(F.col("device_type") == device).cast("int") for device in DEVICE_TYPES]


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label_col: str, model_dir: str
) -> None:
    """Fit and save a logistic regression that predicts the boolean column ``label_col``."""
    examples = df.select(
        _as_array(features).alias("values"), F.col(label_col).cast("double")
    )
    # Add one all-zero example per class so the fit is defined for empty or single-class input.
    dummy_examples = df.sparkSession.range(2).select(
        F.array_repeat(F.lit(0.0), len(features)), F.col("id").cast("double")
    )
    train_df = examples.union(dummy_examples).withColumn(
        "features", array_to_vector("values")
    )
    estimator = LogisticRegression(
        labelCol=label_col, regParam=1e-3, maxIter=30, tol=1e-4
    )
    estimator.fit(train_df).write().save(f"{model_dir}/classifier")


def with_probability(
    df: DataFrame, features: Sequence[Column], model_dir: str
) -> DataFrame:
    """Add the positive-class ``probability`` from the classifier saved in ``model_dir``."""
    model = LogisticRegressionModel.load(f"{model_dir}/classifier")
    scored = model.transform(
        df.withColumn("features", array_to_vector(_as_array(features)))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_classifier(scored: DataFrame, label_col: str, model_dir: str) -> None:
    """Save the row count, ROC AUC, observed positive rate and mean predicted probability."""
    predictions = scored.select("probability", F.col(label_col).cast("double"))
    row_count, positive_rate, mean_prob = predictions.agg(
        F.count("*"), F.avg(label_col), F.avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label_col
    )
    auc = (
        evaluator.evaluate(predictions) if row_count and 0 < positive_rate < 1 else None
    )
    metrics = {
        "rows": row_count,
        "area_under_roc": auc,
        "share": positive_rate,
        "mean_probability": mean_prob,
    }
    save_evaluation(scored.sparkSession, model_dir, metrics)


def save_evaluation(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's evaluation metrics and write them to ``model_dir``."""
    log.info("%s: %s", model_dir, metrics)
    Folder(spark, model_dir).write_text(_EVALUATION_FILE, json.dumps(metrics, indent=1))


def read_evaluation(spark: SparkSession, model_dir: str) -> dict:
    """Read the evaluation metrics saved in ``model_dir``."""
    return json.loads(Folder(spark, model_dir).read_text(_EVALUATION_FILE))


def _as_array(features: Sequence[Column]) -> Column:
    return F.array(*[feature.cast("double") for feature in features])
