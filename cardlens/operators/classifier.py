"""Fraud classifier: train on labelled rows, score held-out rows with a fraud probability.

A Spark ML pipeline, so training is distributed (each optimiser step is one tree
aggregate over the partitions) and scoring is a plain projection:

* ``Imputer`` fills null and NaN features with the training mean;
* ``VectorAssembler`` + ``StandardScaler`` build the feature vector;
* ``LogisticRegression`` with per-row weights that balance the rare fraud class.

Rows are split by a rule on the row id (``id mod 5 = 0`` is held out), which is
repeatable and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.schema import DEFAULT_ROLES, Roles, feature_columns

HOLDOUT_MOD = 5


class OneClass(ValueError):
    """The training rows hold at most one class; ``score`` is the only sensible answer."""

    def __init__(self, score: float):
        super().__init__("training rows must hold both classes")
        self.score = score


@dataclass
class FraudModel:
    model: PipelineModel | None
    auc: float | None
    scored: DataFrame


def model_inputs(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> list[str]:
    """Time, the feature columns and the amount, in table order."""
    feats = feature_columns(df, roles.feature_prefix)
    return [c for c in df.columns if c == roles.time or c in feats or c == roles.amount]


def _prepared(df: DataFrame, inputs: list[str], roles: Roles) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in inputs]
    return df.select(F.col(roles.id), F.col(roles.label), *cols)


def train_fraud_classifier(df: DataFrame, roles: Roles = DEFAULT_ROLES, max_iter: int = 100) -> PipelineModel:
    """Fit the pipeline on rows with label 0 or 1 whose id is not held out."""
    inputs = model_inputs(df, roles)
    train = _prepared(df, inputs, roles).where(
        F.col(roles.label).isin(0, 1) & (F.pmod(F.col(roles.id), F.lit(HOLDOUT_MOD)) != 0)
    )
    counts = {r[roles.label]: r["n"] for r in train.groupBy(roles.label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise OneClass(float(n1 > 0))
    # An input without any value in the training rows has no mean to fill in and says nothing.
    filled = train.agg(*(F.count(F.nanvl(c, F.lit(None))).alias(c) for c in inputs)).first()
    inputs = [c for c in inputs if filled[c]]
    total = n0 + n1
    weight = F.when(F.col(roles.label) == 1, F.lit(total / (2.0 * n1))).otherwise(F.lit(total / (2.0 * n0)))
    train = train.withColumn("_w", weight).withColumn("_y", F.col(roles.label).cast("double"))
    imputed = [f"{c}__filled" for c in inputs]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_features", labelCol="_y", weightCol="_w", maxIter=max_iter, regParam=1e-4,
                probabilityCol="_prob", rawPredictionCol="_raw_pred", predictionCol="_pred",
            ),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """txn_id, label and fraud_score in [0, 1] for the held-out rows (id mod 5 = 0)."""
    inputs = model_inputs(df, roles)
    held = _prepared(df, inputs, roles).where(F.pmod(F.col(roles.id), F.lit(HOLDOUT_MOD)) == 0)
    out = model.transform(held)
    return out.select(roles.id, roles.label, vector_to_array("_prob").getItem(1).alias("fraud_score"))


def holdout_auc(scored: DataFrame, roles: Roles = DEFAULT_ROLES) -> float | None:
    """Area under the ROC curve of fraud_score against the label on held-out rows."""
    labelled = scored.where(F.col(roles.label).isin(0, 1)).select(
        F.col("fraud_score").alias("_s"), F.col(roles.label).cast("double").alias("_y")
    )
    classes = {r["_y"] for r in labelled.select("_y").distinct().collect()}
    if classes != {0.0, 1.0}:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC")
    return float(ev.evaluate(labelled))


def fraud_classifier(df: DataFrame, model_path: str, roles: Roles = DEFAULT_ROLES) -> FraudModel:
    """Train, save the model to ``model_path``, score held-out rows and report AUC.

    Scoring uses the model as loaded back from ``model_path``: that is the model a later
    scoring job would use, and it carries no training summary (which holds a reference to
    the session and cannot be shipped to tasks). When the training rows hold one class only,
    there is no model, and every held-out row gets that class as its score.
    """
    try:
        trained = train_fraud_classifier(df, roles)
    except OneClass as e:
        held = df.where(F.pmod(F.col(roles.id), F.lit(HOLDOUT_MOD)) == 0)
        return FraudModel(None, None, held.select(roles.id, F.lit(e.score).alias("fraud_score")))
    trained.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = score(model, df, roles)
    return FraudModel(model, holdout_auc(scored, roles), scored.select(roles.id, "fraud_score"))
