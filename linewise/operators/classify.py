"""Letter-grade prediction from test scores, with Spark ML.

A random forest learns the grade from the four test scores and the Final
score. Missing scores are imputed with the column median learned on the
training rows. Predictions are out of fold: rows are dealt into ``k`` folds (two
by default) by a hash of their identity, stable across runs and task layouts; each fold
is predicted by a model trained on the other folds, so every row is used for
training and every prediction comes from a model that did not see the row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["test1", "test2", "test3", "test4", "final"]


def fold_of(*identity: str, folds: int = 2) -> F.Column:
    """The fold of a row, from a hash of its identity columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in identity]), F.lit(folds)).cast("int")


def train_grade_model(train: DataFrame, label: str = "label", seed: int = 7):
    """Fit the pipeline: impute, assemble, index labels, random forest, decode."""
    imputed = [f"_{c}" for c in FEATURES]
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=20, maxDepth=8, seed=seed
    )
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="_features"),
            indexer,
            forest,
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[2].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return model, decode


def predict_grades(rows: DataFrame, identity: list[str], folds: int = 2) -> DataFrame:
    """Predict every row's grade out of fold.

    Returns ``*identity, grade, predicted, fold``. The label is the grade
    upper-cased, so ``b+`` and ``B+`` are one class.
    """
    labeled = rows.withColumn("label", F.upper(F.col("grade"))).withColumn(
        "fold", fold_of("label", *FEATURES, folds=folds)
    )
    for c in FEATURES:
        labeled = labeled.withColumn(c, F.col(c).cast("double"))
    parts = []
    for f in range(folds):
        model, decode = train_grade_model(labeled.where(F.col("fold") != f))
        scored = decode.transform(model.transform(labeled.where(F.col("fold") == f)))
        parts.append(scored.select(*identity, "grade", "predicted", "fold"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def accuracy(predictions: DataFrame) -> DataFrame:
    """Out-of-fold accuracy of :func:`predict_grades` output, per fold."""
    hit = (F.upper(F.col("grade")) == F.col("predicted")).cast("double")
    return predictions.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")
    )
