"""A classifier of vectors: multinomial logistic regression on unit vectors, trained over the whole cluster."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

# Without intercepts, so that a few rows of a rare label count as much as those of a common one.
REGULARIZATION = 1e-3


def fit_classifier(rows: DataFrame, vec_col: str, label_col: str, regularization: float = REGULARIZATION, max_iter: int = 100) -> PipelineModel:
    """Learn to predict ``label_col`` (text, never NULL) from ``vec_col`` (array of numbers of one length)."""
    rows = rows.select(array_to_vector(vec_col).alias("_vector"), label_col)
    labels = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    unit = Normalizer(inputCol="_vector", outputCol="_unit")
    # Optimiser passes read the prepared rows again and again.
    ready = unit.transform(labels.transform(rows)).select("_unit", "_label").checkpoint(eager=True)
    model = LogisticRegression(
        featuresCol="_unit", labelCol="_label", predictionCol="_index", probabilityCol="_probability", rawPredictionCol="_raw",
        family="multinomial", regParam=regularization, maxIter=max_iter, standardization=False, fitIntercept=False,
    ).fit(ready)
    return PipelineModel([unit, model, IndexToString(inputCol="_index", outputCol="_predicted", labels=labels.labels)])


def classify(df: DataFrame, model: PipelineModel, vec_col: str, out_col: str) -> DataFrame:
    """``df`` with the label that the model gives each row's vector, always one it was trained on."""
    predicted = model.transform(df.withColumn("_vector", array_to_vector(vec_col)))
    return predicted.select(*[c for c in df.columns if c != out_col], predicted["_predicted"].alias(out_col))
