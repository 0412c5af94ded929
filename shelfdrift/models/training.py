"""Training utilities shared by all persisted models.

Each model is linear in the hashed ``terms`` of an example. Feature hashing avoids a pass to build
a vocabulary and keeps the model size independent of the data size.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.sources.versions import VersionedFolder
from shelfdrift.sources.workspace import checkpoint

EXAMPLES_PER_TASK = 25_000

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training stops once an iteration improves the loss by under ``tolerance``.

    ``max_steps`` is only a safeguard against non-convergence; reaching it logs a warning.
    """

    features: int = 2**16
    tolerance: float = 1e-5
    max_steps: int = 1000


def categorical_term(name: str, value: Column) -> Column:
    """Encode a categorical feature as a term like ``size = true``, distinct from any word."""
    return F.concat_ws("", F.lit(f"{name} = "), value.cast("string"))


def classify(
    examples: DataFrame,
    is_training: Column,
    model_dir: str,
    config: TrainingConfig,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression and add ``score``, the probability that ``label`` is 1.

    The score defaults to 0.5 if there are no labelled training examples.
    """
    train_df = examples.filter(is_training & F.col("label").isin(0, 1))
    estimator = LogisticRegression(family="binomial")
    model = fit_and_save_model(estimator, train_df, model_dir, config, penalty)
    if model is None:
        return examples.withColumn("score", F.lit(0.5))
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(examples).select(*examples.columns, score)


def fit_and_save_model(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    model_dir: str,
    config: TrainingConfig,
    penalty: float,
) -> PipelineModel | None:
    """Fit ``label`` on ``terms``, save the model as a new version and return the reloaded model.

    Duplicate examples are aggregated into one weighted row. ``penalty`` is the L2 regularisation
    strength and is divided by the number of examples, so its effect shrinks as the data grows.
    Returns ``None`` if there are no examples.
    """
    weighted_examples = checkpoint(
        train_df.groupBy("terms", "label").agg(F.count("*").alias("weight"))
    )
    num_distinct, num_examples = weighted_examples.agg(
        F.count("*"), F.sum("weight")
    ).first()
    if not num_distinct:
        return None
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=config.features),
        estimator.setParams(
            weightCol="weight",
            regParam=penalty / num_examples,
            standardization=False,
            tol=config.tolerance,
            maxIter=config.max_steps,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        weighted_examples.coalesce(math.ceil(num_distinct / EXAMPLES_PER_TASK))
    )
    if model.stages[-1].summary.totalIterations >= config.max_steps:
        _LOG.warning(
            "the model in %s had not settled after %d steps",
            model_dir,
            config.max_steps,
        )
    path = VersionedFolder(train_df.sparkSession, model_dir).publish_model(model)
    return PipelineModel.load(path)
