"""Predict a product's list price from its name and pack size, to assess launches and mispricing.

Log price is modelled as one coefficient per word of the name, such as a brand or a category, plus
a slope on log amount, since large packs are cheaper per unit.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.text import words
from shelfdrift.models.training import (
    TrainingConfig,
    fit_and_save_model,
    categorical_term,
)
from shelfdrift.operators.ranking import compute_exact_medians
from shelfdrift.sources.workspace import checkpoint

# The amount is encoded as one term per 10% step above or below the reference amount.
SIZE_STEP = 1.1
REFERENCE_AMOUNT = 100.0

_PACK_KEY = ["basepack", "unit", "amount"]


def predict_fair_prices(
    units_df: DataFrame, model_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Predict each pack's median list price. Names whose length is divisible by 4 are held out."""
    packs_df = checkpoint(
        compute_exact_medians(units_df, _PACK_KEY, "list_price").select(
            *_PACK_KEY,
            F.col("median").cast("double").alias("typical_price"),
            (F.length("basepack") % 4 == 0).alias("held_out"),
        )
    )
    features_df = with_price_terms(packs_df)
    train_df = features_df.filter(~F.col("held_out")).withColumn(
        "label", F.log("typical_price")
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return packs_df.withColumn("fair_price", F.exp(F.lit(min_label or 0.0)))
    model = fit_and_save_model(
        LinearRegression(), train_df, model_dir, config, penalty=1.0
    )
    # Clip to the training range so a name with hundreds of words cannot yield an extreme price.
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return model.transform(features_df).select(
        *packs_df.columns, F.exp(clipped_prediction).alias("fair_price")
    )


def with_price_terms(packs_df: DataFrame) -> DataFrame:
    """Add the saved model's input ``terms``, derived from ``basepack``, ``unit`` and ``amount``."""
    size_steps = F.round(F.log(SIZE_STEP, F.col("amount") / REFERENCE_AMOUNT)).cast(
        "int"
    )
    size_terms = F.array_repeat(
        categorical_term("larger", size_steps > 0), F.abs(size_steps)
    )
    unit_terms = F.array(categorical_term("unit", F.col("unit")))
    return packs_df.withColumn(
        "terms", F.concat(words(F.col("basepack")), unit_terms, size_terms)
    )
