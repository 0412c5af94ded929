"""Predict the probability that a marketplace title is missing from its shop's next run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.analytics.products import adjacent_run_value, run_window
from shelfdrift.functions.prices import review_count
from shelfdrift.models.training import TrainingConfig, classify, categorical_term
from shelfdrift.operators.runs import RUN_KEY, build_run_calendar
from shelfdrift.sources.workspace import checkpoint

_TITLE_KEY = ["source", "sku"]


def predict_drop_risk(
    listings: DataFrame, model_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score the titles in each shop's last two runs with a model trained on all earlier runs.

    Features never look ahead, and no shop's last run is used in training, so the second-to-last
    run is a leakage-free test set.
    """
    runs_after = F.col("runs_after")
    features_df = checkpoint(build_title_features(listings))
    scored_df = classify(features_df, runs_after >= 2, model_dir, config, penalty=10.0)
    return scored_df.filter(runs_after < 2).select(
        *RUN_KEY, "sku", F.col("label").alias("dropped"), F.col("score").alias("risk")
    )


def build_title_features(listings: DataFrame) -> DataFrame:
    """Return one row per title and run with the saved model's input ``terms`` and the ``label``."""
    title_runs_df = (
        listings.filter(F.col("sku") != "")
        .groupBy(*RUN_KEY, "sku")
        .agg(
            F.min("pg_no").alias("pg_no"),
            F.min("pos_in_pg").alias("pos_in_pg"),
            F.max("in_mall").alias("in_mall"),
            F.max(review_count(F.col("reviews"))).alias("reviews"),
            F.bool_or(F.col("original_price").isNotNull()).alias("discounted"),
            F.bool_or(F.contains(F.lower("sku"), "keyword")).alias("named"),
            (F.min(F.hash("keyword")) != F.max(F.hash("keyword"))).alias(
                "several_keywords"
            ),
        )
        .join(build_run_calendar(listings), RUN_KEY)
    )
    appearance_count = F.row_number().over(run_window(_TITLE_KEY))
    in_previous_run = F.when(
        F.col("run_no") > 1, adjacent_run_value(-1, "run_no", _TITLE_KEY).isNotNull()
    )
    presence_bucket = F.floor(
        F.try_divide(4 * (appearance_count - 1), F.col("run_no") - 1)
    )
    terms = F.array(
        categorical_term("page", _bucketize_count(F.col("pg_no"))),
        categorical_term("place", _bucketize_count(F.col("pos_in_pg"))),
        categorical_term("several keywords", F.col("several_keywords")),
        categorical_term("reviews", _bucketize_count(F.col("reviews"))),
        categorical_term("mall", F.col("in_mall")),
        categorical_term("discounted", F.col("discounted")),
        categorical_term("names keyword", F.col("named")),
        categorical_term("sightings", _bucketize_count(appearance_count)),
        categorical_term("presence", presence_bucket),
        categorical_term("seen before", F.struct(in_previous_run, "named")),
    )
    dropped = F.when(
        F.col("runs_after") > 0,
        adjacent_run_value(1, "run_no", _TITLE_KEY).isNull().cast("int"),
    )
    return title_runs_df.select(
        *RUN_KEY, "sku", "runs_after", terms.alias("terms"), dropped.alias("label")
    )


def _bucketize_count(count: Column) -> Column:
    """Map a count to a log-scale bucket."""
    return F.floor(2 * F.log2(F.greatest(count, F.lit(0)) + 1.0))
