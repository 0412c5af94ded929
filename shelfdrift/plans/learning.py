"""Model training jobs. Predictive models are saved, then reloaded for scoring."""

from pyspark.sql import DataFrame, SparkSession

from shelfdrift.analytics import products
from shelfdrift.models import price_levels, rival_brands
from shelfdrift.models.drop_risk import predict_drop_risk
from shelfdrift.models.fair_price import predict_fair_prices
from shelfdrift.models.post_themes import compute_theme_shares, assign_post_themes
from shelfdrift.models.price_tiers import split_into_tiers
from shelfdrift.models.product_match import predict_match_scores
from shelfdrift.models.relevance import predict_relevance_scores
from shelfdrift.plans.inputs import (
    load_change_history,
    load_prices_by_date,
    read_brands,
    read_listings,
    materialize_snapshots,
)
from shelfdrift.sources.ledgers import read_ledger
from shelfdrift.sources.tables import read_for_parsing, read_previous_listings
from shelfdrift.sources.workspace import resolve_output_folder


def relevance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a search relevance model on the manual labels in last week's sheet."""
    model_dir = _get_model_dir(spark, output_dir, "relevance")
    return predict_relevance_scores(read_previous_listings(spark, data_dir), model_dir)


def product_match_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on labeled pairs to predict whether titles match in product and pack size."""
    labeled_pairs = read_for_parsing(spark, data_dir, "match_labels")
    return predict_match_scores(
        labeled_pairs, _get_model_dir(spark, output_dir, "product_match")
    )


def fair_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a product's list price from its name and pack size."""
    unit_prices_df = products.unit_prices(load_prices_by_date(spark, data_dir))
    return predict_fair_prices(
        unit_prices_df, _get_model_dir(spark, output_dir, "fair_price")
    )


def drop_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which marketplace titles will be missing from a shop's next run."""
    listings = read_listings(spark, data_dir, ["marketplace"])
    return predict_drop_risk(listings, _get_model_dir(spark, output_dir, "drop_risk"))


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's price level, controlling for differences in assortment."""
    return price_levels.shop_price_levels(load_prices_by_date(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each keyword's products into budget, middle and premium tiers by unit price."""
    snapshots = materialize_snapshots(spark, data_dir)
    return split_into_tiers(
        products.unit_prices(products.product_prices(snapshots)), snapshots
    )


def post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from competitor posts and compute their share per page and week."""
    return compute_theme_shares(assign_post_themes(read_ledger(spark, data_dir)))


def rival_brand_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract competitor brand names from titles that do not match an own brand."""
    return rival_brands.discover_rival_brands(
        read_listings(spark, data_dir), read_brands(spark, data_dir)
    )


def changes_by_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly competitor changes by discovered brand."""
    listings = read_listings(spark, data_dir)
    brands = read_brands(spark, data_dir)
    rival_dictionary = rival_brands.build_rival_dictionary(listings, brands)
    return rival_brands.changes_by_rival(
        load_change_history(spark, data_dir, itemised=False), rival_dictionary
    )


def _get_model_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir, 'model')}/models/{name}"
