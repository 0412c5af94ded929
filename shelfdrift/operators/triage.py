"""Distinguish real changes from scraping and filtering artefacts before publishing a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.changes import (
    DROPPED,
    GRAMMAGE_CHANGE,
    NEW,
    compared_attributes,
)
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.snapshots import SHOP_KEY
from shelfdrift.sources.workspace import checkpoint_all

CONFIRMED_VERDICT = "stands"


def with_verdicts(
    changes: DataFrame,
    previous: DataFrame,
    current: DataFrame,
    previous_unfiltered: DataFrame,
    current_unfiltered: DataFrame,
) -> DataFrame:
    """Add a ``verdict`` to the changes between two snapshots, using their unfiltered rows.

    A new or dropped product is labelled ``filtered out`` if it is in the other week's unfiltered
    rows, or ``search missing`` if that week has no results for the keyword. A value change is
    labelled ``side by side`` if the old and new values both appear in both snapshots. All other
    changes are labelled ``stands``.
    """
    change_type = F.col("attr_changed")
    search_key = [*SHOP_KEY, "attr_changed", "keyword"]
    product_key = [*SHOP_KEY, "attr_changed", "basepack", "grammage"]
    # Sizes are matched regardless of price, but prices are matched only within the same size.
    size = F.when(change_type != GRAMMAGE_CHANGE.label, F.col("grammage")).alias("size")
    offer_key = [*search_key, "basepack", "size"]

    def select_observed_products(label: str, unfiltered: DataFrame) -> DataFrame:
        titled = unfiltered.filter(F.col("sku").isNotNull()).withColumn(
            "attr_changed", F.lit(label)
        )
        return titled.select(*product_key, "keyword")

    def unpivot_attributes(snapshot: DataFrame) -> DataFrame:
        return snapshot.select("*", compared_attributes()).select(
            *search_key, "basepack", size, "value"
        )

    observed_products, common_values = checkpoint_all(
        select_observed_products(NEW, previous_unfiltered)
        .union(select_observed_products(DROPPED, current_unfiltered))
        .distinct(),
        unpivot_attributes(previous).intersect(unpivot_attributes(current)),
    )
    lookups = {
        "product_shown": observed_products.select(*product_key).distinct(),
        "search_shown": observed_products.select(*search_key).distinct(),
        "old_lasts": common_values.toDF(*offer_key, "attr_previous"),
        "new_lasts": common_values.toDF(*offer_key, "attr_now"),
    }
    flagged = changes.select("*", size)
    for flag, lookup in lookups.items():
        flagged = null_safe_join(
            flagged,
            hint_shuffle_join(lookup.withColumn(flag, F.lit(True))),
            lookup.columns,
            "left",
        )
    verdict = (
        F.when(F.col("product_shown"), "filtered out")
        .when(
            change_type.isin(NEW, DROPPED) & F.col("search_shown").isNull(),
            "search missing",
        )
        .when(F.col("old_lasts") & F.col("new_lasts"), "side by side")
        .otherwise(CONFIRMED_VERDICT)
    )
    return flagged.select(*changes.columns, verdict.alias("verdict"))
