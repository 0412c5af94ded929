"""Shrinkflation analytics: pack size reductions that raise the unit price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.analytics.products import adjacent_run_value
from shelfdrift.functions.prices import discount_fraction
from shelfdrift.operators.joins import find_skewed_groups, sliced_join
from shelfdrift.operators.runs import RUN_KEY
from shelfdrift.sources.workspace import materialize, checkpoint

_PRODUCT_LINE_KEY = ["basepack", "unit"]
_PACK_KEY = [*_PRODUCT_LINE_KEY, "amount"]


def detect_shrinkflation(
    unit_prices: DataFrame, min_size_percent: int = 75, min_price_ratio: float = 1.001
) -> DataFrame:
    """Find packs replaced in the next run by a slightly smaller pack with a higher unit price."""
    shop_pack_key = ["source", *_PACK_KEY]
    pack_changes = checkpoint(
        unit_prices.repartition(*shop_pack_key)
        .groupBy(*shop_pack_key, "snapshot_date", "run_no", "next_run")
        .agg(F.min("unit_list_price").alias("price"))
        .withColumns(
            {
                "arrives": (F.col("run_no") > 1)
                & adjacent_run_value(-1, "run_no", shop_pack_key).isNull(),
                "leaves": F.col("next_run").isNotNull()
                & adjacent_run_value(1, "run_no", shop_pack_key).isNull(),
            }
        )
        .filter(F.col("arrives") | F.col("leaves"))
    )
    # Log-scale size buckets are slightly wider than the maximum reduction, so a replacement falls in
    # the same bucket or the one below, and packs of very different sizes are never joined.
    size_bucket = F.floor(F.log(101 / min_size_percent, F.col("amount").cast("double")))
    removed = pack_changes.filter("leaves").select(
        "source",
        F.col("next_run").alias("snapshot_date"),
        *_PRODUCT_LINE_KEY,
        F.explode(F.array(size_bucket, size_bucket - 1)).alias("band"),
        F.col("amount").alias("old_amount"),
        F.col("price").alias("old_price"),
    )
    added = pack_changes.filter("arrives").select(
        *RUN_KEY,
        *_PRODUCT_LINE_KEY,
        size_bucket.alias("band"),
        F.col("amount").alias("new_amount"),
        "price",
    )
    join_key = [*RUN_KEY, *_PRODUCT_LINE_KEY, "band"]
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    unit_price_rise = (F.col("price") / F.col("old_price") - 1).alias("unit_price_rise")
    return (
        sliced_join(
            removed, added, join_key, find_skewed_groups(removed, join_key, added)
        )
        .filter(
            (new_amount < old_amount)
            & (100 * new_amount >= min_size_percent * old_amount)
        )
        .filter(F.col("price") > min_price_ratio * F.col("old_price"))
        .select(*RUN_KEY, *_PRODUCT_LINE_KEY, old_amount, new_amount, unit_price_rise)
    )


def pack_size_lineage(size_reductions: DataFrame) -> DataFrame:
    """Trace each reduced pack size to its largest ancestor size along the shortest path.

    In each iteration, every size inherits the best origin known to its parents or to its current
    origin. The latter (pointer jumping) halves the length of a long chain per iteration.
    """
    edges = materialize(
        size_reductions.select(
            *_PRODUCT_LINE_KEY,
            F.col("new_amount").alias("amount"),
            F.col("old_amount").alias("original_amount"),
            F.lit(1).alias("shrinks"),
        ).distinct()
    )
    origins = _select_best_origins(edges.withColumn("improved", F.lit(True)))
    while not origins.filter("improved").isEmpty():
        paths = edges.unionByName(origins.drop("improved")).withColumnsRenamed(
            {"amount": "descendant", "shrinks": "distance"}
        )
        inherited_origins = (
            paths.withColumnRenamed("original_amount", "amount")
            .join(origins, _PACK_KEY)
            .select(
                *_PRODUCT_LINE_KEY,
                F.col("descendant").alias("amount"),
                "original_amount",
                (F.col("shrinks") + F.col("distance")).alias("shrinks"),
                F.lit(True).alias("improved"),
            )
        )
        current_origins = origins.withColumn("improved", F.lit(False))
        origins = materialize(
            _select_best_origins(current_origins.unionByName(inherited_origins))
        )
    parents = edges.select(
        *_PRODUCT_LINE_KEY,
        F.col("original_amount").alias("amount"),
        F.lit(True).alias("shrank_again"),
    )
    return origins.join(parents.distinct(), _PACK_KEY, "left").select(
        *_PACK_KEY,
        "original_amount",
        "shrinks",
        discount_fraction(F.col("original_amount"), F.col("amount")).alias(
            "total_shrink"
        ),
        F.col("shrank_again").isNull().alias("is_last"),
    )


def _select_best_origins(candidates: DataFrame) -> DataFrame:
    origin = F.struct("original_amount", "shrinks", "improved")
    sort_key = F.struct(-F.col("original_amount"), "shrinks", "improved")
    best = candidates.groupBy(*_PACK_KEY).agg(F.min_by(origin, sort_key).alias("best"))
    return best.select(*_PACK_KEY, "best.*")
