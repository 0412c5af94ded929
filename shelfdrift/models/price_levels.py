"""Estimate relative shop price levels when shops carry different products.

Log list price is fitted by least squares as a shop fixed effect plus a product fixed effect.
Eliminating the product effects leaves one equation per shop. The system is solved with matrix-free
conjugate gradients, since building the matrix would pair all shops that share a product. Each
iteration is one pass over the observations and collects only three sums to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.analytics.products import PRODUCT_KEY, SHOP_PRODUCT_KEY
from shelfdrift.operators.components import connected_components
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.sources.workspace import materialize, checkpoint, run_concurrently

# The solver stops when the L1 norm of the shop residuals falls below this threshold.
TOLERANCE = 1e-4
MAX_ITERATIONS = 2000


def shop_price_levels(prices: DataFrame) -> DataFrame:
    """Estimate each shop's ``price_level``, scaled to a geometric mean of 1 across linked shops."""
    log_prices = checkpoint(
        prices.groupBy(*SHOP_PRODUCT_KEY).agg(
            F.avg(F.log(F.col("list_price").cast("double"))).alias("log_price")
        )
    )
    product_stats = checkpoint(
        log_prices.groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("shops"),
            F.avg("log_price").alias("mean"),
            F.min("source").alias("first_shop"),
        )
        .withColumn("product", F.monotonically_increasing_id())
    )
    observations = materialize(
        null_safe_join(log_prices, hint_shuffle_join(product_stats), PRODUCT_KEY).drop(
            *PRODUCT_KEY
        )
    )
    shared_prices = observations.filter(F.col("shops") > 1)
    edges = shared_prices.select(
        F.col("source").alias("a"), F.col("first_shop").alias("b")
    )
    effects, components = run_concurrently(
        prices.sparkSession,
        [
            lambda: _solve_shop_effects(shared_prices),
            lambda: connected_components(edges),
        ],
    )
    shop_effects = checkpoint(
        effects.join(components.withColumnRenamed("node", "source"), "source")
    )
    component_means = shop_effects.groupBy("component").agg(
        F.avg("effect").alias("centre")
    )
    product_counts = observations.groupBy("source").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("shops") > 1).alias("shared_products"),
    )
    price_level = F.coalesce(F.exp(F.col("effect") - F.col("centre")), F.lit(1.0))
    return product_counts.join(
        null_safe_join(shop_effects, component_means, ["component"]), "source", "left"
    ).select("source", price_level.alias("price_level"), "products", "shared_products")


def _solve_shop_effects(shared_prices: DataFrame) -> DataFrame:
    """Solve with single-pass preconditioned conjugate gradients (Chronopoulos and Gear, 1989)."""
    residual = F.col("residual")
    precond_residual = F.col("probe")
    matvec = F.col("response")
    state = shared_prices.groupBy("source").agg(
        F.count("*").alias("products"),
        F.sum(1 - 1 / F.col("shops")).alias("diagonal"),
        F.sum(F.col("log_price") - F.col("mean")).alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_response")
        ),
    )
    agg_exprs = [
        F.sum(F.abs(residual)),
        F.sum(precond_residual * residual),
        F.sum(precond_residual * matvec),
    ]
    previous_gamma, alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state = state.withColumn("probe", residual / F.col("diagonal"))
        state = materialize(_with_matvec_product(state, shared_prices))
        residual_norm, gamma, delta = state.agg(*agg_exprs).first()
        if residual_norm is None or residual_norm < TOLERANCE:
            return state.select("source", "effect")
        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_response")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_response": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise RuntimeError(f"shop price levels did not converge in {MAX_ITERATIONS} steps")


def _with_matvec_product(state: DataFrame, shared_prices: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``probe`` vector.

    For each shop, this sums the difference between its ``probe`` and the mean ``probe`` of each of
    its products.
    """
    product_means = (
        shared_prices.join(state, "source")
        .groupBy("product")
        .agg(F.avg("probe").alias("product_mean"))
    )
    shop_sums = (
        null_safe_join(shared_prices, product_means, ["product"])
        .groupBy("source")
        .agg(F.sum("product_mean").alias("pull"))
    )
    matvec = F.col("products") * F.col("probe") - F.col("pull")
    return state.join(shop_sums, "source").withColumn("response", matvec).drop("pull")
