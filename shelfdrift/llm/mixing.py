"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Among all sampling rates that give each source its target word count, those closest in relative
entropy to a uniform rate of one are ``min(max_copies, exp(tilt * size))``, with one tilt per source
(Hainmueller, "Entropy balancing for causal effects", 2012). The tilts minimise the convex dual.
Each document has a single source, so the dual's Hessian is diagonal and each Newton step is one
aggregation. Long documents deviate most from a rate of one, in either direction.

Rates are rounded to integer copy counts by Pareto sampling (Rosen, 1997): a source's documents are
rounded up in a random order that favours large fractional parts, until the target is met. The
result is a sampling *plan* with one row per source, from which each document's copy count is
computed without shuffling the text.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.llm.rows import join_side, unpack_rows
from shelfdrift.operators.joins import broadcast_if_small, null_safe_join
from shelfdrift.operators.ranking import with_running_total
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_NEWTON_STEPS = 100
_PLAN_ROW_BYTES = 128


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    size: Column | None = None,
    budget: float = 1.5,
    max_copies: int = 2,
    tolerance: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to every document.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_copies`` times its size, and the excess is redistributed. ``weights``
    is either a DataFrame of ``source`` and ``weight``, where unlisted sources have weight zero, or
    a list that is cycled over the sources in code point order. ``size`` defaults to the word count
    of ``text``. A source's sampled size is within half a document, plus ``tolerance``, of its
    target, and the copy counts do not depend on partitioning.

    A null source is treated as a separate source and sorts last. Documents with null text or no
    words get zero copies. Duplicate rows and rows with a null id are each counted and rounded
    independently; only their text is shuffled. Text length is unlimited. Other columns pass through
    unless they collide with an output column name. Empty input produces an empty result.
    """
    if budget <= 0 or max_copies < 1:
        raise ValueError("the budget must be positive and max_copies at least 1")
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    sized_docs = documents.select(
        F.struct("*").alias("row"), "source", size.alias("size")
    )
    draw = _uniform_draw("row.doc_id", "size", F.lit(seed))
    sized_docs = with_pushdown_barrier(sized_docs, "size").withColumn("draw", draw)
    draws = materialize(sized_docs.drop("row"))
    collisions = broadcast_if_small(
        draws.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if not collisions.isEmpty():
        sized_docs = _redraw_collisions(sized_docs, collisions)
        draws = materialize(sized_docs.drop("row"))

    histogram = materialize(
        draws.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = materialize(
        histogram.groupBy("source").agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size"),
            F.sum("documents").alias("source_documents"),
        )
    )
    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    plan_bytes = sources.agg(F.sum(name_bytes + _PLAN_ROW_BYTES)).first()[0] or 0

    plan = _with_targets(
        materialize(_with_weights(sources, weights)), budget, max_copies
    )
    plan = _with_tilts(plan, histogram, plan_bytes, max_copies, tolerance)
    rates = _with_rates(draws, join_side(plan, plan_bytes), max_copies)
    plan = materialize(
        null_safe_join(
            plan, _find_rounding_cutoffs(rates, plan_bytes), ["source"], "left"
        )
    )

    is_rounded_up = F.col("turn") < F.coalesce("cutoff", F.lit(1.0))
    return unpack_rows(
        _with_rates(sized_docs, join_side(plan, plan_bytes), max_copies),
        **{name: F.col(name) for name in ("size", "source_size", "target", "rate")},
        copies=(F.floor("rate") + is_rounded_up.cast("int")).cast("int"),
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, numbering the repeats from 1 in ``copy``."""
    sampled_docs = mixed_docs.filter(F.col("copies") > 0)
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _uniform_draw(*seeds: Column | str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def _redraw_collisions(sized_docs: DataFrame, collisions: DataFrame) -> DataFrame:
    """Rank the rows that have the same draw, then redraw each using its rank as a salt."""
    sort_exprs = (
        "xxhash64(string(row)) AS content",
        "monotonically_increasing_id() AS place",
    )
    colliding = sized_docs.join(collisions, "draw", "left_semi")
    colliding = materialize(
        colliding.selectExpr(
            "struct(row, source, size) AS own", "draw", *sort_exprs, "1 AS n"
        )
    )
    ranked = with_running_total(colliding, ["draw"], ["content", "place"], "n")
    redrawn = ranked.select("own.*", _uniform_draw("draw", "rank").alias("draw"))
    return sized_docs.join(collisions, "draw", "left_anti").unionByName(redrawn)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = null_safe_join(sources, source_weights, ["source"], "left")
        return weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    # Sources can be high-cardinality (e.g. web hosts), so number them within range partitions.
    order = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return partitioned.join(broadcast_if_small(offsets), "range").select(
        *sources.columns,
        F.get(weight_array, (index % len(weights)).cast("int")).alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The level, in words per unit of weight, is raised until no more sources reach their cap.
    """
    cap = F.col("source_size").cast("double") * max_copies
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_size - max_copies * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _with_tilts(
    plan: DataFrame,
    histogram: DataFrame,
    plan_bytes: int,
    max_copies: int,
    tolerance: float,
) -> DataFrame:
    """Solve for the ``tilt`` at which the dual's gradient (expected words minus target) is zero.

    Newton steps are taken on the log of the word count, which is nearly linear in the tilt. A step
    that leaves the bracketing interval falls back to bisection.
    """
    size, target, tilt, words, low, high = map(
        F.col, "size target tilt words low high".split()
    )
    max_log_rate = math.log(max_copies)
    is_capped = target >= max_copies * F.col("source_size")
    plan = plan.withColumns(
        {
            "tilt": F.when(is_capped, max_log_rate + 1)
            .when(target == 0, -math.inf)
            .otherwise(0.0),
            "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)),
            "high": F.lit(max_log_rate),
            "settled": is_capped | (target == 0),
        }
    )
    expected_words = F.col("documents") * size * _sampling_rate(max_copies)
    newton_tilt = tilt + F.try_divide(
        (F.log(target) - F.log(words)) * words, "curvature"
    )
    next_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
        (low + high) / 2
    )
    for _ in range(MAX_NEWTON_STEPS):
        plan = materialize(
            null_safe_join(histogram, join_side(plan, plan_bytes), ["source"])
            .groupBy(*plan.columns)
            .agg(
                _deterministic_sum(expected_words).alias("words"),
                _deterministic_sum(
                    F.when(tilt * size <= max_log_rate, expected_words * size)
                ).alias("curvature"),
            )
            .withColumns(
                {
                    "low": F.when(words < target, tilt).otherwise(low),
                    "high": F.when(words > target, tilt).otherwise(high),
                    "settled": F.abs(words - target) <= tolerance * (target + 1),
                }
            )
            .withColumn("tilt", F.when(F.col("settled"), tilt).otherwise(next_tilt))
            .select(*plan.columns)
        )
        if plan.filter("NOT settled").isEmpty():
            return plan.drop("low", "high", "settled")
    raise RuntimeError(f"the tilts did not settle within {MAX_NEWTON_STEPS} steps")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _with_rates(sized_docs: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate`` and the Pareto sampling key ``turn``, from 0 to 1.

    Documents with lower keys are rounded up first. An integer rate has key 1.
    """
    rates = null_safe_join(sized_docs, plan, ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    draw = F.col("draw")
    fraction = F.col("rate") - F.floor("rate")
    numerator = draw * (1 - fraction)
    return rates.withColumn("turn", numerator / (numerator + fraction * (1 - draw)))


def _find_rounding_cutoffs(rates: DataFrame, plan_bytes: int) -> DataFrame:
    """Return each source's lowest ``turn`` that is not rounded up, if any.

    A source's n documents are aggregated by ``turn`` into about sqrt(n) buckets, and only the
    bucket in which the target is reached is sorted. No window therefore processes more than about
    sqrt(n) rows per source.
    """
    words = F.col("words")
    source_window = Window.partitionBy("source")
    rates = rates.withColumn(
        "cells", F.pow(2.0, F.ceil(F.log2("source_documents") / 2))
    )
    rates = rates.withColumn("cell", F.floor(F.col("turn") * F.col("cells")))
    buckets = rates.groupBy("source", "target", "cell").agg(
        F.sum("size").alias("words"),
        F.sum(F.col("size") * F.floor("rate")).alias("certain"),
    )
    allocated = (
        F.sum("certain").over(source_window)
        + F.sum(words).over(source_window.orderBy("cell"))
        - words
    )
    cutoff_buckets = (
        buckets.withColumn("room", F.col("target") - allocated)
        .filter(words > F.col("room"))
        .groupBy("source")
        .agg(F.min("cell").alias("cell"), F.min_by("room", "cell").alias("room"))
    )
    candidates = (
        null_safe_join(rates, join_side(cutoff_buckets, plan_bytes), ["source", "cell"])
        .groupBy(
            "source",
            "room",
            "turn",
            ((F.col("cell") + 1) / F.col("cells")).alias("edge"),
        )
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "middle", F.sum(words).over(source_window.orderBy("turn")) - words / 2
        )
    )
    cutoff = F.when(F.col("middle") > F.col("room"), F.col("turn")).otherwise(
        F.col("edge")
    )
    return candidates.groupBy("source").agg(
        F.least(F.min(cutoff), F.lit(1.0)).alias("cutoff")
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reproducible."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")
