"""Aggregations of a change log weighted by ``copies``. They count changes, not products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.functions.dates import week_start
from shelfdrift.functions.text import escape_html, null_as_empty
from shelfdrift.operators.changes import (
    CHANGE_COLUMNS,
    DROPPED,
    GRAMMAGE_CHANGE,
    NEW,
    OFFER_CHANGE,
    PRICE_CHANGE,
)
from shelfdrift.operators.joins import null_safe_join
from shelfdrift.operators.ranking import top_n_per_group
from shelfdrift.operators.rows import repeat_rows
from shelfdrift.operators.snapshots import SHOP_KEY

REPORT_ORDER = ["keyword", "attr_changed"]

PIVOT_PREFIXES = {
    PRICE_CHANGE.label: "price",
    OFFER_CHANGE.label: "offer",
    GRAMMAGE_CHANGE.label: "grammage",
    NEW: "new",
    DROPPED: "dropped",
}

DIGEST_HEADINGS = {
    "attr_changed": "Change",
    "changes_own": "Own brands",
    "changes_other": "Competitors",
    "report_time_from": "From",
    "report_time_to": "To",
}


def preaggregate_changes(
    changes: DataFrame, group_keys: Sequence[str] = SHOP_KEY
) -> DataFrame:
    """Reduce a change log to at most two rows per keyword and change type, preserving summaries."""
    max_values = (
        F.max(name).alias(name)
        for name in ("own_brand", "report_time_from", "report_time_to")
    )
    grouped = changes.groupBy(
        *group_keys, *REPORT_ORDER, F.isnull("own_brand").alias("is_other")
    )
    return grouped.agg(*max_values, F.sum("copies").alias("copies")).drop("is_other")


def count_changes_by_shop(changes: DataFrame) -> DataFrame:
    """Count own-brand and competitor changes per shop."""
    return changes.groupBy(*SHOP_KEY).agg(*_sum_own_and_other())


def changes_by_keyword(changes: DataFrame) -> DataFrame:
    """Count own-brand and competitor changes per shop, keyword and change type."""
    return changes.groupBy(*SHOP_KEY, *REPORT_ORDER).agg(*_sum_own_and_other())


def change_pivot(changes: DataFrame, group_keys: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Pivot to one row per shop and keyword, with two columns per change type (null if absent)."""
    aggregates = [
        aggregate
        for label, prefix in PIVOT_PREFIXES.items()
        for aggregate in _sum_own_and_other(prefix, F.col("attr_changed") == label)
    ]
    return changes.groupBy(*group_keys, "keyword").agg(*aggregates)


def change_summary(
    changes: DataFrame, group_keys: Sequence[str] = SHOP_KEY
) -> DataFrame:
    """Count own-brand and competitor changes per shop and change type, with the period covered."""
    period = [
        F.max(name).alias(name) for name in ("report_time_from", "report_time_to")
    ]
    return changes.groupBy(*group_keys, "attr_changed").agg(
        *_sum_own_and_other(), *period
    )


def change_digest(
    summary: DataFrame, pages: DataFrame, group_keys: Sequence[str] = SHOP_KEY
) -> DataFrame:
    """Build a message for each shop that has pages: a dated subject and an HTML summary table."""
    cells = [
        escape_html(null_as_empty(F.col(name).cast("string")))
        for name in DIGEST_HEADINGS
    ]
    table_row = F.format_string("<tr>" + "<td>%s</td>" * len(cells) + "</tr>", *cells)
    tables = summary.groupBy(*group_keys).agg(
        F.count("*").alias("kinds"),
        F.sum(F.col("changes_own") + F.col("changes_other")).alias("changes"),
        # A shop has one summary row per change type, so this collects at most five.
        F.array_join(F.sort_array(F.collect_list(table_row)), "").alias("table_rows"),
    )
    report_dates = pages.groupBy(*group_keys).agg(
        F.max("report_time").cast("date").alias("day")
    )
    header = "".join(f"<th>{heading}</th>" for heading in DIGEST_HEADINGS.values())
    subject = F.format_string("CI %s: %s", "source", F.date_format("day", "dd-MMM-yy"))
    body = F.format_string(f"<table><tr>{header}</tr>%s</table>", "table_rows")
    return (
        report_dates.join(tables, list(group_keys), "left")
        .fillna({"kinds": 0, "changes": 0, "table_rows": ""})
        .select(
            *group_keys,
            subject.alias("subject"),
            "kinds",
            "changes",
            body.alias("body_html"),
        )
    )


def preview_changes(changes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of each shop's report, breaking ties on the other columns."""
    tiebreakers = [name for name in CHANGE_COLUMNS if name not in REPORT_ORDER]
    sort_columns = [*REPORT_ORDER, *tiebreakers, "report_time_from", "report_time_to"]
    expanded = repeat_rows(
        changes.withColumn("copies", F.least("copies", F.lit(limit)))
    )
    return top_n_per_group(expanded, SHOP_KEY, sort_columns, limit, "row_no").select(
        *SHOP_KEY, "row_no", *sort_columns
    )


def rollup_changes(history: DataFrame) -> DataFrame:
    """Count changes, products and shops over a cube of week, change type and keyword.

    A null dimension marks a subtotal across all of its values.
    """
    dimensions = ["week", "attr_changed", "keyword"]
    weekly = _expand_grouping_sets(
        history.withColumn("week", week_start("snapshot_date")), "keyword"
    )

    def count_distinct(entity_key: Sequence[str], alias: str) -> DataFrame:
        # Shuffle each entity with its few weeks and change types in an array; expand afterwards.
        cells = F.collect_set(F.struct("week", "attr_changed")).alias("cells")
        entities = weekly.groupBy(*entity_key, "keyword", "all_keyword").agg(cells)
        entities = entities.select("*", F.inline("cells")).drop("cells")
        entities = _expand_grouping_sets(entities, "week", "attr_changed").distinct()
        return entities.groupBy(*dimensions).agg(F.count("*").alias(alias))

    sums = [F.sum(name).alias(name) for name in ("changes_own", "changes_other")]
    base_counts = weekly.groupBy(*dimensions).agg(*_sum_own_and_other())
    totals = (
        _expand_grouping_sets(base_counts, "week", "attr_changed")
        .groupBy(*dimensions)
        .agg(*sums)
    )
    totals = null_safe_join(
        totals, count_distinct(["basepack", "grammage"], "products"), dimensions
    )
    return null_safe_join(totals, count_distinct(["source"], "shops"), dimensions)


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """For each dimension, duplicate every row with that column null and ``all_<dimension>`` set."""
    for dimension in dimensions:
        df = df.withColumn(f"all_{dimension}", F.explode(F.lit([False, True])))
        df = df.withColumn(
            dimension, F.when(~F.col(f"all_{dimension}"), F.col(dimension))
        )
    return df


def _sum_own_and_other(
    prefix: str = "changes", condition: Column | None = None
) -> list[Column]:
    own_copies = F.when(F.col("own_brand").isNotNull(), F.col("copies")).otherwise(0)
    copies_by_suffix = {"own": own_copies, "other": F.col("copies") - own_copies}
    return [
        F.sum(copies if condition is None else F.when(condition, copies)).alias(
            f"{prefix}_{suffix}"
        )
        for suffix, copies in copies_by_suffix.items()
    ]
