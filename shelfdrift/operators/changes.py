"""Diff two snapshots to detect price, offer and pack-size changes, and new and dropped products.

Snapshots have no unique key, since several sellers can list the same title, and every pair of a
previous and a current listing counts. Inputs and results therefore carry a ``copies`` column (see
:func:`~shelfdrift.operators.snapshots.count_copies`), and counts are multiplied instead of
duplicating rows.

Every change type is confined to one product name, so both snapshots are shuffled once by name and
each name's listings are compared as arrays. Skewed names, which have too many listings on either
side, are instead compared with joins that distribute the work across tasks and give the same result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.joins import (
    broadcast_if_small,
    find_skewed_groups,
    null_safe_join,
    hint_shuffle_join,
    sliced_join,
)
from shelfdrift.operators.rows import estimate_row_bytes, estimate_sort_tasks
from shelfdrift.operators.runs import build_run_date_filter, build_run_calendar
from shelfdrift.operators.snapshots import SHOP_KEY, SHOP_RUN_KEY, count_copies
from shelfdrift.sources.workspace import checkpoint, checkpoint_all


class ValueChange(NamedTuple):
    """A change type in which ``compared`` differs while keyword, name and ``held`` are equal."""

    label: str
    held: str
    compared: str


PRICE_CHANGE = ValueChange("price", held="grammage", compared="list_price")
OFFER_CHANGE = ValueChange("offer price", held="grammage", compared="offer_price")
GRAMMAGE_CHANGE = ValueChange("grammage", held="list_price", compared="grammage")
NEW = "new in results"
DROPPED = "dropped from results"
NO_VALUE = "-"
VALUE_CHANGES = (PRICE_CHANGE, OFFER_CHANGE, GRAMMAGE_CHANGE)

CHANGE_COLUMNS = [
    "keyword",
    "basepack",
    "grammage",
    "attr_changed",
    "attr_previous",
    "attr_now",
    "own_brand",
]
_LISTING_COLUMNS = (
    "keyword grammage list_price offer_price own_brand report_time copies".split()
)
_ADJACENT_RUN_COLUMNS = ["previous_run", "next_run"]
_PERIOD_COLUMNS = ["report_time_from", "report_time_to"]
_SHOP_BUCKET_KEY = [*SHOP_KEY, "_part"]
# Approximate in-memory copies of each listing while a history is counted, collected and sorted.
_MEMORY_EXPANSION_FACTOR = 4
# Buckets are hash-partitioned, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 16


def change_log(
    previous: DataFrame,
    current: DataFrame,
    scope: Sequence[str] = SHOP_KEY,
    itemised: bool = True,
) -> DataFrame:
    """Return changes of all five types within each scope, with their reporting period.

    Change types overlap: a resized product is a pack-size change, a new product and a dropped one.
    Pass ``itemised=False`` if only counts are needed. This skips the pairwise join for skewed names
    and omits ``attr_previous`` and ``attr_now``, so the result may contain duplicate rows.
    """
    name_key = [*scope, "basepack"]
    skewed_keys = find_skewed_groups(current, name_key, previous)
    if skewed_keys is None:
        changes = _diff_by_grouping(previous, current, name_key)
    else:
        unskewed_dfs, skewed_dfs = (
            [
                null_safe_join(side, skewed_keys, name_key, how)
                for side in (previous, current)
            ]
            for how in ("left_anti", "left_semi")
        )
        skewed_changes = _diff_by_joins(*checkpoint_all(*skewed_dfs), scope, itemised)
        changes = _diff_by_grouping(*unskewed_dfs, name_key).unionByName(skewed_changes)
    return _with_report_period(
        null_safe_join(
            changes, _compute_report_periods(previous, current, scope), scope
        ),
        scope,
        itemised,
    )


def build_change_history(snapshots: DataFrame, itemised: bool = True) -> DataFrame:
    """Build the :func:`change_log` of every run against its shop's previous run in one query plan.

    Each listing takes part in two comparisons but is shuffled only once, together with all runs of
    its product name. Duplicate listings are counted in the same stage, so the input does not need a
    ``copies`` column.
    """
    snapshots = snapshots.dropna(subset=SHOP_RUN_KEY)
    runs = checkpoint(_compute_run_stats(snapshots))
    name_key = [*SHOP_KEY, "basepack"]
    skewed_keys = find_skewed_groups(snapshots, [*name_key, "snapshot_date"])
    if skewed_keys is None:
        return _with_report_period(
            _diff_consecutive_runs(snapshots, runs), SHOP_RUN_KEY, itemised
        )

    skewed_keys = broadcast_if_small(skewed_keys.select(*name_key).distinct())
    unskewed_df, skewed_df = (
        null_safe_join(snapshots, skewed_keys, name_key, how)
        for how in ("left_anti", "left_semi")
    )
    calendar = broadcast_if_small(runs.select(*SHOP_RUN_KEY, *_ADJACENT_RUN_COLUMNS))
    skewed_listings = count_copies(skewed_df).join(calendar, SHOP_RUN_KEY)
    shifted_listings = skewed_listings.withColumn("snapshot_date", F.col("next_run"))
    sides = shifted_listings.filter("next_run IS NOT NULL"), skewed_listings.filter(
        "previous_run IS NOT NULL"
    )
    skewed_changes = _diff_by_joins(*checkpoint_all(*sides), SHOP_RUN_KEY, itemised)
    periods = broadcast_if_small(runs.select(*SHOP_RUN_KEY, *_PERIOD_COLUMNS))
    changes = _diff_consecutive_runs(unskewed_df, runs).unionByName(
        skewed_changes.join(periods, SHOP_RUN_KEY)
    )
    return _with_report_period(changes, SHOP_RUN_KEY, itemised)


def detect_run_changes(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the :func:`change_log` of each given run against its ``previous_date``, if any."""
    calendar = build_run_calendar(snapshots, SHOP_KEY).join(
        runs, SHOP_RUN_KEY, "left_semi"
    )
    run_pairs = broadcast_if_small(
        calendar.selectExpr(*SHOP_RUN_KEY, "previous_run AS previous_date")
    )
    previous_snapshots = snapshots.withColumnRenamed("snapshot_date", "previous_date")
    previous_snapshots = previous_snapshots.filter(
        build_run_date_filter(run_pairs, "previous_date")
    )
    previous, current = checkpoint_all(
        count_copies(previous_snapshots.join(run_pairs, [*SHOP_KEY, "previous_date"])),
        count_copies(
            snapshots.filter(build_run_date_filter(run_pairs)).join(
                run_pairs, SHOP_RUN_KEY
            )
        ),
    )
    return run_pairs.join(change_log(previous, current, SHOP_RUN_KEY), SHOP_RUN_KEY)


def compared_attributes(kinds: Sequence[ValueChange] = VALUE_CHANGES) -> Column:
    """Unpivot a listing to one ``(attr_changed, held, value)`` row of strings per change type."""
    stack_args = ", ".join(
        f"'{k.label}', string({k.held}), string({k.compared})" for k in kinds
    )
    return F.expr(f"stack({len(kinds)}, {stack_args}) AS (attr_changed, held, value)")


def _diff_by_grouping(
    previous: DataFrame, current: DataFrame, name: list[str]
) -> DataFrame:
    combined = previous.select(
        *name, F.struct(*_LISTING_COLUMNS).alias("before")
    ).unionByName(
        current.select(*name, F.struct(*_LISTING_COLUMNS).alias("now")),
        allowMissingColumns=True,
    )
    grouped = combined.repartition(*name).groupBy(*name)
    grouped = grouped.agg(
        *(F.collect_list(side).alias(side) for side in ("before", "now"))
    )
    return _diff_listing_arrays(grouped, name)


def _compute_run_stats(snapshots: DataFrame) -> DataFrame:
    """Return each run's size, adjacent run dates and period since the previous run started."""
    date_window = Window.partitionBy(*SHOP_KEY).orderBy("snapshot_date")
    return snapshots.groupBy(*SHOP_RUN_KEY).agg(
        F.count("*").alias("listings"),
        F.sum(estimate_row_bytes(snapshots)).alias("bytes"),
        F.lag("snapshot_date").over(date_window).alias("previous_run"),
        F.lead("snapshot_date").over(date_window).alias("next_run"),
        F.lag(F.min("report_time")).over(date_window).alias("report_time_from"),
        F.max("report_time").alias("report_time_to"),
    )


def _partition_listings(
    snapshots: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the listings, repartitioned to suit their size, and a ``calendar`` per shop bucket.

    Large shops are bucketed by product name. Each shop's calendar, a map from date to run, is
    replicated to all its buckets, so the listings are not reshuffled even if the runs are too large
    to broadcast.
    """
    num_listings, total_bytes = (
        total or 1 for total in runs.agg(F.sum("listings"), F.sum("bytes")).first()
    )
    # Use at least two partitions, as Spark would reshuffle a single partition for the join.
    num_partitions = max(
        2,
        estimate_sort_tasks(
            runs.sparkSession, num_listings, _MEMORY_EXPANSION_FACTOR * total_bytes
        ),
    )
    num_buckets = F.ceil(
        F.sum("bytes") / total_bytes * num_partitions * _BUCKETS_PER_TASK
    ).alias("parts")
    large_shops = broadcast_if_small(
        runs.groupBy(*SHOP_KEY).agg(num_buckets).filter("parts > 1")
    )
    bucket = F.pmod(F.xxhash64("basepack"), F.coalesce("parts", F.lit(1))).alias(
        "_part"
    )
    listings = snapshots.join(large_shops, SHOP_KEY, "left").select(
        *snapshots.columns, bucket
    )
    calendar_entries = F.collect_list(
        F.struct("snapshot_date", F.struct(*_ADJACENT_RUN_COLUMNS, *_PERIOD_COLUMNS))
    )
    shops = runs.groupBy(*SHOP_KEY).agg(
        num_buckets, F.map_from_entries(calendar_entries).alias("calendar")
    )
    calendars = shops.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return listings.repartition(num_partitions, *_SHOP_BUCKET_KEY), calendars.hint(
        "shuffle_hash"
    )


def _diff_consecutive_runs(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Diff each product name's listings against those of the previous run.

    A name missing from the next run is also diffed against an empty array to report it as dropped.
    """
    listings, calendars = _partition_listings(snapshots, runs)

    def with_run_fields(rows: DataFrame, fields: list[str]) -> DataFrame:
        run = F.try_element_at("calendar", "snapshot_date")
        run_cols = (run[field].alias(field) for field in fields)
        return rows.join(calendars, _SHOP_BUCKET_KEY).select(*rows.columns, *run_cols)

    name_key = [*_SHOP_BUCKET_KEY, "basepack"]
    date_window = Window.partitionBy(*name_key).orderBy("snapshot_date")
    empty_array = F.array()
    in_previous_run = F.lag("snapshot_date").over(date_window) == F.col("previous_run")
    in_next_run = (
        F.lead("snapshot_date").over(date_window).eqNullSafe(F.col("next_run"))
    )
    comparison_dates = F.array(
        F.when(F.col("previous_run").isNotNull(), F.col("snapshot_date")),
        F.when(~in_next_run, F.col("next_run")),
    )
    grouped = (
        count_copies(listings)
        .groupBy(*name_key, "snapshot_date")
        .agg(F.collect_list(F.struct(*_LISTING_COLUMNS)).alias("now"))
        .transform(with_run_fields, _ADJACENT_RUN_COLUMNS)
        .withColumns(
            {
                "before": F.when(in_previous_run, F.lag("now").over(date_window)),
                "days": comparison_dates,
            }
        )
        .withColumn("day", F.explode("days"))
        .filter("day IS NOT NULL")
    )
    is_dropped = F.col("day") != F.col("snapshot_date")
    listing_arrays = grouped.select(
        *name_key,
        F.col("day").alias("snapshot_date"),
        F.when(is_dropped, F.col("now"))
        .otherwise(F.coalesce("before", empty_array))
        .alias("before"),
        F.when(is_dropped, empty_array).otherwise(F.col("now")).alias("now"),
    )
    return with_run_fields(
        _diff_listing_arrays(listing_arrays, [*name_key, "snapshot_date"]),
        _PERIOD_COLUMNS,
    ).drop("_part")


def _diff_listing_arrays(names: DataFrame, name: list[str]) -> DataFrame:
    """Return the changes, with counts, between each name's ``before`` and ``now`` arrays."""

    def build_change(
        listing: Column, label: str, values: list[Column], copies: Column
    ) -> Column:
        report_time = (
            F.lit(None).cast("timestamp_ntz")
            if label == DROPPED
            else listing["report_time"]
        )
        return F.struct(
            *(
                listing[column].alias(column)
                for column in ("keyword", "grammage", "own_brand")
            ),
            F.lit(label).alias("attr_changed"),
            values[0].cast("string").alias("attr_previous"),
            values[1].cast("string").alias("attr_now"),
            report_time.alias("report_time"),
            copies.alias("copies"),
        )

    def find_value_changes(kind: ValueChange) -> Column:
        def compare_with_previous(new: Column) -> Column:
            differing_listings = F.filter(
                "before",
                lambda old: ~old[kind.compared].eqNullSafe(new[kind.compared])
                & old[kind.held].eqNullSafe(new[kind.held])
                & old["keyword"].eqNullSafe(new["keyword"]),
            )

            def build_value_change(old: Column) -> Column:
                values = [old[kind.compared], new[kind.compared]]
                return build_change(
                    new, kind.label, values, old["copies"] * new["copies"]
                )

            return F.transform(differing_listings, build_value_change)

        return F.flatten(F.transform("now", compare_with_previous))

    def find_unmatched(side: str, other: str, label: str) -> Column:
        def is_unmatched(listing: Column) -> Column:
            return ~F.exists(
                other,
                lambda candidate: candidate["grammage"].eqNullSafe(listing["grammage"]),
            )

        return F.transform(
            F.filter(side, is_unmatched),
            lambda listing: build_change(
                listing, label, [F.lit(NO_VALUE)] * 2, listing["copies"]
            ),
        )

    changes = F.concat(
        *map(find_value_changes, VALUE_CHANGES),
        find_unmatched("now", "before", NEW),
        find_unmatched("before", "now", DROPPED),
    )
    return count_copies(names.select(*name, F.inline(changes)))


def _diff_by_joins(
    previous: DataFrame, current: DataFrame, scope: Sequence[str], itemised: bool
) -> DataFrame:
    """Diff two snapshots with joins, first aggregating the previous side to its distinct values.

    Each current listing then matches at most one unchanged value, so few joined rows are discarded.
    """
    join_key = [*scope, "keyword", "basepack", "attr_changed", "held"]
    before = count_copies(
        previous.select("*", compared_attributes()).select(*join_key, "value", "copies")
    )
    report_cols = [*join_key, "value", "grammage", "own_brand", "report_time", "copies"]
    before, now = checkpoint_all(
        before,
        count_copies(current.select("*", compared_attributes()).select(report_cols)),
    )
    dropped = _find_unmatched_listings(previous, current, scope, DROPPED).withColumn(
        "report_time", F.lit(None)
    )
    new_and_dropped = count_copies(
        _find_unmatched_listings(current, previous, scope, NEW).unionByName(dropped)
    )
    return new_and_dropped.unionByName(
        (_pair_value_changes if itemised else _count_value_changes)(
            before, now, join_key
        )
    )


def _pair_value_changes(
    before: DataFrame, now: DataFrame, match: list[str]
) -> DataFrame:
    before = before.withColumnsRenamed(
        {"value": "attr_previous", "copies": "copies_before"}
    )
    return count_copies(
        sliced_join(now, before, match, find_skewed_groups(now, match, before))
        .withColumnRenamed("value", "attr_now")
        .filter(~F.col("attr_previous").eqNullSafe(F.col("attr_now")))
        .withColumn("copies", F.col("copies_before") * F.col("copies"))
        .drop("held", "copies_before")
    )


def _count_value_changes(
    before: DataFrame, now: DataFrame, match: list[str]
) -> DataFrame:
    """Count each listing's changes as all matching previous listings minus the unchanged ones.

    A pack size listed at several prices on one page still needs the pairwise join, since it could
    match the same previous size through more than one price.
    """
    listing_key = now.drop("held", "copies").columns
    ambiguous_keys = now.groupBy(*listing_key).count().filter("count > 1")
    totals = before.groupBy(*match).agg(F.sum("copies").alias("all"))
    unambiguous_listings = null_safe_join(
        null_safe_join(
            now, hint_shuffle_join(ambiguous_keys), listing_key, "left_anti"
        ),
        hint_shuffle_join(totals),
        match,
    )
    value_counts = hint_shuffle_join(before.withColumnRenamed("copies", "equal"))
    change_counts = (
        null_safe_join(unambiguous_listings, value_counts, [*match, "value"], "left")
        .withColumn(
            "copies", F.col("copies") * (F.col("all") - F.coalesce("equal", F.lit(0)))
        )
        .filter("copies > 0")
        .drop("held", "value", "all", "equal")
    )
    paired_changes = _pair_value_changes(
        before,
        null_safe_join(
            now, hint_shuffle_join(ambiguous_keys), listing_key, "left_semi"
        ),
        match,
    )
    return paired_changes.unionByName(change_counts, allowMissingColumns=True)


def _find_unmatched_listings(
    rows: DataFrame, other: DataFrame, scope: Sequence[str], label: str
) -> DataFrame:
    product_key = [*scope, "basepack", "grammage"]
    change_fields = {
        "attr_changed": label,
        "attr_previous": NO_VALUE,
        "attr_now": NO_VALUE,
    }
    return (
        null_safe_join(
            rows,
            hint_shuffle_join(other.select(*product_key).distinct()),
            product_key,
            "left_anti",
        )
        .withColumns({name: F.lit(value) for name, value in change_fields.items()})
        .select(*scope, *CHANGE_COLUMNS, "report_time", "copies")
    )


def _with_report_period(
    changes: DataFrame, scope: Sequence[str], itemised: bool
) -> DataFrame:
    # Changes without a report time, such as dropped products, fall back to the end of the period.
    end_time = F.coalesce("report_time", "report_time_to").alias("report_time_to")
    result = changes.select(
        *scope, *CHANGE_COLUMNS, "report_time_from", end_time, "copies"
    )
    return result if itemised else result.drop("attr_previous", "attr_now")


def _compute_report_periods(
    previous: DataFrame, current: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each scope's period, from its earliest previous listing to its latest current one."""
    start_times = previous.select(*scope, F.col("report_time").alias("start"))
    end_times = current.select(*scope, F.col("report_time").alias("end"))
    return (
        start_times.unionByName(end_times, allowMissingColumns=True)
        .groupBy(*scope)
        .agg(
            F.min("start").alias("report_time_from"),
            F.max("end").alias("report_time_to"),
        )
    )
