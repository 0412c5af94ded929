"""Tests for query plan properties that determine scalability on large and skewed data."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators import changes, joins, rows
from shelfdrift.operators.changes import change_log
from shelfdrift.operators.paging import with_position
from shelfdrift.operators.ranking import (
    compute_exact_medians,
    top_n_per_group,
    with_running_total,
)
from shelfdrift.operators.rows import repeat_in_order, repeat_rows
from shelfdrift.operators.snapshots import clean_sheet, count_copies
from shelfdrift.plans import captures, history, inputs, outputs
from shelfdrift.sources import tables
from shelfdrift.sources.tables import read_for_parsing
from shelfdrift.streaming.repeats import deduplicate_within_batches
from tests.support.compare import collect_tuples
from tests.support.tables import (
    MONDAY,
    card,
    read_rows,
    write_csv,
    write_rows,
    write_tables,
)

NUM_ROWS = 90_000


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    hashed_df = df.select(F.hash("*"), F.spark_partition_id().alias("task"))
    partition_ids = hashed_df.toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


@pytest.fixture
def cluster_like(spark):
    """Return a session with low size thresholds so that test data triggers large-data plans."""
    session = spark.newSession()
    settings = {
        "shuffle.partitions": "16",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture
def skewed(cluster_like) -> DataFrame:
    """Return a DataFrame in which a third of the rows share the same ``key``."""
    key_expr = "if(id % 3 = 0, 'hot', string(id % 999)) AS key"
    return cluster_like.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id", key_expr, "xxhash64(id) AS load"
    )


def test_cleaning_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, folders, capsys
):
    plan = explain_plan(inputs.load_snapshot_history(spark, folders["sample"]), capsys)
    assert not re.search("Exchange|Python|Arrow", plan)
    assert not re.search("ReadSchema: .*(rating|reviews|buy_option)", plan)


def test_downstream_filters_do_not_reparse_prices(spark, folders, capsys):
    plan = explain_plan(inputs.load_prices_by_date(spark, folders["sample"]), capsys)
    assert "regexp_extract" in plan and not re.search(
        "Condition : .*regexp_extract", plan
    )


def test_page_filter_is_pushed_down_and_html_is_not_shuffled(
    spark, folders, tmp_path, capsys
):
    pages = read_rows(folders["larger"], "shop_captures")
    for part in range(spark.sparkContext.defaultParallelism):
        write_rows(
            tmp_path / "shop_captures.parquet" / f"{part}.parquet",
            "shop_captures",
            pages,
        )
    for data_dir in (folders["sample"], str(tmp_path)):
        plan = explain_plan(captures.extract_grocer_cards(spark, data_dir), capsys)
        assert "EqualTo(profile,grocer)" in plan
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
        assert shuffle_inputs and not any(
            "html" in columns for columns in shuffle_inputs
        )


def test_change_log_uses_only_equi_joins(spark, folders, capsys):
    snapshot = count_copies(
        inputs.load_snapshot_history(spark, folders["sample"])
    ).checkpoint()
    assert not re.search(
        "NestedLoop|Cartesian", explain_plan(change_log(snapshot, snapshot), capsys)
    )


def test_load_snapshot_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, capsys
):
    cards = [card(day=MONDAY + timedelta(weeks=week), price="৳ 5") for week in range(2)]
    history.build_snapshots(
        spark, write_tables(tmp_path, grocer_listings=cards), str(tmp_path)
    )
    plan = explain_plan(
        outputs.load_snapshot(spark, str(tmp_path), "shop", MONDAY), capsys
    )
    assert (
        re.search("PartitionFilters: .*2024-01-01", plan)
        and "EqualTo(source,shop)" in plan
    )
    outputs.snapshot_table(spark, str(tmp_path)).compact()
    plan = explain_plan(
        outputs.load_snapshot(spark, str(tmp_path), "shop", MONDAY), capsys
    )
    assert (
        "EqualTo(snapshot_date,2024-01-01)" in plan and "EqualTo(source,shop)" in plan
    )


def test_only_tables_with_few_files_are_repartitioned(spark, folders, tmp_path, capsys):
    table = "marketplace_listings"
    assert "Exchange" in explain_plan(
        read_for_parsing(spark, folders["larger"], table), capsys
    )
    for part in range(spark.sparkContext.defaultParallelism):
        cards = [card(str(hash((part, i)))) for i in range(4000)]
        write_rows(tmp_path / f"{table}.parquet" / f"{part}.parquet", table, cards)
    assert "Exchange" not in explain_plan(
        read_for_parsing(spark, str(tmp_path), table), capsys
    )


def test_lookup_table_is_broadcast_only_below_size_limit(skewed, monkeypatch, capsys):
    def explain_join() -> str:
        lookup_df = joins.broadcast_if_small(skewed.groupBy("key").count())
        return explain_plan(skewed.join(lookup_df, "key"), capsys)

    assert "BroadcastHashJoin" in explain_join()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" not in explain_join()


def test_join_to_group_totals_splits_hot_key(skewed):
    joined_df = joins.null_safe_join(
        skewed, joins.hint_shuffle_join(skewed.groupBy("key").count()), ["key"]
    )
    assert largest_task_share(joined_df) < 0.15


def test_many_to_many_join_distributes_hot_key_output(cluster_like, skewed):
    cluster_like.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    right_df = cluster_like.range(5).selectExpr("'hot' AS key", "id AS partner")
    joined_df = joins.sliced_join(
        skewed, right_df, ["key"], joins.find_skewed_groups(skewed, ["key"])
    )
    assert (
        joined_df.count() == 5 * NUM_ROWS // 3 and largest_task_share(joined_df) < 0.2
    )


def make_single_product_listings(session, num_prices: int) -> DataFrame:
    return session.range(num_prices).selectExpr(
        *(
            "'marketplace' AS profile",
            "'shop' AS source",
            "'soap' AS keyword",
            "'A' AS basepack",
        ),
        *("'1g' AS grammage", "decimal(id) AS list_price", "decimal(5) AS offer_price"),
        *(
            "'own' AS own_brand",
            "TIMESTAMP_NTZ '2024-01-01' AS report_time",
            "1L AS copies",
        ),
    )


@pytest.mark.parametrize("sizes", [(20_000, 500), (500, 20_000)])
def test_price_pairs_are_distributed_when_either_snapshot_is_skewed(
    cluster_like, monkeypatch, sizes
):
    cluster_like.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    join_results = []

    def sliced_join_spy(*args) -> DataFrame:
        join_results.append(joins.sliced_join(*args))
        return join_results[-1]

    monkeypatch.setattr(changes, "sliced_join", sliced_join_spy)
    snapshots = [make_single_product_listings(cluster_like, size) for size in sizes]
    change_log(*snapshots)
    assert largest_task_share(join_results.pop()) < 0.2

    counts_df = (
        change_log(*snapshots, itemised=False).groupBy("attr_changed").sum("copies")
    )
    assert collect_tuples(counts_df) == [("price", 20_000 * 500 - 500)]
    assert join_results.pop().count() <= min(sizes)


def test_repeat_rows_distributes_large_copy_count_across_tasks(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    repeated_df = repeat_rows(
        cluster_like.sql("SELECT 'row' AS name, 3000001L AS copies")
    )
    assert repeated_df.count() == 3_000_001 and largest_task_share(repeated_df) < 0.2


def test_sort_task_count_scales_with_row_count_on_fixed_cores(spark, monkeypatch):
    monkeypatch.setattr(rows, "SORT_TASK_BYTES", 50_000)
    task_counts = []
    for size in (3_000, 12_000, 48_000):
        copies_expr = f"if(id = 7, {size // 2}, 1) AS copies"
        counts_df = spark.range(size).selectExpr(
            "string(xxhash64(id)) AS name", copies_expr
        )
        sorted_df = repeat_in_order(counts_df, ["name"])
        result_pdf = sorted_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert (
            result_pdf.name.is_monotonic_increasing
            and len(result_pdf) == 3 * size // 2 - 1
        )
        assert result_pdf.task.value_counts().max() < 3_000
        task_counts.append(result_pdf.task.nunique())
    assert (
        task_counts[0] > 1
        and 3 * task_counts[0] < task_counts[1]
        and 3 * task_counts[1] < task_counts[2]
    )


def test_single_large_csv_is_cleaned_in_parallel(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_TASK_BYTES", 50_000)
    write_csv(
        tmp_path / "previous_listings.csv",
        read_rows(folders["larger"], "previous_listings"),
    )
    cleaned_df = clean_sheet(tables.read_previous_listings(spark, str(tmp_path)))
    assert largest_task_share(cleaned_df) < 0.2
    assert collect_tuples(cleaned_df) == collect_tuples(
        clean_sheet(tables.read_previous_listings(spark, folders["larger"]))
    )


def test_skewed_group_of_distinct_values_is_ranked_in_parallel(skewed):
    ranked_df = with_running_total(
        skewed.withColumn("rows", F.lit(1)), ["key"], ["id"], "rows"
    )
    assert ranked_df.where(
        f"key = 'hot' AND (rank != id / 3 + 1 OR size != {NUM_ROWS // 3})"
    ).isEmpty()
    assert largest_task_share(ranked_df) < 0.25


def test_semi_join_runs_before_transform_only_when_broadcastable(skewed, monkeypatch):
    def transform(df: DataFrame) -> DataFrame:
        input_counts.append(df.count())
        return df.drop("load")

    input_counts = []
    keys_df = skewed.sparkSession.sql("SELECT 'hot' AS key")
    for max_bytes in (1000, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        assert (
            joins.apply_with_semi_join(transform, skewed, keys_df).count()
            == NUM_ROWS // 3
        )
    assert input_counts == [NUM_ROWS // 3, NUM_ROWS]


def test_large_search_result_is_ranked_in_parallel(skewed):
    cards_df = skewed.selectExpr(
        *(
            "'shop' AS source",
            "DATE '2024-01-01' AS snapshot_date",
            "'marketplace' AS profile",
        ),
        *("key AS keyword", "1 AS pg_no", "id AS capture_id", "1 AS pos_in_pg"),
    )
    ranked_df = with_position(cards_df).where("keyword = 'hot'")
    assert ranked_df.where("position != capture_id / 3 + 1").isEmpty()
    assert largest_task_share(ranked_df) < 0.2


def test_streaming_hot_key_is_deduplicated_before_shuffle(skewed, capsys):
    deduplicated_df = deduplicate_within_batches(skewed, ["key"])
    assert "Exchange" not in explain_plan(deduplicated_df, capsys)
    counts = dict(collect_tuples(deduplicated_df.groupBy("key").count()))
    assert (
        counts["hot"] == 12 and len(counts) == skewed.select("key").distinct().count()
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = explain_plan(top_n_per_group(skewed, ["key"], ["id"], 3, "place"), capsys)
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_medians_are_exact_for_skewed_groups(skewed):
    prices_df = skewed.withColumn(
        "price", F.expr("CAST(pmod(load, 5000) / 100 AS decimal(18,2))")
    )
    actual_df = compute_exact_medians(prices_df, ["key"], "price").select(
        "key", F.col("median").cast("double")
    )
    expected_df = prices_df.groupBy("key").agg(F.median("price"))
    assert dict(collect_tuples(actual_df)) == pytest.approx(
        dict(collect_tuples(expected_df))
    )
