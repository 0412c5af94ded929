"""Tests that worker memory stays bounded regardless of pages per task, using synthetic pages."""

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from shelfdrift.catalog import JOBS
from shelfdrift.extraction import parse_pages
from shelfdrift.extraction.pages import BATCH_BYTES
from shelfdrift.extraction.selectors import Field, PageSpec
from tests.support.tables import MONDAY, write_tables

SPEC = PageSpec(card="li", fields={"name": Field("b")})
PAGE = f"<li><b>{'soap ' * 4000}</b></li>"


def test_large_batch_is_parsed_in_small_slices_without_dropping_pages(
    spark, monkeypatch
):
    pages_df = spark.sql("SELECT 0L AS id, '' AS html")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, parse, schema: parse)
    html = [None, "", PAGE * 100, *[PAGE] * 500, None]
    batch = pa.record_batch({"id": range(len(html)), "html": html})
    output_batches = list(parse_pages(pages_df, SPEC)(iter([batch, batch[:0]])))
    assert max(map(len, output_batches)) < 50
    parsed = pa.Table.from_batches(output_batches).to_pydict()
    assert parsed["id"] == list(range(len(html)))
    assert list(map(len, parsed["cards"])) == [0, 0, 100, *[1] * 500, 0]


def test_worker_receives_pages_in_small_arrow_batches(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    pages_df = (
        spark.newSession()
        .range(1000, numPartitions=1)
        .selectExpr(f"'{PAGE}' || id AS html")
    )
    parse_pages(pages_df, SPEC)
    assert (
        max(
            row.size
            for row in pages_df.mapInArrow(measure_batch_sizes, "size long").collect()
        )
        < 5_000_000
    )


@pytest.fixture(scope="module")
def illustrated(tmp_path_factory) -> str:
    """Write data for 400 shops, each with a price change, an offer and a unique inline image."""
    shops = [
        {"profile": "grocer", "source": f"shop{n}", "keyword": "soap"}
        for n in range(400)
    ]
    page_template = (
        '<div class="product"><img src="data:image/png;base64,{}"><div class="name">Soap</div>'
        '<div class="subText">1 kg</div><div class="price">Tk 6</div>'
        '<div class="discountedPrice">Tk 4</div></div>'
    )
    capture_fields = {
        "snapshot_date": MONDAY,
        "captured_at": datetime(2024, 1, 1),
        "pg_no": 1,
    }
    previous_listing = {
        "sku": "Soap 1 kg",
        "quantity": "1 kg",
        "price": "5",
        "relevance": "relevant",
    }
    return write_tables(
        tmp_path_factory.mktemp("illustrated"),
        shop_captures=[
            shop
            | capture_fields
            | {
                "capture_id": n,
                "page_url": "/",
                "html": page_template.format(f"{n:A<100000}"),
            }
            for n, shop in enumerate(shops)
        ],
        previous_listings=[shop | previous_listing for shop in shops],
        watchlist=[{"source": shop["source"], "target": "soap"} for shop in shops],
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("change_triage", 800),
        ("change_pivot", 400),
        ("price_changes", 400),
        ("change_report", 800),
        ("offer_changes", 400),
    ],
)
def test_workers_do_not_accumulate_html_tags_in_memory(
    spark, illustrated, monkeypatch, name, count
):
    traced_tasks, tasks_over_limit = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_map_in_arrow = ClassicFrame.mapInArrow

    def traced_map_in_arrow(pages_df, parse, schema):
        def parse_with_tracing(batches):
            # A worker's first Arrow array always imports pandas, so trigger that before tracing.
            pa.array([""])
            tracemalloc.start()
            yield from parse(batches)
            traced_tasks.add(1)
            # Allow for three batches: two stay in memory while the next one is read.
            tasks_over_limit.add(tracemalloc.get_traced_memory()[1] > 3 * BATCH_BYTES)
            tracemalloc.stop()

        reads_fixture = any(illustrated in path for path in pages_df.inputFiles())
        return original_map_in_arrow(
            pages_df, parse_with_tracing if reads_fixture else parse, schema
        )

    monkeypatch.setattr(ClassicFrame, "mapInArrow", traced_map_in_arrow)
    assert JOBS[name](spark, illustrated).count() == count
    assert traced_tasks.value > 0 and tasks_over_limit.value == 0
