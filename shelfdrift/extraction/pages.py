"""Distributed HTML extraction with Spark.

Pages are parsed map-side in Arrow batches, so only the extracted fields, a small fraction of the
HTML, are shuffled. All cleaning is done downstream with column expressions.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shelfdrift.extraction.scanner import PageScanner
from shelfdrift.extraction.selectors import Field, PageSpec
from shelfdrift.session import set_conf_if_unset

# A worker receives about BATCH_BYTES of pages per batch, and holds the parsed cards for about
# SLICE_BYTES of HTML in memory at a time.
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 512 * 1024


def parse_pages(
    pages: DataFrame, specs: PageSpec | Mapping[str, PageSpec]
) -> DataFrame:
    """Replace the ``html`` column with a ``cards`` array and the page-level fields.

    If ``specs`` is a mapping, each row's ``profile`` selects its specification. Rows with an
    unknown profile get no cards.
    """
    by_profile = not isinstance(specs, PageSpec)
    specs = dict(specs) if by_profile else {None: specs}
    card_type = StructType(
        _build_struct_fields([spec.fields for spec in specs.values()])
    )
    new_fields = [StructField("cards", ArrayType(card_type))]
    new_fields += _build_struct_fields([spec.page_fields for spec in specs.values()])
    if conflicts := set(pages.columns) & {
        field.name for field in [*card_type, *new_fields]
    }:
        raise ValueError(
            f"fields are named like columns of the pages: {sorted(conflicts)}"
        )
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = {profile: PageScanner(spec) for profile, spec in specs.items()}
        for batch in _slice_batches(batches):
            profiles = (
                batch["profile"].to_pylist() if by_profile else [None] * len(batch)
            )
            parsed_pages = []
            for profile, html in zip(profiles, batch["html"]):
                scanner = scanners.get(profile)
                cards, page_fields = scanner.scan(html.as_py()) if scanner else ([], {})
                parsed_pages.append({"cards": cards, **page_fields})
            result = batch.drop_columns(["html"])
            for name, arrow_type in arrow_types.items():
                column = pa.array([page.get(name) for page in parsed_pages], arrow_type)
                result = result.append_column(name, column)
            yield result

    set_conf_if_unset(
        pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    return pages.mapInArrow(parse_batches, StructType(passthrough_fields + new_fields))


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per card, with 1-based document order in ``pos_in_pg``."""
    passthrough_cols = [name for name in parsed_pages.columns if name != "cards"]
    exploded = parsed_pages.select(
        *passthrough_cols, F.posexplode("cards").alias("offset", "card")
    )
    return exploded.select(
        *passthrough_cols, (F.col("offset") + 1).alias("pos_in_pg"), "card.*"
    )


def extract_cards(pages: DataFrame, spec: PageSpec) -> DataFrame:
    """Return one row per card with its page's other columns, deduplicating repeated pages."""
    return explode_cards(parse_pages(pages, spec)).distinct()


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches between pages, ending each slice once its HTML reaches ``SLICE_BYTES``."""
    for batch in batches:
        start = size = 0
        for end, html in enumerate(batch["html"], 1):
            size += html.as_buffer().size if html.is_valid else 0
            if size >= SLICE_BYTES or end == len(batch):
                yield batch[start:end]
                start, size = end, 0


def _build_struct_fields(field_maps: list[Mapping[str, Field]]) -> list[StructField]:
    fields = {
        name: field for field_map in field_maps for name, field in field_map.items()
    }
    return [
        StructField(name, IntegerType() if field.flag else StringType())
        for name, field in fields.items()
    ]
