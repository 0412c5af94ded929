"""CSV outputs that are safe to open in a spreadsheet.

Each shop's rows are written to a single file with a header row, ``shops/<shop>/<name>.csv``. Rows
beyond the spreadsheet row limit overflow into ``<name>-2.csv`` and so on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.ranking import with_running_total
from shelfdrift.operators.rows import across_tasks, repeat_rows
from shelfdrift.operators.snapshots import SHOP_KEY
from shelfdrift.sources.published import FILE_NAME_COLUMN
from shelfdrift.sources.versions import Output

# The spreadsheet limit of 1,048,576 rows, minus one for the header.
ROWS_PER_SHEET = 1_048_575


def shop_folder_name() -> Column:
    """Build a portable folder name, with a hash suffix so that similar shop names don't collide."""
    slug = F.regexp_replace(
        F.left(F.concat_ws("-", *SHOP_KEY), F.lit(70)), "[^A-Za-z0-9-]", "_"
    )
    digest = F.left(F.sha2(F.to_json(F.struct(*SHOP_KEY)), 256), F.lit(16))
    return F.format_string("shops/%s-%s", slug, digest)


def shop_sheets(
    name: str, counted: DataFrame, shops: DataFrame, order: Sequence[str]
) -> Output:
    """Build sorted per-shop CSV files, repeating each row of ``counted`` ``copies`` times.

    Any shop in ``shops`` that has no rows gets a header-only file.
    """
    stem = F.concat(shop_folder_name(), F.lit(f"/{name}")).alias("stem")
    return _build_csv_output(
        counted.select("*", stem).drop(*SHOP_KEY), shops.select(stem), order
    )


def single_csv_output(name: str, rows: DataFrame, order: Sequence[str]) -> Output:
    """Build a sorted ``<name>.csv`` output, which is written even if there are no rows."""
    stems = rows.sparkSession.range(1).select(F.lit(name).alias("stem"))
    return _build_csv_output(
        rows.withColumns({"stem": F.lit(name), "copies": F.lit(1)}), stems, order
    )


def with_row_numbers(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the shop key and a per-shop ``row_no`` to rows read from :func:`shop_sheets` files."""
    if not df.inputFiles():
        return df.selectExpr(
            *(f"'' AS {name}" for name in SHOP_KEY), "0L AS row_no", "*"
        )
    path_pattern = r"(shops/[^/]+)/[a-z]+-?([0-9]*)\.csv$"
    folder, suffix = (
        F.regexp_extract("_metadata.file_path", path_pattern, group) for group in (1, 2)
    )
    sheet_number = F.coalesce(suffix.try_cast("long"), F.lit(1))
    # Each file is read sequentially by a single task, so these IDs follow its line order.
    lines_df = df.withColumns(
        {
            "folder": folder,
            "sheet": sheet_number,
            "line": F.monotonically_increasing_id(),
        }
    )
    row_in_file = F.row_number().over(
        Window.partitionBy("folder", "sheet").orderBy("line")
    )
    numbered_df = lines_df.withColumn(
        "row_no", (F.col("sheet") - 1) * ROWS_PER_SHEET + row_in_file
    )
    shop_folders_df = hint_shuffle_join(
        shops.select(*SHOP_KEY, shop_folder_name().alias("folder"))
    )
    return numbered_df.join(shop_folders_df, "folder").select(
        *SHOP_KEY, "row_no", *df.columns
    )


def _build_csv_output(
    counted: DataFrame, stems: DataFrame, order: Sequence[str]
) -> Output:
    """Build a CSV output with headers as data rows, since Spark skips empty partitions."""
    columns = counted.drop("stem", "copies").columns
    order = list(dict.fromkeys([*order, *columns]))
    ranked_df = with_running_total(counted, ["stem"], order, "copies")
    escaped_columns = [
        _escape_formula(F.col(name).cast("string")).alias(name) for name in columns
    ]
    start_offset = (F.col("rank") - F.col("copies")).alias("place")
    rows = repeat_rows(
        ranked_df.select("stem", start_offset, *escaped_columns, "copies"),
        counting="place",
    )
    rows = rows.withColumn("sheet", F.floor(F.col("place") / ROWS_PER_SHEET) + 1)

    row_counts_df = ranked_df.select("stem", "size").union(
        stems.select("stem", F.lit(1))
    )
    sheet_counts_df = row_counts_df.groupBy("stem").agg(
        F.ceil(F.max("size") / ROWS_PER_SHEET).alias("sheets")
    )
    headers_df = sheet_counts_df.select(
        "stem",
        F.lit(-1).alias("place"),
        *(F.lit(name).alias(name) for name in columns),
        F.explode(F.sequence(F.lit(1), "sheets")).alias("sheet"),
    )
    file_name = F.concat_ws("-", "stem", F.nullif("sheet", F.lit(1)))
    lines_df = across_tasks(
        rows.unionByName(headers_df).withColumn(FILE_NAME_COLUMN, file_name),
        FILE_NAME_COLUMN,
    )
    lines_df = lines_df.sortWithinPartitions(FILE_NAME_COLUMN, "place").select(
        *columns, FILE_NAME_COLUMN
    )
    return Output(
        lines_df, "csv", options={"header": "false", "maxRecordsPerFile": "0"}
    )


def _escape_formula(cell: Column) -> Column:
    """Prefix formula-like scraped text with an apostrophe to prevent CSV injection."""
    is_formula = F.left(cell, F.lit(1)).isin(*"=+-@") & (cell != "-")
    return F.when(is_formula, F.concat(F.lit("'"), cell)).when(cell != "", cell)
