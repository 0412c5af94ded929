"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' temporary and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "_id _version row count size score words line node spans kept copy a.b c`d".split()
)
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering null, empty and very long text, null IDs, and duplicate rows and IDs."""
    duplicate_text = random_text(rng, 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "😀 É é \x00   İ"),
        (None, random_text(rng, 90)),
        (None, None),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 80)),
        (9006, random_text(rng, 80)),
        (-9007, random_text(rng, 60_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows and add ``CONFLICTING_COLUMNS`` to it."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
