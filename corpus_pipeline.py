"""Build a training mix from raw documents: language ID, deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of name. See the operator docstrings for
how nulls, empty texts and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from shelfdrift.llm.queries import SOURCE_WEIGHTS
from shelfdrift.llm.rows import unpack_rows
from shelfdrift.llm.tables import read_corpus_table, configure_arrow_batch_size
from shelfdrift.sources import files
from shelfdrift.sources.tables import table_path
from shelfdrift.sources.workspace import materialize_step


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop the documents it rejects."""
    configure_arrow_batch_size(spark)
    model = language_id.fit_language_classifier(docs)
    predictions = language_id.identify_languages(_wrap_row_as_struct(docs), model)
    return unpack_rows(predictions.filter("NOT rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents and update ``n_chars`` for changed texts.

    Documents are retained even if their text becomes empty; the mixing stage excludes those.
    """
    configure_arrow_batch_size(spark)
    cleaned = line_dedup.dedup_lines(_wrap_row_as_struct(docs))
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("n_dropped") > 0, F.length("text"))
        updated_columns["n_chars"] = new_length.otherwise(F.col("row.n_chars"))
    return unpack_rows(cleaned, **updated_columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the least trimmed document per group (first on ties).

    Line deduplication removes most of the text from groups of five or more near duplicates, so
    documents are also compared by their original text in the data directory.
    """
    configure_arrow_batch_size(spark)
    has_original_docs = files.exists(spark, table_path(sf_dir, "documents"))
    original_docs = (
        read_corpus_table(spark, sf_dir, "documents") if has_original_docs else None
    )
    return near_dedup.drop_near_duplicates(docs, uncut=original_docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = decontamination.find_contamination(_wrap_row_as_struct(docs), benchmark)
    return unpack_rows(flagged.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight.

    ``copy`` is the 1-based index of each document copy and overwrites any input column of that name.
    """
    copies = mixing.explode_copies(
        mixing.mix_sources(_wrap_row_as_struct(docs, "source"), SOURCE_WEIGHTS)
    )
    return unpack_rows(copies, copy=F.col("copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Once a stage's output is written, its intermediates and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_step(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _wrap_row_as_struct(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select operator inputs plus the full row as a ``row`` struct that outputs cannot overwrite."""
    return docs.select("doc_id", "text", *extra_columns, F.struct("*").alias("row"))
