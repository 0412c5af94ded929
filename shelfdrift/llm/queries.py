"""Corpus queries that run each operator over a full table with its production settings.

Each query takes a session and a data directory, or takes its input directly if no table in that
directory provides it. Texts are reported as SHA-256 digests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.llm import (
    chat_format,
    collocations,
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    merkle_manifest,
    mixing,
    near_dedup,
    secret_scan,
    substring_dedup,
    token_counts,
    vector_search,
)
from shelfdrift.llm.tables import read_corpus_table, configure_arrow_batch_size
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the expected result of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", "text", "lang", assign_fold(3).eqNullSafe(1).alias("held_out")
    )
    model = language_id.fit_language_classifier(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    ``has_repeats`` also flags repeated passages of more than 50 words that are under 400 bytes.
    """
    configure_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return substring_dedup.remove_repeats(documents, report_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        ((F.size("spans") > 0) | (F.col("n_repeated_words") > 0)).alias("has_repeats"),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss text, as parsed back from its formatted text.

    A digest covers a whole conversation, so this is the only place its parts are concatenated.
    """
    formatted_df = chat_format.format_chats(events)
    formatted_text = F.col("formatted")
    parsed_df = formatted_df.withColumn(
        "turns", chat_format.parse_turns(formatted_text)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part = F.struct(
        F.col("part").isNull(),
        "part",
        F.array_join(lines, "").alias("turns"),
        chat_format.extract_loss_text(formatted_text, F.col("loss_spans")).alias(
            "loss"
        ),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length(formatted_text)).alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding 10% of documents out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(10).eqNullSafe(0)
    model = lm_scoring.fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(int(model.class_tokens.sum())).cast("long")
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a source mix 150% the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixing.mix_sources(sizes, SOURCE_WEIGHTS, F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a 0.75 similarity threshold."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    contamination_df = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(documents: DataFrame, model: secret_scan.SecretFilter) -> DataFrame:
    """Return every candidate secret with its random forest prediction and a digest of its value."""
    value_digest = F.sha2("value", 256).alias("value_sha256")
    findings = secret_scan.scan_secrets(documents, model)
    return findings.select(
        "doc_id", "kind", "start", "stop", value_digest, "probability", "is_secret"
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long lines shared by five or more documents."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return line_dedup.dedup_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count each document's tokens. The tokenizer ``folder`` defaults to ``$TOKENIZER_DIR``."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = token_counts.WordTokenizer.load(spark, TOKENIZER_FILE, folder)
    return token_counts.count_tokens(documents, tokenizer, limit=2048).drop("text")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations seen at least 10 times."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = collocations.count_phrases(documents, max_words=3, min_count=10)
    return collocations.top_collocations(
        collocations.score_collocations(counts), size=2000
    )


def manifest_proofs(documents: DataFrame, **overrides: Column) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies.

    The proof is checked against the row with ``overrides`` replacing the fields of the same name.
    """
    fields = [overrides.get(name, name) for name in merkle_manifest.DOCUMENT_FIELDS]
    manifest = merkle_manifest.build_manifest(
        documents, shown=merkle_manifest.leaf_digest(fields)
    )
    proofs = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.proof_digest().alias("proof_sha256"),
        merkle_manifest.folded_root("shown").alias("folded_root"),
    )
    verified = F.col("folded_root") == F.col("root")
    return with_pushdown_barrier(proofs, "folded_root").withColumn("verified", verified)
