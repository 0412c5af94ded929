"""Language identification using mean-pooled embeddings of hashed subwords.

A subword is two to four UTF-8 bytes of a lowercased word, including its boundaries. A text is
represented by the mean of its subword embeddings, and a linear softmax classifier predicts the
language from that mean (Joulin et al., "Bag of tricks for efficient text classification", 2017).
The model is trained by stochastic gradient descent (SGD) on a bounded sample. A fifth of the sample
is held out to calibrate two rejection criteria: low probability and low vocabulary coverage (the
fraction of subwords seen in training).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfdrift.llm.batches import to_byte_buffer, segment_sums, iter_slices
from shelfdrift.llm.rows import unpack_rows
from shelfdrift.llm.saved import load_arrays, save_arrays
from shelfdrift.operators.joins import broadcast_if_small
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import materialize, one_run

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4

_CHUNK_BYTES = 128 * 1024
_BATCH_TEXTS = 64
_POSITIONS_PER_STEP = 24
# Lowercase ASCII letters and non-ASCII bytes map to themselves; the rest map to 0, a word boundary.
_SYMBOLS = np.array([b * (chr(b).islower() or b > 0x7F) for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language identification model.

    The logits of a text with n subwords are scaled by ``sharpness * n / (n + half_length)``,
    because short texts provide less evidence. ``embeddings`` has one row for each of the
    ``buckets`` seen in training; all other buckets have a zero embedding.
    """

    languages: tuple[str, ...]
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_familiar: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageClassifier":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path)
        dimensions = arrays["dimensions"][0].as_py()
        return cls(
            tuple(arrays["languages"].to_pylist()),
            arrays["buckets"].to_numpy(),
            arrays["embeddings"].to_numpy().reshape(-1, dimensions),
            arrays["weights"].to_numpy().reshape(dimensions, -1),
            *arrays["calibration"].to_pylist(),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory so it can be reused on unlabelled corpora."""
        save_arrays(
            path,
            languages=pa.array(self.languages, pa.string()),
            buckets=self.buckets,
            embeddings=self.embeddings.ravel(),
            weights=self.weights.ravel(),
            dimensions=[len(self.weights)],
            calibration=np.array(
                [self.sharpness, self.half_length, self.min_familiar], float
            ),
        )

    def bucket_table(self) -> np.ndarray:
        """Build the lookup table for mean pooling, with one column per bucket.

        Row 0 flags buckets seen in training. The other rows hold the embeddings, projected to drop
        the directions that the softmax layer ignores.
        """
        basis, _ = np.linalg.qr(self.weights)
        table = np.zeros((1 + basis.shape[1], 1 << BUCKET_BITS), np.float32)
        table[0, self.buckets] = 1
        table[1:, self.buckets] = (self.embeddings @ basis).T
        return table

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities for the output of :func:`_pool_subwords`."""
        _, weights = np.linalg.qr(self.weights)
        n_subwords = np.maximum(features[:, :1], 1)
        scale = self.sharpness * n_subwords / (n_subwords + self.half_length)
        return _softmax(scale * (features[:, 2:] @ weights))


@one_run()
def fit_language_classifier(
    labelled: DataFrame,
    max_documents: int = 20_000,
    max_positions: int = 2_000_000,
    dimensions: int = 16,
    steps: int = 1500,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier to predict ``lang`` from ``text``.

    At most ``max_documents`` distinct texts are sampled by hash, with an equal quota per language.
    Subwords from at most ``max_positions`` positions in total, evenly spaced across each text, are
    sent to a single task that runs SGD. Rows with a null language or no letters are ignored; if no
    rows remain, the model has no languages. Any number of languages is supported; if there are more
    than ``max_documents``, the most frequent ones get one text each.
    """
    sample = materialize(_sample_per_language(labelled, max_documents, seed))
    train_df = sample.filter("place % 5 != 0")
    holdout_df = sample.filter("place % 5 = 0")
    n_texts, max_bytes = train_df.agg(
        F.count("*"), F.max(F.octet_length("text"))
    ).first()
    # max_bytes + 1 positions already cover every position of every text, so cap the count there.
    positions_per_text = (
        max(1, min(max_positions // n_texts, max_bytes + 1)) if n_texts else 1
    )

    @F.arrow_udf("array<int>")
    def sample_subwords(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            sample_subwords_in_slice(texts[batch_slice])
            for batch_slice in iter_slices(texts)
        )

    def sample_subwords_in_slice(texts: pa.Array) -> pa.Array:
        symbols, offsets = _symbols(texts)
        fractions = (np.arange(positions_per_text) + 0.5) / positions_per_text
        positions = offsets[:-1, None] + (
            fractions * (np.diff(offsets)[:, None] - 1)
        ).astype(np.int64)
        buckets = _hash_subwords(
            [symbols[positions + shift] for shift in range(MAX_SUBWORD_LENGTH)]
        )
        return _to_list_array(
            np.stack(buckets, axis=2).astype(np.int32).reshape(len(texts), -1)
        )

    def run_sgd(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
        languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
        buckets = (
            pc.list_flatten(examples["buckets"])
            .to_numpy()
            .reshape(len(labels), positions_per_text, -1)
        )
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
        weights = rng.normal(
            0, dimensions**-0.5, (dimensions, len(languages))
        ).astype("f4")
        for step in range(steps):
            text_indices = rng.integers(len(labels), size=(_BATCH_TEXTS, 1))
            positions = rng.integers(
                positions_per_text, size=(_BATCH_TEXTS, _POSITIONS_PER_STEP)
            )
            batch = buckets[text_indices, positions]
            step_size = learning_rate * (1 - step / steps)
            _sgd_step(
                embeddings,
                weights,
                batch.reshape(_BATCH_TEXTS, -1),
                labels[text_indices[:, 0]],
                step_size,
            )
        seen_buckets = np.flatnonzero(embeddings.any(axis=1))
        arrays = {
            "languages": languages,
            "met": seen_buckets,
            "rows": embeddings[seen_buckets],
            "weights": weights,
        }
        return pa.table({name: [array.ravel()] for name, array in arrays.items()})

    examples = train_df.select(
        "lang", "place", sample_subwords("text").alias("buckets")
    )
    schema = "languages array<string>, met array<long>, rows array<float>, weights array<float>"
    fitted = examples.groupBy().applyInArrow(run_sgd, schema).toArrow()
    languages, seen_buckets, flat_embeddings, weights = (
        pc.list_flatten(column).to_numpy() for column in fitted.columns
    )
    weights = (
        weights.reshape(dimensions, -1) if len(languages) else np.ones((dimensions, 1))
    )
    model = LanguageClassifier(
        tuple(languages), seen_buckets, flat_embeddings.reshape(-1, dimensions), weights
    )
    return _calibrate(model, holdout_df)


def identify_languages(
    documents: DataFrame, model: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected``, using only the full ``text``.

    A text is rejected if its score is below ``min_score`` or its vocabulary coverage is below the
    model's threshold. Rejected texts still get the most likely language, with ties broken
    alphabetically. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. A model with no languages labels every text ``und`` and rejects only those that are
    null or have no letters.

    Rows are scored independently, regardless of id. Other columns pass through unless they share a
    name with an output column. Empty input returns an empty result. Texts of any length are
    processed in chunks and need a few times their own size in memory.
    """
    broadcast_table = documents.sparkSession.sparkContext.broadcast(
        model.bucket_table()
    )
    head = replace(model, buckets=model.buckets[:0], embeddings=model.embeddings[:0])

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        features = _pool_subwords(texts, broadcast_table.value)
        probs = head.probabilities(features)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        has_prediction = has_letter & bool(head.languages)
        label_indices = np.where(
            has_prediction, probs.argmax(axis=1), len(head.languages)
        )
        low_confidence = (probs.max(axis=1) < min_score) | (
            features[:, 1] < head.min_familiar
        )
        labels = pa.array([*head.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [
                labels,
                pa.array(has_prediction * probs.max(axis=1)),
                pa.array(~has_letter | low_confidence),
            ],
            ["lang_pred", "score", "rejected"],
        )

    scored_df = documents.select(
        F.struct("*").alias("row"), predict_language(_valid_text()).alias("verdict")
    )
    output_columns = {
        name: F.col("verdict")[name] for name in ("lang_pred", "score", "rejected")
    }
    return unpack_rows(with_pushdown_barrier(scored_df, "verdict"), **output_columns)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _sample_per_language(
    labelled: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample distinct texts per language, with ``place`` as their random rank in that language."""
    df = labelled.select(F.col("lang").cast("string"), _valid_text().alias("text"))
    df = with_pushdown_barrier(df.filter("lang IS NOT NULL"), "text").filter(
        r"text RLIKE '\\p{L}'"
    )
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1))
    counts_df = df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    language_counts = broadcast_if_small(counts_df)
    quota = max(1, max_documents // max(1, language_counts.count()))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    if quota == 1:
        language_counts = broadcast_if_small(
            language_counts.orderBy(F.desc("texts"), "lang").limit(max_documents)
        )
    return (
        df.join(language_counts, "lang")
        .filter(F.col("draw") / 2.0**63 * F.col("texts") <= 1.2 * quota + 20)
        .dropDuplicates(["lang", "draw"])
        .select("lang", "text", rank.alias("place"))
        .filter(F.col("place") <= quota)
    )


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one concatenated symbol buffer, returning the buffer and text offsets.

    Each text is wrapped in word boundaries, and the buffer is zero-padded to allow lookahead.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    return (
        np.frombuffer(
            data.tobytes().translate(_SYMBOLS) + bytes(MAX_SUBWORD_LENGTH), "u1"
        ),
        offsets,
    )


def _hash_subwords(shifted: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each position's hash bucket for each subword length, or 0 if no subword starts there."""
    packed, buckets = shifted[0].astype(np.uint32), []
    within_word = (shifted[0] | shifted[1]) != 0
    for symbols in shifted[1:]:
        packed = packed << 8 | symbols
        hashed = (packed ^ packed >> 15) * np.uint32(
            0x9E3779B1 + 0x1000_0002 * len(buckets)
        )
        buckets.append((hashed >> 32 - BUCKET_BITS) * within_word)
        within_word &= symbols != 0
    return buckets


def _pool_subwords(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Return each text's subword count, then the mean of each table row over its subwords."""
    return np.concatenate(
        [
            _pool_subwords_in_slice(texts[batch_slice], table)
            for batch_slice in iter_slices(texts)
        ]
    )


def _pool_subwords_in_slice(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    symbols, offsets = _symbols(texts)
    sums = np.zeros((len(texts), 1 + len(table)))
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, offsets[-1])
        first, last = np.searchsorted(offsets, [start, stop - 1], "right")
        bounds = offsets[first - 1 : last + 1].clip(start, stop) - start
        shifted = [
            symbols[start + shift : stop + shift] for shift in range(MAX_SUBWORD_LENGTH)
        ]
        buckets = np.array(_hash_subwords(shifted), np.intp)
        for column, values in enumerate(
            [buckets != 0, *(row.take(buckets) for row in table)]
        ):
            sums[first - 1 : last, column] += segment_sums(
                values.sum(axis=0, dtype=float), bounds
            )
    sums[:, 1:] /= np.maximum(sums[:, :1], 1)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sgd_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    batch: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD step on cross-entropy loss. ``batch`` has a row of buckets per text."""
    n_subwords = np.maximum((batch != 0).sum(axis=1, keepdims=True), 1).astype(
        np.float32
    )
    pooled = embeddings[batch].sum(axis=1) / n_subwords
    logit_grads = _softmax(pooled @ weights)
    logit_grads[np.arange(len(labels)), labels] -= 1
    updates = np.repeat(
        -learning_rate * (logit_grads @ weights.T) / n_subwords, batch.shape[1], axis=0
    )
    flat_indices = batch.reshape(-1, 1).astype(np.intp) * len(weights) + np.arange(
        len(weights)
    )
    np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
    embeddings[0] = 0
    weights -= learning_rate * (pooled.T @ logit_grads) / len(labels)


def _calibrate(model: LanguageClassifier, holdout_df: DataFrame) -> LanguageClassifier:
    """Fit the maximum-likelihood logit scaling and the coverage threshold on held-out texts.

    Labels are smoothed as in Platt scaling, so an error-free sample does not cause overconfidence.
    """
    broadcast_table = holdout_df.sparkSession.sparkContext.broadcast(
        model.bucket_table()
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return _to_list_array(_pool_subwords(texts, broadcast_table.value))

    rows = sorted(
        holdout_df.select(
            "lang", "place", extract_features("text").alias("summary")
        ).collect()
    )
    if not rows:
        return model
    features = np.array([row.summary for row in rows])
    targets = np.array(
        [[row.lang == language for language in model.languages] for row in rows]
    )
    targets = (targets * len(rows) + 1 / targets.shape[1]) / (len(rows) + 1)
    model = replace(model, min_familiar=float(np.quantile(features[:, 1], 0.05)) / 2)
    param_grid = product(np.geomspace(0.25, 16, 25), (0, 4, 16, 64, 256))
    return max(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in param_grid
        ),
        key=lambda candidate: (
            targets * np.log(candidate.probabilities(features) + 1e-300)
        ).sum(),
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
