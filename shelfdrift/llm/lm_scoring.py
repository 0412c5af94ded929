"""Document scoring with a class-factored log-bilinear language model.

A token's probability is the probability of its class given the preceding classes, from the neural
model in :mod:`shelfdrift.llm.log_bilinear`, times its smoothed frequency within that class. The
most frequent tokens get singleton classes and the rest are hashed into classes by spelling, so the
softmax stays small without mapping any word to an "unknown" token. Each class reserves one
pseudocount for out-of-vocabulary words.

Counts and weights are both fitted on the full training set. The counts remain a DataFrame: a
bounded number of the most frequent tokens are broadcast, and the rest are looked up with a join.
The weights are trained in parallel tasks and averaged (McDonald et al., "Distributed training
strategies for the structured perceptron", 2010), in passes over disjoint, increasingly large splits
of the documents. The averaged model is only about as good as a single replica, so partitions are
coalesced until each has ``TOKENS_PER_REPLICA`` tokens to train on.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdrift.llm import batches
from shelfdrift.llm.log_bilinear import LogBilinear, Normalisers, Trainer
from shelfdrift.llm.saved import load_arrays, save_arrays
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.sources.workspace import materialize

END_TOKEN = ""
COUNT_SCHEMA = "token string, count long"
SMOOTHING = 0.1
MAX_BROADCAST_TOKEN_BYTES = 64
MAX_BROADCAST_DIGESTS = 200_000
TOKENS_PER_REPLICA = 1_000_000

# Each pass trains on a [start, stop) range of 16 document hash buckets. Short passes come first so
# that the replicas share an embedding space before they train independently for longer.
_PASSES = ((0, 1), (1, 4), (4, 16))
_RANKING_CANDIDATE_FACTOR = 25
_SLICE_BYTES = 1 << 20
_COUNT_BATCH_BYTES = 8 << 20
_TOKEN_BATCH_SIZE = 1 << 18
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts. The top ``classes // 2`` get singleton classes."""

    tokens: pa.Array
    counts: np.ndarray
    classes: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (-1 if absent) and class id.

        Tokens without a singleton class are hashed by first byte, last byte and bucketed length.
        """
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary
        inverse = encoded.indices.to_numpy()
        # The hash table is rebuilt on every call, so build it from the smaller side.
        matches = pc.index_in(self.tokens, distinct).fill_null(-1).to_numpy()
        token_ids = np.full(len(distinct), -1)
        token_ids[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        data, offsets = batches.to_byte_buffer(distinct)
        data = np.append(data, np.uint8(0))
        length_bucket = np.minimum(np.diff(offsets) // 4, 3)
        spelling_key = (length_bucket << 8 | data[offsets[:-1]]) << 8 | data[
            offsets[1:] - 1
        ]
        n_singletons = self.classes // 2
        hashed_ids = n_singletons + (spelling_key * 0x9E3779B1 >> 16) % (
            self.classes - n_singletons
        )
        return (
            token_ids[inverse],
            np.where(
                (token_ids >= 0) & (token_ids < n_singletons), token_ids, hashed_ids
            )[inverse],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``token`` counts, total and distinct tokens per class, and the network."""

    counts: DataFrame
    lexicon: Lexicon
    class_tokens: np.ndarray
    class_types: np.ndarray
    network: LogBilinear

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. Its counts are read lazily at scoring time."""
        arrays = load_arrays(spark, folder)
        classes, context, width = arrays["shape"].to_pylist()
        return cls(
            spark.read.schema(COUNT_SCHEMA).parquet(f"{folder}/counts"),
            Lexicon(arrays["tokens"], arrays["counts"].to_numpy(), classes),
            arrays["class_tokens"].to_numpy(),
            arrays["class_types"].to_numpy(),
            LogBilinear(arrays["parameters"].to_numpy(), classes, context, width),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. A partially written model cannot be loaded."""
        self.counts.write.parquet(f"{folder}/counts")
        save_arrays(
            folder,
            tokens=self.lexicon.tokens,
            counts=self.lexicon.counts,
            class_tokens=self.class_tokens,
            class_types=self.class_types,
            parameters=self.network.parameters,
            shape=list(self.network.shape),
        )


def fit_language_model(
    documents: DataFrame,
    classes: int = 512,
    context: int = 2,
    width: int = 16,
    learning_rate: float = 0.1,
    broadcast_tokens: int = 200_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row, including duplicates. Null is treated as empty.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each.
    Training is deterministic for the same rows and partitioning. Empty input gives a model with an
    empty vocabulary.
    """
    texts = documents.select(F.col("text").cast("string"))
    by_token = texts.mapInArrow(_count_batch_tokens, COUNT_SCHEMA).groupBy("token")
    counts = materialize(by_token.agg(F.sum("count").alias("count")))

    top_tokens = _select_top_tokens(counts, max(broadcast_tokens, classes // 2))
    lexicon = Lexicon(
        top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy(), classes
    )

    class_tokens, class_types = _class_sizes(counts, lexicon)
    unigram = (
        _smoothed_total(class_tokens, class_types)
        / _smoothed_total(class_tokens, class_types).sum()
    )
    network = LogBilinear.initial(unigram, context, width, seed)
    bucket = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(_PASSES[-1][1]))
    for start, stop in _PASSES:
        n_replicas = max(
            1,
            int(class_tokens.sum())
            * (stop - start)
            // _PASSES[-1][1]
            // TOKENS_PER_REPLICA,
        )
        pass_texts = texts.filter((bucket >= start) & (bucket < stop)).coalesce(
            n_replicas
        )
        network = _train_and_average(
            network, pass_texts, lexicon, unigram, learning_rate, seed + start
        )
    return LanguageModel(counts, lexicon, class_tokens, class_types, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, including the end token.
    ``base_score`` is the same under the smoothed unigram model, and ``n_known`` is the number of
    tokens seen in training.

    A null or empty text consists of the end token only. Every row is scored, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives an empty result. Text
    size is not limited, but a task keeps a few numbers in memory per token of its longest text.
    """
    lexicon = model.lexicon
    weights = model.network.parameters
    shape = model.network.shape
    log_class_sizes = np.log10(_smoothed_total(model.class_tokens, model.class_types))

    def score_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(weights, *shape)
        normalisers = Normalisers(network)
        log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
        for batch in batches.split_batches(parts, "text", _SLICE_BYTES):
            tokens, offsets = _tokens(batch["text"])
            token_ids, classes = lexicon.look_up(tokens)
            example_batches = _iter_examples(classes, offsets, shape[1])
            log_probs = [
                network.log_probabilities(*examples, normalisers)
                for examples in example_batches
            ]
            log_prob_per_count = (
                np.concatenate(log_probs) / math.log(10) - log_class_sizes[classes]
            )
            rare_indices = np.flatnonzero(token_ids < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "per_share": batches.segment_sums(log_prob_per_count, offsets),
                    "log_counts": batches.segment_sums(log_counts[token_ids], offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_indices.searchsorted(offsets), tokens.take(rare_indices)
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_tokens long, per_share double, log_counts double, rare array<string>"
    scored = texts.mapInArrow(score_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scored)

    # Sum fixed-point integers so that the result does not depend on aggregation order.
    count = F.coalesce("long_count", "count")
    log_count = F.rint(F.log10(count + SMOOTHING) * _FIXED_POINT_SCALE).cast("long")
    rare_token_stats = (
        _resolve_hot_keys(scored.select("row", F.explode("rare").alias("token")), model)
        .join(hint_shuffle_join(model.counts), "token", "left")
        .groupBy("row")
        .agg(
            F.count(count).alias("found"),
            (F.sum(log_count) / _FIXED_POINT_SCALE).alias("log_rare"),
        )
    )
    joined = scored.withColumn("rare", F.size("rare")).join(
        hint_shuffle_join(rare_token_stats), "row", "left"
    )
    n_unseen = F.col("rare") - F.coalesce("found", F.lit(0))
    log_count_sum = (
        F.col("log_counts")
        + F.coalesce("log_rare", F.lit(0))
        + n_unseen * math.log10(SMOOTHING)
    )
    log_total = math.log10(
        _smoothed_total(model.class_tokens.sum(), model.class_types.sum())
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unseen).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_total).alias("base_score"),
        (log_count_sum + F.col("per_share")).alias("score"),
    )


def _resolve_hot_keys(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """Attach ``long_count`` to frequent tokens too long for the lexicon, to avoid join skew.

    These tokens are broadcast as digests, and a minimum relative frequency bounds their number.
    Their ``token`` is replaced with a per-row salted key, which spreads them across partitions and
    starts with a space so that it never matches a real token.
    """
    is_long = F.octet_length("token") > MAX_BROADCAST_TOKEN_BYTES
    digest = F.when(is_long, F.unhex(F.sha2("token", 256))).alias("digest")
    is_frequent = (
        F.col("count") > int(model.class_tokens.sum()) // MAX_BROADCAST_DIGESTS
    )
    hot_keys = model.counts.filter(is_long & is_frequent).select(
        digest, F.col("count").alias("long_count")
    )
    joined = occurrences.select("*", digest).join(
        F.broadcast(hot_keys), "digest", "left"
    )
    join_key = F.nvl2(
        "long_count", F.concat(F.lit(" "), F.col("row").cast("string")), "token"
    )
    return joined.select("row", join_key.alias("token"), "long_count")


def _smoothed_total(n_tokens: np.ndarray, n_types: np.ndarray) -> np.ndarray:
    """Return the sum of smoothed counts over the known tokens plus one out-of-vocabulary token."""
    return n_tokens + SMOOTHING * (n_types + 1)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, appending an end token to each. Return the tokens and per-text offsets."""
    words, offsets = batches.tokenize_words(texts)
    indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)]).take(indices)
    return tokens, offsets + np.arange(len(offsets))


def _iter_examples(
    classes: np.ndarray, offsets: np.ndarray, context: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of contexts and targets, left-padding texts with end tokens (class 0)."""
    positions = batches.places(np.diff(offsets))
    for start in range(0, len(classes), _TOKEN_BATCH_SIZE):
        indices = np.arange(start, min(start + _TOKEN_BATCH_SIZE, len(classes)))
        lagged_classes = [
            classes.take(indices - lag, mode="clip") * (positions[indices] >= lag)
            for lag in range(1, context + 1)
        ]
        yield np.column_stack(lagged_classes), classes[indices]


def _count_batch_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(parts, "text", _COUNT_BATCH_BYTES):
        texts = batch["text"]
        words = pa.chunked_array(
            batches.tokenize_words(texts[chunk])[0]
            for chunk in batches.iter_slices(texts)
        )
        yield pa.record_batch(words.value_counts().flatten(), ["token", "count"])
        yield pa.record_batch(
            {"token": pa.array([END_TOKEN], words.type), "count": [len(texts)]}
        )


def _select_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token followed by the most frequent short tokens.

    Only tokens above a minimum relative frequency are ranked, which bounds the size of the sort.
    Omitted tokens are looked up with a join instead, so no counts are lost.
    """
    count_threshold = (counts.agg(F.sum("count")).first()[0] or 0) // (
        _RANKING_CANDIDATE_FACTOR * limit
    )
    is_end = F.col("token") == END_TOKEN
    is_short = F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES
    candidates = counts.filter(is_end | is_short & (F.col("count") > count_threshold))
    return candidates.orderBy(~is_end, F.desc("count"), "token").limit(limit).toArrow()


def _class_sizes(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    singletons = slice(lexicon.classes // 2)
    singleton_lexicon = Lexicon(
        lexicon.tokens[singletons], lexicon.counts[singletons], lexicon.classes
    )

    @F.arrow_udf("long")
    def get_class_id(tokens: pa.Array) -> pa.Array:
        return pa.array(singleton_lexicon.look_up(tokens)[1])

    sizes = np.zeros((2, lexicon.classes), np.int64)
    by_class = counts.groupBy(get_class_id("token")).agg(F.sum("count"), F.count("*"))
    for class_id, *size in by_class.collect():
        sizes[:, class_id] = size
    return sizes


def _train_and_average(
    network: LogBilinear,
    texts: DataFrame,
    lexicon: Lexicon,
    unigram: np.ndarray,
    learning_rate: float,
    seed: int,
) -> LogBilinear:
    """Train one replica per partition and average their parameters, weighted by token count."""
    weights, shape = network.parameters, network.shape

    def train_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = LogBilinear(weights.copy(), *shape)
        n_tokens = 0
        trainer = Trainer(
            replica,
            unigram,
            learning_rate,
            seed << 32 | TaskContext.get().partitionId(),
        )
        for batch in batches.split_batches(parts, "text", _SLICE_BYTES):
            tokens, offsets = _tokens(batch["text"])
            for examples in _iter_examples(
                lexicon.look_up(tokens)[1], offsets, shape[1]
            ):
                trainer.learn(*examples)
            n_tokens += len(tokens)
        if n_tokens:
            indices = np.arange(len(weights))
            weighted_params = replica.parameters * np.float64(n_tokens)
            yield pa.record_batch(
                {
                    "place": indices,
                    "weighed": weighted_params,
                    "seen": 0 * indices + n_tokens,
                }
            )

    weighted_mean = F.sum(F.col("weighed").cast("decimal(38, 9)")).cast(
        "double"
    ) / F.sum("seen")
    replica_params = texts.mapInArrow(
        train_partition, "place long, weighed double, seen long"
    )
    means = replica_params.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    averaged = weights.copy()
    averaged[means["place"].to_numpy()] = means["mean"].to_numpy()
    return LogBilinear(averaged, *shape)
