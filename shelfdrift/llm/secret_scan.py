"""Secret detection using high-recall regexes and a random forest that filters false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character
class transitions, dictionary word coverage, path components and surrounding words (see Saha et al.,
"Secrets in source code: reducing false positives using machine learning", 2020). To create training
data, add a boolean ``is_secret`` column to a sample of the output of :func:`find_candidates`.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfdrift.llm.batches import split_batches
from shelfdrift.llm.saved import load_arrays, save_arrays
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import materialize, one_run

# Word stems that may indicate a credential name, followed by words that strongly indicate one.
CREDENTIAL_STEMS = "pass|pwd|secret|token|key|auth|credential"
_STRONG_CREDENTIAL_PATTERN = (
    r"\b(pass(word|wd|phrase)?|pwd|\w*secret\w*|credentials?|bearer|o?auth(orization)?|api\w*"
    r"|access|private|session|refresh|signing|encryption)\b"
)
# Each pattern captures the candidate in group 1. Earlier patterns take precedence on overlap. The
# syntax is valid in both Python and RE2, except for an atomic group that keeps Python's search linear.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([\w+/=\r\n]{32,})",
    "url_password": r"://[^\s:/@]*:([^\s/@]+)@",
    "assignment": (
        rf"(?i)\b(?>\w*?(?:{CREDENTIAL_STEMS}))\w*"
        r"""["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})"""
    ),
    "token": r"([\w+/-]{16,}(?:\.ey[\w-]{8,}\.[\w-]{8,}|={0,2}))",
}
CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 12

_CHARACTER_CLASSES = "lower", "upper", "digit", "other"
_CANDIDATE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest with its dictionary and selected context features (``cues``).

    ``forest`` is None if the training data lacked either class, in which case nothing is filtered.
    """

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str] = frozenset()
    cues: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SecretFilter":
        """Load a filter written by :meth:`save`."""
        arrays = {
            name: values.to_pylist()
            for name, values in load_arrays(spark, model_dir).items()
        }
        if not arrays["has_forest"][0]:
            return cls(None)
        forest = RandomForestClassificationModel.load(f"{model_dir}/forest")
        return cls(forest, frozenset(arrays["dictionary"]), tuple(arrays["cues"]))

    def save(self, model_dir: str) -> None:
        """Save the filter to a new directory, so scans need no access to the labelled secrets.

        A partially written filter cannot be loaded.
        """
        if self.forest is not None:
            self.forest.save(f"{model_dir}/forest")
        save_arrays(
            model_dir,
            has_forest=[self.forest is not None],
            dictionary=pa.array(sorted(self.dictionary), pa.string()),
            cues=pa.array(self.cues, pa.string()),
        )


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Scan the full text of each document and return one row per candidate secret.

    Each row has ``doc_id``, ``path``, the pattern's ``kind``, ``start`` and exclusive ``stop`` in
    code points, the ``value``, and the context ``before`` and ``after`` it. Null or empty texts
    produce no rows, null ids and paths are preserved, duplicate rows each produce their own
    candidates, and other columns are ignored. Text and value lengths are unlimited; scanning a text
    uses a few times its size in memory.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            # Prefilter with RE2, which rules out most text/pattern pairs much faster than Python.
            re2_patterns = (
                pattern.replace("(?>", "(?:") for pattern in PATTERNS.values()
            )
            match_masks = [
                pc.match_substring_regex(batch["text"], pattern)
                for pattern in re2_patterns
            ]
            candidates = [
                (row["doc_id"], row["path"], *candidate)
                for row, match_flags in zip(
                    batch.to_pylist(), np.column_stack(match_masks).tolist()
                )
                for candidate in _iter_candidates(row["text"], match_flags)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(candidates, _CANDIDATE_TYPE)
            )

    texts = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.col(path_col).cast("string").alias("path"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    return texts.mapInArrow(scan_partition, from_arrow_type(_CANDIDATE_TYPE))


@one_run()
def fit_secret_filter(
    labelled: DataFrame,
    max_findings: int = 100_000,
    dictionary_words: int = 20_000,
    max_cues: int = 64,
    trees: int = 40,
    max_depth: int = 16,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter to predict ``is_secret``, ignoring null labels and duplicate candidates.

    At most ``max_findings`` rows are sampled by hash. The dictionary holds the most frequent words
    in all candidates' contexts and in false positives' values. The cues are the context features
    most predictive of the label. No copy of a labelled value is left in the shared folder.
    """
    columns = "path", "kind", "value", "before", "after"
    examples = labelled.select(
        *columns, F.col("is_secret").cast("double").alias("label")
    ).fillna("")
    examples = examples.where("label IS NOT NULL").distinct()
    sample = materialize(
        examples.orderBy(F.xxhash64(*examples.columns, F.lit(seed))).limit(max_findings)
    )
    if sample.select("label").distinct().count() < 2:
        return SecretFilter(None)

    non_secret_text = F.concat_ws(
        " ", "before", "after", F.when(F.col("label") == 0, F.col("value"))
    )
    words = F.filter(
        _split_identifier_words(non_secret_text),
        lambda word: F.length(word).between(SHORTEST_WORD, LONGEST_WORD),
    )
    dictionary = frozenset(_most_frequent_items(sample, words, dictionary_words))
    cues = _most_discriminative_items(sample, _context_features(), max_cues)
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        maxMemoryInMB=64,
        seed=seed,
    )
    forest = classifier.fit(materialize(_with_features(sample, dictionary, cues)))
    # Copying drops the training summary, which holds the session and can fail task serialization.
    return SecretFilter(forest.copy(), dictionary, cues)


def scan_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of :func:`find_candidates` with ``probability`` and ``is_secret`` added.

    A probability equal to the threshold counts as a secret. Empty input produces empty output.
    """
    return classify_candidates(find_candidates(documents, path_col), model, threshold)


def classify_candidates(
    candidates: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add the prediction columns of :func:`scan_secrets` to previously extracted candidates."""
    predictions, probability = candidates, F.lit(1.0)
    if model.forest is not None:
        predictions = model.forest.transform(
            _with_features(candidates, model.dictionary, model.cues)
        )
        probability = vector_to_array("probability")[1]
    scored_df = predictions.select(
        *candidates.columns, probability.alias("probability")
    )
    return scored_df.withColumn("is_secret", F.col("probability") >= threshold)


def _iter_candidates(text: str, match_flags: list[bool]) -> Iterator[tuple]:
    covered_mask = bytearray(len(text))
    for (kind, pattern), has_match in zip(PATTERNS.items(), match_flags):
        for match in re.finditer(pattern, text, re.ASCII) if has_match else ():
            (start, stop), value = match.span(1), match[1]
            is_plain_word = kind == "token" and value.isalpha() and value[1:].islower()
            if not is_plain_word and covered_mask.find(1, start, stop) < 0:
                covered_mask[start:stop] = b"\1" * len(value)
                before = text[max(0, start - CONTEXT_CHARS) : start]
                yield kind, start, stop, value, before, text[
                    stop : stop + CONTEXT_CHARS
                ]


def _split_identifier_words(text: Column) -> Column:
    """Split text into lowercase words at non-letters and camelCase boundaries."""
    words = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit("[A-Z]?[a-z]+|[A-Z]+"), 0
    )
    return F.transform(words, lambda word: F.lower(word))


def _context_features() -> Column:
    """Build features from a candidate's kind, prefix, path, three words before and two after.

    The ``named`` feature rates how strongly the two preceding words indicate a credential, which
    generalizes to names that are absent from the training data.
    """
    preceding_words = F.reverse(_split_identifier_words(F.col("before")))
    name = F.array_join(F.slice(preceding_words, 1, 2), " ")
    confidence = F.when(name.rlike(_STRONG_CREDENTIAL_PATTERN), "surely").when(
        name.rlike(CREDENTIAL_STEMS), "perhaps"
    )
    feature_groups = {
        "kind": F.array("kind"),
        "start": F.array(F.left("value", F.lit(4))),
        "named": F.array(confidence.otherwise("not")),
        "path": _split_identifier_words(F.col("path")),
        "before": F.slice(preceding_words, 1, 3),
        "after": F.slice(_split_identifier_words(F.col("after")), 1, 2),
    }

    def prefix_features(group: str) -> Column:
        return F.transform(
            feature_groups[group], lambda word: F.concat(F.lit(f"{group}:"), word)
        )

    return F.concat(*map(prefix_features, feature_groups))


def _most_frequent_items(
    sample: DataFrame, items: Column, limit: int
) -> tuple[str, ...]:
    """Return the items in the most findings, requiring at least three to exclude random strings."""
    counts = (
        sample.select(F.explode(F.array_distinct(items)).alias("item"))
        .groupBy("item")
        .count()
    )
    ranked_df = counts.where("count >= 3").orderBy(F.desc("count"), "item")
    return tuple(row.item for row in ranked_df.take(limit))


def _most_discriminative_items(
    sample: DataFrame, items: Column, limit: int
) -> tuple[str, ...]:
    """Return the items whose positive rate deviates most significantly from the base rate."""
    base_rate = sample.agg(F.avg("label")).first()[0]
    exploded_df = sample.select(
        "label", F.explode(F.array_distinct(items)).alias("item")
    )
    deviation = F.count("*") * (F.avg("label") - base_rate) ** 2
    scored_df = exploded_df.groupBy("item").agg(
        F.count("*").alias("count"), deviation.alias("departure")
    )
    ranked_df = scored_df.where("count >= 3").orderBy(F.desc("departure"), "item")
    return tuple(row.item for row in ranked_df.take(limit))


def _with_features(
    candidates: DataFrame, dictionary: frozenset[str], cues: tuple[str, ...]
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def extract_features(values: pa.Array, contexts: pa.Array) -> pa.Array:
        vectors = (
            [
                *_lexical_features(value, dictionary),
                *(float(cue in context) for cue in cues),
            ]
            for value, context in zip(
                values.to_pylist(), map(set, contexts.to_pylist())
            )
        )
        return pa.array(vectors, pa.list_(pa.float64()))

    context_df = with_pushdown_barrier(
        candidates.withColumn("cues", _context_features()), "cues"
    )
    return context_df.withColumn(
        "features", array_to_vector(extract_features("value", "cues"))
    )


def _lexical_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage and character transition frequencies."""
    length = max(len(value), 1)
    n_transitions = max(len(value) - 1, 1)
    entropy = -sum(n / length * math.log2(n / length) for n in Counter(value).values())
    class_transitions = Counter(pairwise(map(_character_class, value)))
    codepoint_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    return [
        len(value),
        entropy,
        _count_dictionary_chars(value.lower(), dictionary) / length,
        codepoint_deltas[0] / n_transitions,
        codepoint_deltas[1] / n_transitions,
        *(
            class_transitions[pair] / n_transitions
            for pair in product(_CHARACTER_CLASSES, repeat=2)
        ),
    ]


def _character_class(character: str) -> str:
    class_flags = character.islower(), character.isupper(), character.isdigit(), True
    return _CHARACTER_CLASSES[class_flags.index(True)]


def _count_dictionary_chars(value: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest-match search."""
    covered = pos = 0
    while pos < len(value):
        sizes = range(min(LONGEST_WORD, len(value) - pos), SHORTEST_WORD - 1, -1)
        size = next(
            (size for size in sizes if value[pos : pos + size] in dictionary), 0
        )
        covered, pos = covered + size, pos + max(size, 1)
    return covered
