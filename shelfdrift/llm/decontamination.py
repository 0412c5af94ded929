"""Benchmark decontamination using a prefix-filtered set join, built only on DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A passage that contains at
least ``k`` of a window's ``m`` shingles must contain one of any ``m - k + 1`` of them, so only the
``m - k + 1`` shingles that are rarest in the corpus are joined against it. A match determines the
window's candidate start position. The candidate is dropped if the window would fall outside the
document, and is otherwise verified word by word (see Xiao et al., "Efficient similarity joins for
near duplicate detection", 2008). Hashes are only used to generate candidates, so results are exact.
"""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.llm.rows import (
    ROW_KEY,
    join_side,
    select_keyed_texts,
    prefilter_by_id,
    unpack_rows,
    join_findings,
)
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually so that Java tests a character with one table lookup instead of several range checks.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_BYTES_PER_WORD = 24
_BYTES_PER_FILE = 64 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    containment_percent: int = 100,
    hit_percent: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to every document.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. ASCII case and punctuation are ignored. A window matches a passage of the same length
    that has at least ``containment_percent`` of its shingles at the same offsets, so the default
    requires identical words. ``spans`` lists the matching passages by zero-based start word and
    length, and ``n_hit`` counts the words they cover. A document is contaminated if they cover at
    least ``hit_percent`` of its words.

    Null and empty texts have no words and no windows. An item with a null id can match but is left
    out of ``item_ids``. Duplicate items count once; duplicate documents and documents with a null
    id each get their own result. Other columns pass through unless they share a name with an output
    column. An empty benchmark matches nothing, and empty input returns no rows. Text length is not
    limited, but all words of a text are held in a single row.
    """
    if not 0 < containment_percent <= 100 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "containment must be 1 to 100 percent, and a shingle must fit a window"
        )
    items = materialize(
        _tokenise(benchmark.select("item_id", "text")).filter(F.size("words") > 0)
    )
    shingle_widths, item_bytes = items.agg(
        F.collect_set(F.least(F.size("words"), F.lit(shingle_words))),
        F.sum(
            F.octet_length(F.concat_ws("", "words")) + _BYTES_PER_WORD * F.size("words")
        ),
    ).first()
    # A word is in at most window_words windows, which bounds the size of every benchmark table.
    window_bytes = window_words * (item_bytes or 0)
    with_join_hint = partial(join_side, measured_bytes=window_bytes)

    def repartition_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(df.repartition(1 + window_bytes // _BYTES_PER_FILE))

    texts = select_keyed_texts(documents)
    windows = repartition_and_materialize(
        _build_windows(items, window_words, shingle_words)
    )
    shingles = repartition_and_materialize(_window_shingles(windows, shingle_words))
    matches = _corpus_shingles(texts, sorted(shingle_widths) or [shingle_words])
    matches = materialize(
        matches.join(with_join_hint(shingles.select("shingle")), "shingle", "left_semi")
    )

    start = F.col("position") - F.col("offset")
    candidates = materialize(
        matches.join(
            with_join_hint(
                repartition_and_materialize(
                    _select_prefix_shingles(shingles, matches, containment_percent)
                )
            ),
            "shingle",
        )
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select(*ROW_KEY, start.alias("start"), "window")
    )
    verified_matches = (
        candidates.join(
            hint_shuffle_join(_extract_passages(texts, candidates, window_words)),
            [*ROW_KEY, "start"],
        )
        .join(with_join_hint(windows), "window")
        .filter(_contains_window(containment_percent))
    )
    span = F.struct("start", F.size("words").alias("length"))
    findings = verified_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    findings = findings.withColumn("n_hit", _count_covered_words(F.col("spans")))

    n_words = F.coalesce(
        F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return unpack_rows(
        join_findings(documents, findings).withColumn("n_words", n_words),
        n_words=F.col("n_words"),
        n_hit=n_hit,
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words")),
    )


def _tokenise(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``words`` array, lowercasing ASCII letters."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    return with_pushdown_barrier(df.withColumn("words", words).drop("text"), "words")


def _runs(width: int) -> Column:
    """Return the n-gram struct starting at each position of ``words``, null-padded at the end."""
    shifted_words = (
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(width)
    )
    return F.arrays_zip(*shifted_words)


def _shingle_hash(width: int) -> Column:
    """Hash the first ``width`` words of ``run``. Null words do not affect the hash."""
    return F.xxhash64(*(f"run.w{i}" for i in range(width)))


def _min_required_shingles(n_shingles: Column, containment_percent: int) -> Column:
    return F.ceil(n_shingles * containment_percent / 100).cast("int")


def _build_windows(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    ngrams = items.select(
        "item_id", F.posexplode(_runs(window_words)).alias("position", "run")
    )
    words = F.array_compact(F.array("run.*"))
    windows = ngrams.withColumn("words", words).filter(
        (F.size("words") == window_words) | (F.col("position") == 0)
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    return windows.select(
        "item_id", "words", F.xxhash64("words").alias("window"), width.alias("width")
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    distinct_windows = windows.drop("item_id").distinct()
    return (
        distinct_windows.select(
            "*", F.posexplode(_runs(shingle_words)).alias("offset", "run")
        )
        .filter(F.col("offset") + F.col("width") <= F.size("words"))
        .select(
            "window", "words", "offset", _shingle_hash(shingle_words).alias("shingle")
        )
    )


def _corpus_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    tokenised = _tokenise(texts).withColumn("n_words", F.size("words"))
    ngrams = tokenised.select(
        *ROW_KEY, "n_words", F.posexplode(_runs(widths[-1])).alias("position", "run")
    )
    return ngrams.withColumn(
        "shingle", F.explode(F.array(*map(_shingle_hash, widths)))
    ).drop("run")


def _select_prefix_shingles(
    shingles: DataFrame, matches: DataFrame, containment_percent: int
) -> DataFrame:
    """Select just enough of each window's rarest shingles that any match must contain one."""
    shingle_counts = shingles.join(
        hint_shuffle_join(matches.groupBy("shingle").count()), "shingle", "left"
    )
    entry = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")
    sorted_shingles = shingle_counts.groupBy("window", "words").agg(
        F.sort_array(F.collect_list(entry)).alias("rarest")
    )
    prefix = F.slice(
        "rarest",
        1,
        F.size("rarest")
        - _min_required_shingles(F.size("rarest"), containment_percent)
        + 1,
    )
    prefixes = sorted_shingles.select(
        "window", F.size("words").alias("length"), F.inline(prefix)
    )
    return prefixes.filter(F.col("count") > 0).drop("count")


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Extract the passage at each candidate's ``start``, re-tokenising only candidate documents."""
    starts = candidates.groupBy(*ROW_KEY).agg(F.collect_set("start").alias("starts"))
    passages = F.transform(
        "starts",
        lambda start: F.struct(
            start.alias("start"),
            F.slice("words", start + 1, window_words).alias("passage"),
        ),
    )
    candidate_texts = (
        prefilter_by_id(texts, candidates)
        .dropDuplicates(ROW_KEY)
        .join(hint_shuffle_join(starts), ROW_KEY)
    )
    return _tokenise(candidate_texts).select(*ROW_KEY, F.inline(passages))


def _contains_window(containment_percent: int) -> Column:
    n_shingles = F.size("words") - F.col("width") + 1
    matching_positions = F.filter(
        F.sequence(F.lit(1), n_shingles),
        lambda pos: F.slice("passage", pos, "width") == F.slice("words", pos, "width"),
    )
    return F.size(matching_positions) >= _min_required_shingles(
        n_shingles, containment_percent
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, merge_span)["words"]
