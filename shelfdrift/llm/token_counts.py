"""Exact token counts from a tokenizer that is compiled into finite-state transducers.

Tokens are never materialized. A pre-tokenizer with a four-character window converts texts to
symbols, and :class:`~shelfdrift.llm.merge_transducer.MergeTransducer` converts those to counts.
Each task splits its symbols into chunks and processes thousands of them in lockstep, so one very
long text is counted as fast as many short ones. Each chunk yields a map from entry state to exit
state, and a parallel prefix scan composes the maps to find every chunk's actual entry state
(Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from shelfdrift.llm.batches import (
    to_byte_buffer,
    sizes_to_offsets,
    segment_sums,
    iter_slices,
)
from shelfdrift.llm.merge_transducer import (
    ALPHABET_SIZE,
    START_STATE,
    WORD_END,
    MergeTransducer,
)
from shelfdrift.llm.rows import unpack_rows
from shelfdrift.operators.rows import with_pushdown_barrier
from shelfdrift.sources import files

# The normalization and pre-tokenization implemented here, as declared in a tokenizer file.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

CHUNK_SYMBOLS = 128
BLOCK_BYTES = 1024 * 1024
# Above this many compiled states, a worker clears its cache and recompiles on demand.
MAX_STATES = 400_000

_LOOKBACK_LENGTH = 16
_UNKNOWN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
# Below U+0300 there are no combining marks, and all Unicode versions agree on lowercasing.
_NEEDS_UNICODE_TABLES = re.compile(r"[^\x00-\u02FF]")


@dataclass(frozen=True)
class WordTokenizer:
    """A lowercasing byte-pair encoding (BPE) tokenizer with end-of-word markers."""

    merges: np.ndarray
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "WordTokenizer":
        """Load a ``tokenizers`` JSON file, by default from the local folder ``$TOKENIZER_DIR``.

        The file is read on the driver only. Raises ``ValueError`` for an unsupported tokenizer.
        """
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls.from_config(json.loads(files.read_text(spark, f"{folder}/{name}")))

    @classmethod
    def from_config(cls, config: dict) -> "WordTokenizer":
        """Build a tokenizer from a parsed ``tokenizers`` JSON file."""
        model = config["model"]
        added_tokens = config.get("added_tokens", [])
        unsupported_model_options = (
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
        )
        unsupported_token_options = ("normalized", "single_word")
        if (
            (config.get("normalizer") or {}).get("normalizers") != _NORMALIZERS
            or (config.get("pre_tokenizer") or {}).get("pretokenizers")
            != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(model.get(option) for option in unsupported_model_options)
            or any(
                token[option]
                for token in added_tokens
                for option in unsupported_token_options
            )
        ):
            raise ValueError(
                "only lower-casing byte-pair tokenizers with word ends are supported"
            )
        suffixes = "", model["end_of_word_suffix"]
        symbols = [
            byte + suffix for suffix in suffixes for byte in _byte_level_alphabet()
        ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ids = {
            token: token_id
            for token_id, token in enumerate([*symbols, *map("".join, pairs)])
        }
        merges = np.array(
            [[token_ids[part] for part in pair] for pair in pairs], np.int32
        )
        merges = merges.reshape(-1, 2)
        is_ordered = (merges.max(axis=1) < np.arange(len(merges)) + ALPHABET_SIZE).all()
        if not is_ordered or len(
            token_ids.keys() & model["vocab"].keys()
        ) != ALPHABET_SIZE + len(pairs):
            raise ValueError(
                "each byte must be a token, and each merge a new one from older ones"
            )
        return cls(merges, tuple(token["content"] for token in added_tokens))


def count_tokens(
    documents: DataFrame, tokenizer: WordTokenizer, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``over_limit`` for the full ``text`` column.

    No special tokens are added; one that appears literally in the text counts as one token. Null or
    empty text has 0 bytes and 0 tokens, and exactly ``limit`` tokens is not over the limit. Rows
    are counted independently, regardless of id, and other columns pass through unless their names
    collide with an output column. Empty input gives an empty result. No shuffle is needed. Long
    texts are processed a megabyte at a time; only a longer span with no space or newline is
    expanded into arrays all at once.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"merges": tokenizer.merges}
    )
    special_tokens = tokenizer.special_tokens

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        # Each worker caches the broadcast value, so its tasks reuse the compiled states.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = TokenCounter(
                broadcast.value["merges"], special_tokens
            )
        return pa.array(broadcast.value["counter"].count(texts))

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    packed_df = documents.select(
        F.struct("*").alias("row"), count_tokens_udf(text).alias("n_tokens")
    )
    return unpack_rows(
        with_pushdown_barrier(packed_df, "n_tokens"),
        n_bytes=F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long"),
        n_tokens=F.col("n_tokens"),
        over_limit=F.col("n_tokens") > limit,
    )


def token_budget(
    counts_df: DataFrame, group_cols: Sequence[str], limit: int = 2048
) -> DataFrame:
    """Aggregate the output of :func:`count_tokens` by ``group_cols``; nulls form their own group.

    ``sequences`` is the number of training sequences of ``limit`` tokens if documents are split but
    not packed, and ``truncated_tokens`` is the number of tokens lost by truncating them instead.
    """
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.ceil(F.col("n_tokens") / limit)).alias("sequences"),
        F.sum(F.greatest(F.col("n_tokens") - limit, F.lit(0))).alias(
            "truncated_tokens"
        ),
    )


class TokenCounter:
    """Worker-side token counter backed by the compiled tokenizer.

    Unicode versions differ, so NFC composition, lowercasing and character classes use the tables
    of the ``tokenizers`` library.
    """

    def __init__(self, merges: np.ndarray, special_tokens: Sequence[str] = ()):
        self._transducer = MergeTransducer(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for batch in iter_slices(texts, BLOCK_BYTES):
            split_texts = [
                list(self._pieces(text)) for text in texts[batch].to_pylist()
            ]
            pieces = pa.array(
                [piece for text in split_texts for piece in text], pa.large_string()
            )
            piece_counts = np.zeros(len(pieces), np.int64)
            for block in iter_slices(pieces, BLOCK_BYTES):
                if len(self._transducer) > MAX_STATES:
                    self._transducer.forget()
                symbols, offsets = self._symbols(pieces[block])
                piece_counts[block] = segment_sums(
                    count_emitted_tokens(self._transducer, symbols), offsets
                )
            counts[batch] = segment_sums(
                piece_counts, sizes_to_offsets([len(text) for text in split_texts])
            )
        return counts

    def _pieces(self, text: str) -> Iterator[str]:
        """Yield normalised pieces of the text, split at whitespace, where both transducers reset."""
        # Like a special token, a single digit counts as one token and separates adjacent words.
        text = self._special.sub(" 0 ", text)
        for piece in re.findall(f"(?s).{{1,{BLOCK_BYTES}}}[^ \n]*", text):
            use_fast_path = piece.isascii() or not _NEEDS_UNICODE_TABLES.search(piece)
            yield (
                piece.lower()
                if use_fast_path
                else self._normalizer.normalize_str(piece)
            ) + " "

    def _symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words with end-of-word markers, and each piece's offset."""
        data, offsets = to_byte_buffer(pieces)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes = self._classes_of(code_points)
        last_bytes = np.flatnonzero(np.roll(data, -1) & 0xC0 != 0x80)
        symbols = data.astype(np.int16)
        symbols[last_bytes[np.roll(_word_starts(code_points, classes), -1)]] += WORD_END
        in_word = np.repeat(classes != _SPACE, np.diff(last_bytes, prepend=-1))
        return symbols[in_word], offsets - np.searchsorted(
            np.flatnonzero(~in_word), offsets
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        uncached = np.unique(code_points[self._classes[code_points] == _UNKNOWN])
        if len(uncached):
            self._classes[uncached], text = _OTHER, "".join(map(chr, uncached))
            for char_class, pattern in {
                _SPACE: r"\s",
                _LETTER: r"\p{L}",
                _DIGIT: r"\p{N}",
            }.items():
                matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
                self._classes[
                    [ord(match) for match, _ in matcher.pre_tokenize_str(text)]
                ] = char_class
        return self._classes[code_points]


def count_emitted_tokens(
    transducer: MergeTransducer, symbols: np.ndarray
) -> np.ndarray:
    """Return how many tokens each symbol emits in a sequential pass, computed chunk by chunk.

    A *lane* is a chunk paired with one candidate entry state. The initial lanes are predicted from
    the few symbols before each chunk, which is almost always correct. A lane is added for any exit
    state that the next chunk does not cover yet, until all the chunks' state maps can be composed.
    """
    padded = np.pad(symbols, (0, CHUNK_SYMBOLS - len(symbols) % CHUNK_SYMBOLS))
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK_SYMBOLS).T)
    num_chunks = columns.shape[1]
    predicted_states, _ = _run(
        transducer,
        np.full(num_chunks - 1, START_STATE),
        columns[-_LOOKBACK_LENGTH:, :-1],
    )
    pending = np.arange(num_chunks) << 32 | np.append(START_STATE, predicted_states)
    lanes = pending[:0]
    targets = pending[:0]
    counts = []
    while len(pending):
        exit_states, emitted = _run(
            transducer, pending & 0xFFFFFFFF, columns[:, pending >> 32]
        )
        next_lanes = np.where(
            pending >> 32 < num_chunks - 1,
            (pending >> 32) + 1 << 32 | exit_states,
            pending,
        )
        lanes = np.append(lanes, pending)
        targets = np.append(targets, next_lanes)
        counts.append(emitted)
        pending = np.setdiff1d(_propagate_entry_states(next_lanes, columns), lanes)
    order = np.argsort(lanes)
    path = prefix_scan(order[np.searchsorted(lanes, targets, sorter=order)], num_chunks)
    return np.concatenate(counts)[path].ravel()[: len(symbols)].astype(np.int64)


def prefix_scan(successors: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` lanes on the path from lane 0, in O(log length) array steps.

    Uses pointer jumping: after step ``n``, ``successors`` advances a lane by ``2 ** n`` chunks.
    """
    path = np.zeros(1, np.intp)
    while len(path) < length:
        path = np.append(path, successors[path])
        successors = successors[successors]
    return path[:length]


def _run(
    transducer: MergeTransducer, states: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emitted = np.zeros(columns.shape, np.uint8)
    for position, symbols in enumerate(columns):
        states, emitted[position] = transducer.step(states, symbols)
    return states, emitted.T


def _propagate_entry_states(lanes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Share candidate entry states among all chunks that are preceded by the same symbols.

    In a long run of a repeated pattern the state depends on where the run began, and would
    otherwise be corrected one chunk at a time.
    """
    previous_chunks = np.ascontiguousarray(np.roll(columns, 1, axis=1).T)
    contexts = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(previous_chunks.strides[0]),
        len(previous_chunks),
        [None, pa.py_buffer(previous_chunks)],
    )
    chunks = pa.table({"context": contexts, "chunk": np.arange(len(previous_chunks))})
    states = pa.table(
        {"context": contexts.take(lanes >> 32), "state": lanes & 0xFFFFFFFF}
    )
    states = states.group_by(states.column_names, use_threads=False).aggregate([])
    joined = chunks.join(states, "context", join_type="inner", use_threads=False)
    return joined["chunk"].to_numpy() << 32 | joined["state"].to_numpy()


def _word_starts(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Mark where each ``WORD_PATTERN`` match or gap starts. The text must end with a space."""
    starts = (classes != np.roll(classes, 1)) | (classes == _DIGIT)
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(char)]
        starts[matches + 1], starts[matches + len(contraction)] = False, True
    return starts


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    visible = (byte != 0x20 and chr(byte).isprintable() for byte in range(256))
    return [
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible)
    ]
