"""Arrow batches of texts as NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 * 1024


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` bytes, so that working arrays stay small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes in one column."""
    return (
        batch[part] for batch in batches for part in iter_slices(batch[column], limit)
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream a partition that is sorted by an integer column, one value's rows at a time."""

    def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise([*run_starts(keys).tolist(), len(keys)]):
                yield keys[start], batch[start:stop]

    return (map(itemgetter(1), group) for _, group in groupby(parts(), itemgetter(0)))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes end to end, and the offsets that bound each string. Null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, A-Z lower-cased, and the offsets of each text's."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = split.flatten()
    offsets = split.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), offsets - np.searchsorted(
        np.flatnonzero(~filled), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of a random value for each byte at its place."""
    hashes = np.zeros(len(strings), np.uint64)
    for part in iter_slices(strings):
        data, offsets = to_byte_buffer(strings[part])
        placed = places(np.diff(offsets)) << 8 | data
        hashes[part] = segment_sums(mix64(placed.view(np.uint64)), offsets)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one; the constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(first)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive segments of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """For consecutive segments of these sizes, each element's place in its own segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment; the offsets run from 0 to the end, and segments may be empty."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums
