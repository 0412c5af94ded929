"""Array-backed weighted acyclic automata over words, for use within a single task.

Each automaton is a deterministic prefix tree (trie): every state except the start state has exactly
one incoming arc. That arc's weight is the count of the phrase leading to the state, so the
automaton maps phrases to counts. Arcs are stored in depth-first order, which is the lexicographic
order of their phrases, so no pointers are needed: an arc's parent is the nearest preceding arc with
a smaller depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfdrift.llm.batches import places, run_starts

# One automaton per row; ``labels`` holds the space-separated words of its arcs.
PACKED_SCHEMA = (
    "prefix_range long, depths array<tinyint>, labels string, weights array<long>"
)


@dataclass(frozen=True)
class CountAutomaton:
    """A weighted trie of phrase counts.

    Labels are 1-based indices into the sorted ``words``. A *path* is a zero-padded row of labels.
    """

    words: pa.Array
    depths: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_sorted(
        cls,
        words: pa.Array,
        paths: np.ndarray,
        weights: np.ndarray,
        split_indices: np.ndarray = (),
    ) -> "CountAutomaton":
        """Build an automaton from sorted paths, each sharing its common prefix with the previous.

        ``weights`` holds the increment for each arc of each path. A separate automaton starts at
        each path index in ``split_indices``.
        """
        is_new = np.ones(paths.shape, bool)
        is_new[1:] = paths[1:] != paths[:-1]
        is_new[np.asarray(split_indices, np.intp)] = True
        for depth in range(1, paths.shape[1]):
            is_new[:, depth] |= is_new[:, depth - 1]
        is_new &= paths != 0
        totals = np.zeros(paths.shape, np.int64)
        for depth in range(paths.shape[1]):
            starts = np.flatnonzero(is_new[:, depth])
            totals[starts, depth] = np.add.reduceat(
                weights[:, depth], starts, dtype=np.int64
            )
        return cls(
            words, np.nonzero(is_new)[1].astype(np.int8), paths[is_new], totals[is_new]
        )

    @classmethod
    def union(cls, packed: pa.Table) -> "CountAutomaton":
        """Merge packed automata into one, summing the weights of each phrase.

        Works level by level, merging arcs that have the same merged source state and label.
        """
        words, labels = build_symbol_table(
            pc.list_flatten(pc.split_pattern(packed["labels"], " "))
        )
        depths, weights = (
            pc.list_flatten(packed[name]).to_numpy() for name in ("depths", "weights")
        )
        merged_ids = np.zeros(len(labels), np.int64)
        levels = [np.zeros((1, 0), np.int32)]
        totals = []
        for arcs, parents in cls(words, depths, labels, weights)._levels():
            keys = merged_ids[parents] << 32 | labels[arcs]
            unique_keys, merged_ids[arcs] = np.unique(keys, return_inverse=True)
            totals.append(np.zeros(len(unique_keys), np.int64))
            np.add.at(totals[-1], merged_ids[arcs], weights[arcs])
            levels.append(
                np.column_stack(
                    [levels[-1][unique_keys >> 32], unique_keys.astype(np.int32)]
                )
            )
        paths = np.concatenate([pad_paths(level, len(totals)) for level in levels[1:]])
        order = np.argsort(sort_keys(paths), kind="stable")
        return cls.from_phrases(words, paths[order], np.concatenate(totals)[order])

    @classmethod
    def from_phrases(
        cls,
        words: pa.Array,
        paths: np.ndarray,
        counts: np.ndarray,
        split_indices: np.ndarray = (),
    ) -> "CountAutomaton":
        """Like :meth:`from_sorted`, but add each count to the full path only, not its prefixes."""
        is_last = (paths != 0) & (pad_paths(paths[:, 1:], paths.shape[1]) == 0)
        return cls.from_sorted(words, paths, is_last * counts[:, None], split_indices)

    @cached_property
    def paths(self) -> np.ndarray:
        """The path from the start state through each arc."""
        paths = np.zeros((len(self.labels), self.depths.max(initial=0) + 1), np.int32)
        for depth, (arcs, parents) in enumerate(self._levels()):
            paths[arcs] = paths[parents]
            paths[arcs, depth] = self.labels[arcs]
        return paths

    def packed(self, range_ids: np.ndarray, min_weight: int = 1) -> pa.RecordBatch:
        """Serialize the phrases with weight at least ``min_weight`` as one automaton per range."""
        selected = np.flatnonzero(self.weights >= min_weight)
        selected = selected[np.argsort(range_ids[selected], kind="stable")]
        paths = self.paths[selected]
        split_indices = run_starts(range_ids[selected])
        partitioned = self.from_phrases(
            self.words, paths, self.weights[selected], split_indices
        )
        is_range_start = np.isin(
            run_starts(range_ids[selected], paths[:, 0]), split_indices
        )
        offsets = np.append(
            np.flatnonzero(partitioned.depths == 0)[is_range_start],
            len(partitioned.depths),
        )
        arc_columns = (
            partitioned.depths,
            partitioned.words.take(partitioned.labels - 1),
            partitioned.weights,
        )
        depths, labels, weights = (
            pa.ListArray.from_arrays(offsets, column) for column in arc_columns
        )
        columns = [
            range_ids[selected[split_indices]],
            depths,
            pc.binary_join(labels, " "),
            weights,
        ]
        return pa.record_batch(columns, ["prefix_range", "depths", "labels", "weights"])

    def compose(self, phrases: pa.Array) -> np.ndarray:
        """Look up each phrase's weight by composition with its linear acceptor; 0 if absent."""
        word_lists = pc.split_pattern(phrases, " ")
        labels = pc.index_in(word_lists.flatten(), self.words).fill_null(
            len(self.words)
        )
        paths = encode_paths(word_lists, labels.to_numpy() + 1)
        keys, targets = self._arc_table
        states = np.full(len(paths), -1)
        is_match = np.ones(len(paths), bool)
        for column in paths.T:
            active = np.flatnonzero(column)
            lookup_keys = states[active] << 32 | column[active]
            indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            is_match[active] &= keys[indices] == lookup_keys
            states[active] = targets[indices]
        return self.weights[states] * is_match

    def phrases(self) -> pa.Array:
        """Decode each arc's path into a space-separated phrase."""
        columns = (pa.array(column - 1, mask=column == 0) for column in self.paths.T)
        words = map(self.words.take, columns)
        return pc.binary_join_element_wise(*words, " ", null_handling="skip")

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the arcs at each depth and their parent arcs; -1 denotes the start state."""
        previous_level = np.array([-1])
        for depth in range(self.depths.max(initial=0) + 1):
            arcs = np.flatnonzero(self.depths == depth)
            yield arcs, previous_level[np.searchsorted(previous_level, arcs) - 1]
            previous_level = arcs

    @cached_property
    def _arc_table(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.labels.astype(np.int64)
        for arcs, parents in self._levels():
            keys[arcs] |= parents << 32
        order = np.argsort(keys)
        return keys[order], order


def build_symbol_table(
    words: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and the 1-based label of each input word."""
    encoded = pa.chunked_array(words).combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    labels = np.zeros(len(order), np.int32)
    labels[order] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), labels[encoded.indices.to_numpy()]


def encode_paths(phrases: pa.ListArray, labels: np.ndarray) -> np.ndarray:
    """Encode word lists as zero-padded paths, given the labels of their flattened words."""
    lengths = phrases.value_lengths().to_numpy()
    paths = np.zeros((len(lengths), lengths.max(initial=1)), np.int32)
    paths[np.repeat(np.arange(len(lengths)), lengths), places(lengths)] = labels
    return paths


def pad_paths(paths: np.ndarray, width: int) -> np.ndarray:
    """Right-pad paths with zeros to ``width`` columns."""
    return np.pad(paths, ((0, 0), (0, width - paths.shape[1])))


def sort_keys(paths: np.ndarray) -> np.ndarray:
    """Encode each path as an order-preserving byte string."""
    return paths.astype(">u4", order="C").view(f"S{4 * paths.shape[1]}").ravel()
