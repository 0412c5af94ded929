"""External-memory induced suffix sorting with longest common prefix (LCP) lengths.

A suffix is *S-type* (``rising``) if it is smaller than the next suffix and *L-type* otherwise. An
*LMS* suffix (``valley``) is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass induces the order of the L-type suffixes and a descending pass that of
the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text at most half as
long, with one name per LMS substring (Nong, Zhang and Chan, 2009). As in Bingmann, Fischer and
Osipov, "Inducing suffix and LCP arrays in external memory" (2013), the suffix array is never
materialized: (position, first symbol, LCP) tuples are buffered in disk-backed priority queues and
the result is streamed.

Only a few blocks and the queues' page lists are kept in memory. Texts and tables are memory-mapped
files with random access, so sorting is fastest when the page cache can hold a few bytes per symbol.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np

from shelfdrift.llm.spill import SpillContext, SpillQueues

# Row indices in a block of tuples. COMMON is the capped LCP with the previous tuple. An LCP that is
# not yet computed is stored as 0, which is detectable because both tuples have the same symbol.
POSITION, SYMBOL, COMMON = range(3)
_EMPTY_TUPLES = np.zeros((3, 0), np.int64)
_COMPARISON_BATCH_SIZE = 1 << 18


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, cap: int, scratch: SpillContext
) -> Iterator[np.ndarray]:
    """Yield blocks of tuples for all suffixes in descending order, excluding the sentinel.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel. LCP
    lengths are capped at ``cap``.
    """
    if len(text) == 1:
        return
    level = _RecursionLevel(text, alphabet_size, scratch)
    reduced_text, n_names = level.reduced()
    # Each name spans at least two symbols, so half the cap is enough.
    reduced_suffixes = iter_sorted_suffixes(
        reduced_text, n_names, cap // 2 + 1, scratch
    )
    yield from level.induce(level.sorted_valleys(reduced_suffixes, cap), cap)


class SuffixQueue:
    """A disk-backed priority queue of tuples, ordered by symbol and then by insertion order.

    The alphabet is range-partitioned into *pages*. A page either has a single symbol and is
    streamed, or has at most one block of suffixes and is sorted in memory.
    """

    def __init__(
        self, bounds: np.ndarray, max_value: int, scratch: SpillContext
    ) -> None:
        self._bounds = bounds
        self._stored = np.min_scalar_type(max(max_value, bounds[-1]))
        self._spool = SpillQueues(scratch, len(bounds) - 1)

    def close(self) -> None:
        """Release the queue's disk space."""
        self._spool.close()

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must be sorted by symbol in ascending or descending order."""
        symbols = tuples[SYMBOL]
        downcast = tuples.astype(self._stored)
        if len(symbols) and symbols[0] > symbols[-1]:
            offsets = len(symbols) - np.searchsorted(symbols[::-1], self._bounds)
        else:
            offsets = np.searchsorted(symbols, self._bounds)
        for page in np.flatnonzero(np.diff(offsets)):
            self._spool.append(
                page, downcast[:, slice(*sorted(offsets[page : page + 2]))]
            )

    def pop(self, page: int) -> Iterator[np.ndarray]:
        """Yield a page's tuples in insertion order, including any pushed during iteration."""
        return (tuples.astype(np.int64) for tuples in self._spool.drain(page))

    def pop_backwards(self, page: int) -> Iterator[np.ndarray]:
        """Yield a page's tuples in reverse, shifting each LCP to the other tuple of its pair."""
        carry = 0
        for block in self._spool.drain(page, backwards=True):
            tuples = block.astype(np.int64)
            tuples[COMMON] = np.append(carry, tuples[COMMON, :-1])
            carry = int(block[COMMON, -1])
            yield tuples


class _RecursionLevel:
    """The text at one recursion level, with its suffix types, LMS positions and page bounds."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, scratch: SpillContext
    ) -> None:
        self.text, self.scratch = text, scratch
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.rising = self._directions()
        self.valleys, self.valley_number = self._valleys()
        self.bounds = self._page_bounds(alphabet_size)

    def reduced(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (the rank of each LMS substring) and its alphabet size."""
        names = self.scratch.array(len(self.valleys), self.index_type)
        blocks = (
            self._tuples(self.valleys[block])
            for block in self.scratch.blocks(len(names))
        )
        seeds = (
            tuples.take(_stable_argsort(tuples[SYMBOL]), axis=1) for tuples in blocks
        )
        n_names = 0
        prev_position = len(self.text) - 1
        prev_length = 0
        for tuples in self.induce(seeds, cap=0):
            lms_positions = tuples[POSITION][self._is_valley(tuples[POSITION])]
            if not len(lms_positions):
                continue
            lms_indices = self.valley_number[lms_positions // 2]
            lengths = self.valleys[lms_indices + 1] - lms_positions + 1
            limits = lengths * (lengths == np.append(prev_length, lengths[:-1]))
            is_new_name = (
                self._common(
                    lms_positions, np.append(prev_position, lms_positions[:-1]), limits
                )
                < lengths
            )
            names[lms_indices] = n_names + np.cumsum(is_new_name)
            n_names = n_names + int(is_new_name.sum())
            prev_position = lms_positions[-1]
            prev_length = lengths[-1]
        for block in self.scratch.blocks(len(names) - 1):
            names[block] = n_names + 1 - names[block]
        return names, n_names + 1

    def sorted_valleys(
        self, reduced_suffixes: Iterable[np.ndarray], cap: int
    ) -> Iterator[np.ndarray]:
        """Map the reduced text's suffixes to LMS suffixes, converting LCPs from names to symbols."""
        prev_position = len(self.text) - 1
        for lms_indices, _, reduced_lcp in reduced_suffixes:
            tuples = self._tuples(self.valleys[lms_indices])
            positions = tuples[POSITION]
            prev_positions = np.append(prev_position, tuples[POSITION, :-1])
            known_lcp = np.minimum(
                self.valleys[lms_indices + reduced_lcp] - positions, cap
            )
            tuples[COMMON] = known_lcp + self._common(
                positions + known_lcp, prev_positions + known_lcp, cap - known_lcp
            )
            prev_position = positions[-1]
            yield tuples
        yield self._tuples(self.valleys[-1:])

    def induce(
        self, lms_suffixes: Iterable[np.ndarray], cap: int
    ) -> Iterator[np.ndarray]:
        """Induce all suffixes in descending order from the LMS suffixes in descending order."""
        ascending = self._pass(lms_suffixes, False, cap)
        l_suffixes = (
            tuples.compress(~self.rising[tuples[POSITION]], axis=1)
            for tuples in ascending
        )
        return self._pass(l_suffixes, True, cap)

    def _pass(
        self, seeds: Iterable[np.ndarray], s_type: bool, cap: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds in reverse, merged with the S-type or L-type suffixes they induce."""
        text_length = len(self.text)
        prev_tuple = np.array([0, -1, 0])
        with (
            closing(SuffixQueue(self.bounds, text_length, self.scratch)) as seed_queue,
            closing(
                SuffixQueue(self.bounds, text_length, self.scratch)
            ) as induced_queue,
        ):
            for tuples in seeds:
                seed_queue.push(tuples)
            for page in range(len(self.bounds) - 1)[:: -1 if s_type else 1]:
                symbols = range(*self.bounds[page : page + 2])
                sources = induced_queue.pop(page), seed_queue.pop_backwards(page)
                if len(symbols) == 1:
                    blocks, skip_symbols = chain(*sources), range(0)
                else:
                    blocks, skip_symbols = (
                        self._whole_page(*sources, symbols, s_type),
                        symbols,
                    )
                for tuples in blocks:
                    if cap:
                        self._complete(tuples, prev_tuple, cap)
                    induced_queue.push(
                        self._predecessors(tuples, s_type, skip_symbols, cap)
                    )
                    prev_tuple = tuples[:, -1]
                    yield tuples

    def _predecessors(
        self, tuples: np.ndarray, s_type: bool, skip_symbols: range, cap: int
    ) -> np.ndarray:
        """Return the induced suffixes starting one position before ``tuples``, sorted by symbol.

        The LCP of two with the same first symbol is one plus the minimum LCP between their sources.
        """
        source_indices, symbols = self._extensible(tuples[POSITION], s_type)
        if skip_symbols:
            keep_mask = (symbols < skip_symbols.start) | (symbols >= skip_symbols.stop)
            source_indices = source_indices[keep_mask]
            symbols = symbols[keep_mask]
        order = _stable_argsort(symbols)
        source_indices = source_indices[order]
        symbols = symbols[order]
        lcp = np.zeros(len(source_indices), np.int64)
        if cap and len(pairs := np.flatnonzero(symbols[1:] == symbols[:-1])):
            source_lcp = tuples[COMMON].astype(np.min_scalar_type(cap))
            min_lcp = _range_minima(
                source_lcp, source_indices[pairs] + 1, source_indices[pairs + 1] + 1
            )
            lcp[pairs + 1] = np.minimum(min_lcp, cap - 1) + 1
        return np.stack([tuples[POSITION][source_indices] - 1, symbols, lcp])

    def _whole_page(
        self,
        queued: Iterable[np.ndarray],
        seeds: Iterable[np.ndarray],
        page: range,
        s_type: bool,
    ) -> Iterator[np.ndarray]:
        """Sort a multi-symbol page in memory, including all suffixes induced within the page."""
        queued = np.hstack([_EMPTY_TUPLES, *queued])
        seeds = np.hstack([_EMPTY_TUPLES, *seeds])
        blocks = [np.hstack([queued, seeds])]
        first_seed = queued.shape[1]
        first_induced = blocks[0].shape[1]
        successors, count = [np.arange(first_induced)], 0
        while len(positions := blocks[-1][POSITION]):
            source_indices, symbols = self._extensible(positions, s_type)
            source_indices = source_indices[
                (symbols >= page.start) & (symbols < page.stop)
            ]
            blocks.append(self._tuples(positions[source_indices] - 1))
            successors.append(count + source_indices)
            count += len(positions)
        if count:
            tuples = np.hstack(blocks)
            # Within a symbol, queued tuples sort first, then newly induced tuples, then seeds.
            keys = 3 * (page.stop - tuples[SYMBOL] if s_type else tuples[SYMBOL]) + 1
            keys[:first_seed] -= 1
            keys[first_seed:first_induced] += 1
            yield tuples.take(
                _argsort_by_successors(keys, np.concatenate(successors), first_induced),
                axis=1,
            )

    def _complete(self, tuples: np.ndarray, prev_tuple: np.ndarray, cap: int) -> None:
        """Fill in missing LCPs in place, for adjacent tuples that were not enqueued together."""
        positions, symbols, lcp = tuples
        missing = np.flatnonzero(
            (lcp == 0) & (symbols == np.append(prev_tuple[SYMBOL], symbols[:-1]))
        )
        prev_positions = np.where(
            missing > 0, positions[missing - 1], prev_tuple[POSITION]
        )
        lcp[missing] = 1 + self._common(
            positions[missing] + 1, prev_positions + 1, np.full(len(missing), cap - 1)
        )

    def _common(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes, comparing in chunks of growing width."""
        lengths = np.zeros(len(left), np.int64)
        pending = np.flatnonzero(limits > 0)
        n_compared = 0
        while len(pending):
            width = max(1, min(n_compared, _COMPARISON_BATCH_SIZE // len(pending)))
            offsets = np.arange(n_compared, n_compared + width)[:, None]
            left_indices = left[pending] + offsets
            right_indices = right[pending] + offsets
            is_equal = self.text.take(left_indices, mode="clip") == self.text.take(
                right_indices, mode="clip"
            )
            match_lengths = np.where(is_equal, n_compared + width, offsets).min(axis=0)
            lengths[pending] = match_lengths
            n_compared += width
            pending = pending[
                (match_lengths == n_compared) & (limits[pending] > n_compared)
            ]
        return np.minimum(lengths, limits)

    def _extensible(
        self, positions: np.ndarray, s_type: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes preceded by the given type, and their preceding symbols."""
        prev_positions = positions - 1
        source_indices = np.flatnonzero(
            (self.rising.take(prev_positions) == s_type) & (prev_positions >= 0)
        )
        return source_indices, self.text.take(
            prev_positions.take(source_indices)
        ).astype(np.int64)

    def _tuples(self, positions: np.ndarray) -> np.ndarray:
        return np.stack(
            [positions, self.text[positions], np.zeros(len(positions), np.int64)]
        )

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        """Flag LMS positions. Position 0 wraps around to the S-type sentinel, so it is never LMS."""
        return self.rising[positions] & ~self.rising[positions - 1]

    def _directions(self) -> np.ndarray:
        is_s_type = self.scratch.array(len(self.text), bool)
        is_s_type[-1] = True
        for block in reversed(self.scratch.blocks(len(self.text) - 1)):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            changes = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            next_change = np.minimum.accumulate(changes[::-1])[::-1]
            is_s_type[block] = np.append(symbols < next_symbols, is_s_type[block.stop])[
                next_change
            ]
        return is_s_type

    def _valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions and a lookup table from ``position // 2`` to LMS index."""
        capacity = len(self.text) // 2 + 1
        lms_positions, lms_indices = (
            self.scratch.array(capacity, self.index_type) for _ in range(2)
        )
        count = 0
        for block in self.scratch.blocks(len(self.text)):
            positions = block.start + np.flatnonzero(
                self._is_valley(np.arange(block.start, block.stop))
            )
            lms_positions[count : count + len(positions)] = positions
            lms_indices[positions // 2] = np.arange(count, count + len(positions))
            count += len(positions)
        return lms_positions[:count], lms_indices

    def _page_bounds(self, alphabet_size: int) -> np.ndarray:
        """Partition the alphabet into pages and return their bounds.

        A symbol gets its own page if it takes the cumulative suffix count to or past a multiple of
        the block size.
        """
        counts = self.scratch.array(alphabet_size, np.int64)
        for block in self.scratch.blocks(len(self.text)):
            np.add.at(counts, self.text[block], 1)
        bounds, running_total = {0, alphabet_size}, 0
        for block in self.scratch.blocks(alphabet_size):
            cumulative_counts = np.cumsum(np.append(running_total, counts[block]))
            boundary_symbols = block.start + np.flatnonzero(
                np.diff(cumulative_counts // self.scratch.block)
            )
            bounds.update(boundary_symbols.tolist(), (boundary_symbols + 1).tolist())
            running_total = cumulative_counts[-1]
        return np.array(sorted(bounds))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort ``keys``: radix sort for a narrow range, else sort packed (key, index) pairs."""
    if len(keys) and np.ptp(keys) < 1 << 16:
        return np.argsort((keys - keys.min()).astype(np.uint16), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _argsort_by_successors(
    keys: np.ndarray, successors: np.ndarray, first_induced: int
) -> np.ndarray:
    """Argsort by key, breaking ties by index, or by successor rank from ``first_induced`` onwards.

    Uses pointer doubling: each pass looks twice as far along the successor chains.
    """
    order = _stable_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= first_induced)
    keys = keys[first_induced:]
    while True:
        key_order = np.argsort(keys)
        is_new_key = np.diff(keys[key_order], prepend=-1) != 0
        order[slots] = first_induced + key_order
        if is_new_key.all():
            return order
        ranks[first_induced + key_order] = np.maximum.accumulate(slots * is_new_key)
        keys = ranks[first_induced:] * len(ranks) + ranks[successors[first_induced:]]
        successors = successors[successors]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.tile(values, (levels.max() + 1, 1))
    for level in range(1, len(table)):
        prev_row = table[level - 1]
        half_width = 1 << (level - 1)
        np.minimum(
            prev_row[:-half_width],
            prev_row[half_width:],
            out=table[level, :-half_width],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
