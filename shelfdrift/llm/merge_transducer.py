"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A symbol is a byte value, plus ``WORD_END`` if it is the last byte of a word. Token ids follow
creation order: the symbols first, then one per merge. A token sequence is the encoding of its text
if and only if no merge would apply across the boundary of two adjacent tokens (Berglund, Martens
and van der Merwe, "Constructing a BPE tokenization DFA", 2024). The nondeterministic automaton for
these sequences is determinized by weighted subset construction (Mohri, "Finite-state transducers in
language and speech processing", 1997). Transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import cache

import numpy as np

WORD_END = 256
ALPHABET_SIZE = 2 * WORD_END
START_STATE = 0

_SLOT_BITS = 22


class MergeTransducer:
    """Transducer for a merge table whose row ``n`` is the pair forming token ``ALPHABET_SIZE + n``.

    A *hypothesis* (stored in ``_guesses``) is a token prefix together with the candidate tokens
    that can complete it. A state is the set of active hypotheses, each with its count of pending
    tokens not yet emitted. Token sets are bitmasks over a contiguous range of the lexicographically
    sorted vocabulary.
    """

    def __init__(self, merges: np.ndarray):
        self._parts = dict(enumerate(merges.tolist(), ALPHABET_SIZE))
        spellings = [chr(symbol) for symbol in range(ALPHABET_SIZE)]
        self._merges_across = defaultdict(list)
        for token, (left, right) in self._parts.items():
            spellings.append(spellings[left] + spellings[right])
            self._merges_across[left, spellings[right][0]].append(token)
        self._tokens = sorted(range(len(spellings)), key=spellings.__getitem__)
        self._spellings = [spellings[token] for token in self._tokens]
        token_bits = {
            token: 1 << index - bisect_left(self._spellings, spellings[token][0])
            for index, token in enumerate(self._tokens)
        }

        # A merge consumes its right token, ruling out every token that later merges extend it into.
        extension_masks = dict(token_bits)
        self._spoils = {}
        for token, (left, right) in reversed(self._parts.items()):
            extension_masks[left] |= extension_masks[token]
            self._spoils[token] = extension_masks[right]
        self._attainable = {
            spellings[symbol]: token_bits[symbol] for symbol in range(ALPHABET_SIZE)
        }
        for token, (left, right) in self._parts.items():
            first_symbol = spellings[token][0]
            can_follow = (
                self._followers(left, spellings[right][0], until=token)
                & token_bits[right]
            )
            if can_follow and self._attainable[first_symbol] & token_bits[left]:
                self._attainable[first_symbol] |= token_bits[token]
        self.forget()

    def __len__(self) -> int:
        """Return the number of compiled states."""
        return len(self._states.in_order)

    def forget(self) -> None:
        """Clear all compiled states, invalidating every state id except ``START_STATE``."""
        self._guesses, self._states = _IdAllocator(), _IdAllocator()
        self._states[((self._guesses["", None], 0),)]
        self._extended = cache(self._extend)
        self._table = np.full(1 << _SLOT_BITS, -1, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts.

        Each transition is cached in one of two hash slots, packed from high to low bits as key,
        next state and token count.
        """
        keys = states * ALPHABET_SIZE + symbols
        slots = keys * 0x1E3779B97F4A7C15 >> 64 - _SLOT_BITS
        entries = self._table[slots]
        misses = np.flatnonzero(entries >> 32 != keys)
        entries[misses] = self._table[slots[misses] ^ 1]
        misses = misses[entries[misses] >> 32 != keys[misses]]
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = new_keys << 32 | [
                self._compile(*divmod(key, ALPHABET_SIZE)) for key in new_keys.tolist()
            ]
            primary_slots = slots[misses[first_indices]]
            self._table[primary_slots ^ 1] = np.maximum(
                self._table[primary_slots], self._table[primary_slots ^ 1]
            )
            self._table[primary_slots] = compiled
            entries[misses] = compiled[inverse]
        return entries >> 8 & 0xFFFFFF, entries & 0xFF

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition that emits the minimum pending count and carries over the residuals."""
        hypotheses = []
        for hypothesis, pending in self._states.in_order[state]:
            continued, boundary = self._extended(hypothesis, symbol)
            if continued is not None:
                hypotheses.append((continued, pending))
            if boundary is not None:
                completed = boundary, pending + 1
        # A text has a unique encoding, so exactly one hypothesis has just completed a token.
        hypotheses.append(completed)
        emitted = min(pending for _, pending in hypotheses)
        residuals = tuple(
            (hypothesis, pending - emitted) for hypothesis, pending in hypotheses
        )
        return self._states[residuals] << 8 | emitted

    def _extend(self, hypothesis: int, symbol: int) -> tuple[int | None, int | None]:
        """Return the hypotheses that the token continues past ``symbol`` and that it ends there.

        Either is None if impossible. At a token boundary, a hypothesis holds an empty prefix and
        the previous token instead of a candidate mask.
        """
        prefix, mask_or_token = self._guesses.in_order[hypothesis]
        next_prefix = prefix + chr(symbol)
        start = bisect_left(self._spellings, next_prefix)
        if prefix:
            size = (
                bisect_left(self._spellings, next_prefix + chr(ALPHABET_SIZE), start)
                - start
            )
            candidates = (
                mask_or_token >> start - bisect_left(self._spellings, prefix)
                & (1 << size) - 1
            )
        else:
            candidates = self._followers(
                mask_or_token, next_prefix, until=len(self._tokens)
            )
        boundary = None
        if candidates & 1 and self._spellings[start] == next_prefix:
            candidates -= 1
            boundary = self._guesses[
                "", self._tokens[start] if symbol < WORD_END else None
            ]
        return self._guesses[next_prefix, candidates] if candidates else None, boundary

    def _followers(self, token: int | None, first_symbol: str, until: int) -> int:
        """Mask of tokens starting with ``first_symbol`` that can follow ``token`` before merge ``until``."""
        followers = self._attainable[first_symbol]
        while token is not None:
            for merge in self._merges_across.get((token, first_symbol), ()):
                if merge >= until:
                    break
                followers &= ~self._spoils[merge]
            token, until = (
                self._parts[token][1] if token >= ALPHABET_SIZE else None
            ), token
        return followers


class _IdAllocator(dict):
    """Assigns sequential ids, starting from 0, to values on first lookup."""

    def __init__(self):
        self.in_order = []

    def __missing__(self, value) -> int:
        self.in_order.append(value)
        return self.setdefault(value, len(self))
