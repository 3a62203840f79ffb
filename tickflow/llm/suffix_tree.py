"""Probabilistic suffix tree computations on the in-memory arrays of a single task.

A token is the 64-bit hash of a word, or ``BOUNDARY`` at the end of a text. The boundary token also precedes a text's
first word, and no context extends past it. A context's parent is the context without its oldest token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.arrays import (
    Ragged,
    factorize_keys,
    lengths_to_offsets,
    run_starts,
    splitmix64,
)
from tickflow.llm.words import hash_lowercase_words

BOUNDARY = np.uint64(1 << 63)
ROOT = 0


def tokenize(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the hashes of each text's ASCII-lowercased words, followed by a ``BOUNDARY`` token."""
    words = hash_lowercase_words(texts)
    return Ragged(
        np.insert(words.values, words.offsets[1:], BOUNDARY),
        words.offsets + np.arange(len(words.offsets)),
    )


def _extend_contexts(
    tokens: np.ndarray, positions: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the contexts before ``positions`` to ``depth`` tokens. Return their keys and a mask of extendable ones."""
    oldest_tokens = tokens[positions - depth]
    return (
        splitmix64(keys) + oldest_tokens if depth > 1 else oldest_tokens
    ), oldest_tokens != BOUNDARY


def _lookup_indices(
    keys: np.ndarray, value_set: np.ndarray, default: int
) -> np.ndarray:
    return pc.index_in(keys, pa.array(value_set)).fill_null(default).to_numpy()


def find_frequent_contexts(
    tokens: Ragged, max_depth: int, min_support: float
) -> Iterator[tuple]:
    """Yield the keys, parent keys, depths and counts of the frequent contexts, one depth at a time.

    A context is frequent if it precedes at least a ``min_support`` fraction of the tokens. Single words are also
    reported if they occur at least twice, to identify candidates for dictionary encoding.
    """
    positions = np.arange(len(tokens.values))
    keys = np.zeros_like(tokens.values)
    yield [ROOT], [ROOT], [0], [len(positions)]
    for depth in range(1, max_depth + 1):
        child_keys, can_extend = _extend_contexts(tokens.values, positions, keys, depth)
        unique_keys, counts = np.unique(child_keys, return_counts=True)
        min_count = min_support * len(tokens.values)
        frequent = np.flatnonzero(
            counts >= (min(min_count, 2) if depth == 1 else min_count)
        )
        # All infrequent contexts map to one extra sentinel index.
        indices = _lookup_indices(child_keys, unique_keys[frequent], len(frequent))
        parents = np.empty(len(frequent) + 1, np.uint64)
        parents[indices] = keys
        yield unique_keys[frequent].view(np.int64), parents[:-1].view(
            np.int64
        ), np.full(len(frequent), depth), counts[frequent]
        extendable = np.flatnonzero((indices < len(frequent)) & can_extend)
        positions = positions[extendable]
        keys = child_keys[extendable]


class Contexts(NamedTuple):
    """The tree's frequent context nodes, sorted by depth from the root. The key of a one-token context is that token.

    ``words`` holds additional common tokens, which are dictionary-encoded as small ids instead of shuffled as hashes.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, words: np.ndarray) -> "Contexts":
        """Build from a table with the ``key``, ``parent``, ``depth`` and approximate ``count`` of each non-root node."""
        table = table.sort_by(
            [("depth", "ascending"), ("count", "descending"), ("key", "ascending")]
        )
        keys, parents, depths = (
            np.append(ROOT, table[name].to_numpy())
            for name in ("key", "parent", "depth")
        )
        return cls(
            keys.view(np.uint64),
            pc.index_in(parents, pa.array(keys)).to_numpy(),
            depths,
            words.view(np.uint64),
        )

    @property
    def short_symbols(self) -> int:
        return len(self.keys) + len(self.words)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the node index of each key, or ``ROOT`` if the key is not found."""
        return _lookup_indices(keys, self.keys, ROOT)

    def longest_suffixes(self, tokens: Ragged) -> np.ndarray:
        """For each token, return the node that matches the longest suffix of the preceding text."""
        states = np.zeros(len(tokens.values), np.int32)
        positions = np.arange(len(states))
        keys = np.zeros_like(tokens.values)
        for depth in range(1, self.depths[-1] + 1):
            keys, can_extend = _extend_contexts(tokens.values, positions, keys, depth)
            nodes = self.find(keys)
            matched = np.flatnonzero(nodes != ROOT)
            states[positions[matched]] = nodes[matched]
            extendable = matched[can_extend[matched]]
            positions = positions[extendable]
            keys = keys[extendable]
        return states

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """For each node, return its nearest ancestor in ``mask`` (including itself), or the root if there is none."""
        nodes = np.arange(len(self.keys))
        for _ in range(self.depths[-1]):
            nodes = np.where(mask[nodes], nodes, self.parents[nodes])
        return nodes

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Encode tokens: a *frequent* token (itself a context) becomes its node index. Rare tokens keep their hashes."""
        indices = _lookup_indices(tokens, np.append(self.keys, self.words), ROOT)
        return np.where(indices == ROOT, tokens, indices.astype(np.uint64))

    def numbered_symbols(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted symbol dictionary and the index of each input symbol in it."""
        codes = symbols.astype(np.int64)
        rare = np.flatnonzero(symbols >= self.short_symbols)
        hashes, inverse = np.unique(symbols[rare], return_inverse=True)
        codes[rare] = self.short_symbols + inverse
        return np.append(np.arange(self.short_symbols, dtype=np.uint64), hashes), codes

    def is_frequent(self, symbols: np.ndarray) -> np.ndarray:
        return symbols < len(self.keys)


class Transitions(NamedTuple):
    """Counts of how often each symbol followed each context."""

    symbols: np.ndarray
    states: np.ndarray
    counts: np.ndarray

    def distinct(self, contexts: Contexts) -> tuple["Transitions", np.ndarray]:
        """Sum counts by (symbol, state). Return the sorted result and the index of each input entry in it."""
        (symbols, codes), state_bits = (
            contexts.numbered_symbols(self.symbols),
            len(contexts.keys).bit_length(),
        )
        keys, inverse = factorize_keys(codes << state_bits | self.states)
        counts = np.bincount(inverse, self.counts).astype(np.int64)
        return (
            Transitions(
                symbols[keys >> state_bits], keys & (1 << state_bits) - 1, counts
            ),
            inverse,
        )

    def summed(self, contexts: Contexts) -> "Transitions":
        return self.distinct(contexts)[0]

    def where(self, selector: np.ndarray | slice) -> "Transitions":
        return Transitions(*(column[selector] for column in self))

    def with_suffixes(self, contexts: Contexts) -> "Transitions":
        """Roll counts up to every suffix of each context, omitting the root counts of frequent symbols."""
        levels = [self.summed(contexts)]
        for _ in range(contexts.depths[-1]):
            non_root = levels[-1].where(levels[-1].states != ROOT)
            levels.append(
                non_root._replace(states=contexts.parents[non_root.states]).summed(
                    contexts
                )
            )
        merged = Transitions(*map(np.concatenate, zip(*levels))).summed(contexts)
        return merged.where(
            (merged.states != ROOT) | ~contexts.is_frequent(merged.symbols)
        )


class CountLookup:
    """Looks up counts in aggregated transitions by binary search."""

    def __init__(self, transitions: Transitions):
        starts = run_starts(transitions.symbols)
        self._symbols = np.append(transitions.symbols[starts], np.uint64(2**64 - 1))
        codes = np.arange(len(starts)).repeat(
            np.diff(starts, append=len(transitions.symbols))
        )
        self._keys = np.append(codes << 32 | transitions.states, 2**63 - 1)
        self._counts = np.append(transitions.counts, 0)
        self._at_root = np.append(
            transitions.counts[starts] * (transitions.states[starts] == ROOT), 0
        )

    def prefixes(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's lookup key prefix, which is shared by all states and negative for unknown symbols."""
        starts = run_starts(symbols)
        codes = self._symbols.searchsorted(symbols[starts])
        codes[self._symbols[codes] != symbols[starts]] = -1
        return (codes << 32).repeat(np.diff(starts, append=len(symbols)))

    def __call__(self, prefixes: np.ndarray, states: np.ndarray) -> np.ndarray:
        keys = prefixes | states
        indices = self._keys.searchsorted(keys)
        return self._counts[indices] * (self._keys[indices] == keys)

    def at_root(self, prefixes: np.ndarray) -> np.ndarray:
        return self._at_root[prefixes >> 32]


class SuffixTree(NamedTuple):
    """Contexts with the total and distinct counts of the tokens that followed each in the training data."""

    contexts: Contexts
    totals: np.ndarray
    followers: np.ndarray
    discount: float
    concentration: float

    def word_counts(self, symbols: np.ndarray, root_counts: np.ndarray) -> np.ndarray:
        """Return unigram counts, filling in each frequent symbol's count from the total of its one-token context."""
        counts = root_counts.astype(np.int64)
        is_frequent = self.contexts.is_frequent(symbols)
        counts[is_frequent] = self.totals[symbols[is_frequent]]
        return counts

    def root_probabilities(
        self, word_counts: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing and one extra symbol for out-of-vocabulary words."""
        return (word_counts - left_out + 1) / (
            self.totals[ROOT] - left_out + self.followers[ROOT] + 1
        )

    def smoothed(
        self,
        counts,
        totals: np.ndarray,
        distinct_counts: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ):
        """Smooth a context's counts towards its parent's probabilities, as in a Pitman-Yor process (Teh, 2006).

        ``left_out=1`` gives leave-one-out estimates: each transition is predicted with one of its occurrences removed.
        """
        counts = counts - left_out
        backoff_mass = (
            self.concentration
            + self.discount * (distinct_counts - left_out * (counts == 0))
        ) * parent_probs
        return (np.maximum(counts - self.discount, 0) + backoff_mass) / (
            totals - left_out + self.concentration
        )

    def suffix_counts(
        self, lookup: CountLookup, symbols: np.ndarray, states: np.ndarray
    ) -> Ragged:
        """Return one row per transition with its symbol's count after each suffix of its state, root first."""
        depths = self.contexts.depths[states]
        offsets = lengths_to_offsets(depths + 1)
        counts = np.empty(offsets[-1], np.int64)
        positions = offsets[1:] - 1
        prefixes = lookup.prefixes(symbols)
        counts[offsets[:-1]] = lookup.at_root(prefixes)
        while len(non_root := np.flatnonzero(states != ROOT)):
            prefixes = prefixes[non_root]
            states = states[non_root]
            positions = positions[non_root]
            counts[positions] = lookup(prefixes, states)
            states = self.contexts.parents[states]
            positions = positions - 1
        return Ragged(counts, offsets)

    def probabilities(
        self, counts: Ragged, symbols: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Compute smoothed probabilities from the :meth:`suffix_counts` of these states or of their descendants."""
        row_starts = counts.offsets[:-1]
        depths = self.contexts.depths
        probs = self.root_probabilities(
            self.word_counts(symbols, counts.values[row_starts]), left_out
        )
        state_depths = depths[states]
        for depth in range(1, depths[-1] + 1):
            active = np.flatnonzero(state_depths >= depth)
            nodes = self.contexts.nearest(depths == depth)[states[active]]
            node_counts = counts.values[row_starts[active] + depth]
            probs[active] = self.smoothed(
                node_counts,
                self.totals[nodes],
                self.followers[nodes],
                probs[active],
                left_out,
            )
        return probs

    def gains(self, lookup: CountLookup, transitions: Transitions) -> np.ndarray:
        """Return each node's leave-one-out log-likelihood gain over its parent on these transitions, in nats."""
        counts = self.suffix_counts(lookup, transitions.symbols, transitions.states)
        node_probs = self.probabilities(
            counts, transitions.symbols, transitions.states, left_out=1
        )
        parent_probs = self.probabilities(
            counts,
            transitions.symbols,
            self.contexts.parents[transitions.states],
            left_out=1,
        )
        return np.bincount(
            transitions.states,
            transitions.counts * np.log(node_probs / parent_probs),
            len(self.totals),
        )
