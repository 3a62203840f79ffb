"""Suffix tree subtrees below the broadcast trunk (the shared top of the tree), computed on task-local arrays.

A *branch* is a subtree rooted at a context that is outside the trunk but whose parent is in it. A task that holds
every token following a branch's contexts needs no other input than the trunk's probabilities for those tokens.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.arrays import Ragged, factorize_keys
from tickflow.llm.suffix_tree import Contexts, SuffixTree

NO_WORD = 0


class Histories(NamedTuple):
    """Texts as flat ``symbols``. Each has a history of ``reach`` symbols, and its state covers the last ``depths``."""

    symbols: np.ndarray
    states: np.ndarray
    depths: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(
        cls, contexts: Contexts, texts: Ragged, states: np.ndarray, max_depth: int
    ) -> "Histories":
        depth_dtype = np.min_scalar_type(2 * max_depth)
        history_lengths = np.full(len(states), max_depth, depth_dtype)
        starts = texts.offsets[:-1]
        for position in range(max_depth):
            history_lengths[starts[texts.lengths > position] + position] = position + 1
        return cls(
            texts.values,
            states,
            contexts.depths.astype(depth_dtype).take(states),
            history_lengths,
        )

    def older(self, positions: np.ndarray, steps: int) -> np.ndarray:
        """Return a row per position with the symbols preceding its state, latest first, padded with ``NO_WORD``."""
        lag = self.depths[positions]
        max_lag = self.reach[positions]
        words = np.empty((len(positions), steps), np.uint64)
        for step in range(steps):
            lag += 1
            words[:, step] = self.symbols.take(positions - lag, mode="wrap") * (
                lag <= max_lag
            )
        return words

    def branch_keys(self) -> np.ndarray:
        """Return each token's branch key. Tokens whose whole history is in the trunk are keyed by position instead."""
        positions = np.arange(-1, len(self.states) - 1)
        trunk_only = np.flatnonzero(self.depths >= self.reach)
        positions -= self.depths
        keys = self.symbols.take(positions, mode="wrap")
        keys[trunk_only] = trunk_only
        keys += np.left_shift(self.states, 32, out=positions).view(np.uint64)
        return keys


class NGrams(NamedTuple):
    """Symbols with their full histories and their training ``counts``.

    ``states`` holds each history's longest suffix in the trunk; the remainder is a row from :meth:`Histories.older`.
    """

    symbols: np.ndarray
    states: np.ndarray
    older: np.ndarray
    counts: np.ndarray


class TrunkProbabilities(NamedTuple):
    """The probability of each n-gram under the trunk.

    ``at_state`` is the probability at the n-gram's state, ``left_out`` is the leave-one-out estimate at that state,
    and ``retained`` is the probability at the state's longest retained suffix.
    """

    at_state: np.ndarray
    left_out: np.ndarray
    retained: np.ndarray


def _find_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    order = keys.argsort()
    indices = np.empty(len(keys), np.int64)
    indices[order] = sorted_keys.searchsorted(keys[order])
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != keys] = len(sorted_keys)
    return indices


def _to_dense_ids(
    ngrams: NGrams, contexts: Contexts, hashes: pa.Array | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return dense ids, with one row for the symbols and one per history step, and the dictionary of word hashes.

    Ids are assigned first to short symbols, then to ``hashes`` (by default, all that occur). The last id is reserved
    for out-of-vocabulary words.
    """
    words = np.empty((1 + ngrams.older.shape[1], len(ngrams.symbols)), np.uint64)
    words[0], words[1:] = ngrams.symbols, ngrams.older.T
    hashed_positions = np.flatnonzero(words >= contexts.short_symbols)
    if hashes is None:
        encoded = pc.dictionary_encode(words.take(hashed_positions))
        hashes = encoded.dictionary
        indices = encoded.indices
    else:
        indices = pc.index_in(words.take(hashed_positions), hashes).fill_null(
            len(hashes)
        )
    words.put(hashed_positions, contexts.short_symbols + indices.to_numpy())
    return words.view(np.int64), hashes


def _alphabet_size(contexts: Contexts, hashes: pa.Array) -> int:
    return contexts.short_symbols + len(hashes) + 1


class BranchLevel(NamedTuple):
    """The contexts at one depth below the trunk, and the ``counts`` of their ``transitions``.

    With ``radix`` as the alphabet size, ``nodes`` are encoded as ``parent * radix + oldest word`` and ``transitions``
    as ``node * radix + word``. Both are sorted ascending. For each node, ``totals`` is its token count, ``followers``
    is its number of distinct next words, and ``retained`` is whether it survives pruning.
    """

    nodes: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    retained: np.ndarray
    transitions: np.ndarray
    counts: np.ndarray


class Branches(NamedTuple):
    """The contexts of a set of branches. Words in ``hashes`` are assigned ids after the short symbols."""

    hashes: pa.Array
    levels: list[BranchLevel]

    @classmethod
    def grow(
        cls,
        tree: SuffixTree,
        ngrams: NGrams,
        trunk_probs: TrunkProbabilities,
        min_count: int,
        min_divergence: float,
    ) -> tuple["Branches", np.ndarray]:
        """Build branches by testing each context. Also return :meth:`predict`'s result for ``ngrams``, without lookups."""
        (symbols, *history), hashes = _to_dense_ids(ngrams, tree.contexts)
        radix = _alphabet_size(tree.contexts, hashes)
        rows = np.arange(len(symbols))
        parents = ngrams.states.astype(np.int64)
        probs = trunk_probs.at_state
        loo_probs = trunk_probs.left_out
        result = trunk_probs.retained.copy()
        levels = []
        for context_words in history:
            keys, nodes = factorize_keys(parents * radix + context_words[rows])
            totals = np.bincount(nodes, ngrams.counts[rows])
            eligible = (totals >= min_count) & (keys % radix != NO_WORD)
            active = np.flatnonzero(eligible[nodes])
            rows = rows[active]
            parents = (eligible.cumsum() - 1)[nodes[active]]
            parent_loo_probs = loo_probs[active]
            keys = keys.compress(eligible)
            totals = totals.compress(eligible)
            weights = ngrams.counts[rows]

            transitions, transition_ids = factorize_keys(
                parents * radix + symbols[rows]
            )
            counts = np.bincount(transition_ids, weights)
            followers = np.bincount(transitions // radix)
            stats = counts[transition_ids], totals[parents], followers[parents]
            probs = tree.smoothed(*stats, probs[active])
            loo_probs = tree.smoothed(*stats, parent_loo_probs, left_out=1)
            retained = (
                np.bincount(parents, weights * np.log(loo_probs / parent_loo_probs))
                / totals
                >= min_divergence
            )
            retained_indices = np.flatnonzero(retained[parents])
            result[rows[retained_indices]] = probs[retained_indices]
            # Append a zero count as the sentinel for unseen transitions.
            levels.append(
                BranchLevel(
                    keys, totals, followers, retained, transitions, np.append(counts, 0)
                )
            )
        return cls(hashes, levels), result

    def count_retained(self) -> int:
        return sum(int(level.retained.sum()) for level in self.levels)

    def predict(
        self, tree: SuffixTree, ngrams: NGrams, trunk_probs: TrunkProbabilities
    ) -> np.ndarray:
        """Return the probability of each n-gram at its longest retained context."""
        (symbols, *history), hashes = _to_dense_ids(ngrams, tree.contexts, self.hashes)
        radix = _alphabet_size(tree.contexts, hashes)
        rows = np.arange(len(symbols))
        parents = ngrams.states.astype(np.int64)
        probs = trunk_probs.at_state
        result = trunk_probs.retained.copy()
        for context_words, level in zip(history, self.levels):
            nodes = _find_sorted(parents * radix + context_words[rows], level.nodes)
            active = np.flatnonzero(nodes < len(level.nodes))
            rows, parents = rows[active], nodes[active]
            counts = level.counts[
                _find_sorted(parents * radix + symbols[rows], level.transitions)
            ]
            probs = tree.smoothed(
                counts, level.totals[parents], level.followers[parents], probs[active]
            )
            retained_indices = np.flatnonzero(level.retained[parents])
            result[rows[retained_indices]] = probs[retained_indices]
        return result
