"""Byte-level BPE encoding using an index of pair occurrences, and decoding.

Each task concatenates the distinct pre-tokens of its partition into one linked list of symbols and maps every
mergeable pair to its positions. Merges are applied in ascending rank order, each at all of its positions at once; the
pairs formed by the merged symbols are then indexed under their own ranks. No shuffle is required.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tickflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    positions_in_runs,
    run_slices,
)
from tickflow.llm.batches import Batches, annotate, append_batch_columns
from tickflow.llm.vocabulary import Vocabulary, encode_by_distinct_words, read_tokenizer

# Matches pre-tokens: contractions, letters, digits, other symbols and whitespace. Merges never cross their boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Separates pre-tokens, and also replaces a symbol that was merged into its left neighbour.
SEPARATOR_ID = -1


class MergeRanks:
    """Vectorised lookup of merge ranks for pairs of token ids."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        keys = np.append(self._keys(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._ranks]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those pairs."""
        keys = self._keys(left, right)
        indices = self._sorted_keys.searchsorted(keys)
        found = self._sorted_keys[indices] == keys
        return found, self._ranks[indices[found]]


class PairIndex:
    """A linked list of symbols that starts and ends with a separator, with pair positions indexed by merge rank.

    A merge leaves stale positions under other ranks. They are dropped lazily when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, ranks: MergeRanks):
        self._symbols, self._ranks = symbols, ranks
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs_at(np.arange(len(symbols) - 1, dtype=np.int32))

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        found, ranks = self._ranks.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()
        positions = positions[found][order]
        ranks = ranks[order]
        for rank_slice in run_slices(ranks):
            rank = int(ranks[rank_slice.start])
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[rank_slice])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run such as ``a a a a a``, keep every second pair, starting from the left."""
        positions = np.sort(positions)
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[positions_in_runs(is_run_start.cumsum()) % 2 == 0]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._ranks.merges[rank]
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, SEPARATOR_ID
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        affected = np.sort(np.concatenate([self._previous[positions], positions]))
        self._add_pairs_at(affected[np.append(True, affected[1:] != affected[:-1])])

    def merge_all(self) -> np.ndarray:
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols


class WordEncoder:
    """Splits words into pre-tokens and applies BPE merges once per distinct pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = MergeRanks(vocabulary.merges)
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or text.strip().isprintable():
            return self._piece.findall(text)
        # Regex engines disagree on whether newly assigned Unicode characters are letters, so use the tokenizer's own.
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]

    def _split(self, word: str) -> list[str]:
        pretokens = []
        for i, part in enumerate(self._added.split(word)):
            pretokens += [part] if i % 2 else self._pieces(part)
        return pretokens

    def _merge(self, pretokens: pa.Array) -> Ragged:
        pretoken_bytes = Ragged.of_bytes(pretokens)
        symbols = np.insert(
            self._vocabulary.byte_ids[pretoken_bytes.values],
            pretoken_bytes.offsets,
            SEPARATOR_ID,
        )
        separator_positions = pretoken_bytes.offsets + np.arange(
            len(pretoken_bytes.offsets)
        )
        is_added_token = pc.is_in(
            pretokens, pa.array(list(self._vocabulary.added), pa.string())
        )
        for i in pc.indices_nonzero(is_added_token).to_pylist():
            symbols[separator_positions[i] : separator_positions[i + 1]] = SEPARATOR_ID
            symbols[separator_positions[i] + 1] = self._vocabulary.added[
                pretokens[i].as_py()
            ]
        symbols = PairIndex(symbols, self._ranks).merge_all()
        token_positions = np.flatnonzero(symbols != SEPARATOR_ID)
        return Ragged(
            symbols[token_positions],
            np.searchsorted(token_positions, separator_positions),
        )

    def __call__(self, words: pa.Array) -> Ragged:
        pretokens, counts = [], []
        for word_pretokens in map(self._split, words.to_numpy(zero_copy_only=False)):
            pretokens += word_pretokens
            counts.append(len(word_pretokens))
        pretokens = pa.array(pretokens, pa.string()).dictionary_encode()
        return (
            self._merge(pretokens.dictionary)
            .take(pretokens.indices)
            .merge_rows(lengths_to_offsets(counts))
        )


def _broadcast_vocabulary(df: DataFrame, tokenizer_file: str | None):
    return df.sparkSession.sparkContext.broadcast(
        Vocabulary.parse(read_tokenizer(tokenizer_file))
    )


def encode(
    documents: DataFrame, tokenizer_file: str | None = None, index_bytes: int = 16 << 20
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, without truncation.

    No special tokens are added, but any that appear literally in a text are encoded as their ids. Null or empty text
    yields no ids. Rows are encoded independently, so duplicate rows and null ids pass through. Each pair index covers
    ``index_bytes`` of a partition, which bounds memory use without affecting the result.
    """
    vocabulary = _broadcast_vocabulary(documents, tokenizer_file)

    def encode_batches(batches: Batches):
        for batch, ids in encode_by_distinct_words(
            batches, WordEncoder(vocabulary.value), index_bytes
        ):
            yield batch, [ids.to_lists()]

    return append_batch_columns(documents, encode_batches, "ids array<int>")


def decode(encoded_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(encoded_df, tokenizer_file)

    def decode_batch(column: pa.ListArray):
        tokens = vocabulary.value.tokens
        ids = Ragged.of_lists(column)
        valid = (ids.values >= 0) & (ids.values < len(tokens.lengths))
        text_bytes = tokens.take(ids.values[valid].astype(np.int32)).merge_rows(
            lengths_to_offsets(valid)[ids.offsets]
        )
        return [
            [
                text.decode(errors="replace")
                for text in text_bytes.to_binary().to_pylist()
            ]
        ]

    return annotate(encoded_df, "ids", decode_batch, "decoded string")
