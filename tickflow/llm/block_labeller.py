"""A bidirectional LSTM that tells main text from boilerplate (after Leonhardt, Anand and Khosla, 2020).

It reads all leaf blocks of a page in both directions. A block's input is the sum of three vectors: for the tags and
class words on its path, for its hashed words, and for a few measures of its shape. Many pages advance together, the
longest first, so pages of any length are read whole and without padding.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickflow.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from tickflow.llm.html_blocks import Page
from tickflow.llm.learning import Weights, random_matrix, sigmoid, sum_by_row
from tickflow.llm.words import Words

PATH_BUCKETS = 1 << 14
WORD_BUCKETS = 128
MEASURES = 9
INPUT, HIDDEN = 16, 24
SENTENCE_ENDS = tuple(".!?…。")


class Blocks(NamedTuple):
    """The blocks of several pages, end to end. ``path`` has rows of (hash bucket, first block, end block)."""

    page_lengths: np.ndarray
    path: np.ndarray
    words: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> "Blocks":
        lengths = np.array([len(page.texts) for page in pages])
        texts = [text for page in pages for text in page.texts]
        return cls(
            lengths,
            _path_features(pages, lengths),
            _word_frequency_features(texts),
            _numeric_features(pages, lengths, texts),
        )

    @classmethod
    def concatenate(cls, parts: list["Blocks"]) -> "Blocks":
        starts = lengths_to_offsets([len(part.words) for part in parts])
        moved = [
            part._replace(path=part.path + (0, start, start))
            for part, start in zip(parts, starts)
        ]
        return cls(*map(np.concatenate, zip(*moved)))


def _hash_buckets(names: list[str], prefix: str = "") -> np.ndarray:
    known = {
        name: zlib.crc32((prefix + name).encode()) % PATH_BUCKETS for name in set(names)
    }
    return np.fromiter(map(known.get, names), np.int64, len(names))


def _path_features(pages: list[Page], lengths: np.ndarray) -> np.ndarray:
    steps = [step for page in pages for step in page.path]
    names, firsts, ends = zip(*steps) if steps else ((), (), ())
    shifts = lengths_to_offsets(lengths)[:-1].repeat([len(page.path) for page in pages])
    above = np.column_stack(
        [_hash_buckets(names), shifts + firsts, shifts + ends]
    ).astype(np.int64)
    # A name counts once on a path, however deeply it is nested in itself.
    above = above[np.lexsort((-above[:, 2], above[:, 1], above[:, 0]))]
    reached = np.maximum.accumulate(above[:, 0] << 32 | above[:, 2])
    leaves = _hash_buckets([tag for page in pages for tag in page.tags], "leaf ")
    places = np.arange(lengths.sum())
    return np.concatenate(
        [above[run_starts(reached)], np.column_stack([leaves, places, places + 1])]
    )


def _word_frequency_features(texts: list[str]) -> np.ndarray:
    hashes = Words.of(pa.array(texts, pa.large_string()), lower=True).hashes()
    cells = hashes.owners * WORD_BUCKETS + (
        hashes.values & np.uint64(WORD_BUCKETS - 1)
    ).view(np.int64)
    counts = np.bincount(cells, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.divide(counts, hashes.lengths[:, None] + 4, dtype=np.float32)


def _numeric_features(
    pages: list[Page], lengths: np.ndarray, texts: list[str]
) -> np.ndarray:
    def column(name: str) -> np.ndarray:
        return np.array(
            [value for page in pages for value in getattr(page, name)], np.int64
        )

    chars = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    linked = np.minimum(column("link_chars") / chars, 1)
    plain = chars * (1 - linked) + 1
    page_of = np.arange(len(pages)).repeat(lengths)
    containers = np.unique(page_of << 32 | column("containers"), return_inverse=True)[1]
    in_container = np.bincount(containers, plain)[containers]
    fullest = np.zeros(len(pages))
    np.maximum.at(fullest, page_of, in_container)
    measures = [
        np.minimum(np.log(chars), 7) / 2 - 2,
        2 * linked,
        [text.endswith(SENTENCE_ENDS) for text in texts],
        np.minimum(column("closed"), 5) / 2,
        np.minimum(column("opened"), 5) / 2,
        np.diff(containers, prepend=-1) == 0,
        np.minimum(np.log(np.bincount(containers)[containers]), 3) / 2,
        in_container / np.bincount(page_of, plain)[page_of],
        in_container / fullest[page_of],
    ]
    return np.column_stack(measures).astype(np.float32)


def init_weights(chance: np.random.Generator) -> Weights:
    """Path and word vectors start at zero, so what training never saw has no influence."""
    forget_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), HIDDEN), (2, 1, 1))
    return {
        "path": np.zeros((PATH_BUCKETS, INPUT), np.float32),
        "words": np.zeros((WORD_BUCKETS, INPUT), np.float32),
        "measures": random_matrix(chance, MEASURES, INPUT),
        "kernel": random_matrix(chance, 2, INPUT, 4 * HIDDEN),
        "recurrent": random_matrix(chance, 2, HIDDEN, 4 * HIDDEN),
        "bias": forget_bias,
        "output": random_matrix(chance, 2, HIDDEN, 1),
        "output_bias": np.zeros(1, np.float32),
    }


class _ForwardPass:
    """One pass over the blocks. Arrays are indexed by direction, and then by step and page."""

    def __init__(self, weights: Weights, blocks: Blocks):
        self._weights, self._blocks = weights, blocks
        self._schedule(blocks.page_lengths)
        self._inputs = self._embed()[self._order]
        self._gates = self._inputs @ weights["kernel"] + weights["bias"]
        self._hidden, self._cells = np.zeros(
            (2, *self._order.shape, HIDDEN), self._gates.dtype
        )
        for now, before in self._steps:
            self._advance(now, before)
        shares = self._hidden @ weights["output"]
        self.logits = (
            np.bincount(self._order.ravel(), shares.ravel(), len(blocks.words))
            + weights["output_bias"]
        )

    def _schedule(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        pages = longest_first[concat_ranges(np.zeros_like(active), active)]
        steps = np.arange(len(active)).repeat(active)
        bounds = lengths_to_offsets(lengths)
        starts = lengths_to_offsets(active).tolist()
        self._order = np.stack([bounds[pages] + steps, bounds[pages + 1] - 1 - steps])
        self._steps = [
            (
                slice(start, start + count),
                slice(starts[step - 1], starts[step - 1] + count) if step else None,
            )
            for step, (start, count) in enumerate(zip(starts, active.tolist()))
        ]

    def _embed(self) -> np.ndarray:
        weights, blocks = self._weights, self._blocks
        buckets, firsts, ends = blocks.path.T
        vectors = weights["path"][buckets]
        rows = len(blocks.words) + 1
        paths = (
            sum_by_row(firsts, vectors, rows) - sum_by_row(ends, vectors, rows)
        ).cumsum(axis=0)[:-1]
        return (
            paths.astype(vectors.dtype)
            + blocks.words @ weights["words"]
            + blocks.measures @ weights["measures"]
        )

    def _split_gates(self, now: slice) -> list[np.ndarray]:
        return [
            self._gates[:, now, gate * HIDDEN : (gate + 1) * HIDDEN]
            for gate in range(4)
        ]

    def _advance(self, now: slice, before: slice | None) -> None:
        gates = self._gates[:, now]
        if before:
            gates += self._hidden[:, before] @ self._weights["recurrent"]
        gates[..., :-HIDDEN], gates[..., -HIDDEN:] = sigmoid(
            gates[..., :-HIDDEN]
        ), np.tanh(gates[..., -HIDDEN:])
        admit, keep, reveal, candidate = self._split_gates(now)
        self._cells[:, now] = admit * candidate + (
            keep * self._cells[:, before] if before else 0
        )
        self._hidden[:, now] = reveal * np.tanh(self._cells[:, now])

    def gradients(self, d_logits: np.ndarray) -> Weights:
        weights, blocks = self._weights, self._blocks
        d_shares = d_logits[self._order][..., None].astype(self._gates.dtype)
        d_hidden = d_shares * weights["output"].mT
        d_cells = np.zeros_like(self._cells)
        d_gates = self._gates * (1 - self._gates)
        earlier_hidden = np.zeros_like(self._hidden)
        d_gates[..., -HIDDEN:] = 1 - self._gates[..., -HIDDEN:] ** 2
        squashed = np.tanh(self._cells)
        for now, before in reversed(self._steps):
            admit, keep, reveal, candidate = self._split_gates(now)
            d_cell = d_cells[:, now] + d_hidden[:, now] * reveal * (
                1 - squashed[:, now] ** 2
            )
            d_keep = d_cell * (self._cells[:, before] if before else 0)
            d_reveal = d_hidden[:, now] * squashed[:, now]
            d_gates[:, now] *= np.concatenate(
                [d_cell * candidate, d_keep, d_reveal, d_cell * admit], axis=2
            )
            if before:
                d_hidden[:, before] += d_gates[:, now] @ weights["recurrent"].mT
                d_cells[:, before], earlier_hidden[:, now] = (
                    d_cell * keep,
                    self._hidden[:, before],
                )

        d_packed = (d_gates @ weights["kernel"].mT).reshape(-1, INPUT)
        d_inputs = sum_by_row(self._order.ravel(), d_packed, len(d_logits))
        running = np.vstack([np.zeros(INPUT), d_inputs.cumsum(axis=0)])
        buckets, firsts, ends = blocks.path.T
        return {
            "path": sum_by_row(buckets, running[ends] - running[firsts], PATH_BUCKETS),
            "words": blocks.words.T @ d_inputs,
            "measures": blocks.measures.T @ d_inputs,
            "kernel": self._inputs.mT @ d_gates,
            "recurrent": earlier_hidden.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": self._hidden.mT @ d_shares,
            "output_bias": d_logits.sum(keepdims=True),
        }


def logits(weights: Weights, blocks: Blocks) -> np.ndarray:
    """Per block, the log-odds of being main text."""
    return _ForwardPass(weights, blocks).logits


def gradients(weights: Weights, blocks: Blocks, labels: np.ndarray) -> Weights:
    """The gradient of the blocks' mean cross-entropy."""
    reading = _ForwardPass(weights, blocks)
    return reading.gradients((sigmoid(reading.logits) - labels) / len(labels))
