"""Byte-level BPE vocabularies, and encoding that deduplicates words within a partition before tokenizing them."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickflow.llm.arrays import Ragged, slice_by_budget
from tickflow.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    group_by_budget,
    split_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that map to their own code point in a byte-level tokenizer file. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Split off the end of a word, so that it deduplicates with the same word without punctuation.
CLOSING_PUNCTUATION = ".,"


def read_tokenizer(path: str | None = None) -> str:
    """Return the JSON text of a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes or dropout is supported"
        )
    for token in spec["added_tokens"]:
        content = token["content"]
        is_splittable = (
            content.split() != [content] or content[-1] in CLOSING_PUNCTUATION
        )
        if token["lstrip"] or token["rstrip"] or token["single_word"] or is_splittable:
            raise ValueError(
                f"the added token {content!r} depends on white space or word boundaries"
            )


class Vocabulary(NamedTuple):
    """A BPE vocabulary: bytes per token id, token id per byte, (left, right, merged) ids by rank, and added tokens."""

    tokens: Ragged
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        spec = json.loads(tokenizer_json)
        _require_plain_byte_bpe(spec)
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        vocab = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in added.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        return cls(
            Ragged.of_bytes(
                pa.array(
                    [
                        id_to_bytes.get(token_id)
                        for token_id in range(max(id_to_bytes) + 1)
                    ]
                )
            ),
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int32,
            ).reshape(-1, 3),
            added,
        )


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text, including its end, where splitting cannot change the tokens.

    It is safe to split before a space or line feed that follows a visible character, and between a word and its
    closing punctuation.
    """
    separators = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    lead, second_last, last = (data[separators - lag] for lag in (3, 2, 1))
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    follows_visible = (
        (last > 0x20) & (second_last != 0xC2) & ((lead < 0xE1) | (lead > 0xE3))
    )
    follows_punctuation = (
        np.isin(last, list(CLOSING_PUNCTUATION.encode()))
        & (second_last >= ord("a"))
        & (second_last <= ord("z"))
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[separators[follows_visible]] = is_split_point[
        separators[follows_punctuation] - 1
    ] = True
    return is_split_point


def _split_words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe split point. Return the words and the index of each text's first word."""
    is_split_point = find_safe_split_points(texts.values)
    is_split_point[texts.offsets] = True
    split_points = np.flatnonzero(is_split_point)
    return Ragged(texts.values, split_points).to_binary().cast(
        pa.binary()
    ), np.searchsorted(split_points, texts.offsets)


def encode_by_distinct_words(
    batches: Batches, encode_words: Callable[[pa.Array], Ragged], span_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield sub-batches with their texts' token ids, encoding each distinct word once per ``span_bytes`` of input."""
    for span in group_by_budget(
        split_batches(batches, "text"), lambda batch: batch.nbytes, span_bytes
    ):
        words, word_offsets = zip(
            *(_split_words(Ragged.of_bytes(batch["text"])) for batch in span)
        )
        # Append an empty word so the dictionary is non-empty even if every text in the span is empty.
        words = (
            pa.chunked_array([*words, pa.array([b""])])
            .dictionary_encode()
            .combine_chunks()
        )
        distinct_words = words.dictionary.cast(pa.string())
        sizes = Ragged.of_bytes(distinct_words).lengths
        word_tokens = Ragged.concatenate(
            [
                encode_words(distinct_words[rows])
                for rows in slice_by_budget(sizes, MAX_BATCH_BYTES)
            ]
        )
        indices = words.indices.to_numpy()
        for batch, offsets in zip(span, word_offsets):
            yield batch, word_tokens.take(indices[: offsets[-1]]).merge_rows(offsets)
            indices = indices[offsets[-1] :]
