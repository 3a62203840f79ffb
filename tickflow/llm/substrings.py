"""Removing repeated passages through a compacted De Bruijn graph.

1. **Edges.** Runs of ``k`` words, half a window each, are the edges of the graph, and a document is a walk along them.
   The graph is kept sparse by taking from every window only its k-mer with the smallest hash (winnowing; Schleimer,
   Wilkerson and Aiken, 2003). Equal windows choose the same k-mer, and consecutive choices overlap or touch.
2. **Compaction.** Edges that are walked more than once are joined with their degrees. Where all walks along an edge
   continue along one next edge, and all walks along that one came from the first, the two belong to one path. A walk
   that touches a path therefore follows all of it, and cutting the walks at the junctions gives the paths with their
   source coordinates in a fixed number of joins, however long they are (Minkin, Pham and Medvedev, 2017).
3. **Verification.** A repeated window holds a repeated edge, so it lies inside a path or reaches over a path's end,
   and its twin does the same. The words of each long path, and of each window over an end, are read from the source
   and compared by a 128-bit digest. What occurs once is refuted, and the rest is removed.

Hot passages are counted map-side, and nothing larger than one document's positions is ever gathered in a row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lag,
    lead,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)
from tickflow.llm.batches import (
    Batches,
    append_batch_columns,
    map_batches,
    split_batches,
)
from tickflow.llm.joins import DOCUMENT_KEY, document_key
from tickflow.llm.words import Words, find_word_spans
from tickflow.session import materialise

KMER_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
WINDOWS_PER_BATCH = 1 << 14


def _kmer_length(window_words: int) -> int:
    return window_words // 2 + 1


def _select_minimizers(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first words and the hashes of the k-mers that are the leftmost smallest of some window."""
    k = _kmer_length(window_words)
    windows = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_words + 1, 0)
    )
    if not len(windows):
        return windows, windows
    hashes = words.hashes().values
    kmers = np.zeros(len(hashes) - k + 1, np.uint64)
    for place in range(k):
        kmers *= KMER_HASH_BASE
        kmers += hashes[place : place + len(kmers)]
    kmers = splitmix64(kmers).view(np.int64)
    choices = sliding_window_view(kmers, window_words - k + 1)
    parts = np.split(windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH))
    chosen = np.concatenate([part + choices[part].argmin(axis=1) for part in parts])
    chosen = chosen[run_starts(chosen)]
    return chosen, kmers[chosen]


def _to_document_positions(
    slab: pa.RecordBatch, words: Words, places: np.ndarray
) -> list:
    """The document key and the position in that document, for positions among all words of a slab."""
    rows = np.searchsorted(words.offsets, places, side="right") - 1
    return [
        *(slab[name].take(rows) for name in DOCUMENT_KEY),
        places - words.offsets[rows],
    ]


def _find_repeated_edges(texts: DataFrame, window_words: int) -> DataFrame:
    """Every ``position`` at which a document walks along an ``edge`` that is walked more than once."""

    def walk(batches: Batches):
        for slab in split_batches(batches, "text"):
            words = Words.of(slab["text"])
            places, edges = _select_minimizers(words, window_words)
            yield *_to_document_positions(slab, words, places), edges

    steps = map_batches(
        texts, walk, "id_key long, text_key long, position int, edge long"
    )
    repeated = materialise(
        steps.groupBy("edge").count().where(col("count") > 1).select("edge")
    )
    return steps.join(repeated, "edge", "left_semi")


def _compact_paths(steps: DataFrame, k: int) -> DataFrame:
    """Per document, the sorted ``starts`` and ``ends``, in words, of the nonbranching paths that it follows."""
    walk = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")

    def neighbour(shift):
        """Identifies the adjacent edge and its overlap; 0 where the walk leaves the repeated part of the graph."""
        distance = F.abs(shift("position").over(walk) - col("position"))
        return when(
            distance <= k, xxhash64(shift("edge").over(walk), distance)
        ).otherwise(0)

    def branches(side: str):
        return (F.min(side) != F.max(side)) | (F.max(side) == 0)

    # A set, because repeated rows take the very same steps.
    walks = steps.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("position", "edge")).alias("steps")
    )
    steps = materialise(walks).select(*DOCUMENT_KEY, inline("steps"))
    junctions = materialise(
        steps.select(
            "edge", neighbour(lag).alias("before"), neighbour(lead).alias("after")
        )
        .groupBy("edge")
        .agg(branches("before").alias("merges"), branches("after").alias("forks"))
        .where(col("merges") | col("forks"))
    )
    # Edges inside a path are no junctions, but the one that follows a fork or precedes a merge ends a path too.
    marked = steps.join(junctions, "edge", "left").select(
        *DOCUMENT_KEY,
        when(col("merges") | lag("forks").over(walk), col("position")).alias("start"),
        when(col("forks") | lead("merges").over(walk), col("position") + k).alias(
            "end"
        ),
    )
    return marked.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )


def _span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    real = starts < ends
    changes = np.bincount(starts[real], minlength=size + 1) - np.bincount(
        ends[real], minlength=size + 1
    )
    return changes.cumsum()[:size] > 0


def _find_candidate_spans(
    slab: pa.RecordBatch, words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """The spans to verify, in order: paths of at least a window, and windows that reach over the end of a path."""
    paths = Ragged.of_lists(slab["starts"])
    first = words.offsets[paths.owners]
    last = words.offsets[paths.owners + 1] - window_words
    starts = first + paths.values
    ends = first + Ragged.of_lists(slab["ends"]).values
    reach = window_words - _kmer_length(window_words)
    is_window = np.zeros(words.offsets[-1], bool)
    for lowest in (starts - reach, ends - window_words + 1):
        is_window |= _span_coverage_mask(
            len(is_window),
            np.maximum(lowest, first),
            np.minimum(lowest + reach, last + 1),
        )
    long = ends - starts > window_words
    is_window[starts[ends - starts == window_words]] = True
    windows = np.flatnonzero(is_window)
    starts = np.append(windows, starts[long])
    ends = np.append(windows + window_words, ends[long])
    order = starts.argsort(kind="stable")
    return starts[order], ends[order]


def _find_false_positives(traced: DataFrame, window_words: int) -> DataFrame:
    """Per document, the numbers of its candidates whose words occur nowhere else."""

    def digest(batches: Batches):
        for slab in split_batches(batches, "text"):
            words = Words.of(slab["text"])
            starts, ends = _find_candidate_spans(slab, words, window_words)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, ends))),
                np.int64,
            )
            spans = Ragged(starts, np.searchsorted(starts, words.offsets))
            numbers = np.arange(len(starts)) - spans.offsets[spans.owners]
            yield *(
                slab[name].take(spans.owners) for name in DOCUMENT_KEY
            ), numbers, digests[::2], digests[1::2]

    spans = map_batches(
        traced, digest, "id_key long, text_key long, number int, high long, low long"
    )
    # A span that occurs once still knows its place after counting, so frequent spans never have to be joined back.
    places = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "number")]
    single = (
        spans.groupBy("high", "low")
        .agg(count("*").alias("count"), *places)
        .where(col("count") == 1)
    )
    return single.groupBy(*DOCUMENT_KEY).agg(collect_list("number").alias("refuted"))


def _remove_words(
    column: pa.Array, removed: np.ndarray, word_offsets: np.ndarray
) -> pa.Array:
    """The texts without the marked words and the white space that follows each of them."""
    texts = Ragged.of_bytes(column)
    _, starts, _ = find_word_spans(texts)
    text_ends = texts.offsets[1:].repeat(np.diff(word_offsets))
    ends = np.minimum(np.append(starts[1:], len(texts.values)), text_ends)
    changes = np.zeros(len(texts.values) + 1, np.int8)
    changes[starts[removed]] += 1
    changes[ends[removed]] -= 1
    dropped_before = lengths_to_offsets((ends - starts) * removed)[word_offsets]
    return Ragged(
        texts.values[changes[:-1].cumsum(dtype=np.int8) == 0],
        texts.offsets - dropped_before,
    ).to_binary()


def _build_removed_spans(removed: np.ndarray, word_offsets: np.ndarray) -> pa.ListArray:
    continued = np.zeros(len(removed) + 1, bool)
    continued[1:-1] = removed[1:] & removed[:-1]
    continued[word_offsets] = False
    starts = np.flatnonzero(removed & ~continued[:-1])
    ends = np.flatnonzero(removed & ~continued[1:]) + 1
    offsets = np.searchsorted(starts, word_offsets)
    first = word_offsets[:-1].repeat(np.diff(offsets))
    spans = pa.StructArray.from_arrays([starts - first, ends - first], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _remove_duplicate_spans(batches: Batches, window_words: int) -> Iterator[tuple]:
    for slab in split_batches(batches, "text"):
        words = Words.of(slab["text"])
        starts, ends = _find_candidate_spans(slab, words, window_words)
        refuted = Ragged.of_lists(slab["refuted"])
        unique = np.searchsorted(starts, words.offsets)[refuted.owners] + refuted.values
        removed = _span_coverage_mask(
            words.offsets[-1], np.delete(starts, unique), np.delete(ends, unique)
        )
        n_removed = np.diff(lengths_to_offsets(removed)[words.offsets])
        kept = _remove_words(slab["text"], removed, words.offsets)
        yield slab, [
            kept,
            words.counts,
            n_removed,
            _build_removed_spans(removed, words.offsets),
        ]


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window_words`` words which also starts anywhere else.

    Words compare exactly, whatever white space separates them. All occurrences go, including the first and those
    within one document, and a repeated row repeats its text. Windows are judged on the input, not on what is left.

    Each input row is returned with the shortened ``text``, and with ``n_words``, ``n_removed`` and ``removed_spans``,
    the half-open ranges of word positions. A removed word takes the white space after it along; all else is unchanged.
    Null texts stay null, and texts shorter than a window lose nothing. Ids may be null or repeat.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    added = ["n_words", "n_removed", "removed_spans"]
    documents = documents.drop(*added)
    # The text travels beside the struct, where an empty text stands in for one that is not null.
    blanked = struct("*").withField("text", when(col("text").isNotNull(), ""))
    rows = documents.select(
        *document_key(), col("text").cast("string"), blanked.alias("row")
    )

    steps = _find_repeated_edges(rows.drop("row"), window_words)
    paths = materialise(_compact_paths(steps, _kmer_length(window_words)))
    # Both readers of this join take all its columns, so that they share one shuffle of the texts.
    traced = rows.join(paths, DOCUMENT_KEY, "left")
    judged = traced.join(
        _find_false_positives(traced.where(col("starts").isNotNull()), window_words),
        DOCUMENT_KEY,
        "left",
    )
    result = append_batch_columns(
        judged,
        lambda batches: _remove_duplicate_spans(batches, window_words),
        "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>",
    )
    restored = col("row").withField("text", concat("row.text", "text"))
    return result.select(restored.alias("row"), *added).select("row.*", *added)
