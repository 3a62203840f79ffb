"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks. Each combination of all but ``d`` blocks is
a join key, and only fingerprints that share a key are compared. Three optimisations keep large duplicate clusters
cheap: identical fingerprints are deduplicated before the search, oversized buckets are split recursively by blocking on
their remaining bits, and each bucket emits one edge per member instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
)

from tickflow.llm.arrays import Ragged, concat_ranges
from tickflow.llm.batches import Batches, map_batches, split_batches
from tickflow.llm.components import connected_components, merge_component_labels
from tickflow.llm.hamming import FINGERPRINT_BITS, split_mask
from tickflow.llm.joins import DOCUMENT_KEY, document_key, to_keyed_rows
from tickflow.llm.words import Words
from tickflow.session import materialise, create_local_dataframe

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    ``blocks`` and ``bucket_size`` trade shuffle volume against comparisons and never affect the result. Six blocks at
    distance 3 give 20 keys of about 32 bits, which keeps random collisions rare among billions of rows.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    bucket_size: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "shingles need a word, and there must be more blocks than differing bits"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "buckets cannot be split to fewer than 2 ** max_distance fingerprints"
            )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes."""
    words = Words.of(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = words.phrases(starts, starts + widths.repeat(counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _candidate_buckets(
    fingerprints: DataFrame, settings: SimHashSettings
) -> Iterator[DataFrame]:
    """Yield DataFrames of bounded buckets, such that any two distinct fingerprints within range share a bucket."""
    block_combinations = combinations(
        split_mask(-1, settings.blocks), settings.blocks - settings.max_distance
    )
    masks = array(*(lit(sum(blocks)).cast("long") for blocks in block_combinations))
    pending = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucket_key = ["mask", "bits"]
    while True:
        keyed = pending.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_counts = materialise(
            keyed.groupBy(*bucket_key).count().where(col("count") > 1)
        )
        within_limit = col("count") <= settings.bucket_size
        members = keyed.join(bucket_counts.where(within_limit), bucket_key, "left_semi")
        yield members.groupBy(*bucket_key).agg(
            collect_list("fingerprint").alias("members")
        ).select("members")

        # Safe to collect: the number of masks is bounded by the settings, regardless of data size.
        hot_masks = [
            row.mask
            for row in bucket_counts.where(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not hot_masks:
            return
        splits = [
            (mask, mask | block)
            for mask in hot_masks
            for block in split_mask(~mask, settings.max_distance + 1)
        ]
        pending = materialise(
            keyed.join(bucket_counts.where(~within_limit), bucket_key, "left_semi")
            .join(
                broadcast(
                    create_local_dataframe(
                        fingerprints.sparkSession, splits, "mask long, finer long"
                    )
                ),
                "mask",
            )
            .select("fingerprint", col("finer").alias("mask"))
            .distinct()
        )


def _spanning_edges(
    buckets: Ragged, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within each bucket, and return edges from each fingerprint to its component's minimum."""
    values, nodes = np.unique(buckets.values, return_inverse=True)
    labels = np.arange(len(values))
    ends = buckets.offsets[1:].repeat(buckets.lengths)
    indices, gap = np.arange(len(nodes)), 1
    while len(indices := indices[indices + gap < ends[indices]]):
        diff_bits = (buckets.values[indices] ^ buckets.values[indices + gap]).view(
            np.uint64
        )
        matches = indices[np.bitwise_count(diff_bits) <= max_distance]
        labels = merge_component_labels(labels, nodes[matches], nodes[matches + gap])
        gap += 1
    non_root = labels != np.arange(len(values))
    return values[non_root], values[labels[non_root]]


def cluster_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``family``, the smallest ``fingerprint`` in the row's connected component of near-duplicates."""

    def find_edges(batches: Batches):
        for batch in split_batches(batches, "members"):
            yield _spanning_edges(
                Ragged.of_lists(batch["members"]), settings.max_distance
            )

    buckets = reduce(
        DataFrame.union,
        _candidate_buckets(materialise(df.select("fingerprint").distinct()), settings),
    )
    roots = connected_components(
        map_batches(buckets, find_edges, "member long, smallest long")
    )
    joined = df.drop("family").join(
        roots.toDF("fingerprint", "family"), "fingerprint", "left"
    )
    return joined.withColumn("family", coalesce("family", "fingerprint"))


def _cluster_documents(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    def hash_texts(batches: Batches):
        for batch in split_batches(batches, "text"):
            yield *batch.drop_columns("text").columns, compute_fingerprints(
                batch["text"], settings.shingle_words
            )

    texts = documents.select(col("doc_id").cast("long"), *document_key(), "text")
    hashed = materialise(
        map_batches(
            texts,
            hash_texts,
            "doc_id long, id_key long, text_key long, fingerprint long",
        )
    )
    return materialise(cluster_fingerprints(hashed, settings))


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Shingles are word n-grams with ASCII letters lowercased. A text shorter than a shingle is treated as one shingle.
    Null texts and texts with no words get fingerprint 0 and are clustered like any other. ``component_id`` is the
    smallest id in the component, and is null only if all its ids are null. Duplicate rows are preserved, and rows are
    matched by text, never by id.
    """
    clustered = _cluster_documents(documents, settings)
    stats = clustered.groupBy("family").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return clustered.join(materialise(stats), "family").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last) and preserving the input schema."""
    min_keys = (
        _cluster_documents(documents, settings)
        .groupBy("family")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
    )
    representatives = to_keyed_rows(documents).join(
        min_keys.select("first.*"), DOCUMENT_KEY, "left_semi"
    )
    return representatives.dropDuplicates(DOCUMENT_KEY).select("row.*")
