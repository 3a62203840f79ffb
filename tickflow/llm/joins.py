"""Helpers for joining computed results back to their source documents."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

DOCUMENT_KEY = ["id_key", "text_key"]
LARGEST_LONG = (1 << 63) - 1

# Assumes narrow rows of a few numeric columns, which take about 20 MB as a hash table.
MAX_BROADCAST_ROWS = 400_000

# The Bloom filter has at most 2 ** 18 blocks of seven 64-bit words (15 MB). With ten million hashes, the false positive
# rate is about 1 in 200. More hashes raise that rate but never change the join result.
FILTER_CELL_BITS, FILTER_WORDS = 18, 7


def document_key() -> list[Column]:
    """Return non-null join key columns that distinguish documents even when IDs are duplicated or null.

    Keys sort by ID, with nulls last. Rows with the same ID and text share a key.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(LARGEST_LONG)).alias("id_key"),
        xxhash64(col("doc_id").isNull(), col("text").cast("string")).alias("text_key"),
    ]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in a ``row`` struct to avoid name collisions in joins."""
    return documents.select(*document_key(), struct("*").alias("row"))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit; otherwise return it as is."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, hash_col: str
) -> DataFrame:
    """Add a ``may_match`` column that is false only if the 64-bit hash in ``hash_col`` is not in ``lookup``.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007): each hash selects one block, and one bit in each
    word of that block.
    """
    block_index = col(hash_col).bitwiseAND((1 << FILTER_CELL_BITS) - 1)
    shifts = [FILTER_CELL_BITS + 6 * i for i in range(FILTER_WORDS)]
    masks = [
        expr(f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))")
        for shift in shifts
    ]
    bloom_df = lookup.groupBy(block_index.alias("filter_cell")).agg(
        array(*map(bit_or, masks)).alias("filter_words")
    )
    bit_checks = (
        col("filter_words")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    )
    return (
        rows.join(broadcast(bloom_df), block_index == col("filter_cell"), "left")
        .withColumn(
            "may_match", coalesce(reduce(operator.and_, bit_checks), lit(False))
        )
        .drop("filter_cell", "filter_words")
    )


def join_few(rows: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Inner join ``rows`` with a narrow, materialized ``lookup`` table that matches only a few of them.

    The last join key must be a 64-bit hash. If ``lookup`` is too large to broadcast, a Bloom filter is broadcast
    instead, so only candidate matches are shuffled.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), on)
    return (
        with_bloom_filter_flag(rows, lookup, on[-1])
        .where("may_match")
        .drop("may_match")
        .join(lookup, on)
    )


def without_few(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` with materialized, distinct ``keys``. As in :func:`join_few`, only candidates are shuffled."""
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(keys), keys.columns, "left_anti")
    flagged_df = with_bloom_filter_flag(rows, keys, keys.columns[-1])
    # Use a left join because Spark would push an anti join below the Bloom filter.
    joined_df = flagged_df.where("may_match").join(
        keys.withColumn("matched", lit(True)), keys.columns, "left"
    )
    unmatched_df = joined_df.where("matched IS NULL").drop("matched")
    return unmatched_df.unionByName(flagged_df.where("NOT may_match")).drop("may_match")
