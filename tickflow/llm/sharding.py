"""Contiguous, size-balanced sharding based on global prefix sums.

Rows are range-partitioned and sorted, and each task computes local prefix sums of rows and bytes. Per-partition totals
then convert these to global prefix sums, which avoids a window function over the whole table or over a shard.
"""

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from tickflow.llm.arrays import lengths_to_offsets
from tickflow.llm.batches import Batches, append_batch_columns
from tickflow.session import materialise, create_local_dataframe

ROW_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the size of an id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def _partition_prefix_sums(batches: Batches):
    partition_id = TaskContext.get().partitionId()
    n_rows = 0
    n_bytes = 0
    for batch in batches:
        offsets = n_bytes + lengths_to_offsets(batch["size"].to_numpy())
        yield batch, [
            np.full(len(batch), partition_id),
            n_rows + np.arange(len(batch)),
            offsets[:-1],
        ]
        n_rows, n_bytes = n_rows + len(batch), offsets[-1]


def _with_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``rank`` and ``offset``, the number of rows and bytes sorted before each row. Also return the total size."""
    # Break ties by input partition id, so that a heavily duplicated row is spread over several tasks to avoid skew.
    ordered = (
        df.withColumn("origin", spark_partition_id())
        .orderBy("group", "order", "origin")
        .drop("origin")
    )
    local_sums = materialise(
        append_batch_columns(
            ordered, _partition_prefix_sums, "part int, rank long, offset long"
        )
    )
    bases, rank, offset = [], 0, 0
    for partition_id, count, size in sorted(
        local_sums.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    ):
        bases.append((partition_id, rank, offset))
        rank, offset = rank + count, offset + size
    bases = create_local_dataframe(
        df.sparkSession, bases, "part int, base_rank long, base_offset long"
    )
    global_sums = {
        "rank": col("rank") + col("base_rank"),
        "offset": col("offset") + col("base_offset"),
    }
    return local_sums.join(broadcast(bases), "part").withColumns(global_sums), offset


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    order_by: Sequence[str | Column] = ("doc_id",),
    size: Column | None = None,
    group: Column | None = None,
    max_group_share: float = 0.02,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the row's gapless position within its shard.

    Shards are contiguous ranges of the sorted rows. Each row is assigned to the shard containing its middle byte, so a
    shard deviates from the target size by at most the largest row. ``size`` defaults to :func:`stored_size`.

    If ``group`` is given, rows are sorted by it first, and each group is assigned as a unit, like one large row. A
    group larger than ``max_group_share`` of a shard would skew the shard sizes, so it may be split across a shard
    boundary.

    All rows are preserved, including duplicates. Nulls sort first, and tied rows get adjacent slots. Sizes that are
    null or below 1 count as 1. Shards can be empty if there are too few rows, or if one row spans several shards.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    df, total_size = _with_prefix_sums(
        documents.select(
            struct("*").alias("row"),
            (lit(0) if group is None else group).alias("group"),
            struct(*order_by).alias("order"),
            greatest(stored_size() if size is None else size, lit(1))
            .cast("long")
            .alias("size"),
        )
    )

    def offset_to_shard(offset_expr: str) -> Column:
        return expr(
            f"int(cast({offset_expr} AS decimal(20)) * {num_shards} div {max(total_size, 1)})"
        )

    shard = offset_to_shard("offset + size div 2")
    if group is not None:
        # At most one group spans each shard boundary, so this table has fewer rows than there are shards.
        boundary_groups = materialise(
            df.groupBy("group")
            .agg(F.min("offset").alias("offset"), F.sum("size").alias("size"))
            .where(offset_to_shard("offset") != offset_to_shard("offset + size - 1"))
            .where(col("size") <= max_group_share * total_size / num_shards)
            .select("group", shard.alias("group_shard"))
        )
        df = df.join(broadcast(boundary_groups), "group", "left")
        shard = coalesce("group_shard", shard)
    df = df.withColumn("shard", shard)
    first_ranks = df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    input_columns = [
        col("row")[name].alias(name)
        for name in documents.drop("size", "shard", "slot").columns
    ]
    return df.join(broadcast(first_ranks), "shard").select(
        *input_columns, "size", "shard", (col("rank") - col("first_rank")).alias("slot")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard with files sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
