import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from tests.llm.building import documents
from tickflow.llm import queries
from tickflow.llm.sharding import assign_shards, write_shards


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero, and return the total size per shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_rows_are_assigned_to_shards_by_byte_midpoint(spark):
    # Sizes 10, 30, 10, 10, 20, 10: with shard boundaries at 30 and 60, the second row's midpoint is in the first shard.
    rows = [
        (doc_id, "x" * (size - 8))
        for doc_id, size in enumerate([10, 30, 10, 10, 20, 10])
    ]
    sharded_rows = (
        assign_shards(documents(spark, rows[::-1]), 3).orderBy("doc_id").collect()
    )
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_every_edge_case_row_is_assigned_a_shard(spark, odd_rows):
    sharded_df = assign_shards(
        documents(spark, odd_rows, "Shard", "slot", "rank", "row", "a.b"), 24
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "rank",
        "row",
        "a.b",
        "size",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    assert all(
        row.size == len((row.text or "").encode()) + 8 and row.rank == "rank"
        for row in rows
    )
    assert set(get_shard_sizes(rows)) <= set(range(24))
    assert assign_shards(documents(spark, []), 24, group=col("text")).count() == 0


def test_small_groups_are_colocated_and_skewed_group_is_split(spark):
    rows = [
        (doc_id, "hot!" if doc_id % 3 == 0 else f"{doc_id % 997:04}")
        for doc_id in range(9_001)
    ]
    sharded_rows = assign_shards(documents(spark, rows), 7, group=col("text")).collect()
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        "hot!"
    ]
    assert all(
        abs(size - 12 * len(rows) / 7) <= 12 * 7
        for size in get_shard_sizes(sharded_rows).values()
    )


def test_shards_are_written_as_partition_directories(spark, folder):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(10)]), 2
    )
    write_shards(sharded_df, f"{folder}/shards")
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{folder}/shards/shard=1").collect()
    ) == [5, 6, 7, 8, 9]


def test_balanced_shards_query_balances_by_byte_size(spark, small_tables, corpus_rows):
    rows = queries.balanced_shards(spark, small_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in corpus_rows
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = get_shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - sum(shard_sizes.values()) / 24) <= max_row_size
        for size in shard_sizes.values()
    )
