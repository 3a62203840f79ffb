"""Audits of raw snapshot lines: diffs between consecutive snapshots and watchlist symbol coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)

from tickflow.operators.samples import window_count
from tickflow.operators.trades import is_priced
from tickflow.schemas import WINDOW_LENGTH
from tickflow.sources.snapshots import split_snapshot_lines, parse_watched_ticks

WATCHLIST_BUCKETS = 16


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Count the trades retained, added and removed in each snapshot relative to its collector's previous one.

    Trades are matched on their raw ingest timestamp and uuid strings. To avoid a self-join, a window finds the
    latest earlier snapshot containing each trade, and only the aggregated counts are compared.
    """
    has_trade_key = (
        col("fields.ingest_timestamp").isNotNull() & col("fields.uuid").isNotNull()
    )
    trade_key = when(
        has_trade_key, struct("fields.uuid", "fields.ingest_timestamp")
    ).alias("trade")
    snapshot_trades = (
        split_snapshot_lines(lines)
        .select("collector_id", "chunk_id", trade_key)
        .distinct()
    )
    last_seen = lag("chunk_id").over(
        Window.partitionBy("trade", "collector_id").orderBy("chunk_id")
    )
    snapshot_counts = (
        snapshot_trades.withColumn(
            "last_seen", when(col("trade").isNotNull(), last_seen)
        )
        .groupBy("collector_id", "chunk_id", "last_seen")
        .agg(count("trade").alias("trades"))
        .groupBy("collector_id", "chunk_id")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.max("last_seen").alias("nearest_source"),
            max_by("trades", "last_seen").alias("from_nearest_source"),
        )
    )
    collector_window = Window.partitionBy("collector_id").orderBy("chunk_id")
    previous_chunk_id = lag("chunk_id").over(collector_window)
    retained_count = when(
        col("nearest_source") == previous_chunk_id, col("from_nearest_source")
    ).otherwise(0)
    return snapshot_counts.select(
        "collector_id",
        "chunk_id",
        previous_chunk_id.alias("previous_chunk_id"),
        "trade_count",
        retained_count.alias("kept_count"),
        (col("trade_count") - retained_count).alias("added_count"),
        (lag("trade_count", 1, 0).over(collector_window) - retained_count).alias(
            "lost_count"
        ),
    )


def compute_symbol_coverage(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report the bar count and status ('scored', 'short' or 'absent') for each snapshot and watchlist symbol."""
    trades = parse_watched_ticks(lines, watchlist).where(is_priced())
    symbol_counts = trades.groupBy("chunk_id", "symbol").agg(
        count("*").alias("line_count"),
        count_distinct(unix_seconds("trade_timestamp")).alias("bar_count"),
    )
    # The report is a cross join of snapshots and watchlist symbols. Hash-bucket the symbols to spread it over tasks.
    buckets = explode(sequence(lit(0), lit(WATCHLIST_BUCKETS - 1))).alias("bucket")
    snapshots = lines.select("chunk_id").distinct().select("chunk_id", buckets)
    symbols = watchlist.select(
        "symbol", pmod(F.hash("symbol"), lit(WATCHLIST_BUCKETS)).alias("bucket")
    )
    bar_count = col("bar_count")
    status = (
        when(bar_count == 0, "absent")
        .when(bar_count < WINDOW_LENGTH, "short")
        .otherwise("scored")
    )
    return (
        snapshots.join(symbols, "bucket")
        .join(symbol_counts, ["chunk_id", "symbol"], "left")
        .fillna(0, ["line_count", "bar_count"])
        .select(
            "chunk_id",
            "symbol",
            "line_count",
            "bar_count",
            window_count(),
            status.alias("status"),
        )
    )
