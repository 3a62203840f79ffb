"""Filtering, deduplicating and ordering typed trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    isnull,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tickflow.functions.numbers import is_finite
from tickflow.operators.series import Series
from tickflow.schemas import TRADE_FIELDS, TRADE_KEYS

# A DataFrame with a ``symbol`` column, a list of symbols, a single symbol, or None for all symbols.
Symbols = DataFrame | Sequence[str] | None

TRADE_ORDER = ("trade_timestamp", "uuid", "ingest_timestamp")
TRADE_VALUE_COLUMNS = ("trade_timestamp", "symbol", "price", "volume")

MAX_LISTED_SYMBOLS = 1000


def collect_symbols_if_small(symbols: Symbols) -> DataFrame | list[str] | None:
    """Convert ``symbols`` to a list for predicate pushdown. A DataFrame too large to collect is returned unchanged."""
    if isinstance(symbols, DataFrame):
        collected = [
            row.symbol for row in symbols.select("symbol").take(MAX_LISTED_SYMBOLS + 1)
        ]
        return collected if len(collected) <= MAX_LISTED_SYMBOLS else symbols
    if isinstance(symbols, str):
        return [symbols]
    return None if symbols is None else list(symbols)


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter to rows whose symbol is in ``symbols``. Matching is case- and whitespace-sensitive."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *df.columns
        )
    return df.where(col("symbol").isin(collect_symbols_if_small(symbols)))


def is_priced() -> Column:
    """Return a predicate for trades valid for bar aggregation: non-null symbol and timestamp, and a finite price."""
    return (
        col("symbol").isNotNull()
        & col("trade_timestamp").isNotNull()
        & is_finite("price")
    )


def deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Return one row per trade with its key columns, ``columns`` (all by default) and ``copy_count``.

    Duplicates of a typed trade are identical in every column. Grouping by all of them lets Spark use hash
    aggregation and combine duplicates map-side, before the shuffle.
    """
    group_columns = dict.fromkeys((*TRADE_KEYS, *(columns or TRADE_FIELDS)))
    return trades.groupBy(*group_columns).agg(F.count("*").alias("copy_count"))


def deduplicate_by_preference(
    trades: DataFrame, order_by: Sequence[str] = TRADE_VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate trades whose duplicates may conflict, keeping the first by ``order_by`` (ascending, nulls last)."""
    sort_key = struct(
        *(field for name in order_by for field in (isnull(name), col(name)))
    )
    deduplicated = trades.groupBy(*TRADE_KEYS).agg(F.min(sort_key).alias("chosen"))
    return deduplicated.select(*TRADE_KEYS, *(f"chosen.{name}" for name in order_by))


def get_earliest_trades(trades: DataFrame, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` distinct trades per symbol, with a one-based ``row_no``.

    Candidates are selected within each input partition first, to avoid shuffling the full trade log.
    """
    partition_window = Window.partitionBy("symbol", "input_partition").orderBy(
        *TRADE_ORDER
    )
    candidates = (
        trades.where(col("trade_timestamp").isNotNull())
        .withColumn("input_partition", spark_partition_id())
        .withColumn("place", dense_rank().over(partition_window))
        .where(col("place") <= count)
    )
    return (
        deduplicate_trades(candidates)
        .withColumn(
            "row_no",
            row_number().over(Window.partitionBy("symbol").orderBy(*TRADE_ORDER)),
        )
        .where(col("row_no") <= count)
        .select("symbol", "row_no", "trade_timestamp", "uuid", "price", "volume")
    )


def latest_trades(trades: DataFrame) -> DataFrame:
    """Return the latest priced trade per symbol, excluding trades timestamped after their ingest time."""
    valid_trades = trades.where(
        is_priced() & (col("trade_timestamp") <= col("ingest_timestamp"))
    )
    latest = F.max(struct(*TRADE_ORDER, "price", "volume"))
    return (
        valid_trades.groupBy("symbol")
        .agg(latest.alias("last"))
        .select("symbol", "last.*")
    )


def chunk_trades(trades: DataFrame, size: int = 100) -> DataFrame:
    """Split each symbol's distinct trades, in time order, into chunks of ``size`` rows and summarise each chunk."""
    if size < 1:
        raise ValueError("size must be at least 1")
    deduplicated = deduplicate_trades(
        trades.where(col("trade_timestamp").isNotNull()), "symbol", "trade_timestamp"
    )
    series = Series(("symbol",), TRADE_ORDER)
    indexed_trades = series.annotate(
        deduplicated.drop("copy_count"), series.position("place")
    )
    row_idx = col("place")
    boundary_rows = indexed_trades.where(
        (row_idx % size).isin(0, size - 1) | (row_idx == col("series_length") - 1)
    )
    return boundary_rows.groupBy(
        "symbol", expr(f"place div {size}").alias("chunk_no")
    ).agg(
        (F.max(row_idx) - F.min(row_idx) + 1).alias("row_count"),
        F.min("trade_timestamp").alias("first_timestamp"),
        min_by("uuid", row_idx).alias("first_uuid"),
        F.max("trade_timestamp").alias("last_timestamp"),
        max_by("uuid", row_idx).alias("last_uuid"),
    )
