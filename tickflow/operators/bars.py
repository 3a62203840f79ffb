"""Aggregation of trades into OHLC (open, high, low, close) bars.

A *partial* bar holds its first and last trade in place of ``open`` and ``close``. Partial bars can be merged in any
order, so bursts of trades are pre-aggregated before the shuffle, narrow bars roll up into wider ones, and a stored
bar can be updated with late trades.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tickflow.functions.numbers import positive_or_null
from tickflow.functions.times import DAY, HOUR, MINUTE, floor_time, utc_date
from tickflow.operators.series import Series
from tickflow.operators.trades import is_priced, deduplicate_trades
from tickflow.schemas import PRICE_COLUMNS

SECOND_BAR_SERIES = Series.of_seconds("symbol")


def partial_bar_aggs() -> list[Column]:
    """Return the aggregations that reduce trades to a partial bar. Timestamp ties are broken by uuid, then price."""
    tick = struct("trade_timestamp", "uuid", "price")
    return [
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.min(tick).alias("first_trade"),
        F.max(tick).alias("last_trade"),
    ]


def merge_bar_aggs() -> list[Column]:
    """Return the aggregations that merge several partial bars into one."""
    return [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    ]


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Replace the first and last trade with their prices, ``open`` and ``close``."""
    renamed = partial_bars.withColumnsRenamed(
        {"first_trade": "open", "last_trade": "close"}
    )
    return renamed.withColumns({"open": col("open.price"), "close": col("close.price")})


def _build_partial_bars(
    priced_trades: DataFrame, keys: Sequence[str], width_seconds: int, *aggs: Column
) -> DataFrame:
    if width_seconds < 1:
        raise ValueError("a bar is at least one second wide")
    # Group by time first: this is a sort-based aggregate, and the trade log is already nearly in time order.
    grouped = priced_trades.groupBy(
        floor_time("trade_timestamp", width_seconds).alias("bar_start"), *keys
    )
    bars = grouped.agg(*partial_bar_aggs(), *aggs)
    return bars.select(
        *keys, col("bar_start").alias("trade_timestamp"), *bars.columns[len(keys) + 1 :]
    )


def build_price_bars(
    trades: DataFrame, keys: Sequence[str] = ("symbol",), width_seconds: int = 1
) -> DataFrame:
    """Build an OHLC bar for every interval with a priced trade; ``trade_timestamp`` is the interval start.

    Empty intervals are not filled. Duplicate trades do not affect the prices, so deduplication is skipped.
    """
    return finalize_bars(
        _build_partial_bars(trades.where(is_priced()), keys, width_seconds)
    )


def build_partial_bars_with_counts(
    trades: DataFrame, width_seconds: int = 1
) -> DataFrame:
    """Build partial bars per symbol with a deduplicated ``trade_count``."""
    deduplicated = deduplicate_trades(
        trades.where(is_priced()), "symbol", "trade_timestamp", "price"
    )
    return _build_partial_bars(
        deduplicated, ["symbol"], width_seconds, count("*").alias("trade_count")
    )


def build_bars_with_counts(trades: DataFrame, width_seconds: int = 1) -> DataFrame:
    """Build OHLC bars per symbol with the number of distinct trades in each."""
    return finalize_bars(build_partial_bars_with_counts(trades, width_seconds))


def build_daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC day (``bar_date``)."""
    bars = build_price_bars(trades, width_seconds=DAY)
    return bars.select(
        "symbol", utc_date("trade_timestamp").alias("bar_date"), *PRICE_COLUMNS
    )


def roll_up_bars(
    trades: DataFrame, widths: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Build bars of several widths, with volume and VWAP, in a single pass over the trades.

    Every width must be a multiple of the smallest. Only finite, positive volumes are summed.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(f"every width must be a multiple of {min_width}")
    volume = positive_or_null("volume")
    base_bars = _build_partial_bars(
        deduplicate_trades(trades.where(is_priced())),
        ["symbol"],
        min_width,
        count("*").alias("trade_count"),
        F.sum(volume).alias("volume"),
        F.sum(volume * col("price")).alias("turnover"),
    )
    rollup_buckets = [
        struct(
            lit(width).alias("width_seconds"),
            floor_time("trade_timestamp", width).alias("bar_start"),
        )
        for width in sorted(set(widths))
    ]
    return finalize_bars(
        base_bars.select("*", inline(array(*rollup_buckets)))
        .groupBy("symbol", "width_seconds", "bar_start")
        .agg(
            *merge_bar_aggs(),
            F.sum("trade_count").alias("trade_count"),
            coalesce(F.sum("volume"), lit(0.0)).alias("volume"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
        )
    )
