"""Streaming jobs over typed trades: deduplication, finalized bars, latest prices and per-batch totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod, window
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.numbers import is_finite
from tickflow.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from tickflow.operators.bars import finalize_bars, partial_bar_aggs
from tickflow.operators.trades import is_priced, latest_trades
from tickflow.schemas import TRADE_SCHEMA
from tickflow.sinks.batches import write_batch
from tickflow.sinks.merged_table import MergedTable
from tickflow.sources.files import read_files
from tickflow.streaming.copies import DEDUP_WATERMARK_DELAY, distinct_trades
from tickflow.streaming.running import BatchInfo, BatchAction, Run

ON_TIME_TOLERANCE_SECONDS = 10 * MINUTE
PRICE_BUCKETS = 8

_TOTALS_SCHEMA = "symbol string, row_count bigint, priced_count bigint, first_ingest timestamp, last_ingest timestamp"


def start_dedup(
    trades: DataFrame,
    output_path: str,
    run: Run,
    watermark_delay: str = DEDUP_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append deduplicated trades. Input must be in ingest order to within ``watermark_delay``; trade time order is irrelevant."""
    return run.append_to(distinct_trades(trades, memory=watermark_delay), output_path)


def is_on_time(tolerance_seconds: int = ON_TIME_TOLERANCE_SECONDS) -> Column:
    """Return whether a trade is priced and its trade time is within the tolerance of its ingest time. Never null."""
    abs_lag_micros = F.abs(micros_between("trade_timestamp", "ingest_timestamp"))
    return coalesce(
        is_priced() & (abs_lag_micros <= tolerance_seconds * MICROS_PER_SECOND),
        lit(False),
    )


def max_out_of_order_seconds(tolerance_seconds: int = ON_TIME_TOLERANCE_SECONDS) -> int:
    """Return a bound on how far out of order on-time trades can be. The worst case is a future-dated trade followed by a late one."""
    return 2 * tolerance_seconds + 1


def build_streaming_bars(
    watermarked_trades: DataFrame, *extra_aggs: Column, width_seconds: int = 1
) -> DataFrame:
    """Aggregate a stream of priced trades into bars. Each bar is emitted and evicted from state once the watermark passes it."""
    bar_window = window("trade_timestamp", f"{width_seconds} seconds")
    bars = watermarked_trades.groupBy(bar_window, "symbol").agg(
        *partial_bar_aggs(), *extra_aggs
    )
    return finalize_bars(
        bars.select(
            "symbol", col("window.start").alias("trade_timestamp"), *bars.columns[2:]
        )
    )


def start_bars(
    trades: DataFrame,
    bars_path: str,
    side_output_path: str,
    run: Run,
    tolerance_seconds: int = ON_TIME_TOLERANCE_SECONDS,
    width_seconds: int = 1,
) -> list[StreamingQuery]:
    """Append each bar once and route trades that are not on time to a side output. Input must be in ingest order.

    Lateness is determined by each trade's own trade and ingest timestamps rather than by the watermark,
    so batch boundaries cannot change a bar.
    """
    on_time_trades = trades.where(is_on_time(tolerance_seconds))
    deduped_trades = distinct_trades(
        on_time_trades,
        "trade_timestamp",
        f"{max_out_of_order_seconds(tolerance_seconds)} seconds",
    )
    bars = build_streaming_bars(
        deduped_trades, count("*").alias("trade_count"), width_seconds=width_seconds
    )
    return [
        run.branch("bars").append_to(bars, bars_path),
        set_aside(trades, side_output_path, run, tolerance_seconds),
    ]


def set_aside(
    trades: DataFrame,
    output_path: str,
    run: Run,
    tolerance_seconds: int = ON_TIME_TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append trades that are not on time to a side output, alongside a job in the same ``run`` that filters them out."""
    return run.branch("set_aside").append_to(
        trades.where(~is_on_time(tolerance_seconds)), output_path
    )


def _symbol_bucket() -> Column:
    return pmod(F.hash("symbol"), lit(PRICE_BUCKETS))


def get_latest_price_table(table_path: str) -> MergedTable:
    """Return the table that holds the latest trade for each symbol."""
    return MergedTable(
        table_path, TRADE_SCHEMA, ("symbol",), _symbol_bucket, latest_trades
    )


def start_latest_prices(trades: DataFrame, table_path: str, run: Run) -> StreamingQuery:
    """Upsert every batch into the table of latest prices. A late trade never replaces a newer one."""
    table = get_latest_price_table(table_path)
    return run.deliver(
        trades,
        lambda batch_df, batch: table.upsert(latest_trades(batch_df), batch.name),
    )


def make_totals_writer(output_path: str) -> BatchAction:
    """Return a callback for :meth:`Run.deliver` that writes each batch's totals per symbol."""

    def write_totals(trades: DataFrame, batch: BatchInfo) -> None:
        totals = trades.groupBy("symbol").agg(
            count("*").alias("row_count"),
            count_if(is_finite("price")).alias("priced_count"),
            F.min("ingest_timestamp").alias("first_ingest"),
            F.max("ingest_timestamp").alias("last_ingest"),
        )
        write_batch(totals, output_path, batch.name)

    return write_totals


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the stored totals of all batches and aggregate them by symbol."""
    return (
        read_files(spark, totals_path, _TOTALS_SCHEMA)
        .groupBy("symbol")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("priced_count").alias("priced_count"),
            F.min("first_ingest").alias("first_ingest"),
            F.max("last_ingest").alias("last_ingest"),
        )
    )
