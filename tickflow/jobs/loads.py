"""Incremental loads that keep tables up to date without reprocessing the full history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tickflow.functions.times import timestamp_literal, utc_date
from tickflow.operators.bars import (
    merge_bar_aggs,
    build_partial_bars_with_counts,
    finalize_bars,
)
from tickflow.operators.chart import POINT_KEYS
from tickflow.operators.predictions import RUN_POINT_KEYS, is_usable, newest_predictions
from tickflow.schemas import RUN_KEYS, STORED_PREDICTION_SCHEMA
from tickflow.session import cached, materialise
from tickflow.sinks.batches import quarantine
from tickflow.sinks.merged_table import MergedTable
from tickflow.sinks.prediction_store import PredictionStore

_TICK_TYPE = "struct<trade_timestamp: timestamp, uuid: string, price: double>"
_STORED_BAR_SCHEMA = (
    f"symbol string, trade_timestamp timestamp, low double, high double, first_trade {_TICK_TYPE}, last_trade {_TICK_TYPE}, "
    "trade_count bigint, load_count int, last_load_date date"
)


def trade_day() -> Column:
    return utc_date("trade_timestamp")


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("trade_timestamp", "symbol").agg(
        *merge_bar_aggs(),
        F.sum("trade_count").alias("trade_count"),
        F.sum("load_count").cast("int").alias("load_count"),
        F.max("last_load_date").alias("last_load_date"),
    )


def bar_table(folder: str) -> MergedTable:
    """Return the table of one-second bars, partitioned by trade day.

    Each bar stores its first and last trade so that late-arriving trades can be merged in.
    """
    return MergedTable(folder, _STORED_BAR_SCHEMA, POINT_KEYS, trade_day, _merge_bars)


def get_ingest_dates(trades: DataFrame) -> list[date]:
    """Return the distinct UTC ingest dates of ``trades`` in ascending order."""
    return sorted(
        row[0]
        for row in trades.select(utc_date("ingest_timestamp")).distinct().collect()
    )


def load_bars(trades: DataFrame, ingest_date: date, folder: str) -> None:
    """Merge the trades ingested on a completed UTC day into the bar table. Each day is applied only once."""
    ingest_ts = col("ingest_timestamp")
    daily_trades = trades.where(
        (ingest_ts >= timestamp_literal(ingest_date))
        & (ingest_ts < timestamp_literal(ingest_date + timedelta(days=1)))
    )
    bars = build_partial_bars_with_counts(daily_trades).withColumns(
        {"load_count": lit(1), "last_load_date": lit(ingest_date)}
    )
    bar_table(folder).upsert(bars, ingest_date.isoformat())


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return finalize_bars(bar_table(folder).read(spark))


def latest_prediction_table(folder: str) -> MergedTable:
    """Return the table of the latest valid prediction per symbol and second, partitioned by trade day."""
    return MergedTable(
        folder, STORED_PREDICTION_SCHEMA, POINT_KEYS, trade_day, newest_predictions
    )


def load_latest_predictions(predictions: DataFrame, load_id: str, folder: str) -> None:
    """Upsert a batch of predictions. Runs may arrive out of order. Invalid rows are written to ``folder/quarantine``."""
    latest_prediction_table(folder).upsert(
        newest_predictions(predictions.where(is_usable())), load_id
    )
    quarantine(predictions.where(~is_usable()), f"{folder}/quarantine", load_id)


def deduplicate_retried_runs(spark: SparkSession, store: PredictionStore) -> None:
    """Rewrite each symbol's runs that contain duplicate timestamps, keeping the row with the highest ``prediction_id``."""
    with cached(store.read(spark)) as stored_df:
        retried_runs = (
            stored_df.groupBy(*RUN_POINT_KEYS)
            .count()
            .where(col("count") > 1)
            .select(*RUN_KEYS)
            .distinct()
        )
        other_cols = [
            name
            for name in stored_df.columns
            if name not in (*RUN_POINT_KEYS, "prediction_id")
        ]
        # Materialise the result so it does not depend on the files that the write overwrites.
        deduplicated_df = materialise(
            stored_df.join(retried_runs, list(RUN_KEYS), "left_semi")
            .groupBy(*RUN_POINT_KEYS)
            .agg(F.max(struct("prediction_id", *other_cols)).alias("kept"))
            .select(*RUN_POINT_KEYS, "kept.*")
        )
    store.write(deduplicated_df)
