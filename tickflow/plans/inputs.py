"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.model.network import Model
from tickflow.model.store import ModelStore
from tickflow.operators.bars import build_price_bars
from tickflow.operators.daily import quote_bars
from tickflow.operators.trades import Symbols, collect_symbols_if_small, filter_symbols
from tickflow.sources.tables import read_table, table_path

# Default as-of date for reports, fixed so that results are reproducible.
REPORT_DATE = "2025-05-30"


def load_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_price_bars(read_table(spark, data_dir, "trades"))


def load_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_bars(read_table(spark, data_dir, "daily_quotes"))


def watchlist(spark: SparkSession, data_dir: str) -> Symbols:
    return collect_symbols_if_small(read_table(spark, data_dir, "watchlist"))


def load_watched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_symbols(
        read_table(spark, data_dir, "trades"), watchlist(spark, data_dir)
    )


def get_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, table_path(data_dir, "model_weights"))


def load_current_model(spark: SparkSession, data_dir: str) -> Model:
    return get_model_store(spark, data_dir).load()
