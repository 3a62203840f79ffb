"""Prediction storage keyed by symbol and run. Rewriting a symbol's run replaces only that run."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64

from tickflow import filesystem
from tickflow.functions.text import encode_partition_value
from tickflow.functions.times import utc_date
from tickflow.operators.trades import Symbols, collect_symbols_if_small, filter_symbols
from tickflow.schemas import RUN_KEYS, to_ddl
from tickflow.session import coalesce_small_files, create_local_dataframe
from tickflow.sinks import small_files

COLUMNS = {
    "symbol": "string",
    "run_id": "bigint",
    "trade_timestamp": "timestamp",
    "y_test": "double",
    "y_pred": "double",
    "bar_idx": "bigint",
    "prediction_id": "bigint",
    "inserted_at": "timestamp",
}
SCHEMA = to_ddl(COLUMNS)
FILE_FORMATS = ("parquet", "orc", "json")
_PARTITION_COLUMNS = ("symbol_key", "run_id")


def _add_missing_columns(predictions_df: DataFrame) -> DataFrame:
    """Add defaults for missing columns: an ID that is stable across retries, the write time and a null ``bar_idx``."""
    defaults = {
        "prediction_id": xxhash64(
            "symbol", col("run_id").cast("bigint"), "trade_timestamp"
        ),
        "inserted_at": current_timestamp(),
        "bar_idx": lit(None),
    }
    missing_columns = {
        name: value
        for name, value in defaults.items()
        if name not in predictions_df.columns
    }
    return predictions_df.withColumns(missing_columns).selectExpr(
        *(f"CAST({name} AS {data_type})" for name, data_type in COLUMNS.items())
    )


def _partition_by_run(predictions_df: DataFrame) -> DataFrame:
    keyed_df = _add_missing_columns(predictions_df).withColumns(
        {
            "symbol_key": encode_partition_value("symbol"),
            "day": utc_date("trade_timestamp"),
        }
    )
    # Rebalance each run by day; Spark splits a day further if it is still too large for one task.
    rebalanced_df = keyed_df.hint("rebalance", *_PARTITION_COLUMNS, "day").drop("day")
    return rebalanced_df.sortWithinPartitions(*_PARTITION_COLUMNS, "trade_timestamp")


@dataclass(frozen=True)
class FileStore:
    """A file-based prediction store partitioned by symbol and run."""

    folder: str
    format: str = "parquet"

    def write(self, predictions_df: DataFrame) -> None:
        spark = predictions_df.sparkSession

        def overwrite_from(staging_dir: str) -> None:
            self._overwrite(self._reader(spark, staging_dir).load(staging_dir))

        if self.format == "parquet" and (
            root := filesystem.resolve_local_path(spark, self.folder)
        ):
            small_files.write_partitions(
                _partition_by_run(predictions_df),
                _PARTITION_COLUMNS,
                root,
                small_files.write_parquet,
                overwrite_from,
            )
        else:
            self._overwrite(predictions_df)

    def _overwrite(self, predictions_df: DataFrame) -> None:
        writer = (
            _partition_by_run(predictions_df)
            .write.format(self.format)
            .partitionBy(*_PARTITION_COLUMNS)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self.folder)

    def _reader(self, spark: SparkSession, base_path: str) -> DataFrameReader:
        return (
            spark.read.format(self.format)
            .schema(f"{SCHEMA}, symbol_key string")
            .option("basePath", base_path)
        )

    def read(self, spark: SparkSession, symbols: Symbols = None) -> DataFrame:
        """Read the predictions for ``symbols``. Passing a list prunes other partitions before file listing."""
        symbols = collect_symbols_if_small(symbols)
        partition_dirs = {
            name
            for name in filesystem.list_child_names(spark, self.folder)
            if name.startswith("symbol_key=")
        }
        if isinstance(symbols, list):
            keys_df = create_local_dataframe(
                spark, list(zip(symbols)), "symbol string"
            ).select(encode_partition_value("symbol"))
            partition_dirs &= {f"symbol_key={key}" for (key,) in keys_df.collect()}
        if not partition_dirs:
            return create_local_dataframe(spark, [], SCHEMA)
        predictions_df = self._reader(spark, self.folder).load(
            [f"{self.folder}/{name}" for name in sorted(partition_dirs)]
        )
        return filter_symbols(coalesce_small_files(predictions_df), symbols).select(
            *COLUMNS
        )


@dataclass(frozen=True)
class ConnectorStore:
    """A prediction store backed by any Spark connector that can append and read, such as a document store connector.

    The store is append-only: every write is timestamped, and reads return the latest write for each symbol and run.
    If the connector has no commit protocol, a failed write is partially visible until it is retried.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, predictions_df: DataFrame) -> None:
        timestamped_df = _add_missing_columns(predictions_df).withColumn(
            "written_at", current_timestamp()
        )
        timestamped_df.write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, symbols: Symbols = None) -> DataFrame:
        reader = (
            spark.read.format(self.format)
            .schema(f"{SCHEMA}, written_at timestamp")
            .options(**self.options)
        )
        predictions_df = filter_symbols(
            reader.load(), collect_symbols_if_small(symbols)
        )
        latest_writes_df = predictions_df.groupBy(*RUN_KEYS).agg(
            F.max("written_at").alias("written_at")
        )
        # Deduplicate, because task retries write duplicate rows if the connector has no commit protocol.
        return (
            predictions_df.join(
                latest_writes_df, [*RUN_KEYS, "written_at"], "left_semi"
            )
            .select(*COLUMNS)
            .distinct()
        )


PredictionStore = FileStore | ConnectorStore


def open_store(
    location: str | None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> PredictionStore:
    """Return the store for ``format``. File formats require a ``location``; connectors use ``options``."""
    if format not in FILE_FORMATS:
        return ConnectorStore(format, options or {})
    if not location:
        raise ValueError(f"a {format} store needs a folder")
    return FileStore(location, format)
