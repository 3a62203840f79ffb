"""Compact the prediction store by rolling up old runs into one summary row per symbol and second.

A rollup writes a manifest of its runs, merges them into the summary table, archives their files and writes a done
marker. Each step is idempotent, so the next rollup completes an interrupted one. Assumes a single writer.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from tickflow import filesystem
from tickflow.functions.numbers import is_finite
from tickflow.functions.text import encode_partition_value
from tickflow.functions.times import TimestampLike, timestamp_literal
from tickflow.jobs.loads import trade_day
from tickflow.operators.chart import POINT_KEYS, VALUE_COLUMNS
from tickflow.operators.trades import Symbols, filter_symbols
from tickflow.schemas import RUN_KEYS, to_ddl
from tickflow.session import cached
from tickflow.sinks.batches import has_batch, write_batch
from tickflow.sinks.merged_table import MergedTable
from tickflow.sinks.prediction_store import FileStore, PredictionStore
from tickflow.sources.files import read_files

_TOTAL_COLUMN_TYPES = {
    "folded_count": "bigint",
    "y_test_count": "bigint",
    "y_test_sum": "double",
    "y_pred_count": "bigint",
    "y_pred_sum": "double",
}


def _to_partial_aggregates(predictions: DataFrame, count_col: str) -> DataFrame:
    """Convert each prediction to a single-row partial aggregate of counts and sums."""
    totals = [lit(1).cast("bigint").alias(count_col)]
    for name in VALUE_COLUMNS:
        value = when(is_finite(name), col(name))
        totals += [
            value.isNotNull().cast("bigint").alias(f"{name}_count"),
            value.alias(f"{name}_sum"),
        ]
    return predictions.select(*POINT_KEYS, *totals)


def _merge_partial_aggregates(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*POINT_KEYS).agg(
        *(F.sum(name).alias(name) for name in totals.drop(*POINT_KEYS).columns)
    )


def _summary_table(store: FileStore) -> MergedTable:
    schema = f"symbol string, trade_timestamp timestamp, {to_ddl(_TOTAL_COLUMN_TYPES)}"
    return MergedTable(
        f"{store.folder}/_summaries",
        schema,
        POINT_KEYS,
        trade_day,
        _merge_partial_aggregates,
    )


def _get_pending_rollups(spark: SparkSession, store: FileStore) -> dict[str, DataFrame]:
    """Return the run keys of each rollup that has a manifest but no done marker, keyed by rollup ID."""
    manifest_folder = f"{store.folder}/_folds"
    return {
        rollup_id: read_files(
            spark,
            f"{manifest_folder}/batch={rollup_id}",
            "symbol string, run_id bigint",
        )
        for rollup_id in (
            entry.removeprefix("batch=")
            for entry in filesystem.list_child_names(spark, manifest_folder)
        )
        if has_batch(spark, manifest_folder, rollup_id)
        and not filesystem.exists(spark, f"{manifest_folder}/batch={rollup_id}/_done")
    }


def _complete_rollups(
    spark: SparkSession,
    store: FileStore,
    archive_folder: str,
    stored_df: DataFrame | None = None,
) -> None:
    """Complete all pending rollups. Pass ``stored_df`` to reuse rows already read from the store."""
    for rollup_id, runs in _get_pending_rollups(spark, store).items():
        predictions = (store.read(spark) if stored_df is None else stored_df).join(
            runs, list(RUN_KEYS), "left_semi"
        )
        _summary_table(store).upsert(
            _to_partial_aggregates(predictions, "folded_count"), rollup_id
        )
        store_path, archive_path = (
            filesystem.qualify_path(spark, folder)
            for folder in (store.folder, f"{archive_folder}/{rollup_id}")
        )
        filesystem.make_folder(spark, archive_path)
        for symbol_key, run_id in runs.select(
            encode_partition_value("symbol"), "run_id"
        ).toLocalIterator():
            if filesystem.exists(
                spark,
                run_path := f"{store_path}/symbol_key={symbol_key}/run_id={run_id}",
            ):
                filesystem.rename(
                    spark, run_path, f"{archive_path}/run-{run_id}-{symbol_key}"
                )
        filesystem.create_file(spark, f"{store.folder}/_folds/batch={rollup_id}/_done")


def roll_up_old_runs(
    spark: SparkSession, store: FileStore, cutoff: TimestampLike, archive_folder: str
) -> None:
    """Roll up each symbol's runs whose rows were all inserted before ``cutoff``. Chart results are unchanged.

    The runs' files are moved to ``archive_folder`` and are not read again.
    """
    filesystem.require_non_overlapping(spark, store.folder, archive_folder)
    _complete_rollups(spark, store, archive_folder)
    with cached(
        store.read(spark).select(
            *RUN_KEYS, "trade_timestamp", "inserted_at", *VALUE_COLUMNS
        )
    ) as stored_df:
        runs = stored_df.groupBy(*RUN_KEYS).agg(
            F.max("inserted_at").alias("last_inserted")
        )
        old_runs = runs.where(col("last_inserted") < timestamp_literal(cutoff)).select(
            *RUN_KEYS
        )
        write_batch(old_runs, f"{store.folder}/_folds", uuid.uuid4().hex)
        _complete_rollups(spark, store, archive_folder, stored_df)


def read_chart_points(
    spark: SparkSession, store: PredictionStore, symbols: Symbols = None
) -> DataFrame:
    """Return ``folded_count``, ``kept_count`` and means of finite values per symbol and second, including rollups."""
    retained_df = store.read(spark, symbols)
    rollup_df = _to_partial_aggregates(retained_df, "folded_count").limit(0)
    if isinstance(store, FileStore):
        rollup_df = filter_symbols(_summary_table(store).read(spark), symbols)
        for rollup_id, runs in _get_pending_rollups(spark, store).items():
            if _summary_table(store).is_applied(spark, rollup_id):
                retained_df = retained_df.join(runs, list(RUN_KEYS), "left_anti")
    totals = _merge_partial_aggregates(
        _to_partial_aggregates(retained_df, "kept_count").unionByName(
            rollup_df, allowMissingColumns=True
        )
    )
    means = (
        try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in VALUE_COLUMNS
    )
    return totals.select(*POINT_KEYS, "folded_count", "kept_count", *means).fillna(
        0, ["folded_count", "kept_count"]
    )
