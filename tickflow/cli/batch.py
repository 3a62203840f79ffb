"""CLI commands that run batch jobs, either once or in a polling loop."""

import importlib
import itertools
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickflow import filesystem
from tickflow.jobs import collector, dashboard, folding, loads, predictor, trainer
from tickflow.jobs.backfill import backfill_chart
from tickflow.model.optimiser import FINE_TUNING, TRAINING, TrainingSettings
from tickflow.model.scoring import score_trades
from tickflow.model.store import ModelStore
from tickflow.operators.bars import build_daily_bars
from tickflow.operators.chart import CHART_START
from tickflow.operators.daily import closing_prices
from tickflow.operators.trades import filter_symbols
from tickflow.schemas import DAILY_QUOTE_SCHEMA
from tickflow.sinks.prediction_store import open_store
from tickflow.sinks.text_files import write_daily_export, write_prediction_export
from tickflow.sources.daily_files import read_daily_files
from tickflow.sources.frames import read_frames
from tickflow.sources.trade_log import read_log_day, read_trade_log

POLL_INTERVAL_SECONDS = 600


def _poll_cycles(pause: float, cycles: int | None) -> Iterator[int]:
    for cycle in itertools.islice(itertools.count(), cycles):
        if cycle:
            time.sleep(pause)
        yield cycle


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write ``df`` to a new Parquet directory if ``output`` is set; otherwise print its first rows."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def collect(
    spark,
    log,
    snapshot,
    quarantine,
    file_count=None,
    numbered=False,
    pause=POLL_INTERVAL_SECONDS,
    cycles=None,
):
    """Maintain a deduplicated CSV snapshot of the trade log."""
    write_snapshot = collector.add_snapshot if numbered else collector.refresh_snapshot
    for _ in _poll_cycles(pause, cycles):
        write_snapshot(spark, log, snapshot, quarantine, file_count)


def compact(spark, log, output, file_count=None):
    """Compact many small JSON log files into a few large files in the output directory."""
    collector.compact_log(spark, log, output, file_count)


def _print_error_metrics(job: predictor.Predictor, run_ids: list[int]) -> None:
    print("scored snapshots:", run_ids)
    metrics_df = job.errors()
    metrics_df.where(metrics_df.run_id.isin(run_ids)).orderBy("run_id", "symbol").show(
        truncate=False
    )


def predict(
    spark,
    snapshots,
    model,
    state,
    symbols=None,
    store=None,
    store_format="parquet",
    store_option=None,
    archive=None,
    log=None,
    pause=POLL_INTERVAL_SECONDS,
    cycles=None,
):
    """Score each new snapshot with the latest model, and store its predictions and error metrics.

    With --log, each cycle first adds a snapshot of that trade log, so no separate collector is needed.
    """
    prediction_store = open_store(store, store_format, dict(store_option or []))
    job = predictor.Predictor(
        spark,
        snapshots,
        symbols,
        ModelStore(spark, model),
        prediction_store,
        state,
        archive,
    )
    for _ in _poll_cycles(pause, cycles):
        _print_error_metrics(
            job, job.collect_and_score(log) if log else job.score_new_snapshots()
        )


def chart(
    spark,
    symbols=None,
    store=None,
    store_format="parquet",
    store_option=None,
    start=CHART_START,
    end=None,
    output=None,
):
    """Report actual and predicted values per second, averaged across runs."""
    prediction_store = open_store(store, store_format, dict(store_option or []))
    _write_or_show(
        dashboard.prediction_chart(spark, prediction_store, symbols, start, end), output
    )


def fold(spark, store, before, archive):
    """Roll up runs inserted before a cutoff into one aggregate per symbol and second, leaving the chart unchanged."""
    folding.roll_up_old_runs(spark, open_store(store), before, archive)


def history(spark, quotes, symbols=None, start=CHART_START, end=None, output=None):
    """Report daily closing prices for a date range."""
    quotes_df = spark.read.schema(DAILY_QUOTE_SCHEMA).parquet(quotes)
    _write_or_show(
        closing_prices(quotes_df, start, end or dashboard.utc_today(), symbols), output
    )


def backfill(
    spark,
    frames,
    model,
    work,
    text=False,
    symbols=None,
    start=CHART_START,
    end=None,
    output=None,
):
    """Backfill the chart series by running captured frames through the full pipeline."""
    frames_df = read_frames(spark, frames, text=text)
    _write_or_show(
        backfill_chart(
            frames_df, symbols, ModelStore(spark, model).load(), work, start, end
        ),
        output,
    )


def export_predictions(spark, log, model, output, symbols=None):
    """Score the full trade log and write each symbol's predictions as CSV."""
    filesystem.require_non_overlapping(spark, log, model, output)
    trades_df = filter_symbols(read_trade_log(spark, log), symbols)
    write_prediction_export(
        score_trades(trades_df, ModelStore(spark, model).load()), output
    )


def export_daily(spark, log, output, symbols=None):
    """Write each symbol's daily bars as a CSV file that training and the file scorer can read."""
    filesystem.require_non_overlapping(spark, log, output)
    write_daily_export(
        build_daily_bars(filter_symbols(read_trade_log(spark, log), symbols)), output
    )


def load_bars(spark, log, day, output):
    """Merge the trades of one ingest day into a table of one-second bars."""
    loads.load_bars(read_log_day(spark, log, day), day, output)


def train(
    spark,
    input,
    model,
    passes=TRAINING.passes,
    batch_size=TRAINING.batch_size,
    min_gain=TRAINING.min_gain,
    progress=None,
    if_missing=False,
):
    """Train a new model on daily bar files, save it and print its holdout error metrics."""
    model_store = ModelStore(spark, model)
    files_df = read_daily_files(spark, input)
    settings = TrainingSettings(passes, batch_size, min_gain=min_gain)
    if if_missing:
        current_model, action = trainer.load_or_train(
            model_store, lambda: trainer.file_samples(files_df), settings, progress
        )
        print(action, "version", current_model.version)
    else:
        trainer.evaluate_on_files(files_df, model_store, settings, progress).groupBy(
            "rmse", "mape"
        ).count().show()


def fine_tune(
    spark,
    input,
    model,
    passes=FINE_TUNING.passes,
    batch_size=FINE_TUNING.batch_size,
    min_gain=TRAINING.min_gain,
    progress=None,
    full_batch=False,
    output=None,
):
    """Fine-tune the current model on daily bar files and save a new version."""
    model_store = ModelStore(spark, model)
    files_df = read_daily_files(spark, input)
    if full_batch:
        result_df = trainer.fine_tune_full_batch(
            files_df, model_store.load(), model_store, passes, progress
        )
    else:
        settings = TrainingSettings(passes, batch_size, min_gain=min_gain)
        result_df = trainer.fine_tune(
            files_df, model_store.load(), model_store, settings, progress
        )
    _write_or_show(result_df, output)


def query(spark, name, data, output=None):
    """Run a predefined query on a directory of Parquet tables."""
    module_name, _, function_name = name.partition(".")
    _write_or_show(
        getattr(
            importlib.import_module(f"tickflow.plans.{module_name}"), function_name
        )(spark, data),
        output,
    )


COMMANDS = (
    collect,
    compact,
    predict,
    chart,
    fold,
    history,
    backfill,
    export_predictions,
    export_daily,
    load_bars,
    train,
    fine_tune,
    query,
)
