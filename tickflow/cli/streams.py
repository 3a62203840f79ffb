"""CLI commands that run streaming queries until they are stopped or have drained their input."""

from collections.abc import Callable
from functools import partial

from tickflow.jobs import trainer
from tickflow.model.optimiser import FINE_TUNING, TrainingSettings
from tickflow.model.store import ModelStore
from tickflow.operators.trades import filter_symbols
from tickflow.schemas import STORED_PREDICTION_SCHEMA
from tickflow.sinks.prediction_store import open_store
from tickflow.sinks.text_files import TRADES_PER_LOG_FILE
from tickflow.sources.daily_files import read_daily_files
from tickflow.sources.files import WATCH_OWN_OUTPUT, WatchOptions, read_files
from tickflow.sources.frames import read_frames
from tickflow.sources.topics import MARKET_TOPIC, KafkaTopic, TableTopic, Topic
from tickflow.sources.trade_log import LOG_SUFFIX, read_log_lines, read_trade_log
from tickflow.streaming import daily_files, monitors, trades
from tickflow.streaming.ingest import drain_feed, start_ingest, start_live_feed
from tickflow.streaming.live_scores import LiveScorer
from tickflow.streaming.producer import start_producer
from tickflow.streaming.running import Run, await_termination
from tickflow.streaming.snapshots import start_incremental_snapshot, start_rescoring

DEFAULT_TRIGGER_SECONDS = Run.every_seconds
SNAPSHOT_INTERVAL_SECONDS = 600
LATENESS_TOLERANCE_SECONDS = trades.ON_TIME_TOLERANCE_SECONDS


def _open_topic(name: str, brokers: str | None, topic_folder: str | None) -> Topic:
    if bool(brokers) == bool(topic_folder):
        raise SystemExit("give either --brokers or --topic-folder")
    return KafkaTopic(brokers, name) if brokers else TableTopic(topic_folder, name)


def _open_model_store(spark, path: str, training: str | None) -> ModelStore:
    """Open the model store at ``path``. If it is empty and ``training`` is set, train a model on those files first."""
    model_store = ModelStore(spark, path)
    if training:
        trainer.load_or_train(
            model_store, lambda: trainer.file_samples(read_daily_files(spark, training))
        )
    return model_store


def _make_missed_files_check(
    spark, source_path: str | None, checkpoint: str, suffix: str = LOG_SUFFIX
) -> Callable[[], None]:
    """Return a callback that checks that a stream reading another command's output has not missed any files."""
    if source_path is None:
        return lambda: None
    return partial(
        WATCH_OWN_OUTPUT.require_none_missed,
        spark,
        source_path,
        checkpoint,
        f"*{suffix}",
    )


def _write_and_monitor(df, output: str, run: Run, **checks) -> None:
    late_row_monitor = monitors.LateRowMonitor(df.sparkSession, f"{output}/_late")
    await_termination(run.append_to(df, output), on_progress=late_row_monitor, **checks)


def publish(
    spark,
    frames,
    quarantine,
    checkpoint,
    text=False,
    brokers=None,
    topic_folder=None,
    topic=MARKET_TOPIC,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Validate incoming feed frames and publish the accepted ones to the topic."""
    frames_df = read_frames(spark, frames, WatchOptions(), text)
    await_termination(
        start_producer(
            frames_df,
            _open_topic(topic, brokers, topic_folder),
            quarantine,
            Run(checkpoint, every, drain),
        )
    )


def ingest(
    spark,
    log,
    quarantine,
    checkpoint,
    brokers=None,
    topic_folder=None,
    topic=MARKET_TOPIC,
    trades_per_file=TRADES_PER_LOG_FILE,
    from_newest=False,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Decode the topic's records and append their trades to the log."""
    source_topic = _open_topic(topic, brokers, topic_folder)
    run = Run(checkpoint, every, drain)
    query = start_ingest(
        spark, source_topic, log, quarantine, run, trades_per_file, from_newest
    )
    await_termination(
        query,
        audit=_make_missed_files_check(spark, topic_folder, checkpoint, suffix=""),
    )


def live(
    spark,
    frames,
    log,
    quarantine,
    checkpoint,
    text=False,
    brokers=None,
    topic_folder=None,
    topic=MARKET_TOPIC,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Run publish and ingest together from the topic's latest offset. With --drain, also process its backlog."""
    frames_df = read_frames(spark, frames, WatchOptions(), text)
    target_topic = _open_topic(topic, brokers, topic_folder)
    check_missed_files = _make_missed_files_check(
        spark, topic_folder, f"{checkpoint}/ingest", suffix=""
    )
    if drain:
        drain_feed(frames_df, target_topic, log, quarantine, checkpoint)
        check_missed_files()
    else:
        await_termination(
            *start_live_feed(
                frames_df, target_topic, log, quarantine, Run(checkpoint, every)
            ),
            audit=check_missed_files,
        )


def dedup(spark, log, output, checkpoint, every=DEFAULT_TRIGGER_SECONDS, drain=False):
    """Deduplicate trades streamed from the log and append them to a Parquet table."""
    trades_df = read_trade_log(spark, log, WATCH_OWN_OUTPUT)
    run = Run(checkpoint, every, drain)
    await_termination(
        trades.start_dedup(trades_df, output, run),
        audit=_make_missed_files_check(spark, log, checkpoint),
    )


def bars(
    spark,
    log,
    output,
    quarantine,
    checkpoint,
    width=1,
    tolerance=LATENESS_TOLERANCE_SECONDS,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Append each bar once its window closes, and quarantine trades that arrive too late."""
    trades_df = read_trade_log(spark, log, WATCH_OWN_OUTPUT)
    run = Run(checkpoint, every, drain)
    queries = trades.start_bars(trades_df, output, quarantine, run, tolerance, width)
    await_termination(*queries, audit=_make_missed_files_check(spark, log, checkpoint))


def latest_prices(
    spark, log, output, checkpoint, every=DEFAULT_TRIGGER_SECONDS, drain=False
):
    """Maintain a table of the latest price per symbol."""
    trades_df = read_trade_log(spark, log, WATCH_OWN_OUTPUT)
    run = Run(checkpoint, every, drain)
    await_termination(
        trades.start_latest_prices(trades_df, output, run),
        audit=_make_missed_files_check(spark, log, checkpoint),
    )


def live_scores(
    spark,
    log,
    model,
    output,
    checkpoint,
    history=None,
    symbols=None,
    training=None,
    tolerance=LATENESS_TOLERANCE_SECONDS,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Score bars of on-time trades as they close, using the latest model and a scaler fitted on historical trades.

    All other trades are quarantined in OUTPUT/set_aside. A lower --tolerance reduces prediction latency.
    """
    scorer = LiveScorer(spark, _open_model_store(spark, model, training), output)
    if history:
        scorer.learn_history(filter_symbols(read_trade_log(spark, history), symbols))
    trades_df = read_trade_log(spark, log, WATCH_OWN_OUTPUT)
    run = Run(checkpoint, every, drain)
    scoring_query = scorer.start(
        trades_df.where(trades.is_on_time(tolerance)),
        run,
        trades.max_out_of_order_seconds(tolerance),
    )
    quarantine_query = trades.set_aside(
        trades_df, f"{output}/set_aside", run, tolerance
    )
    await_termination(
        scoring_query,
        quarantine_query,
        audit=_make_missed_files_check(spark, log, checkpoint),
    )


def merge_snapshot(
    spark,
    log,
    output,
    quarantine,
    checkpoint,
    every=SNAPSHOT_INTERVAL_SECONDS,
    drain=False,
):
    """Incrementally maintain a deduplicated table of the log's trades, reading only new files."""
    lines_df = read_log_lines(spark, log, WATCH_OWN_OUTPUT)
    run = Run(checkpoint, every, drain)
    await_termination(
        start_incremental_snapshot(lines_df, output, quarantine, run),
        audit=_make_missed_files_check(spark, log, checkpoint),
    )


def rescore(
    spark,
    snapshots,
    model,
    store,
    output,
    checkpoint,
    symbols=None,
    training=None,
    every=SNAPSHOT_INTERVAL_SECONDS,
    drain=False,
):
    """Score each numbered snapshot, store the run's predictions and maintain a chart table averaged across all runs."""
    model_store = _open_model_store(spark, model, training)
    run = Run(checkpoint, every, drain)
    await_termination(
        start_rescoring(snapshots, symbols, model_store, open_store(store), output, run)
    )


def score_files(
    spark,
    input,
    model,
    output,
    quarantine,
    checkpoint,
    scaled=None,
    archive=None,
    training=None,
    every=1,
    drain=False,
):
    """Score each daily bar CSV file that arrives in the input directory, using the latest model."""
    files_df = read_daily_files(spark, input, WatchOptions(archive=archive))
    model_store = _open_model_store(spark, model, training)
    await_termination(
        daily_files.start_file_scorer(
            files_df,
            model_store,
            output,
            quarantine,
            Run(checkpoint, every, drain),
            scaled,
        )
    )


def keep_tuning(
    spark,
    input,
    model,
    state,
    checkpoint,
    output=None,
    training=None,
    passes=FINE_TUNING.passes,
    batch_size=FINE_TUNING.batch_size,
    min_gain=FINE_TUNING.min_gain,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
    close_day=False,
):
    """Fine-tune the current model on the daily bar files that arrive each day, and log each update.

    With --output, each file is scored before it is used for training, using the model trained on all earlier days.
    """
    settings = TrainingSettings(passes, batch_size, min_gain=min_gain)
    tuner = daily_files.DailyFineTuner(
        _open_model_store(spark, model, training), state, settings
    )
    files_df = read_daily_files(spark, input, WatchOptions())
    run = Run(checkpoint, every, drain)
    if output:
        await_termination(
            daily_files.start_scoring_and_tuning(
                files_df, tuner, output, f"{state}/quarantine", run
            )
        )
    else:
        await_termination(tuner.start(files_df, run))
    if close_day:
        tuner.close_days()


def watch_errors(
    spark,
    predictions,
    output,
    checkpoint,
    disorder=monitors.WATERMARK_DELAY_SECONDS,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Append prediction error metrics and alerts per symbol and sliding window."""
    predictions_df = read_files(
        spark, predictions, STORED_PREDICTION_SCHEMA, watch=WATCH_OWN_OUTPUT
    )
    alerts_df = monitors.compute_error_alerts(predictions_df, disorder_seconds=disorder)
    _write_and_monitor(
        alerts_df,
        output,
        Run(checkpoint, every, drain),
        audit=_make_missed_files_check(spark, predictions, checkpoint, suffix=""),
    )


def watch_feed(
    spark,
    frames,
    output,
    checkpoint,
    disorder=monitors.WATERMARK_DELAY_SECONDS,
    every=DEFAULT_TRIGGER_SECONDS,
    drain=False,
):
    """Append session windows for each feed connection. Gaps between sessions indicate outages."""
    frames_df = read_frames(spark, frames, WatchOptions())
    _write_and_monitor(
        monitors.sessionize_feed(frames_df, disorder_seconds=disorder),
        output,
        Run(checkpoint, every, drain),
    )


COMMANDS = (
    publish,
    ingest,
    live,
    dedup,
    bars,
    latest_prices,
    live_scores,
    merge_snapshot,
    rescore,
    score_files,
    keep_tuning,
    watch_errors,
    watch_feed,
)
