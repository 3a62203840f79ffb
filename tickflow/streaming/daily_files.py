"""Streaming jobs that score incoming daily bar files and fine-tune the model on them."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.functions import metrics
from tickflow.functions.times import utc_date
from tickflow.jobs.trainer import arrival_samples
from tickflow.model.optimiser import FINE_TUNING, TrainingSettings
from tickflow.model.scoring import predict_column, score_bars
from tickflow.model.store import ModelStore
from tickflow.model.training import train
from tickflow.operators.scaling import standardise
from tickflow.schemas import DAILY_FILE_SCHEMA, to_ddl
from tickflow.session import cached, create_local_dataframe
from tickflow.sinks.batches import has_batch, quarantine, write_batch
from tickflow.sinks.text_files import (
    FILE_PREDICTIONS,
    write_file_predictions,
    write_scaled_export,
)
from tickflow.sources.daily_files import (
    FILE_SERIES,
    file_bars,
    parse_daily_files,
    rejected_daily_lines,
)
from tickflow.sources.files import read_files
from tickflow.streaming.running import BatchInfo, Run

_UPDATE_SCHEMA = "arrival_date date, update_no int, model_version bigint, sample_count bigint, mse_before double, mse_after double"
_VERSIONED_PREDICTION_FIELDS = {
    "file_name": "string",
    "arrival_date": "date",
    "model_version": "bigint",
    **FILE_PREDICTIONS,
}


def start_file_scorer(
    files: DataFrame,
    model_store: ModelStore,
    output_folder: str,
    quarantine_folder: str,
    run: Run,
    scaled_folder: str | None = None,
) -> StreamingQuery:
    """Scale, window and score each incoming file independently, and write its predictions under its file name.

    Each batch uses the latest saved model. If ``scaled_folder`` is set, the standardised bars are exported there.
    """

    def score_batch(batch_df: DataFrame, batch: BatchInfo) -> None:
        with cached(parse_daily_files(batch_df)) as parsed:
            quarantine(rejected_daily_lines(parsed), quarantine_folder, batch.name)
            write_file_predictions(
                score_bars(file_bars(parsed), FILE_SERIES, model_store.load()),
                output_folder,
            )
            if scaled_folder:
                write_scaled_export(
                    standardise(file_bars(parsed), FILE_SERIES), scaled_folder
                )

    return run.deliver(files, score_batch)


def _fine_tune_version(
    files: DataFrame, origin: str, store: ModelStore, settings: TrainingSettings
) -> tuple | None:
    """Fine-tune and save a model version tagged with ``origin``.

    Returns the version, the sample count and the loss before and after, or ``None`` if there are no samples to train
    on. If an interrupted run already saved the version, it is re-evaluated instead of retrained.
    """
    saved_model = store.newest(origin=origin)
    base_model = (
        store.newest(below=saved_model.version) if saved_model else store.load()
    )
    samples = arrival_samples(files, base_model)
    if saved_model:
        scored = samples.withColumns(
            {
                "y_before": predict_column(base_model),
                "y_after": predict_column(saved_model),
            }
        )
        losses = (metrics.mse(estimate=column) for column in ("y_before", "y_after"))
        return saved_model.version, *scored.agg(count("*"), *losses).first()
    result = train(samples, ["symbol"], base_model, settings)
    if not result.sample_count:
        return None
    return (
        store.save(result.model, origin=origin).version,
        result.sample_count,
        result.losses[0],
        min(result.losses),
    )


@dataclass(frozen=True)
class DailyFineTuner:
    """Fine-tunes the store's current model once for each UTC day on which files arrive.

    A day's files are staged in ``folder`` until the day is closed, either by a file from a later day or by
    :meth:`close_days`, so results do not depend on micro-batch boundaries. A late file for a closed day is assigned to
    the open day. A failed update stops the stream and saves nothing. ``folder`` also holds the update log and must
    have a single writer.
    """

    store: ModelStore
    folder: str
    settings: TrainingSettings = FINE_TUNING

    def start(
        self,
        files: DataFrame,
        run: Run,
        first: Callable[[DataFrame, str], None] | None = None,
    ) -> StreamingQuery:
        """Consume a stream of files. ``first`` is called before staging each day's rows, with them and a batch name."""
        arrival_date = utc_date("arrived_at")

        def stage_batch(batch_df: DataFrame, batch: BatchInfo) -> None:
            for day in sorted(
                row[0] for row in batch_df.select(arrival_date).distinct().collect()
            ):
                batch_name, day_df = f"{batch.name}-{day}", batch_df.where(
                    arrival_date == day
                )
                candidate_days = [
                    staged_day for staged_day in self._days() if staged_day >= day
                ]
                if any(
                    has_batch(
                        self.store.spark, self._day_folder(staged_day), batch_name
                    )
                    for staged_day in candidate_days
                ):
                    continue
                open_day = max(candidate_days, default=day)
                open_day += timedelta(days=self._is_closed(open_day))
                self.close_days(before=open_day)
                if first:
                    first(day_df, batch_name)
                write_batch(day_df, self._day_folder(open_day), batch_name)

        return run.deliver(files, stage_batch)

    def close_days(self, before: date = date.max) -> None:
        """Fine-tune on each open day and mark it closed, oldest first. Do not call this while the stream is running."""
        spark = self.store.spark
        for day in self._days():
            if day >= before or self._is_closed(day):
                continue
            staging_folder = self._day_folder(day)
            files = read_files(spark, staging_folder, DAILY_FILE_SCHEMA)
            origin = filesystem.qualify_path(spark, staging_folder)
            if update := _fine_tune_version(files, origin, self.store, self.settings):
                prior_update_count = (
                    self.updates().where(col("arrival_date") < day).count()
                )
                update_df = create_local_dataframe(
                    spark, [(day, prior_update_count + 1, *update)], _UPDATE_SCHEMA
                )
                write_batch(update_df, f"{self.folder}/updates", str(day))
            filesystem.create_file(spark, f"{staging_folder}/_closed")

    def updates(self) -> DataFrame:
        """Return the fine-tuning log, with one row per saved model version."""
        filesystem.make_folder(self.store.spark, f"{self.folder}/updates")
        return read_files(self.store.spark, f"{self.folder}/updates", _UPDATE_SCHEMA)

    def _days(self) -> list[date]:
        return list(
            map(
                date.fromisoformat,
                filesystem.list_child_names(self.store.spark, f"{self.folder}/days"),
            )
        )

    def _day_folder(self, day: date) -> str:
        return f"{self.folder}/days/{day}"

    def _is_closed(self, day: date) -> bool:
        return filesystem.exists(self.store.spark, f"{self._day_folder(day)}/_closed")


def start_scoring_and_tuning(
    files: DataFrame,
    tuner: DailyFineTuner,
    output_folder: str,
    quarantine_folder: str,
    run: Run,
) -> StreamingQuery:
    """Score each incoming file with the model fine-tuned on all earlier days, then stage it for fine-tuning.

    A model never scores a file it was trained on, and every prediction is stored with its model version.
    """
    filesystem.make_folder(files.sparkSession, output_folder)

    def score_day(day_df: DataFrame, batch_name: str) -> None:
        model = tuner.store.load()
        lineage_columns = {
            "arrival_date": utc_date("arrived_at"),
            "model_version": lit(model.version).cast("bigint"),
        }
        with cached(parse_daily_files(day_df)) as parsed:
            quarantine(rejected_daily_lines(parsed), quarantine_folder, batch_name)
            scored = score_bars(file_bars(parsed), FILE_SERIES, model).withColumns(
                lineage_columns
            )
            write_batch(
                scored.select(*_VERSIONED_PREDICTION_FIELDS), output_folder, batch_name
            )

    return tuner.start(files, run, first=score_day)


def read_versioned_predictions(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_files(spark, output_folder, to_ddl(_VERSIONED_PREDICTION_FIELDS))
