"""Score snapshots and store the predictions. Each snapshot is one run, scaled using its own statistics."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickflow import filesystem
from tickflow.jobs import collector
from tickflow.model.network import Model
from tickflow.model.scoring import score_trades
from tickflow.model.store import ModelStore
from tickflow.operators.predictions import compute_score_metrics
from tickflow.operators.trades import Symbols, filter_symbols
from tickflow.session import materialise, create_local_dataframe
from tickflow.sinks.prediction_store import PredictionStore
from tickflow.sources import snapshots
from tickflow.sources.files import read_files
from tickflow.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

_CHUNK_ID_SCHEMA = "chunk_id bigint"
_RUN_ERRORS_SCHEMA = "symbol string, model_version bigint, window_count bigint, rmse double, mape double, run_id bigint"


@dataclass(frozen=True)
class ProcessedSnapshots:
    """State table that tracks the chunk IDs of processed snapshots."""

    spark: SparkSession
    folder: str

    def pending(self, candidates: Iterable[Snapshot]) -> list[Snapshot]:
        """Return the unprocessed snapshots, deduplicated by chunk ID."""
        by_chunk_id = {snapshot.chunk_id: snapshot for snapshot in candidates}
        filesystem.make_folder(self.spark, self.folder)
        chunk_ids_df = create_local_dataframe(
            self.spark, list(zip(by_chunk_id)), _CHUNK_ID_SCHEMA
        )
        pending_df = chunk_ids_df.join(
            read_files(self.spark, self.folder, _CHUNK_ID_SCHEMA),
            "chunk_id",
            "left_anti",
        )
        return sorted(by_chunk_id[row.chunk_id] for row in pending_df.collect())

    def add(self, processed: Iterable[Snapshot]) -> None:
        chunk_ids_df = create_local_dataframe(
            self.spark,
            [(snapshot.chunk_id,) for snapshot in processed],
            _CHUNK_ID_SCHEMA,
        )
        chunk_ids_df.coalesce(1).write.mode("append").parquet(self.folder)


def score_snapshots(trades: DataFrame, model: Model) -> DataFrame:
    """Score trades per snapshot and symbol, using ``chunk_id`` as the ``run_id``."""
    return score_trades(
        trades.withColumnRenamed("chunk_id", "run_id"), model, ("run_id", "symbol")
    )


def _overwrite_partitions(df: DataFrame, partition_col: str, folder: str) -> None:
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def scan_snapshots(
    spark: SparkSession,
    snapshot_folder: str,
    quarantine_folder: str,
    selected: list[Snapshot] | None = None,
) -> DataFrame:
    """Read typed trades, with their ``chunk_id``, from the selected snapshots (default: all finished snapshots).

    Malformed lines are quarantined in one partition per snapshot, so rereading a snapshot overwrites only its partition.
    """
    filesystem.require_non_overlapping(spark, snapshot_folder, quarantine_folder)
    parsed_df = materialise(
        snapshots.parse_snapshot_lines(
            snapshots.read_snapshot_lines(spark, snapshot_folder, selected)
        )
    )
    _overwrite_partitions(
        snapshots.get_rejected_snapshot_lines(parsed_df), "chunk_id", quarantine_folder
    )
    return snapshots.snapshot_trades(parsed_df)


@dataclass(frozen=True)
class Predictor:
    """Scores ``symbols`` once for each finished snapshot in a watched folder, using the latest saved model.

    ``state_folder`` holds the processed chunk IDs, error metrics and quarantined lines. A snapshot is marked as
    processed only after its run is stored, and only then moved to ``archive_folder``, if set. After a failure at
    any step, a retry at worst recomputes and overwrites the same run.
    """

    spark: SparkSession
    snapshot_folder: str
    symbols: Symbols
    models: ModelStore
    store: PredictionStore
    state_folder: str
    archive_folder: str | None = None

    @property
    def _processed(self) -> ProcessedSnapshots:
        return ProcessedSnapshots(self.spark, f"{self.state_folder}/processed")

    def score_new_snapshots(self) -> list[int]:
        """Score all unprocessed snapshots in a single query plan and return their chunk IDs."""
        finished = snapshots.list_finished_snapshots(self.spark, self.snapshot_folder)
        names = {
            name
            for name in filesystem.list_child_names(self.spark, self.snapshot_folder)
            if name[0] not in "_."
        }
        if unfinished := sorted(names - {snapshot.name for snapshot in finished}):
            logger.warning(
                "not finished snapshots, so left for later: %s", ", ".join(unfinished)
            )
        if pending := self._processed.pending(finished):
            model = self.models.load()
            trades = scan_snapshots(
                self.spark,
                self.snapshot_folder,
                f"{self.state_folder}/quarantine",
                pending,
            )
            predictions = materialise(
                score_snapshots(filter_symbols(trades, self.symbols), model)
            )
            self.store.write(predictions)
            metrics = compute_score_metrics(
                predictions, ["run_id", "symbol"]
            ).withColumn("model_version", expr(f"{model.version}L"))
            _overwrite_partitions(metrics, "run_id", f"{self.state_folder}/errors")
            self._processed.add(pending)
        if self.archive_folder:
            self._archive(finished)
        return [snapshot.chunk_id for snapshot in pending]

    def collect_and_score(
        self, log_folder: str, cycle_no: int | None = None
    ) -> list[int]:
        """Score any backlog from earlier cycles, then snapshot the trade log and score the new snapshot.

        If given, ``cycle_no`` is used as the snapshot's chunk ID and makes the cycle idempotent.
        """
        scored_ids = self.score_new_snapshots()
        if cycle_no is None or self._processed.pending([Snapshot(cycle_no, "")]):
            quarantine_folder = f"{self.state_folder}/log-quarantine"
            collector.add_snapshot(
                self.spark,
                log_folder,
                self.snapshot_folder,
                quarantine_folder,
                chunk_id=cycle_no,
            )
            scored_ids += self.score_new_snapshots()
        return scored_ids

    def errors(self) -> DataFrame:
        """Return ``model_version``, ``window_count``, RMSE and MAPE for each ``run_id`` and symbol."""
        filesystem.make_folder(self.spark, f"{self.state_folder}/errors")
        return self.spark.read.schema(_RUN_ERRORS_SCHEMA).parquet(
            f"{self.state_folder}/errors"
        )

    def _archive(self, processed: list[Snapshot]) -> None:
        """Move snapshots to the archive, prefixing each name with its chunk ID because writers may reuse names."""
        filesystem.require_non_overlapping(
            self.spark, self.snapshot_folder, self.archive_folder
        )
        filesystem.make_folder(self.spark, self.archive_folder)
        for chunk_id, name in processed:
            target = f"{self.archive_folder}/{chunk_id}-{name}"
            if not filesystem.exists(self.spark, target):
                filesystem.rename(self.spark, f"{self.snapshot_folder}/{name}", target)
