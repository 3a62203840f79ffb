"""Live scoring of bars as they close, using a persisted scaler and sliding windows that span micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tickflow import filesystem
from tickflow.model.network import Model
from tickflow.model.scoring import score_samples
from tickflow.model.store import ModelStore
from tickflow.operators.bars import SECOND_BAR_SERIES, build_price_bars
from tickflow.operators.samples import build_sliding_windows
from tickflow.operators.scaling import apply_scaler, fit_scaler
from tickflow.operators.trades import is_priced, filter_symbols
from tickflow.schemas import PRICE_COLUMNS
from tickflow.session import cached
from tickflow.sinks.batches import write_batch
from tickflow.sources.files import read_files
from tickflow.streaming.running import BatchInfo, Run
from tickflow.streaming.trades import build_streaming_bars

_BAR_SCHEMA = "symbol string, trade_timestamp timestamp, " + ", ".join(
    f"{name} double" for name in PRICE_COLUMNS
)
_SCALER_SCHEMA = "symbol string, " + ", ".join(
    f"{name}_mean double, {name}_scale double" for name in PRICE_COLUMNS
)
_PREDICTION_SCHEMA = (
    "symbol string, trade_timestamp timestamp, y_test double, y_pred double"
)


@dataclass(frozen=True)
class LiveScorer:
    """Scores a trade stream, storing its scaler, latest historical bars and predictions in ``folder``.

    Open bars are kept in the state store. The few lookback bars per symbol that upcoming windows need are stored in a
    table in the checkpoint folder rather than as per-symbol state, so a burst in one symbol is windowed and scored
    across the cluster like any other batch.

    Each batch is scored with the latest saved model. A model with a longer window starts producing predictions once
    enough bars have accumulated.
    """

    spark: SparkSession
    models: ModelStore
    folder: str

    def learn_history(self, trades: DataFrame) -> None:
        """Fit the scaler on historical ``trades`` and save their latest bars. Only their symbols will be scored."""
        with cached(build_price_bars(trades)) as bars:
            fit_scaler(bars).write.mode("overwrite").parquet(f"{self.folder}/scaler")
            self._remember(bars, self.models.load(), f"{self.folder}/history")
        filesystem.make_folder(self.spark, f"{self.folder}/predictions")

    def start(
        self, trades: DataFrame, run: Run, watermark_delay_seconds: int = 0
    ) -> StreamingQuery:
        """Score a stream of trades newer than the history and at most ``watermark_delay_seconds`` out of order."""
        # Set the watermark before filtering so every symbol advances it and an idle symbol's last bar still closes.
        watermarked = trades.where(is_priced()).withWatermark(
            "trade_timestamp", f"{watermark_delay_seconds} seconds"
        )
        bars = build_streaming_bars(filter_symbols(watermarked, self._scaler()))
        return run.deliver(
            bars,
            lambda batch_df, batch: self._score_batch(
                batch_df, batch, f"{run.checkpoint}/bars"
            ),
        )

    def predictions(self) -> DataFrame:
        return read_files(self.spark, f"{self.folder}/predictions", _PREDICTION_SCHEMA)

    def _scaler(self) -> DataFrame:
        return read_files(self.spark, f"{self.folder}/scaler", _SCALER_SCHEMA)

    def _remember(self, bars: DataFrame, model: Model, path: str) -> None:
        # Spark applies the rank limit in each partition before the shuffle, so a high-volume symbol causes no skew.
        recency_rank = row_number().over(
            Window.partitionBy("symbol").orderBy(desc("trade_timestamp"))
        )
        recent_bars = bars.withColumn("age", recency_rank).where(
            col("age") < model.window_length
        )
        recent_bars.select("symbol", "trade_timestamp", *PRICE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(path)

    def _score_batch(
        self, closed_bars: DataFrame, batch: BatchInfo, state_folder: str
    ) -> None:
        # AQE is disabled in a stateful query's session, so write the bars out and read them back in the main session.
        closed_bars.write.mode("overwrite").parquet(f"{state_folder}/closed")
        new_bars = read_files(self.spark, f"{state_folder}/closed", _BAR_SCHEMA)
        # Alternate between two folders so that a retried batch can still read the previous batch's bars.
        previous_path = (
            f"{state_folder}/recent-{(batch.number - 1) % 2}"
            if batch.number
            else f"{self.folder}/history"
        )
        recent_bars = read_files(self.spark, previous_path, _BAR_SCHEMA)
        bars = recent_bars.withColumn("is_new", lit(False)).unionByName(
            new_bars.withColumn("is_new", lit(True))
        )
        model = self.models.load()
        if not new_bars.isEmpty():
            write_batch(
                self._score_new(bars, model), f"{self.folder}/predictions", batch.name
            )
        self._remember(bars, model, f"{state_folder}/recent-{batch.number % 2}")

    def _score_new(self, bars: DataFrame, model: Model) -> DataFrame:
        scaled = apply_scaler(
            SECOND_BAR_SERIES.annotate(bars, SECOND_BAR_SERIES.position()),
            self._scaler(),
        )
        samples = build_sliding_windows(
            scaled, length=model.window_length, features=model.features
        )
        new_samples = samples.where("is_new").select(
            "symbol", "trade_timestamp", "features", "y_test"
        )
        return score_samples(new_samples, model)
