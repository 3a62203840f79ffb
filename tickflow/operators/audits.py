"""Data quality checks for trades and bars. They only report issues and never remove data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lit,
    map_from_arrays,
    min_by,
    size,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickflow.functions.numbers import is_finite, positive_or_null
from tickflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    utc_date,
)
from tickflow.operators.bars import SECOND_BAR_SERIES
from tickflow.operators.samples import window_count
from tickflow.operators.scaling import fit_scaler
from tickflow.operators.series import Series, with_bounded_window_columns
from tickflow.operators.trades import is_priced, deduplicate_trades
from tickflow.session import materialise


def quality_report(trades: DataFrame, late_seconds: int = 10 * MINUTE) -> DataFrame:
    """Count invalid, late and future-dated trades per symbol and ingest date. Only ``row_count`` counts duplicates."""
    ingest_lag = micros_between("trade_timestamp", "ingest_timestamp")
    return (
        deduplicate_trades(trades)
        .groupBy("symbol", utc_date("ingest_timestamp").alias("ingest_date"))
        .agg(
            F.sum("copy_count").alias("row_count"),
            count("*").alias("trade_count"),
            count_if(isnull("trade_timestamp")).alias("no_time"),
            (count("*") - count_if(is_finite("price"))).alias("no_price"),
            count_if(is_finite("price") & (col("price") <= 0)).alias(
                "nonpositive_price"
            ),
            count_if(positive_or_null("volume").isNull()).alias("bad_volume"),
            count_if(ingest_lag > late_seconds * MICROS_PER_SECOND).alias("late_count"),
            count_if(ingest_lag < 0).alias("ahead_count"),
            count_if(is_priced()).alias("usable_count"),
        )
    )


def find_suspected_replays(trades: DataFrame) -> DataFrame:
    """Find groups of identical trades logged at different ingest times, which suggests a replay.

    Identical trades within one batch are assumed genuine. ``suspect_count`` counts those after the first batch.
    """
    valid_trades = trades.where(is_priced() & is_finite("volume"))
    keys = ["symbol", "trade_timestamp", "price", "volume"]
    ingest_time = col("ingest_timestamp")
    # Replays are rare, so find the affected groups first, without uuids, and count only their trades.
    groups = valid_trades.groupBy(*keys).agg(
        F.min(ingest_time).alias("first_ingest"),
        F.max(ingest_time).alias("last_ingest"),
    )
    candidates = valid_trades.join(
        groups.where("first_ingest < last_ingest"), keys
    ).distinct()
    return candidates.groupBy(*keys).agg(
        count("*").alias("trade_count"),
        count_distinct("uuid").alias("uuid_count"),
        F.min(ingest_time).alias("first_ingest"),
        F.max(ingest_time).alias("last_ingest"),
        count_if(ingest_time > col("first_ingest")).alias("suspect_count"),
    )


def audit_lateness(
    trades: DataFrame, delays: Sequence[int] = (3, MINUTE, 10 * MINUTE, HOUR)
) -> DataFrame:
    """Count the trades and bars per symbol that an event-time watermark would lose at each delay, in seconds.

    A trade is late if it is more than the delay behind its ``frontier``: the maximum trade time across all symbols
    in previously ingested batches, ignoring future-dated trades.
    """
    priced_trades = trades.where(is_priced())
    valid_event_time = when(
        col("trade_timestamp") <= col("ingest_timestamp"), col("trade_timestamp")
    )
    batches = priced_trades.groupBy("ingest_timestamp").agg(
        F.max(valid_event_time).alias("latest")
    )
    ingest_series = Series.of_seconds(time="ingest_timestamp")
    frontiers = ingest_series.annotate(
        batches, ingest_series.max_before("frontier", "latest")
    )
    lateness = micros_between("trade_timestamp", "frontier")
    counts_per_second = (
        deduplicate_trades(priced_trades, "symbol", "trade_timestamp")
        .join(frontiers, "ingest_timestamp")
        .groupBy("symbol", unix_seconds("trade_timestamp"))
        .agg(
            count("*").alias("trades"),
            array(
                *(count_if(lateness > delay * MICROS_PER_SECOND) for delay in delays)
            ).alias("late"),
        )
    )
    late_by_delay = explode(map_from_arrays(lit(list(delays)), "late")).alias(
        "delay_seconds", "late"
    )
    return (
        counts_per_second.select("symbol", "trades", late_by_delay)
        .groupBy("symbol", "delay_seconds")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("late").alias("late_count"),
            count_if(col("late") > 0).alias("late_bar_count"),
        )
    )


def detect_spikes(
    bars: DataFrame, radius: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Return one-second bars whose low or high deviates from the rolling median close by more than ``tolerance``.

    ``tolerance`` is a fraction of the median, which covers the bar and ``radius`` bars on either side. Bars without
    a full window are skipped.
    """
    prices = materialise(
        bars.select("symbol", "trade_timestamp", "low", "high", "close")
    )
    windowed = with_bounded_window_columns(
        SECOND_BAR_SERIES.annotate(prices, SECOND_BAR_SERIES.position()),
        ["symbol"],
        lambda window: {
            "closes": collect_list("close").over(window.rowsBetween(-radius, radius))
        },
        before=radius,
        after=radius,
    ).where(size("closes") == 2 * radius + 1)
    median = col("median_close")
    return (
        windowed.withColumn("median_close", get(sort_array("closes"), radius))
        .withColumn(
            "distance",
            greatest(F.abs(col("high") - median), F.abs(col("low") - median)),
        )
        .where(col("distance") > tolerance * F.abs(median))
        .select("symbol", "trade_timestamp", "low", "high", "median_close", "distance")
    )


def _merge_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge time spans that are at most ``max_gap`` seconds apart, within each symbol and ``scope``.

    ``before`` is the last second of the preceding span, if known.
    """
    window = Window.partitionBy("symbol", "scope").orderBy("first")
    is_new_stretch = col("first") - col("before") > max_gap
    return (
        spans.withColumn("before", coalesce("before", lag("last").over(window)))
        .withColumn("stretch", count_if(is_new_stretch).over(window))
        .groupBy("symbol", "scope", "stretch")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("bar_count").alias("bar_count"),
            min_by("before", "first").alias("before"),
        )
    )


def stretches(trades: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Sessionise each symbol's one-second bars into stretches and count the full model windows in each.

    A gap longer than ``max_gap_seconds`` starts a new stretch. Stretches are computed per hour first. Only an hour's
    first and last stretch can cross its boundary, so only those are merged in a per-symbol partition.
    """
    seconds = (
        trades.where(is_priced())
        .select("symbol", unix_seconds("trade_timestamp").alias("first"))
        .distinct()
    )
    spans = seconds.selectExpr(
        "*",
        "first AS last",
        "1 AS bar_count",
        "CAST(NULL AS bigint) AS before",
        f"floor(first / {HOUR}) AS scope",
    )
    is_inner = col("before").isNotNull() & (
        col("last") < F.max("last").over(Window.partitionBy("symbol", "scope"))
    )
    hourly_spans = _merge_spans(spans, max_gap_seconds).withColumn(
        "scope", when(is_inner, col("scope"))
    )
    return _merge_spans(hourly_spans, max_gap_seconds).select(
        "symbol",
        timestamp_seconds("first").alias("first_second"),
        timestamp_seconds("last").alias("last_second"),
        "bar_count",
        window_count(),
        (col("first") - col("before")).alias("gap_seconds"),
    )


def compute_scaler_drift(bars: DataFrame) -> DataFrame:
    """Compare the mean and scale of each symbol's closes per UTC day with its previous day that has bars."""
    dated_bars = bars.withColumn("trade_date", utc_date("trade_timestamp"))
    daily_stats = fit_scaler(
        dated_bars, ["symbol", "trade_date"], ["close"]
    ).withColumnsRenamed({"close_mean": "mean", "close_scale": "scale"})
    # Rows are already aggregated per day, so each symbol's partition is small regardless of trade volume.
    window = Window.partitionBy("symbol").orderBy("trade_date")
    previous_scale = lag("scale").over(window)
    return daily_stats.withColumns(
        {
            "previous_date": lag("trade_date").over(window),
            "mean_shift": (col("mean") - lag("mean").over(window)) / previous_scale,
            "scale_ratio": col("scale") / previous_scale,
        }
    )
