"""Tests for aggregating trades into bars, standardising the bars and building samples from them."""

import itertools
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force
from tests.building import (
    INF,
    NAN,
    at,
    collect_sorted_rows,
    trade,
    trades,
    synthetic_price,
)
from tickflow.operators.bars import (
    SECOND_BAR_SERIES,
    build_bars_with_counts,
    build_daily_bars,
    build_price_bars,
    roll_up_bars,
)
from tickflow.operators.samples import (
    compute_future_closes,
    build_scaled_samples,
    build_sliding_windows,
    split_samples,
)
from tickflow.operators.scaling import apply_scaler, fit_scaler, standardise, unscale
from tickflow.operators.trades import (
    chunk_trades,
    get_earliest_trades,
    filter_symbols,
    deduplicate_by_preference,
    deduplicate_trades,
)
from tickflow.session import create_local_dataframe


def make_price_bars(spark, step_seconds=1, **prices):
    rows = [
        trade(n, n * step_seconds, price, symbol)
        for symbol in prices
        for n, price in enumerate(prices[symbol])
    ]
    return build_price_bars(trades(spark, rows))


def test_bars_break_ties_by_uuid_and_skip_invalid_prices(spark):
    times = [0.9, 0.1, 0.1, 0.5, 0.9, 3, 0, 2, 5, None]
    prices = [12, 10, 11, 15, 9, 13, None, NAN, INF, 1]
    rows = [trade(n, time, price) for n, (time, price) in enumerate(zip(times, prices))]
    assert collect_sorted_rows(
        build_bars_with_counts(trades(spark, rows + rows[:2]))
    ) == [
        ("A", at(0), 9, 15, 10, 9, 5),
        ("A", at(3), 13, 13, 13, 13, 1),
    ]


TICKS = st.tuples(
    st.sampled_from(["A", "a", "A "]),
    st.integers(-20, 20).map(lambda quarter_seconds: quarter_seconds / 4),
    st.sampled_from("uvÖ"),
    st.sampled_from([None, NAN, -INF, -1.0, 0.0, 2.5, 7.0]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    ticks=st.lists(TICKS, min_size=20, max_size=60),
    width=st.integers(1, 3),
    partitions=st.integers(1, 5),
)
def test_bars_match_brute_force_for_any_partitioning(spark, ticks, width, partitions):
    rows = [trade(uuid, time, price, symbol) for symbol, time, uuid, price in ticks]
    valid_ticks = sorted(
        tick for tick in ticks if tick[3] is not None and math.isfinite(tick[3])
    )
    expected = []
    for (symbol, start), group in itertools.groupby(
        valid_ticks, lambda tick: (tick[0], tick[1] // width * width)
    ):
        prices = [tick[3] for tick in group]
        expected.append(
            (symbol, at(start), min(prices), max(prices), prices[0], prices[-1])
        )
    assert (
        collect_sorted_rows(
            build_price_bars(
                trades(spark, rows).repartition(partitions), width_seconds=width
            )
        )
        == expected
    )


def test_daily_bars_use_utc_regardless_of_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    bars_df = build_daily_bars(
        trades(
            non_utc_session,
            [trade(1, -0.001, 1), trade(2, 0, 2), trade(3, 86399.999, 3)],
        )
    )
    assert collect_sorted_rows(bars_df, "bar_date", "open", "close") == [
        (date(2025, 6, 1), 1, 1),
        (date(2025, 6, 2), 2, 3),
    ]


def test_rollup_uses_only_positive_volumes_but_counts_all_trades(spark):
    volumes = [1, 3, NAN, -2, None, 0]
    rows = [
        trade(n, n * 20, 10 * (n + 1), volume=volume)
        for n, volume in enumerate(volumes)
    ]
    bars_df = roll_up_bars(trades(spark, rows), (60, 120))
    assert collect_sorted_rows(
        bars_df, "width_seconds", "open", "close", "trade_count", "volume", "vwap"
    ) == [
        (60, 10, 30, 3, 4, 17.5),
        (60, 40, 60, 3, 0, None),
        (120, 10, 60, 6, 4, 17.5),
    ]
    with pytest.raises(ValueError):
        roll_up_bars(trades(spark, rows), (60, 90))


def test_deduplication_removes_duplicates_but_keeps_replays(spark):
    rows = [trade("u", 0, 1)] * 3 + [trade("u", 0, 1, ingested=9), trade("v", 0, 1)]
    assert collect_sorted_rows(
        deduplicate_trades(trades(spark, rows)), "uuid", "copy_count"
    ) == [("u", 1), ("u", 3), ("v", 1)]


def test_conflicting_duplicates_resolve_to_smallest_with_nulls_last(spark):
    rows = [
        trade("u", time, price, ingested=9)
        for time, price in [(None, 1), (5, None), (5, NAN), (5, 3), (6, 0)]
    ]
    assert collect_sorted_rows(
        deduplicate_by_preference(trades(spark, rows)), "trade_timestamp", "price"
    ) == [(at(5), 3)]


def test_earliest_trades_are_deduplicated_across_partitions(spark):
    rows = [trade(n, n // 2, n) for n in range(9)] * 7 + [trade("x", None, 0)]
    earliest_df = get_earliest_trades(trades(spark, rows).repartition(5), count=3)
    assert collect_sorted_rows(earliest_df, "row_no", "uuid") == [
        (1, "0"),
        (2, "1"),
        (3, "2"),
    ]


@pytest.mark.parametrize(
    ("size", "expected"),
    [(3, [(3, "0", "2"), (3, "3", "5"), (1, "6", "6")]), (7, [(7, "0", "6")])],
)
def test_only_last_chunk_can_be_partial(spark, size, expected):
    chunks_df = chunk_trades(
        trades(spark, [trade(n, 0, None) for n in range(7)] * 2), size
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            chunks_df, "chunk_no", "row_count", "first_uuid", "last_uuid"
        )
    ] == expected


def test_filter_symbols_matches_exactly_for_string_list_or_dataframe(spark):
    trades_df = trades(
        spark, [trade(symbol, 0, 1, symbol) for symbol in ("AB", "ab", "AB ", "A")]
    )
    symbols_df = create_local_dataframe(
        spark, [("AB",), ("AB",), ("Z",)], "symbol string"
    )
    for symbols in ("AB", ["AB", "Z"], symbols_df):
        assert collect_sorted_rows(filter_symbols(trades_df, symbols), "symbol") == [
            ("AB",)
        ]


def test_standardise_uses_population_stddev_and_zeroes_constant_series(spark):
    scaled_df = standardise(
        make_price_bars(spark, 2000, A=[1, 2, 3, 4], B=[0.1] * 7, C=[5]),
        SECOND_BAR_SERIES,
    )
    closes = [
        row[2] for row in collect_sorted_rows(scaled_df, "symbol", "bar_idx", "close")
    ]
    assert closes[:4] == approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert closes[4:] == [0] * 8


def test_pooled_statistics_are_numerically_stable_for_large_low_variance_prices(spark):
    prices = [1e6 + synthetic_price(n) / 100 for n in range(500)]
    bars_df = make_price_bars(spark, 700, A=prices)
    for scaled_df in (
        standardise(bars_df, SECOND_BAR_SERIES),
        apply_scaler(bars_df, fit_scaler(bars_df)),
    ):
        actual = collect_sorted_rows(
            scaled_df.withColumn("price", unscale("close")),
            "trade_timestamp",
            "close",
            "price",
        )
        assert [row[1] for row in actual] == approx(
            brute_force.compute_zscores(prices), abs=1e-7
        )
        assert [row[2] for row in actual] == approx(prices, rel=1e-14)


def test_sliding_windows_span_gaps_and_skip_short_series(spark):
    prices = [synthetic_price(n) for n in range(12)]
    samples_df = build_scaled_samples(
        make_price_bars(spark, 5000, A=prices[:9], B=prices[:10], C=prices),
        SECOND_BAR_SERIES,
    )
    actual = collect_sorted_rows(samples_df, "symbol", "bar_idx", "y_test", "features")
    assert [row[:2] for row in actual] == [("B", 9), ("C", 9), ("C", 10), ("C", 11)]
    zscores = brute_force.compute_zscores(prices)
    assert actual[-1][2] == approx(zscores[-1])
    assert actual[-1][3] == [approx([value] * 3) for value in zscores[2:]]


def test_sliding_windows_support_label_horizon_and_named_features(spark):
    bars_df = spark.range(5).selectExpr(
        "'A' AS symbol", "id AS bar_idx", "id * 1d AS close", "id * 10d AS high"
    )
    samples_df = build_sliding_windows(
        bars_df, length=2, features=["high", "close"], horizon=2
    )
    assert collect_sorted_rows(samples_df, "y_test", "features") == [
        (3, [[0, 0], [10, 1]]),
        (4, [[10, 1], [20, 2]]),
    ]


def test_train_split_size_is_rounded_up(spark):
    samples_df = split_samples(
        make_price_bars(spark, A=range(25), B=range(13), C=range(24)), SECOND_BAR_SERIES
    )
    assert collect_sorted_rows(samples_df.groupBy("symbol", "split").count()) == [
        ("A", "test", 3),
        ("A", "train", 13),
        ("B", "train", 4),
        ("C", "test", 3),
        ("C", "train", 12),
    ]


def test_future_closes_require_bar_at_horizon(spark):
    labelled_df = compute_future_closes(
        make_price_bars(spark, A=range(12)), SECOND_BAR_SERIES, (1, 2, 3)
    )
    targets = collect_sorted_rows(labelled_df, "bar_idx", "horizon", "target_timestamp")
    assert targets == [(9, 1, at(10)), (9, 2, at(11)), (10, 1, at(11))]
