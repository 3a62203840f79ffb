"""Tests that block-partitioned series operations match a single window over the whole series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag, lead, row_number

from tests.building import collect_sorted_rows
from tickflow.operators.series import TILE_ROWS, Series, with_bounded_window_columns
from tickflow.session import create_local_dataframe


@pytest.fixture(scope="module")
def uneven(spark):
    """Return a skewed DataFrame: a long series with gaps and nulls, a short series and a single-row series."""
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None, rng.randrange(10_000)]))
        for key, length in (("long", 3000), ("short", 7), ("single", 1))
        for time in rng.sample(range(-20_000, 20_000), length)
    ]
    return create_local_dataframe(spark, rows, "key string, time bigint, value bigint")


@pytest.mark.parametrize("block", ["floor(time / 5000)", "floor(time / 7)", None])
def test_annotate_matches_window_functions_over_full_series(uneven, block):
    series = Series(("key",), ("time",), block)
    full_window = Window.partitionBy("key").orderBy("time")
    is_even = "value % 2 = 0"
    actual_df = series.annotate(
        uneven,
        series.position(),
        series.previous("previous", "value"),
        series.max_before("record", "value"),
        series.running_count("evens", is_even),
    )
    expected_df = uneven.select(
        "*",
        (row_number().over(full_window) - 1).alias("bar_idx"),
        count("*").over(Window.partitionBy("key")).alias("series_length"),
        lag("value").over(full_window).alias("previous"),
        F.max("value")
        .over(full_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("record"),
        count_if(expr(is_even)).over(full_window).alias("evens"),
    )
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("before", "after"), [(9, 0), (4, 4), (0, 5), (TILE_ROWS + 3, 2 * TILE_ROWS)]
)
def test_lag_and_lead_work_across_tile_boundaries(spark, before, after):
    length = 3 * TILE_ROWS + 1
    df = spark.range(length).selectExpr("'A' AS key", "id AS bar_idx")

    def build_columns(window):
        return {
            "back": lag("bar_idx", before).over(window),
            "ahead": lead("bar_idx", after).over(window),
        }

    actual = collect_sorted_rows(
        with_bounded_window_columns(df, ["key"], build_columns, before, after),
        "bar_idx",
        "back",
        "ahead",
    )
    assert actual == [
        (
            n,
            n - before if n >= before else None,
            n + after if n + after < length else None,
        )
        for n in range(length)
    ]


@pytest.mark.parametrize("block", ["time", None])
def test_empty_input_returns_empty_result(uneven, block):
    series = Series(("key",), ("time",), block)
    assert (
        series.annotate(uneven.where("key = 'absent'"), series.position()).count() == 0
    )
