"""Order-dependent window operations on long series, without moving a whole series into a single task.

``Window.partitionBy("symbol")`` sorts a symbol's entire history in a single task. This module splits each series
into consecutive *blocks* instead. Each block is aggregated to one summary row, series-wide windows run only over
those summary rows, and the results are joined back on the series keys and block ID.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from tickflow.functions.times import HOUR
from tickflow.session import materialise, get_parallelism

BLOCK_COLUMN = "_block"
FIRST_BLOCK = -(2**63)
SORTED_BLOCK_ROWS = 2**15
TILE_COLUMN = "_tile"
TILE_ROWS = 1024

FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


@dataclass(frozen=True)
class SeriesAggregation:
    """Columns computed over a whole series, defined as named SQL expressions in three steps.

    ``per_block`` aggregates each block to a summary row. Each entry of ``across_blocks`` adds columns to the summary
    rows using windows over the series. ``per_row`` computes the output from a row and its block's summary.
    """

    per_block: dict[str, str]
    across_blocks: Sequence[dict[str, str]]
    per_row: dict[str, str]


@dataclass(frozen=True)
class Series:
    """Series specification: ``keys`` are the non-null partition columns and ``order`` the sort columns.

    ``block`` is a SQL expression that is non-decreasing in sort order and has a bounded number of rows per value
    within a series, such as the hour of a one-second bar. If omitted, blocks are assigned from the sorted rows,
    which handles any ordering and skew but materialises the rows once to keep block boundaries stable.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str | None = None

    @classmethod
    def of_seconds(cls, *keys: str, time: str = "trade_timestamp") -> "Series":
        """Define a series with at most one row per second, using hourly blocks."""
        return cls(keys, (time,), f"floor(unix_seconds({time}) / {HOUR})")

    @classmethod
    def of_days(cls, *keys: str, date: str = "quote_date") -> "Series":
        """Define a series with at most one row per day, using yearly blocks."""
        return cls(keys, (date,), f"year({date})")

    def over_rows(self, frame: str = "") -> str:
        """Return an ``OVER`` clause for the ordered rows of one block."""
        return f"OVER (PARTITION BY {', '.join((*self.keys, BLOCK_COLUMN))} ORDER BY {', '.join(self.order)} {frame})"

    def over_blocks(self, frame: str = "") -> str:
        """Return an ``OVER`` clause for the ordered block summaries of one series."""
        partition_clause = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition_clause} ORDER BY {BLOCK_COLUMN} {frame})"

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add a block ID to ``df`` and repartition so that each block's rows are co-located."""
        if self.block:
            # With a nullable block ID, Spark would add a null filter to only one side of the join in `annotate`,
            # which would prevent the two sides from reusing this shuffle.
            block_id = coalesce(expr(self.block), lit(FIRST_BLOCK))
            return df.withColumn(BLOCK_COLUMN, block_id).repartition(
                *self.keys, BLOCK_COLUMN
            )
        sorted_df = df.repartitionByRange(*self.keys, *self.order).sortWithinPartitions(
            *self.keys, *self.order
        )
        return materialise(
            sorted_df.withColumn(
                BLOCK_COLUMN,
                expr(f"monotonically_increasing_id() div {SORTED_BLOCK_ROWS}"),
            )
        )

    def annotate(
        self,
        df: DataFrame,
        *aggregations: SeriesAggregation,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Add the output columns of all ``aggregations`` using a single block summary and join.

        Spark reuses the shuffle only if both join sides read the same columns. ``carried`` lists columns that are
        used downstream but not by any aggregation; the summary references them so that they are not pruned.
        """
        blocked_df = self.blocked(df)
        agg_exprs = [
            expr(expression)
            for agg in aggregations
            for expression in alias_expressions(agg.per_block)
        ]
        grouped = blocked_df.groupBy(*self.keys, BLOCK_COLUMN)
        if carried:
            summary = grouped.agg(
                *agg_exprs, F.max(F.hash(*carried)).alias("_carried")
            ).where("_carried IS NOT NULL")
        else:
            summary = grouped.agg(*agg_exprs)
        for agg in aggregations:
            for window_exprs in agg.across_blocks:
                summary = summary.selectExpr("*", *alias_expressions(window_exprs))
        output_exprs = {
            name: expression
            for agg in aggregations
            for name, expression in agg.per_row.items()
        }
        passthrough_columns = (
            f"`{name}`" for name in df.columns if name not in output_exprs
        )
        # Use a sort-merge join: the summary grows with the data, so it must not be broadcast, and the rows have to
        # be sorted by block anyway.
        return blocked_df.join(
            summary.hint("merge"), [*self.keys, BLOCK_COLUMN]
        ).selectExpr(*passthrough_columns, *alias_expressions(output_exprs))

    def position(self, name: str = "bar_idx") -> SeriesAggregation:
        """Return an aggregation for each row's zero-based index in its series and the ``series_length``."""
        return SeriesAggregation(
            {"_rows": "count(*)"},
            [
                {
                    "_offset": f"sum(_rows) {self.over_blocks(PRECEDING_FRAME)}",
                    "_length": f"sum(_rows) {self.over_blocks(FULL_FRAME)}",
                }
            ],
            {
                name: f"coalesce(_offset, 0) + row_number() {self.over_rows()} - 1",
                "series_length": "_length",
            },
        )

    def running_count(self, name: str, condition: str) -> SeriesAggregation:
        """Return an aggregation counting the rows that match ``condition``, up to and including the current row."""
        return SeriesAggregation(
            {f"_{name}": f"count_if({condition})"},
            [{f"_{name}_carried": f"sum(_{name}) {self.over_blocks(PRECEDING_FRAME)}"}],
            {
                name: f"coalesce(_{name}_carried, 0) + count_if({condition}) {self.over_rows(CUMULATIVE_FRAME)}"
            },
        )

    def max_before(self, name: str, column: str) -> SeriesAggregation:
        """Return an aggregation for the running maximum of ``column``, excluding the current row."""
        return SeriesAggregation(
            {f"_{name}": f"max({column})"},
            [{f"_{name}_carried": f"max(_{name}) {self.over_blocks(PRECEDING_FRAME)}"}],
            {
                name: f"greatest(_{name}_carried, max({column}) {self.over_rows(PRECEDING_FRAME)})"
            },
        )

    def previous(self, name: str, column: str) -> SeriesAggregation:
        """Return an aggregation equivalent to ``lag(column)``, across block boundaries and gaps of any size."""
        return SeriesAggregation(
            {f"_{name}": f"max_by({column}, ({', '.join(self.order)}))"},
            [{f"_{name}_carried": f"lag(_{name}) {self.over_blocks()}"}],
            {
                name: f"if(row_number() {self.over_rows()} = 1, _{name}_carried, lag({column}) {self.over_rows()})"
            },
        )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window expressions that read at most ``before`` preceding rows and ``after`` following rows.

    ``df`` must be indexed by ``bar_idx``, and ``build_columns`` builds the expressions from an ordered window spec.
    Each series is split into fixed-size tiles, padded with overlapping rows from adjacent tiles. This distributes
    a skewed series evenly across the cluster, along with any downstream computation.
    """
    if before < 0 or after < 0:
        raise ValueError("before and after must not be negative")
    tile_ids = expr(
        f"sequence(greatest(bar_idx - {after}, 0) div {TILE_ROWS}, (bar_idx + {before}) div {TILE_ROWS})"
    )
    return (
        df.withColumn(TILE_COLUMN, explode(tile_ids))
        .repartition(get_parallelism(df.sparkSession), *keys, TILE_COLUMN)
        .withColumns(
            build_columns(Window.partitionBy(*keys, TILE_COLUMN).orderBy("bar_idx"))
        )
        .where(f"{TILE_COLUMN} = bar_idx div {TILE_ROWS}")
        .drop(TILE_COLUMN)
    )
