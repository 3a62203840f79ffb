"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.llm.arrays import slice_by_budget

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory at about 100 MB.
MAX_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries so that each holds about ``budget`` bytes of a string or list column."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                values.value_lengths(), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values.cast(pa.large_binary()))
        for row_slice in slice_by_budget(sizes.fill_null(0).to_numpy(), budget):
            yield batch[row_slice]


def group_by_budget(
    items: Iterable[Item], size_fn: Callable[[Item], int], budget: int
) -> Iterator[list[Item]]:
    """Group consecutive items, yielding each group once its total size reaches ``budget``."""
    group, total_size = [], 0
    for item in items:
        group.append(item)
        total_size += size_fn(item)
        if total_size >= budget:
            yield group
            group, total_size = [], 0
    if group:
        yield group


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def append_batch_columns(
    df: DataFrame,
    func: Callable[[Batches], Iterable[tuple[pa.RecordBatch, Sequence]]],
    schema: str,
) -> DataFrame:
    """Append the columns in ``schema``. ``func`` yields pairs of an input batch slice and its new columns."""
    added_schema = arrow_schema(schema)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in added_names
    ]
    output_schema = StructType(
        [df.schema[index] for index in passthrough_indices]
        + StructType.fromDDL(schema).fields
    )

    def process_partition(batches: Batches) -> Batches:
        for batch, columns in func(batches):
            added_batch = pa.record_batch(list(columns), schema=added_schema)
            yield pa.record_batch(
                batch.select(passthrough_indices).columns + added_batch.columns,
                names=output_schema.names,
            )

    return df.mapInArrow(process_partition, output_schema)


def annotate(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Append the columns in ``schema``, computed by applying ``func`` to size-bounded batches of ``column``."""
    return append_batch_columns(
        df,
        lambda batches: (
            (batch, func(batch[column])) for batch in split_batches(batches, column)
        ),
        schema,
    )
