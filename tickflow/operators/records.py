"""Operators on topic records: serialised envelopes identified by topic, partition and offset."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    lpad,
    posexplode_outer,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from tickflow.functions.numbers import positive_or_null
from tickflow.functions.wire import decode_column, encode_column
from tickflow.operators.frames import explode_trades
from tickflow.operators.series import Series
from tickflow.schemas import ENVELOPE_SCHEMA, RECORD_POSITION_KEYS, TRADE_FIELDS


def _convert_column(
    df: DataFrame, source: str, target: StructField, convert: Callable
) -> DataFrame:
    """Replace the ``source`` column with ``target`` by applying ``convert`` to it in Arrow batches."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(source).append_column(
                target.name, convert(batch[source])
            )

    return df.mapInArrow(convert_batches, StructType([*df.drop(source).schema, target]))


def encode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Serialise ``envelope`` to the wire format, replacing it with the binary ``record_value`` column."""
    return _convert_column(
        envelopes, "envelope", StructField("record_value", BinaryType()), encode_column
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Deserialise ``record_value`` into ``envelope``, which is null unless the value is exactly one envelope."""
    envelope_type = DataType.fromDDL(ENVELOPE_SCHEMA)
    arrow_type = to_arrow_type(envelope_type)
    return _convert_column(
        records,
        "record_value",
        StructField("envelope", envelope_type),
        lambda values: decode_column(values, arrow_type),
    )


def envelopes_to_records(envelopes: DataFrame, topic: str) -> DataFrame:
    """Build one unkeyed record per accepted frame, using the frame ID as the offset to preserve feed order."""
    return encode_envelopes(
        envelopes.select("frame_id", "partition_no", "received_at", "envelope")
    ).select(
        col("frame_id").alias("record_offset"),
        lit(topic).alias("topic"),
        "partition_no",
        lit(None).cast("binary").alias("record_key"),
        "record_value",
        col("received_at").alias("record_timestamp"),
        lit(0).alias("timestamp_type"),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records, returning only the position and value columns."""
    return records.select(*RECORD_POSITION_KEYS, "record_value").distinct()


def trade_id() -> Column:
    """Build a deterministic trade ID from the trade's position in the topic, so that it is stable across replays.

    Within a partition, IDs sort in send order, which breaks ties for a bar's open and close between trades in
    the same millisecond. The offset's sign bit is flipped so that this also holds for negative offsets.
    """
    offset = col("record_offset").bitwiseXOR(lit(-(2**63)))
    return concat_ws(
        "-",
        "topic",
        "partition_no",
        lpad(F.hex(offset), 16, "0"),
        lpad(F.hex("trade_pos"), 8, "0"),
    )


def extract_trades(decoded_records: DataFrame) -> DataFrame:
    """Explode decoded records into trades with IDs and source positions. Requires an ``ingest_timestamp`` column."""
    trades = explode_trades(
        decoded_records.select(*RECORD_POSITION_KEYS, "ingest_timestamp", "envelope")
    )
    return trades.withColumn("uuid", trade_id()).select(
        *TRADE_FIELDS, "partition_no", "record_offset", "trade_pos"
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten deduplicated records to one row per trade, or a single row with ``status`` 'empty' or 'corrupt'.

    ``conditions`` holds the trade's condition codes joined by '|', with null codes written as '?'.
    """
    exploded = decode_records(deduplicate_records(records)).select(
        *RECORD_POSITION_KEYS,
        col("envelope.type").alias("message_type"),
        posexplode_outer("envelope.data").alias("place", "trade"),
    )
    status = when(col("message_type").isNull(), "corrupt").when(
        col("place").isNull(), "empty"
    )
    return exploded.select(
        *RECORD_POSITION_KEYS,
        coalesce("place", lit(-1)).alias("trade_pos"),
        status.otherwise("trade").alias("status"),
        "message_type",
        col("trade.s").alias("symbol"),
        col("trade.p").alias("price"),
        col("trade.t").alias("trade_millis"),
        col("trade.v").alias("volume"),
        array_join("trade.c", "|", "?").alias("conditions"),
    )


def summarize_conditions(records: DataFrame) -> DataFrame:
    """Compute trade count, volume and share of the symbol's trades per symbol and condition code.

    A trade is counted once under each of its distinct codes, or under the empty string if it has none.
    """
    trades = decode_records(deduplicate_records(records).select("record_value")).select(
        inline("envelope.data")
    )
    codes = posexplode_outer(array_distinct(array_compact("c"))).alias("place", "code")
    totals = (
        trades.select("s", "v", codes)
        .groupBy(
            col("s").alias("symbol"), coalesce("code", lit("")).alias("condition_code")
        )
        .agg(
            count("*").alias("trade_count"),
            coalesce(F.sum(positive_or_null("v")), lit(0.0)).alias("volume"),
            count_if(coalesce("place", lit(0)) == 0).alias("first_code_count"),
        )
    )
    # Summing first codes counts each trade exactly once. The window is small: one row per code after aggregation.
    symbol_trade_count = F.sum("first_code_count").over(Window.partitionBy("symbol"))
    return totals.withColumn(
        "trade_share", col("trade_count") / symbol_trade_count
    ).drop("first_code_count")


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries and offset gaps for each topic partition."""
    series = Series(
        ("topic", "partition_no"), ("record_offset",), "shiftright(record_offset, 20)"
    )
    offsets = records.groupBy(*RECORD_POSITION_KEYS).agg(count("*").alias("deliveries"))
    with_previous = series.annotate(
        offsets,
        series.previous("previous_offset", "record_offset"),
        carried=["deliveries"],
    )
    gap = coalesce(col("record_offset") - col("previous_offset") - 1, lit(0))
    return with_previous.groupBy(*series.keys).agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count("*").alias("record_count"),
        F.sum(col("deliveries") - 1).alias("redelivered_count"),
        count_if(gap > 0).alias("gap_count"),
        F.sum(gap).alias("missing_count"),
        F.max(gap).alias("largest_gap"),
    )
