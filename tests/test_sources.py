"""Tests for reading log lines, snapshot lines and daily bar files. Inputs are synthetic and deliberately malformed."""

import math
from datetime import date

from tests.building import INF, at, collect_sorted_rows
from tickflow.schemas import TOPIC_RECORD_SCHEMA
from tickflow.session import create_local_dataframe
from tickflow.sources import snapshots
from tickflow.sources.topics import KafkaTopic, kafka_to_topic_records

SAMPLE_TIMESTAMP = "2025-06-02T02:00:01.250+02:00"


def test_snapshot_parser_requires_six_fields_and_nulls_unparseable_values(spark):
    lines = [
        f'{SAMPLE_TIMESTAMP},"1e2"," A,""B""",{SAMPLE_TIMESTAMP},007,-Infinity',
        '2025-06-02,1d,"",2025-06-31T25:61:00.000Z,, 1',
        ",,,,,",
        "",
        f"{SAMPLE_TIMESTAMP},1,A",
        f"{SAMPLE_TIMESTAMP},1,A,{SAMPLE_TIMESTAMP},u,1,",
    ]
    lines_df = create_local_dataframe(
        spark, list(enumerate(lines)), "chunk_id bigint, line_text string"
    )
    parsed_df = snapshots.parse_snapshot_lines(lines_df)
    assert collect_sorted_rows(snapshots.snapshot_trades(parsed_df)) == [
        (0, at(1.25), 100, ' A,"B"', at(1.25), "007", -INF),
        (1, *[None] * 6),
        (2, *[None] * 6),
    ]
    assert collect_sorted_rows(snapshots.get_rejected_snapshot_lines(parsed_df)) == [
        (1, "unreadable_field", lines[1]),
        (4, "field_count", lines[4]),
        (5, "field_count", lines[5]),
    ]


def test_kafka_read_options_tolerate_lost_offsets():
    options = KafkaTopic(
        "broker.invalid:9092", options={"maxOffsetsPerTrigger": "5"}
    ).read_options(from_newest=True)
    assert options["maxOffsetsPerTrigger"] == "5"
    expected = {
        "subscribe": "market",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= options.items()


def test_kafka_rows_are_converted_to_topic_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    records_df = kafka_to_topic_records(
        create_local_dataframe(spark, [(None, b"x", "market", 3, 7, at(0), 0)], schema)
    )
    assert (
        records_df.dtypes
        == create_local_dataframe(spark, [], TOPIC_RECORD_SCHEMA).dtypes
    )
    assert collect_sorted_rows(records_df) == [(7, "market", 3, None, b"x", at(0), 0)]
