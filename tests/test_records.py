"""Tests for the Avro wire format and the reports on topic records."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tests.brute_force import JavaAvroCodec
from tests.building import frames, payload, make_topic_records, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from tickflow.operators.records import audit_offsets, trade_id
from tickflow.plans import feed
from tickflow.session import create_local_dataframe

TRADE_TYPE = pa.struct(
    {
        "c": pa.list_(pa.string()),
        "p": pa.float64(),
        "s": pa.string(),
        "t": pa.int64(),
        "v": pa.float64(),
    }
)
ENVELOPE_TYPE = pa.struct({"data": pa.list_(TRADE_TYPE), "type": pa.string()})

# Hex-encoded Avro for the fields that follow a sample trade's conditions, and for the end of an envelope.
TRADE_FIELDS_HEX = "000000000000f83f 0241 d00f 0000000000000040"
END = "00 0a7472616465"

NON_NAN_FLOATS = st.floats(allow_nan=False)
CONDITION_CODES = st.none() | st.lists(st.none() | st.text(max_size=3), max_size=3)
TRADES = st.fixed_dictionaries(
    {
        "c": CONDITION_CODES,
        "p": NON_NAN_FLOATS,
        "s": st.text(max_size=80),
        "t": st.integers(-(2**63), 2**63 - 1),
        "v": NON_NAN_FLOATS,
    }
)
ENVELOPES = st.fixed_dictionaries(
    {"data": st.lists(TRADES, max_size=4), "type": st.text(max_size=6)}
)


@pytest.fixture(scope="module")
def java_avro(spark):
    return JavaAvroCodec(spark)


# Deliberately malformed Avro records, hex-encoded.
MALFORMED_RECORDS = {
    "empty": "",
    "cut short": f"02 02{TRADE_FIELDS_HEX} 00 0a7472",
    "trailing byte": f"{END} 00",
    "no such branch": f"02 04{TRADE_FIELDS_HEX} {END}",
    "wrong block size": f"01 04 02{TRADE_FIELDS_HEX} {END}",
    "negative length": "00 01",
    "not UTF-8": "00 02ff",
    "endless number": "ff" * 11,
    "huge count": f"feffffffffffffff7f 02{TRADE_FIELDS_HEX}",
}


def test_encode_envelopes_encodes_only_valid_frames(spark, folder):
    frames(spark, [payload({}), "noise", payload({"c": ["1", None]})]).write.parquet(
        f"{folder}/feed_frames.parquet"
    )
    expected = {
        0: f"02 02{TRADE_FIELDS_HEX} {END}",
        2: f"02 00 04 020231 00 00{TRADE_FIELDS_HEX} {END}",
    }
    assert collect_sorted_rows(feed.encode_envelopes(spark, folder)) == [
        (n, hex_str.replace(" ", "")) for n, hex_str in expected.items()
    ]


@pytest.fixture(scope="module")
def java_decoded(java_avro, tables):
    records = run_sql(
        "SELECT DISTINCT topic, partition_no, record_offset, record_value FROM topic_records",
        tables,
    )
    return [
        (tuple(row.values())[:3], java_avro.read(row["record_value"]))
        for row in records.to_pylist()
    ]


def assert_rows(df, expected):
    actual = df.toArrow()
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            [dict(zip(df.columns, row)) for row in expected], actual.schema
        ),
    )


def test_decoded_records_match_java_avro_library(spark, tables, java_decoded):
    expected = []
    for position, envelope in java_decoded:
        if not envelope or not envelope["data"]:
            expected.append(
                (
                    *position,
                    -1,
                    "empty" if envelope else "corrupt",
                    envelope and envelope["type"],
                )
            )
            continue
        for trade_pos, trade in enumerate(envelope["data"]):
            codes = (
                None
                if trade["c"] is None
                else "|".join("?" if code is None else code for code in trade["c"])
            )
            expected.append(
                (
                    *position,
                    trade_pos,
                    "trade",
                    envelope["type"],
                    *(trade[key] for key in "sptv"),
                    codes,
                )
            )
    assert {row[4] for row in expected} == {"corrupt", "empty", "trade"}
    assert_rows(feed.decode_envelopes(spark, tables), expected)


def test_condition_summary_matches_reference_aggregation(spark, tables, java_decoded):
    envelopes = [
        envelope
        for (topic, *_), envelope in java_decoded
        if envelope and topic == "market"
    ]
    trades = [trade for envelope in envelopes for trade in envelope["data"]]
    symbol_counts = Counter(trade["s"] for trade in trades)
    condition_counts = Counter()
    volumes = Counter()
    for trade in trades:
        for code in set(trade["c"] or []) - {None} or {""}:
            condition_counts[trade["s"], code] += 1
            volumes[trade["s"], code] += trade["v"] if 0 < trade["v"] < math.inf else 0
    expected = [
        (*key, count, volumes[key], count / symbol_counts[key[0]])
        for key, count in condition_counts.items()
    ]
    assert_rows(feed.trade_condition_summary(spark, tables), expected)


def test_offset_audit_detects_gaps_of_any_size(spark):
    offsets = [5, 6, 6, 6, 9, 2**40, 2**40 + 1]
    audit_df = audit_offsets(
        make_topic_records(spark, [(offset, None) for offset in offsets])
    )
    assert collect_sorted_rows(audit_df) == [
        ("market", 0, 5, 2**40 + 1, 5, 2, 2, 2**40 - 8, 2**40 - 10)
    ]


def test_trade_ids_sort_by_offset_then_trade_position(spark):
    positions = [
        (offset, trade_pos)
        for offset in (-(2**63), -1, 0, 9, 10, 16, 2**63 - 1)
        for trade_pos in (0, 9, 10, 1500)
    ]
    schema = "topic string, partition_no bigint, record_offset bigint, trade_pos int"
    df = create_local_dataframe(
        spark, [("market", 0, *position) for position in positions], schema
    )
    sorted_by_id = collect_sorted_rows(
        df.withColumn("id", trade_id()), "id", "record_offset", "trade_pos"
    )
    assert [row[1:] for row in sorted_by_id] == positions
