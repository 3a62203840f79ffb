"""Tests for validating and flattening feed frames."""

import json
from datetime import UTC, datetime

from tests.building import frames, payload, collect_sorted_rows
from tickflow.operators.frames import (
    COMPACT_FRAME_PATTERN,
    frame_trades,
    validate_frames,
    subscribed_trades,
)
from tickflow.session import create_local_dataframe

VALID_PAYLOAD = payload({})

# Synthetic payloads, most of them deliberately malformed.
EXPECTED_VERDICTS = {
    VALID_PAYLOAD: ("accepted", "trade", 1),
    payload({"c": ["1", None]}, {"c": []}, {"c": [None]}): ("accepted", "trade", 3),
    payload({"p": 1e-7, "t": -(2**63), "extra": {"p": "x"}}, type="news", relay=1): (
        "accepted",
        "news",
        1,
    ),
    payload(): ("accepted", "trade", 0),
    ' { "type" : "a", "d\\u0061ta" : [ {"v":1, "t":1, "s":"", "p":1} ] }\n': (
        "accepted",
        "a",
        1,
    ),
    '{"type":1,"type":"b","data":[]}': ("accepted", "b", 0),
    None: ("unreadable", None, None),
    "": ("unreadable", None, None),
    "try again later": ("unreadable", None, None),
    "null": ("unreadable", None, None),
    VALID_PAYLOAD[:-1]: ("unreadable", None, None),
    VALID_PAYLOAD + " x": ("unreadable", None, None),
    VALID_PAYLOAD + VALID_PAYLOAD: ("unreadable", None, None),
    VALID_PAYLOAD + ",1]": ("unreadable", None, None),
    f"[{VALID_PAYLOAD}]": ("unreadable", None, None),
    VALID_PAYLOAD.replace('"', "'"): ("unreadable", None, None),
    VALID_PAYLOAD.replace("1.5", "NaN"): ("unreadable", None, None),
    VALID_PAYLOAD.replace("1.5", "01.5"): ("unreadable", None, None),
    '{"type":"ping"}': ("bad_envelope", "ping", None),
    payload(data=None): ("bad_envelope", "trade", None),
    payload(data={"p": 1}): ("bad_envelope", "trade", None),
    payload(data="[]"): ("bad_envelope", "trade", None),
    payload({}, type=7): ("bad_envelope", None, 1),
    VALID_PAYLOAD.replace("type", "Type"): ("bad_envelope", None, 1),
    payload(data=[None]): ("bad_trade", "trade", 1),
    payload(data=[1, []]): ("bad_trade", "trade", 2),
    VALID_PAYLOAD.replace('"p"', '"P"'): ("bad_trade", "trade", 1),
    **{
        payload({}, invalid_field): ("bad_trade", "trade", 2)
        for invalid_field in (
            {"p": "1.5"},
            {"p": None},
            {"v": True},
            {"s": 7},
            {"t": 1.5},
            {"t": "1"},
            {"t": 2**63},
            {"c": "1"},
            {"c": [1]},
            {"c": ["1", ["2"]]},
        )
    },
}


def collect_verdicts(spark, payloads):
    validated_df = validate_frames(frames(spark, payloads))
    return [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "frame_id", "verdict", "message_type", "trade_count"
        )
    ]


def test_each_frame_gets_first_matching_verdict(spark):
    assert (
        dict(zip(EXPECTED_VERDICTS, collect_verdicts(spark, list(EXPECTED_VERDICTS))))
        == EXPECTED_VERDICTS
    )


def test_compact_json_fast_path_matches_full_parse(spark):
    compact_payloads = [
        VALID_PAYLOAD,
        payload({"s": "{", "c": ["c", ":"]}, {"s": "Ö,]}", "p": -0.25}),
        payload(*[{"c": []}] * 5000),
    ]
    assert frames(spark, compact_payloads).where(
        f"payload RLIKE r'{COMPACT_FRAME_PATTERN}'"
    ).count() == len(compact_payloads)
    assert collect_verdicts(spark, compact_payloads) == collect_verdicts(
        spark, [json.dumps(json.loads(text), indent=1) for text in compact_payloads]
    )


def test_flattening_preserves_order_and_drops_frames_with_invalid_trades(spark):
    payloads = [
        payload({"s": "\\Ö"}, {"t": -1}, {"t": 2**62}),
        payload({}, {"p": "x"}),
        payload(),
    ]
    assert collect_sorted_rows(
        frame_trades(frames(spark, payloads)),
        "frame_id",
        "trade_pos",
        "symbol",
        "trade_timestamp",
    ) == [
        (0, 0, "\\Ö", datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)),
        (0, 1, "A", datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)),
        (0, 2, "A", None),
    ]


def test_subscribed_tickers_are_untrimmed_and_scoped_to_connection(spark):
    trades_df = frame_trades(
        frames(
            spark, [payload(*({"s": symbol} for symbol in ("A", "B", " B", "", "C")))]
        )
    )
    subscriptions_df = create_local_dataframe(
        spark, [(1, "A,A, B,,"), (2, "C")], "connection_id bigint, tickers string"
    )
    assert collect_sorted_rows(
        subscribed_trades(trades_df, subscriptions_df), "symbol"
    ) == [(" B",), ("A",)]
