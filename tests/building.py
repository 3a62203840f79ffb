"""Builders for small test inputs. All symbols, prices and ids are synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickflow.model.network import HIDDEN_UNITS, Model, init_model
from tickflow.schemas import (
    DAILY_FILE_SCHEMA,
    FEED_FRAME_SCHEMA,
    STORED_PREDICTION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRADE_SCHEMA,
)
from tickflow.session import create_local_dataframe

NAN, INF = math.nan, math.inf
START = datetime(2025, 6, 2, tzinfo=UTC)
EDGE_CASE_SYMBOLS = [
    "A",
    "a",
    " A",
    "A ",
    "X:A/B",
    "007",
    "Ö",
    "",
    "~",
    "a+b %41*",
    "__HIVE_DEFAULT_PARTITION__",
]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls last, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def trade(uuid, time, price, symbol="A", ingested=None, volume=1.0) -> tuple:
    return (
        str(uuid),
        at((time or 0) + 1 if ingested is None else ingested),
        price,
        symbol,
        at(time),
        volume,
    )


def trades(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, TRADE_SCHEMA)


def synthetic_price(step: int) -> float:
    return 100 + 10 * math.sin(step / 5) + step % 3


def frames(
    spark: SparkSession, payloads: list[str | None], first_id: int = 0
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(n, 1, at(n), payload) for n, payload in enumerate(payloads, first_id)],
        FEED_FRAME_SCHEMA,
    )


def payload(*items: dict, **envelope_fields) -> str:
    """Build an envelope in the feed's compact JSON format. Each item overrides fields of a valid default trade."""
    data = [{"c": None, "p": 1.5, "s": "A", "t": 1000, "v": 2} | item for item in items]
    return json.dumps(
        {"data": data, "type": "trade"} | envelope_fields,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_topic_records(
    spark: SparkSession, values: list[tuple[int, bytes | None]], topic: str = "market"
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(offset, topic, 0, None, value, START, 0) for offset, value in values],
        TOPIC_RECORD_SCHEMA,
    )


def predictions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build stored predictions from (symbol, run, second, actual, predicted) tuples given in insertion order."""
    stored_rows = [
        (n, symbol, run, at(second), y, p, at(n))
        for n, (symbol, run, second, y, p) in enumerate(rows)
    ]
    return create_local_dataframe(spark, stored_rows, STORED_PREDICTION_SCHEMA)


def make_daily_csv(days: int, day_offset: int = 0) -> str:
    lines = ["Date,Open,High,Low,Close"]
    for day in range(day_offset, day_offset + days):
        close = synthetic_price(day)
        lines.append(
            f"{date(2024, 1, 1) + timedelta(day):%d.%m.%Y},{synthetic_price(day - 1)},{close + 2},{close - 1},{close}"
        )
    return "\n".join(lines) + "\n"


def daily_files(
    spark: SparkSession,
    files: dict[str, str],
    symbol: str = "A",
    arrival_time: float = 0,
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(name, symbol, at(arrival_time), text) for name, text in files.items()],
        DAILY_FILE_SCHEMA,
    )


def make_log_line(uuid, ingested: str = "2025-06-02T00:00:03.000Z", **fields) -> str:
    return json.dumps({"uuid": uuid, "ingest_timestamp": ingested} | fields)


def make_snapshot_line(
    second: float, price: float, symbol: str = "A", uuid: str = "u"
) -> str:
    timestamp = at(second).isoformat(timespec="milliseconds")
    return f"{timestamp},{price},{symbol},{timestamp},{uuid},1.0"


def write_files(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def make_linear_model(
    intercept: float = 0.0, low: float = 0.0, high: float = 0.0, opening: float = 0.0
) -> Model:
    """Build a network that outputs ``intercept`` plus a weighted sum of the last bar's low, high and open."""
    model, offset = init_model(), 64.0
    model.weights[:] = 0
    tensors = model.tensors
    candidate_index = 2 * HIDDEN_UNITS
    # One unit per layer passes its input through: the input and output gates are open and the forget gate is closed.
    # The offset keeps its activation positive so that ReLU does not clip it.
    tensors["lstm1_bias"][::HIDDEN_UNITS] = 50, -50, offset, 50
    tensors["lstm2_bias"][::HIDDEN_UNITS] = 50, -50, 0, 50
    tensors["lstm1_kernel"][:, candidate_index] = low, high, opening
    tensors["lstm2_kernel"][0, candidate_index] = tensors["dense_kernel"][0] = 1
    tensors["dense_bias"][:] = intercept - offset
    return model
