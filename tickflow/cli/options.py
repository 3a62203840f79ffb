"""Shared command-line option definitions. An option has the same meaning in every command that accepts it."""

from datetime import date


def comma_separated(text: str) -> list[str]:
    """Split ``text`` on commas and drop empty items. Whitespace is preserved because symbols are matched exactly."""
    return [item for item in text.split(",") if item]


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def number_or_off(text: str) -> float | None:
    return None if text == "off" else float(text)


OPTIONS = {
    # Inputs
    "frames": {"help": "folder of feed frames, in Parquet unless --text is given"},
    "text": {
        "action": "store_true",
        "help": "the frames are text files with one JSON frame per line",
    },
    "brokers": {"help": "Kafka bootstrap servers"},
    "topic_folder": {"help": "folder that stands in for a broker"},
    "topic": {"help": "name of the topic"},
    "from_newest": {
        "action": "store_true",
        "help": "on the first start, skip the topic's backlog",
    },
    "log": {"help": "folder of the JSON trade log"},
    "snapshot": {"help": "folder of the snapshot"},
    "snapshots": {
        "help": "watched folder of snapshots: the collector's, or plain CSV files"
    },
    "training": {
        "help": "folder of CSV files of daily bars to train on first, if the store holds no model"
    },
    "input": {"help": "folder of CSV files of daily bars"},
    "quotes": {"help": "Parquet table of daily quotes"},
    "predictions": {
        "help": "folder of predictions with their insertion times, in Parquet"
    },
    "history": {
        "help": "trade log that fixes the scaler; give it on the first start only"
    },
    "data": {"help": "folder of Parquet tables"},
    "name": {"help": "a function of tickflow.plans, such as bars.ohlc_bars"},
    # Filters
    "symbols": {
        "type": comma_separated,
        "help": "symbols separated by commas; all if left out",
    },
    "start": {"help": "start of the range, as an ISO date or time in UTC"},
    "end": {"help": "end of the range, which is excluded; today if left out"},
    "before": {"help": "an ISO date or time in UTC"},
    "day": {
        "type": date.fromisoformat,
        "help": "a finished UTC day of ingest time, as an ISO date",
    },
    # Outputs
    "output": {"help": "folder for the result"},
    "quarantine": {"help": "folder for rejected input"},
    "archive": {"help": "folder to move taken files to"},
    "scaled": {"help": "folder for each file's standardised bars"},
    "state": {
        "help": "folder that records what is done, and the errors or updates that came of it"
    },
    "work": {"help": "folder for the output of every stage"},
    "store": {"help": "folder of the prediction store"},
    "store_format": {
        "help": "a file format, or the name of a connector such as mongodb"
    },
    "store_option": {
        "type": key_and_value,
        "action": "append",
        "help": "KEY=VALUE for the connector; repeatable",
    },
    "file_count": {
        "type": int,
        "help": "number of files to write; chosen by size if left out",
    },
    "trades_per_file": {
        "type": int,
        "help": "most trades in one log file; 0 for no limit",
    },
    "numbered": {
        "action": "store_true",
        "help": "add a snapshot each time instead of replacing the last one",
    },
    "width": {"type": int, "help": "seconds per bar"},
    # Checkpointing, triggers and watermarks
    "checkpoint": {"help": "folder in which the stream remembers its progress"},
    "every": {"type": int, "help": "seconds between batches"},
    "drain": {"action": "store_true", "help": "process what is there and stop"},
    "close_day": {
        "action": "store_true",
        "help": "after draining, learn the last day without waiting for the next",
    },
    "tolerance": {
        "type": int,
        "help": "most seconds between a trade's time and its ingest; bars wait twice as long",
    },
    "disorder": {
        "type": int,
        "help": "seconds that a row may be behind; drops are counted in OUTPUT/_late",
    },
    "pause": {"type": float, "help": "seconds between cycles"},
    "cycles": {"type": int, "help": "stop after this many cycles; never if left out"},
    # Model and training
    "model": {"help": "path of the model store"},
    "passes": {"type": int, "help": "most passes over the samples"},
    "batch_size": {"type": int, "help": "samples per step"},
    "min_gain": {
        "type": number_or_off,
        "help": "share of the loss that five passes must gain to go on, or 'off'",
    },
    "progress": {
        "help": "folder that records each pass, so that a stopped run can go on"
    },
    "if_missing": {
        "action": "store_true",
        "help": "train only if the store holds no model",
    },
    "full_batch": {
        "action": "store_true",
        "help": "take one reproducible step per pass",
    },
}
