"""Brute-force reference implementations of the library's computations, written directly from the definitions."""

import json
import statistics

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tickflow.model.network import Model


def compute_zscores(values: list[float]) -> list[float]:
    mean = statistics.mean(values)
    stddev = statistics.pstdev(values)
    return [(value - mean) / stddev if stddev else 0.0 for value in values]


def network_output(model: Model, window) -> float:
    tensors = model.tensors
    sequence = np.array(window)
    for layer in ("lstm1", "lstm2"):
        hidden = np.zeros(50)
        cell = np.zeros(50)
        outputs = []
        for x in sequence:
            gates = (
                x @ tensors[f"{layer}_kernel"]
                + hidden @ tensors[f"{layer}_recurrent"]
                + tensors[f"{layer}_bias"]
            )
            i, f, g, o = np.split(gates, 4)
            cell = cell / (1 + np.exp(-f)) + np.maximum(g, 0) / (1 + np.exp(-i))
            hidden = np.maximum(cell, 0) / (1 + np.exp(-o))
            outputs.append(hidden)
        sequence = outputs
    return float((hidden @ tensors["dense_kernel"] + tensors["dense_bias"])[0])


def expected_single_trade_bar_scores(
    model: Model, zscores: list[float]
) -> list[tuple[float, float]]:
    """Return (actual, predicted) pairs for a series of standardised bars that each contain a single trade."""
    windows = (
        [[value] * 3 for value in zscores[end - 9 : end + 1]]
        for end in range(9, len(zscores))
    )
    return [(window[-1][0], network_output(model, window)) for window in windows]


class JavaAvroCodec:
    """Reads and writes envelopes with the Apache Avro Java library bundled with Spark."""

    def __init__(self, spark: SparkSession) -> None:
        codes_schema = [{"type": "array", "items": ["null", "string"]}, "null"]
        trade_schema = self._record(
            "Trade", c=codes_schema, p="double", s="string", t="long", v="double"
        )
        envelope_schema = self._record(
            "Envelope", data={"type": "array", "items": trade_schema}, type="string"
        )
        self._buffer = spark._jvm.java.io.ByteArrayOutputStream
        avro = spark._jvm.org.apache.avro
        schema = avro.Schema.Parser().parse(json.dumps(envelope_schema))
        self._reader = avro.generic.GenericDatumReader(schema)
        self._writer = avro.generic.GenericDatumWriter(schema)
        self._decoders = avro.io.DecoderFactory.get()
        self._encoders = avro.io.EncoderFactory.get()

    @staticmethod
    def _record(name: str, **fields) -> dict:
        return {
            "type": "record",
            "name": name,
            "fields": [{"name": key, "type": dtype} for key, dtype in fields.items()],
        }

    def read(self, datum: bytes | None) -> dict | None:
        """Decode ``datum``, returning None unless it is exactly one valid envelope with no trailing bytes."""
        decoder = self._decoders.binaryDecoder(datum or b"", None)
        try:
            envelope = json.loads(self._reader.read(None, decoder).toString())
        except (Py4JJavaError, PySparkException):
            return None
        for trade in envelope["data"]:
            trade.update(p=float(trade["p"]), v=float(trade["v"]))
        return envelope if decoder.isEnd() else None

    def rewrite(self, datum: bytes) -> bytes:
        """Decode the envelope in ``datum`` and re-encode it with the Java library."""
        buffer = self._buffer()
        envelope = self._reader.read(None, self._decoders.binaryDecoder(datum, None))
        self._writer.write(envelope, self._encoders.directBinaryEncoder(buffer, None))
        return bytes(buffer.toByteArray())
